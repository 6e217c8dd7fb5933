"""Cleaning of raw order lines: parse, keep the first line per row_id, filter.

Source order is ascending ``(ingested_at, src_file, src_line)``. Rows equal in
``(src_file, src_line)`` are replays of one line, identical in every column.

"First line per row_id" is ``min(struct(source order, fields))`` per row_id.
Few lines share an id, so whole lines are dealt out by row_id first and sorted
only once they are in small partitions. Ids with very many lines, such as the
NULL-id group, are reduced in each task before they are dealt out, so none of
them lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.functions.cleaning import (
    NULL_TOKENS,
    WHITESPACE_CHARS,
    null_tokens,
    parse_date,
    parse_row_id,
    parse_sales,
    round_cents,
    strip_ws,
)
from salestar.sources.tables import ORDER_LINE_FIELDS, SOURCE_ORDER

DATE_FIELDS = ["order_date", "ship_date"]

# Fields a line needs to become a fact, in the order defects are reported.
REQUIRED_FIELDS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "region",
    "sales",
]

# Lines of one row_id that a single task may well sort.
CROWD = 500_000

_TYPED = {"order_date": parse_date, "ship_date": parse_date, "sales": parse_sales}


def clean_fields(raw: DataFrame) -> DataFrame:
    """Every raw line with its landing columns, the row_id text, row_id as bigint and the other fields as cleaned text.

    The text fields are cleaned as one array. Expressions repeated for each field
    make code that the JVM runs slowly until it has compiled it, which for most
    jobs is as long as they last. The row_id stays apart, so looking up keys
    cleans nothing else.
    """
    texts = [c for c in ORDER_LINE_FIELDS if c != "row_id"]
    cleaned = F.transform(F.transform(F.array(*texts), strip_ws), null_tokens)
    row_id = parse_row_id(strip_ws(F.col("row_id")))
    lines = raw.select(*SOURCE_ORDER, F.col("row_id").alias("raw_row_id"), row_id.alias("row_id"), cleaned.alias("texts"))
    return lines.select(*SOURCE_ORDER, "raw_row_id", "row_id", *[F.col("texts")[i].alias(c) for i, c in enumerate(texts)])


def type_fields(cleaned: DataFrame) -> DataFrame:
    """Dates as date and sales as an unrounded decimal(38,18), from their cleaned text."""
    return cleaned.withColumns({name: parse(F.col(name)) for name, parse in _TYPED.items()})


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Clean and type every raw line; keeps the landing columns and the row_id text.

    Output: ingested_at, src_file, src_line, raw_row_id, then the 18 fields with
    row_id bigint, dates as date and sales as an unrounded decimal(38,18).
    """
    return type_fields(clean_fields(raw))


def missing_required() -> Column:
    """True when any required field is NULL."""
    cond = F.lit(False)
    for name in REQUIRED_FIELDS:
        cond = cond | F.col(name).isNull()
    return cond


def first_missing_field() -> Column:
    """Name of the first NULL required field, else NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(REQUIRED_FIELDS):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def is_clean() -> Column:
    """A first-of-group line that becomes a fact: all required fields and sales >= 0."""
    return ~missing_required() & (F.col("sales") >= 0)


def first_lines(parsed: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The first line of each row_id group in source order (NULL ids form one group).

    Adds ``group_rows``: how many raw lines the group holds, replays included.
    Groups of more than ``crowd`` lines are reduced before they are dealt out.
    """
    carried = [c for c in parsed.columns if c not in SOURCE_ORDER and c != "row_id"]
    first = F.min(F.struct(*[F.col(c) for c in SOURCE_ORDER + carried])).alias("first")
    # At most one id for every ``crowd`` lines.
    crowds = parsed.groupBy("row_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd)
    crowds = F.broadcast(crowds.select(F.col("row_id").alias("crowd_id")))
    in_crowd = F.col("row_id").eqNullSafe(F.col("crowd_id"))
    dealt_out = parsed.join(crowds, in_crowd, "left_anti").repartition("row_id")
    groups = [lines.groupBy("row_id").agg(first, F.count(F.lit(1)).alias("group_rows")) for lines in (dealt_out, parsed.join(crowds, in_crowd, "left_semi"))]
    return groups[0].unionAll(groups[1]).select(
        "row_id", *[F.col(f"first.{c}").alias(c) for c in SOURCE_ORDER + carried], "group_rows"
    )


def first_parsed_lines(raw: DataFrame) -> DataFrame:
    """``first_lines`` of the parsed lines; dates and sales are parsed only on the lines that remain."""
    return type_fields(first_lines(clean_fields(raw)))


def clean_lines_with_order(firsts: DataFrame) -> DataFrame:
    """Surviving lines with their source-order columns (used for first-seen rules)."""
    return firsts.where(is_clean()).select(
        *SOURCE_ORDER,
        *[round_cents(F.col(c)).alias(c) if c == "sales" else F.col(c) for c in ORDER_LINE_FIELDS],
    )


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines to the valid lines that become the sales fact (one row per row_id)."""
    return clean_lines_with_order(first_parsed_lines(raw)).select(*ORDER_LINE_FIELDS)


def quarantine_order_lines(parsed: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Every raw line that does not become a fact, with the first reason it was rejected.

    ``firsts`` is the first line per row_id group (``first_lines(parsed)``),
    computed here when not given. Replays are collapsed per (src_file,
    src_line) with their copy count, so the join to the group's first line
    runs on distinct lines; the copies are re-expanded at the end. A non-first
    line is a duplicate; extra copies of a first line are duplicates too; a
    first line that fails validation carries ``missing_required`` or
    ``negative_sales``.
    """
    flagged = parsed.select(
        "src_file",
        "src_line",
        "raw_row_id",
        "row_id",
        first_missing_field().alias("first_missing"),
        F.coalesce(F.col("sales") < 0, F.lit(False)).alias("negative"),
    )
    # Replays are identical in every column, so grouping by all of them gives
    # one row per distinct line.
    lines = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("copies"))
    heads = (firsts if firsts is not None else first_lines(parsed)).select(
        F.col("row_id").alias("head_row_id"),
        F.col("src_file").alias("head_file"),
        F.col("src_line").alias("head_line"),
    )
    joined = lines.join(heads, lines["row_id"].eqNullSafe(heads["head_row_id"]), "left").select(
        *lines.columns,
        ((F.col("head_file") == F.col("src_file")) & (F.col("head_line") == F.col("src_line"))).alias("is_head"),
    )
    head_reason = (
        F.when(F.col("first_missing").isNotNull(), F.lit("missing_required"))
        .when(F.col("negative"), F.lit("negative_sales"))
    )
    # Each distinct line yields an array of reasons, one per quarantined copy.
    reasons = F.when(
        F.col("is_head"),
        F.concat(
            F.array_repeat(F.lit("duplicate"), (F.col("copies") - 1).cast("int")),
            F.when(head_reason.isNotNull(), F.array(head_reason)).otherwise(
                F.array().cast("array<string>")
            ),
        ),
    ).otherwise(F.array_repeat(F.lit("duplicate"), F.col("copies").cast("int")))
    return joined.select(
        "src_file",
        "src_line",
        "raw_row_id",
        "is_head",
        "first_missing",
        F.explode(reasons).alias("reason"),
    ).select(
        "src_file",
        "src_line",
        "raw_row_id",
        "reason",
        F.when(F.col("reason") == "missing_required", F.col("first_missing")).alias("missing_field"),
    )


def quality_counters(firsts: DataFrame) -> DataFrame:
    """One row of the defect counters, over the first line of each row_id group.

    source_rows counts every raw line (replays included); the three defect
    counters overlap and need not add up to the lines removed.
    """
    return firsts.agg(
        F.sum("group_rows").cast("bigint").alias("source_rows"),
        (F.sum("group_rows") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows_removed"),
        F.count_if(missing_required()).cast("bigint").alias("rows_with_required_fields_missing"),
        F.count_if(F.col("sales") < 0).cast("bigint").alias("invalid_sales_rows"),
        F.count_if(F.col("order_date").isNull()).cast("bigint").alias("invalid_order_dates"),
    ).select(
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("duplicate_rows_removed", F.lit(0)).cast("bigint").alias("duplicate_rows_removed"),
        "rows_with_required_fields_missing",
        "invalid_sales_rows",
        "invalid_order_dates",
    )


def conflicting_resends(raw: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Later lines of a row_id whose cleaned fields differ from the group's first line.

    ``firsts`` is the first line per row_id group (``first_lines`` of the parsed
    lines), computed here when not given. Of all lines only the row_id is
    parsed; the other fields are parsed where a row_id was sent again.
    """
    heads = (firsts if firsts is not None else first_parsed_lines(raw)).where(
        F.col("row_id").isNotNull() & (F.col("group_rows") > 1)
    )
    sent_again = heads.select(F.col("row_id").alias("again"))
    lines = parse_order_lines(raw.join(sent_again, parse_row_id(null_tokens(strip_ws(raw["row_id"]))) == F.col("again"), "left_semi"))
    h = heads.select(
        F.col("row_id").alias("h_row_id"),
        F.col("src_file").alias("kept_file"),
        F.col("src_line").alias("kept_line"),
        *[F.col(c).alias(f"h_{c}") for c in ORDER_LINE_FIELDS if c != "row_id"],
    )
    # Join first, so only lines of re-sent row_ids are deduplicated (replays are identical copies).
    joined = (
        lines.join(h, lines["row_id"] == h["h_row_id"], "inner")
        .where(~((F.col("src_file") == F.col("kept_file")) & (F.col("src_line") == F.col("kept_line"))))
        .dropDuplicates(["src_file", "src_line"])
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"h_{c}")), F.lit(c))
                for c in ORDER_LINE_FIELDS
                if c != "row_id"
            ]
        )
    )
    return (
        joined.select(
            "row_id",
            "src_file",
            "src_line",
            "kept_file",
            "kept_line",
            F.array_join(changed, ",").alias("changed_fields"),
        )
        .where(F.col("changed_fields") != "")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw table, used by the tests as an oracle.
# ---------------------------------------------------------------------------

_WS = WHITESPACE_CHARS
_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)


def _sql_clean(col: str) -> str:
    t = f"trim({col}, '{_WS}')"
    return f"CASE WHEN {t} = '' OR {t} IN ({_TOKENS}) THEN NULL ELSE {t} END"


def _sql_date(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) END"
    )


_DEC = r"'-?[0-9]+(\.[0-9]+)?'"
_AMOUNT = r"TRY_CAST(regexp_extract(sales, '^-?[0-9]+(\.[0-9]{1,18})?') AS DECIMAL(38,18))"

# CTEs: t = cleaned text, p = parsed lines, g = lines numbered within their
# row_id group in source order, f = first lines, clean = surviving lines.
PARSED_LINES_SQL = (
    "t AS (SELECT src_file, src_line, ingested_at, row_id AS raw_row_id, "
    + ", ".join(f"{_sql_clean(c)} AS {c}" for c in ORDER_LINE_FIELDS)
    + " FROM order_lines_raw), "
    "p AS (SELECT src_file, src_line, ingested_at, raw_row_id, "
    r"CASE WHEN regexp_full_match(row_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(split_part(row_id, '.', 1) AS BIGINT) END AS row_id, "
    + ", ".join(
        _sql_date(c) + f" AS {c}"
        if c in DATE_FIELDS
        else (
            f"CASE WHEN NOT regexp_full_match(sales, {_DEC}) THEN NULL "
            f"WHEN sales LIKE '-%' AND regexp_matches(sales, '[1-9]') THEN coalesce(least({_AMOUNT}, -0.000000000000000001), "
            f"CAST(-10000000000000000000 AS DECIMAL(38,18))) WHEN round({_AMOUNT}, 2) < 1000000000000 THEN {_AMOUNT} END AS sales"
            if c == "sales"
            else c
        )
        for c in ORDER_LINE_FIELDS
        if c != "row_id"
    )
    + " FROM t), "
    "g AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at, src_file, src_line) AS rn, "
    "count(*) OVER (PARTITION BY row_id) AS group_rows FROM p), "
    "f AS (SELECT * FROM g WHERE rn = 1), "
    "clean AS (SELECT src_file, src_line, ingested_at, "
    + ", ".join(
        "CAST(round(sales, 2) AS DECIMAL(14,2)) AS sales" if c == "sales" else c for c in ORDER_LINE_FIELDS
    )
    + " FROM f WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FIELDS)
    + " AND sales >= 0)"
)

CLEAN_ORDER_LINES_SQL = "WITH " + PARSED_LINES_SQL + " SELECT " + ", ".join(ORDER_LINE_FIELDS) + " FROM clean"

QUARANTINE_ORDER_LINES_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + ", q AS (SELECT src_file, src_line, raw_row_id, CASE WHEN rn > 1 THEN 'duplicate' WHEN "
    + " OR ".join(f"{c} IS NULL" for c in REQUIRED_FIELDS)
    + " THEN 'missing_required' WHEN sales < 0 THEN 'negative_sales' END AS reason, "
    + "CASE "
    + " ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in REQUIRED_FIELDS)
    + " END AS first_missing FROM g) "
    "SELECT src_file, src_line, raw_row_id, reason, "
    "CASE WHEN reason = 'missing_required' THEN first_missing END AS missing_field "
    "FROM q WHERE reason IS NOT NULL"
)

CONFLICTING_RESENDS_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + ", d AS (SELECT DISTINCT ON (src_file, src_line) * FROM p WHERE row_id IS NOT NULL), "
    "dn AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at, src_file, src_line) AS rn FROM d), "
    "h AS (SELECT * FROM dn WHERE rn = 1), "
    "x AS (SELECT l.row_id, l.src_file, l.src_line, h.src_file AS kept_file, h.src_line AS kept_line, "
    "concat_ws(',', "
    + ", ".join(
        f"CASE WHEN l.{c} IS DISTINCT FROM h.{c} THEN '{c}' END" for c in ORDER_LINE_FIELDS if c != "row_id"
    )
    + ") AS changed_fields FROM dn l JOIN h ON l.row_id = h.row_id WHERE l.rn > 1) "
    "SELECT * FROM x WHERE changed_fields <> ''"
)
