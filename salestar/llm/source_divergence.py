"""How far the sources of a language differ in their words.

Two passes over the texts. The first finds the terms that enough documents of a
language hold, by exact counts. These terms become minimal perfect hashes, in
shards of bounded size that are sent to all tasks. The second pass counts their
occurrences: every group has an array with one slot for each term. A vocabulary
that is larger than one round of shards may be is counted in several rounds.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestar.llm.perfect_hash import PerfectHash, Strings
from salestar.session import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
UNITS = 1_000_000_000
#: Terms that one hash holds on average, and that one round of hashes may hold.
SHARD_TERMS = 250_000
ROUND_TERMS = 4_000_000
#: Counted terms, or counters of terms, that a task keeps before it hands them on.
_KEPT_TERMS = 1_000_000
_KEPT_SLOTS = 25_000_000
_BLOCK_BYTES = 4 << 20
#: Lower-case letters for A to Z; a space for all other ASCII characters but letters.
_LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def _plain(documents: DataFrame) -> DataFrame:
    return documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def common_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, documents) for the terms that at least ``min_documents`` documents of a language hold.

    A term is a run of letters; all characters beyond ASCII count as letters, and only A to Z are lower-cased.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(found)), pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                    ["lang", "term", "documents"],
                )
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts[lang].update(set(text.as_buffer().to_pybytes().translate(_LETTERS).split()))
                if len(counts[lang]) > _KEPT_TERMS:
                    yield from rows()
        yield from rows()

    parts = _plain(documents).select("lang", "text").mapInArrow(counted, "lang string, term string, documents bigint")
    return parts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= min_documents)


def _hashes(terms: DataFrame) -> DataFrame:
    """(lang, shard, shards, terms, hash): a pickled list of perfect hashes for every shard of a language's terms."""
    shards = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))

    def with_hash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(hash=Strings.of([t.encode() for t in rows["term"]]).hashes().view(np.int64))

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        keys, found = sorted(t.encode() for t in rows["term"]), []
        while keys:  # a second time only for terms that share a 64-bit hash
            found.append(PerfectHash(keys))
            keys = [keys[i] for i in found[-1].left]
        return rows[["lang", "shard", "shards"]].head(1).assign(terms=len(rows), hash=pickle.dumps([one.parts() for one in found]))

    hashed = terms.select("lang", "term").mapInPandas(with_hash, "lang string, term string, hash bigint")
    sharded = hashed.join(F.broadcast(shards), "lang").selectExpr("lang", "term", "shards", "shiftrightunsigned(hash, 40) % shards shard")
    return sharded.groupBy("lang", "shard").applyInPandas(built, "lang string, shard bigint, shards bigint, terms bigint, hash binary")


class _Counts:
    """Occurrences of the terms of some perfect hashes, one array of slots for each group and hash."""

    def __init__(self, hashes: dict[str, list[tuple[int, int, tuple]]]) -> None:
        self.hashes = {lang: [(*of, PerfectHash.of_parts(*parts)) for *of, parts in found] for lang, found in hashes.items()}
        self.slots: dict[tuple[str, str, int], np.ndarray] = {}
        self.size = 0

    def add(self, lang: str, sources: list[str], texts: list[bytes]) -> None:
        """Count the terms of texts that begin and end with a space."""
        buffer = b"".join([*texts, b" " * 8])
        letters = np.frombuffer(buffer, np.uint8) != 32
        edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        limits = np.searchsorted(begins, np.cumsum([0, *map(len, texts)]))
        terms = Strings(buffer, begins, ends - begins)
        hashes = terms.hashes()
        shard_bits = hashes >> np.uint64(40)
        for number, (shard, shards, known) in enumerate(self.hashes[lang]):
            found = known.find(terms, hashes)
            if shards > 1:
                found[shard_bits % np.uint64(shards) != shard] = -1
            for source, start, stop in zip(sources, limits[:-1], limits[1:]):
                key = lang, source, number
                if key not in self.slots:
                    self.slots[key] = np.zeros(known.size, np.int64)
                    self.size += known.size
                here = found[start:stop]
                np.add.at(self.slots[key], here[here >= 0], 1)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """(lang, source, term, count) of all slots above zero, which start again at zero."""
        for (lang, source, number), slots in self.slots.items():
            used = np.flatnonzero(slots)
            keys = self.hashes[lang][number][2].keys
            offsets = np.append(0, np.cumsum(keys.lengths))
            terms = pa.LargeStringArray.from_buffers(len(slots), pa.py_buffer(offsets), pa.py_buffer(keys.buffer)).take(pa.array(used))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(used)), pa.repeat(source, len(used)), terms.cast(pa.string()), pa.array(slots[used])], ["lang", "source", "term", "count"]
            )
        self.slots, self.size = {}, 0


def count_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, term, count): occurrences of ``terms`` (lang, term) in every group, zeros left out."""
    spark = documents.sparkSession
    stored = materialize(_hashes(terms), "term-hashes")
    rounds, size = [[]], 0
    for row in stored.select("lang", "shard", "terms").orderBy("lang", "shard").collect():  # one row for each shard
        if size and size + row["terms"] > ROUND_TERMS:
            rounds.append([])
            size = 0
        rounds[-1].append((row["lang"], row["shard"]))
        size += row["terms"]
    parts = [_count_round(documents, stored, shards) for shards in rounds if shards]
    if not parts:
        return spark.createDataFrame([], "lang string, source string, term string, count bigint")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))


def _count_round(documents: DataFrame, stored: DataFrame, shards: list[tuple[str, int]]) -> DataFrame:
    wanted = stored.sparkSession.createDataFrame(shards, "lang string, shard bigint")
    hashes: dict[str, list[tuple[int, int, tuple]]] = defaultdict(list)
    for row in stored.join(F.broadcast(wanted), ["lang", "shard"]).collect():  # at most ROUND_TERMS terms and one shard
        hashes[row["lang"]] += [(row["shard"], row["shards"], parts) for parts in pickle.loads(row["hash"])]
    known = stored.sparkSession.sparkContext.broadcast(dict(hashes))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(known.value)
        for batch in batches:
            waiting: dict[str, tuple[list[str], list[bytes]]] = defaultdict(lambda: ([], []))
            sizes: Counter = Counter()
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                sources, texts = waiting[lang]
                sources.append(source)
                texts.append(b" %b " % text.as_buffer().to_pybytes().translate(_LETTERS))
                sizes[lang] += len(texts[-1])
                if sizes[lang] > _BLOCK_BYTES:
                    counts.add(lang, *waiting.pop(lang))
                    sizes[lang] = 0
                    if counts.size > _KEPT_SLOTS:
                        yield from counts.rows()
            for lang, (sources, texts) in waiting.items():
                counts.add(lang, sources, texts)
        yield from counts.rows()

    langs = F.col("lang").isin(list(hashes))
    return _plain(documents).filter(langs).mapInArrow(counted, "lang string, source string, term string, count bigint")


def _share(count: str, total: str, terms: str) -> F.Column:
    """A term's smoothed share of a group's occurrences, in billionths, rounded down."""
    return F.expr(f"1 + (cast({UNITS} as decimal(10, 0)) * cast({count} + 2 as decimal(20, 0))) div cast({total} + 2 * {terms} as decimal(20, 0))")


def _distance(p: str, q: str) -> F.Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What ``_share`` gives, by long division, so that no product outgrows 64 bits."""
    rest, share = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return share + 1


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value): distance of all pairs of sources of a language, summed over all its terms.

    ``groups`` has lang, source, total (occurrences) and terms (of the
    language): one row for each source of a language, sent to all tasks. Terms
    spread over the tasks, each adding up its own part of every pair.
    """
    known: dict[str, list] = defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():
        known[row["lang"]].append(row)
    sources = {lang: {row["source"]: i for i, row in enumerate(rows)} for lang, rows in known.items()}
    totals = {lang: np.array([[row["total"] + 2 * row["terms"]] for row in rows]) for lang, rows in known.items()}

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(found), len(found)), np.int64) for lang, found in sources.items()}
        for batch in batches:
            rows = batch.to_pandas()
            for lang, part in rows.groupby("lang"):
                lengths = part["found"].map(len).to_numpy()
                cells = [cell for found in part["found"] for cell in found]
                table = np.zeros((len(sources[lang]), len(part)), np.int64)
                table[[sources[lang][c["source"]] for c in cells], np.repeat(np.arange(len(part)), lengths)] = [c["count"] for c in cells]
                shares = _shares(table, totals[lang])
                for i, own in enumerate(shares):
                    sums[lang][i] += ((own - shares) ** 2 // (own + shares)).sum(axis=1)
        for lang, values in sums.items():
            names = list(sources[lang])
            a, b = np.nonzero(~np.eye(len(names), dtype=bool))
            columns = [pa.repeat(lang, len(a)), pa.array([names[i] for i in a], pa.string()), pa.array([names[i] for i in b], pa.string()), pa.array(values[a, b])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "other", "value"])

    by_term = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "count")).alias("found"))
    parts = by_term.select("lang", "found").mapInArrow(summed, "lang string, source string, other string, value bigint")
    return parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart, from ``documents`` (lang, source, text).

    Returns lang, source, part, item, value, rank. Part ``pair`` lists the
    other sources of the language by their distance. Part ``term`` lists up to
    ``top`` terms that the source uses more than its language does, by their
    share of that distance. Equal values rank by item.

    NULL counts as empty text in all three columns. Repeated rows count each
    time; other columns are ignored. A source without text has a row for each
    other source all the same; an empty table gives no rows.
    """
    terms = materialize(common_terms(documents, min_documents), "common-terms")
    counts = materialize(count_terms(documents, terms), "term-counts")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = _plain(documents).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "terms"]), "term-groups")

    other = groups.select("lang", F.col("source").alias("other"))
    pairs = groups.select("lang", "source").join(other, "lang").filter("source <> other")
    pairs = pairs.join(source_distances(counts, groups), ["lang", "source", "other"], "left").na.fill(0, ["value"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    in_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    shares = (
        counts.join(groups, ["lang", "source"]).join(lang_totals, "lang").join(in_lang, ["lang", "term"])
        .withColumn("p", _share("count", "total", "terms"))
        .withColumn("q", _share("lang_count", "lang_total", "terms"))
        .filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = shares.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the sources of the ``documents`` table apart, language by language."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
