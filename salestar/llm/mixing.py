"""Sampling documents so that sources, languages and topics reach given shares of the tokens.

Iterative proportional fitting scales the token weight of every combination of
source, language and topic until all three sets of shares are met at once. A
document is then kept with a probability in proportion to its combination's
scale, so the sample has these shares on average and needs no second pass.
Combinations too scarce to matter for the shares are kept whole and do not
thin out the others.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.session import materialize

DIMENSIONS = ["source", "lang", "topic"]
UNKNOWN = "unknown"
EVENNESS = 0.85
TOLERANCE = 1e-4
MAX_SWEEPS = 20
#: Part of the mixture that may be missing because scarce combinations have no more documents.
SHORTFALL = 0.01
SEED = 17

#: What makes a document's topic; the first pattern that occurs in the text decides.
TOPICS = {
    "legal": r"[Ll]icensed? under|[Rr]ights reserved|MIT License",
    "tabular": r" \| ",
    "contact": r"[\w.]+@[\w.]+\.\w+",
}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text, else ``general``."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in topics.items()], F.lit("general"))


def token_estimate(text: Column) -> Column:
    """About four bytes of UTF-8 a token, at least one; NULL counts as empty."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("bigint")


def target_shares(cells: DataFrame, dimension: str, evenness: float) -> DataFrame:
    """Shares of ``dimension`` (value, share): token shares to the power ``evenness``, scaled to sum to one.

    1 keeps the shares that the data have, 0 makes them equal.
    """
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("tokens"))
    flat = sums.select("value", F.pow("tokens", F.lit(evenness)).alias("w"))
    return flat.crossJoin(F.broadcast(flat.agg(F.sum("w").alias("total")))).select("value", (F.col("w") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, max_sweeps: int = MAX_SWEEPS) -> DataFrame:
    """``cells`` with ``weight``: its tokens, scaled until every dimension has its target shares.

    ``cells`` has one row for each combination of the dimensions that
    ``targets`` names, with its ``tokens``; a target is a table (value, share).
    Values without a target get weight 0. Fitting stops when no share is off by
    more than ``tolerance``, or after ``max_sweeps`` where the targets
    contradict the combinations that exist; a warning then says how far off
    the worst share is.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(max_sweeps):
        gaps = []
        for dimension, target in targets.items():
            sums = fitted.groupBy(F.col(dimension).alias("value")).agg(F.sum("weight").alias("now"))
            scale = sums.join(target, "value", "left").select(
                F.col("value").alias(dimension), F.coalesce(F.try_divide("share", "now"), F.lit(0.0)).alias("scale"),
                F.abs(F.coalesce("share", F.lit(0.0)) - F.col("now")).alias(f"gap_{dimension}"),
            )
            fitted = fitted.drop(f"gap_{dimension}").join(scale, dimension).withColumn("weight", F.col("weight") * F.col("scale")).drop("scale")
            gaps.append(f"gap_{dimension}")
        fitted = materialize(fitted, "raked")
        worst = fitted.agg(F.max(F.greatest(*gaps, F.lit(0.0)))).first()[0]
        fitted = fitted.drop(*gaps)
        if worst is None or worst <= tolerance:
            return fitted
    warnings.warn(f"after {max_sweeps} sweeps a share is still off its target by {worst:.4f}", stacklevel=2)
    return fitted


def whole_rate(fitted: DataFrame, shortfall: float = SHORTFALL) -> float:
    """The weight per token from which on a combination of ``fitted`` (tokens, weight) is kept whole.

    Combinations above this rate have fewer tokens than the mixture asks for;
    the rate is the lowest at which no more than ``shortfall`` of the mixture is
    missing for that. It is infinite where no combination has a weight.
    """
    total = fitted.agg(F.sum("weight")).first()[0]
    if not total:
        return float("inf")
    rate = 0.0
    while True:  # what is missing is convex in the rate, so the steps rise to the solution and end there
        scarce = fitted.filter(F.col("weight") > F.col("tokens") * F.lit(rate))
        weight, tokens = scarce.agg(F.sum("weight"), F.sum("tokens")).first()
        higher = (weight - shortfall * total) / tokens if tokens else rate
        if higher <= rate * (1 + 1e-9):
            return rate
        rate = higher


def mix_documents(
    documents: DataFrame, evenness: float = EVENNESS, targets: dict[str, DataFrame] | None = None, seed: int = SEED,
    shortfall: float = SHORTFALL,
) -> DataFrame:
    """A sample of ``documents`` (doc_id, text, source, lang) with balanced sources, languages and topics.

    ``targets`` may give shares of ``source``, ``lang`` or ``topic`` as tables
    (value, share); the others follow from ``evenness`` (see ``target_shares``).
    Documents of combinations that are scarce against their targets are all
    kept, others with ``probability`` below one. As many are kept as the shares
    allow when up to ``shortfall`` of the sample may be missing from scarce
    combinations (see ``whole_rate``). The choice hangs on a hash of
    doc_id and text, so it is the same in every run, and repeated rows stay or
    go together. NULL sources, languages and topics count as the value
    ``unknown``. Documents without a column ``topic`` get one from patterns in
    their text. Adds tokens and probability, in place of columns of these names;
    an empty table gives an empty sample.
    """
    topic = F.col("topic").cast("string") if "topic" in documents.columns else topic_of(F.coalesce("text", F.lit("")))
    rows = documents.drop("tokens", "probability").withColumns({"topic": topic, "tokens": token_estimate(F.col("text"))})
    columns = rows.columns
    rows = rows.withColumn("_drawn", F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53)))
    keys = [F.coalesce(d, F.lit(UNKNOWN)).alias(d) for d in DIMENSIONS]
    cells = materialize(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "cells")
    shares = {d: materialize((targets or {}).get(d) or target_shares(cells, d, evenness), f"{d}-shares") for d in DIMENSIONS}
    fitted = rake(cells, shares)
    probability = F.least(F.col("weight") / F.col("tokens") / F.lit(whole_rate(fitted, shortfall)), F.lit(1.0))
    rates = fitted.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], probability.alias("probability"))
    same = [F.coalesce(rows[d], F.lit(UNKNOWN)) == F.col(f"_{d}") for d in DIMENSIONS]
    chosen = rows.join(rates, same)
    return chosen.filter("_drawn < probability").select(*columns, "probability")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balanced sample of the ``documents`` table, without its texts."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_documents(documents).select("doc_id", "source", "lang", "topic", "tokens", "probability")
