"""Near-duplicate documents by SimHash fingerprints and Hamming balls.

Two fingerprints at most three bits apart have a value in between that is one
bit from the first and at most two bits from the second. So every fingerprint
is sent to all values of its ball, and fingerprints that meet at a value are
linked. A ball of radius two around a 64-bit value has 2,081 members, which
bounds the number of different fingerprints that can meet anywhere. Members
within one bit of the meeting value are all within two bits of each other, so
linking each arrival to the smallest of them keeps every connection without
listing pairs.

Tables here grow with the documents, also where their files are small enough
for Spark to broadcast them: a few megabytes of fingerprints take hundreds in
the driver. So joins ask for a merge of shuffled rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm.components import connected_components
from salestar.session import materialize

HASH_SEED = 42
BITS = 64
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Upper-case A-Z count as lower case, words end at ASCII white space, and a
    text with fewer words than a shingle is one shingle. A bit is set when it
    is set in more than half of the shingles' hashes. No words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, _CHUNK):
        part = words[start : start + _CHUNK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if n > 1 or len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint bigint) for every row."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), hashed("text").alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


_ONE_BIT = [_signed(1 << i) for i in range(BITS)]


def _pair_masks() -> list[int]:
    """Two-bit masks inside either half of the word.

    Of three differing bits, two always lie in the same half, so these pairs
    are enough to reach a value one bit away from the other fingerprint.
    """
    half = BITS // 2
    return [
        _signed(1 << i | 1 << j) for lo in (0, half) for i in range(lo, lo + half) for j in range(i + 1, lo + half)
    ]


def _with_close_half(prints: DataFrame) -> DataFrame:
    """Fingerprints that some other one matches in a half, up to one bit.

    At most three differing bits leave at most one in one of the halves, so no
    fingerprint with a partner is lost, and most of those without one are
    spared their balls.
    """
    halves = prints.select(
        "fingerprint",
        F.posexplode(F.array(F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32))).alias("side", "half"),
    )
    known = materialize(halves.groupBy("side", "half").agg(F.count("*").alias("n")), "halves")
    masks = F.explode(F.array(*[F.lit(m) for m in [0, *(1 << i for i in range(BITS // 2))]]))
    probes = halves.select("fingerprint", "side", "half", masks.alias("mask")).select(
        "fingerprint", "side", F.col("half").bitwiseXOR(F.col("mask")).alias("half"), (F.col("mask") == 0).alias("own")
    )
    hits = probes.join(known.hint("merge"), ["side", "half"]).filter("n > 1 or not own")
    return hits.select("fingerprint").distinct()


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``max_distance`` bits (0 to 3).

    ``prints`` has distinct values of ``fingerprint``. Every link is within the
    distance, and any two fingerprints within it are connected by links.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    fp = F.col("fingerprint")
    one_bit = F.array(*[F.lit(m) for m in [0, *_ONE_BIT]])
    if max_distance == 0:
        return prints.select(fp.alias("a"), fp.alias("b")).limit(0)
    found = materialize(_with_close_half(prints), "close-halves")
    if max_distance == 1:
        near = found.select(fp, F.explode(one_bit).alias("mask")).select(fp, fp.bitwiseXOR(F.col("mask")).alias("other"))
        return near.join(found.select(fp.alias("other")).hint("merge"), "other").filter("fingerprint <> other").selectExpr("fingerprint a", "other b")
    balls = found.select(fp, F.lit(True).alias("inner"), F.explode(one_bit).alias("mask"))
    if max_distance == 3:
        # Fingerprints three bits apart differ in parity: only odd ones need the wider ball.
        pairs = F.array(*[F.lit(m) for m in _pair_masks()])
        odd = found.filter(F.bit_count(fp) % 2 == 1)
        balls = balls.union(odd.select(fp, F.lit(False).alias("inner"), F.explode(pairs).alias("mask")))
    met = balls.select(fp.bitwiseXOR(F.col("mask")).alias("value"), fp, "inner")
    hub = F.expr("min(case when inner then fingerprint end) over (partition by value)")
    links = met.select(fp.alias("a"), hub.alias("b")).filter("a <> b")
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash, group_id) for every row of ``documents`` (doc_id, text).

    ``fingerprint`` is 16 lower-case hex digits. Documents are linked when
    their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable by links, itself
    included, and ``group_id`` tells groups apart. NULL, empty and blank texts have fingerprint zero and are linked
    like any other. Repeated rows are returned as often as they occur. A
    NULL doc_id never names a component unless all its members have none.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = materialize(fingerprints(documents, shingle_words), "fingerprints")
    firsts = materialize(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_links(firsts.select("fingerprint"), max_distance))
    joined = firsts.join(groups.hint("merge"), firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = materialize(joined, "fingerprint-groups")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    owners = materialize(joined.join(smallest.hint("merge"), "component").select("fingerprint", "component_id", "component"), "fingerprint-owners")
    return docs.join(owners.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash", F.col("component").alias("group_id")
    )


def one_of_each(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: of each group, the one with the smallest doc_id.

    See ``near_duplicates`` for the groups. Among rows of that doc_id, the
    smallest hash of the text decides, and of rows that repeat both, one stays.
    A NULL doc_id comes last. All columns are kept as they are.
    """
    groups = near_duplicates(documents, shingle_words, max_distance).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    texts = groups.groupBy("group_id", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    chosen = materialize(texts.groupBy("group_id", "doc_id").agg(F.min(F.struct("text_hash", "n")).alias("first")), "chosen-documents")
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), "first.*")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    kept = rows.join(chosen.hint("merge"), F.col("own_id").eqNullSafe(F.col("chosen_id")) & (F.col("own_hash") == F.col("text_hash")))
    repeated = kept.filter("n > 1").dropDuplicates(["own_id", "own_hash"])
    return kept.filter("n = 1").union(repeated).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, three bits."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(documents, shingle_words=3, max_distance=3)
