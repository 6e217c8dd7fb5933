"""Near-duplicate vectors by rotated binary codes with correction factors.

A random rotation turns a unit vector x into signs. The signs, scaled to unit
length, are a coarse copy of x; its inner product with x is stored as a
correction factor. From the coarse copy and the factor the inner product with
any other unit vector can be estimated without bias, and the error has a known
bound. Only pairs whose upper bound reaches the threshold are computed exactly.

Pairs are met in buckets: vectors of one label that agree in all signs of a
group share a bucket. The more vectors a label has, the more signs make a group,
so that chance meetings stay few, and there are enough groups that a pair at the
threshold misses all of them in about one of 700 cases. Large buckets are cut
into pieces that are compared two at a time, in separate tasks.

Equal vectors are coded and compared once, however many rows hold them; their
number is carried along and counted in every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from salestar.llm.components import connected_components
from salestar.session import materialize

THRESHOLD = 0.93
#: Part of the pairs at the threshold that may share no sign group, if signs were independent.
MISSED = 0.001
#: Standard errors between an estimate and its bound.
CONFIDENCE = 4.0
PIECE_ROWS = 512
#: Buckets of up to so many rows are compared many at a time.
SMALL_BUCKET = 32
#: Vectors that are turned at once, which bounds the memory of many sign groups.
TURNED_ROWS = 1024
SEED = 7

BUCKET_ORDER = ["bucket", "label", "group"]
_FOUND = "vector_key bigint, n_links bigint, reached bigint"
_USABLE = """
    vec_id is not null and label is not null and size(embedding) > 0
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
    and exists(embedding, x -> x <> 0)
"""


def rotations(size: int, count: int, seed: int = SEED) -> np.ndarray:
    """``count`` random orthogonal matrices of ``size`` rows, the same for the same seed."""
    random = np.random.default_rng(seed).standard_normal((count, size, size))
    q, r = np.linalg.qr(random)
    return q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]


def sign_groups(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """How many signs make a group, and how many groups there are, for a label with so many ``vectors``.

    Two vectors at the threshold agree in a sign with probability p, so with b
    signs a group their number grows as p^-b, while every vector meets about
    vectors / 2^b others by chance in each. The product of groups and rows to
    handle in them is least at the b taken here.
    """
    agree = min(1 - math.acos(threshold) / math.pi, 0.99)
    loss = -math.log(agree)
    bits = max(1, round(math.log2(max(vectors, 1) * (math.log(2) - loss) / loss)))
    return bits, math.ceil(math.log(MISSED) / math.log1p(-(agree**bits)))


def encode(units: np.ndarray, turns: np.ndarray, bits: int, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary codes (n, size), correction factors (n) and sign groups (n, groups, bits) of unit vectors.

    The first of the rotations ``turns`` makes the code, the others the groups.
    """
    size = units.shape[1]
    turned = units @ turns.transpose(1, 0, 2).reshape(size, -1)
    signs = turned > 0
    factor = np.abs(turned[:, :size]).sum(1) / np.sqrt(size)
    return signs[:, :size], factor, signs[:, size : size + groups * bits].reshape(-1, groups, bits)


def marks_of(signs: np.ndarray) -> np.ndarray:
    """One number for each sign group (n, groups, bits)."""
    return signs @ (1 << np.arange(signs.shape[2], dtype=np.int64))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows of ``vectors`` in double precision and of unit length."""
    raw = vectors.astype(np.float64)
    raw /= np.abs(raw).max(1, keepdims=True)  # keeps the squares within range
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def estimates(turned: np.ndarray, code: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of rotated unit vectors (rows) with coded ones (columns), and the standard errors."""
    return turned @ _coarse(code).T / factor, _standard_error(factor, code.shape[1])


def pair_estimates(turned: np.ndarray, code: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``estimates``, but of each rotated vector with the coded one in the same row only."""
    return np.einsum("nd,nd->n", turned, _coarse(code)) / factor, _standard_error(factor, code.shape[1])


def _coarse(code: np.ndarray) -> np.ndarray:
    return (2.0 * code - 1) / np.sqrt(code.shape[1])


def _standard_error(factor: np.ndarray, size: int) -> np.ndarray:
    return np.sqrt(np.maximum(1 - factor**2, 0) / (factor**2 * max(size - 1, 1)))


def coded_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vectors`` (vector_key, copies, label, embedding) with codes, factors and sign groups.

    ``marks`` has a number for each sign group, ``signs`` the same in packed form.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            shapes = batch["label_vectors"].map({n: sign_groups(n, threshold) for n in batch["label_vectors"].unique()})
            for (size, (bits, groups)), alike in batch.groupby([batch["embedding"].map(len), shapes]):
                count = 1 + -(-groups * bits // size)
                if (size, count) not in turns:
                    turns[size, count] = rotations(size, count)
                for start in range(0, len(alike), TURNED_ROWS):
                    rows = alike.iloc[start : start + TURNED_ROWS]
                    code, factor, signs = encode(unit_vectors(np.stack(rows["embedding"])), turns[size, count], bits, groups)
                    yield rows.drop(columns="label_vectors").assign(
                        code=[c.tobytes() for c in np.packbits(code, axis=1)], factor=factor, sign_bits=bits,
                        signs=[c.tobytes() for c in np.packbits(signs.reshape(len(rows), -1), axis=1)], marks=list(marks_of(signs)),
                    )

    # Vectors of different lengths have no cosine, so the length is part of the label.
    rows = vectors.withColumn("label", F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")))
    rows = rows.select("vector_key", "copies", "label", "embedding")
    sizes = rows.groupBy("label").agg(F.count("*").alias("label_vectors"))
    made = StructType([*rows.schema]).add("code", "binary").add("factor", "double").add("sign_bits", "integer")
    made = made.add("signs", "binary").add("marks", ArrayType(LongType()))
    return rows.join(sizes, "label").select(*rows.columns, "label_vectors").mapInPandas(coded, made)


def buckets(vectors: DataFrame) -> DataFrame:
    """Every coded vector once for each bucket in which it may meet others.

    A bucket of more than ``PIECE_ROWS`` vectors is dealt out to pieces, and
    every two pieces make a bucket of their own, so none gets large.
    """
    key = ["label", "group", "mark"]
    places = vectors.select("vector_key", "label", F.posexplode("marks").alias("group", "mark"))
    shared = materialize(places.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1"), "shared-buckets")
    pieces = F.ceil(F.col("n") / PIECE_ROWS)
    dealt = places.join(shared, key).withColumns({"piece": F.pmod("vector_key", pieces), "other": F.explode(F.sequence(F.lit(0), pieces - 1))})
    low, high = F.least("piece", "other"), F.greatest("piece", "other")
    return dealt.select("vector_key", "group", "piece", (low != high).alias("crossed"), F.xxhash64(*key, low, high).alias("bucket")).join(
        vectors.drop("marks"), "vector_key"
    )


class _Buckets:
    """Rows of whole buckets, one bucket after the other, as arrays; all vectors have one size and one width of sign groups."""

    def __init__(self, rows: pa.Table, turns: dict[int, np.ndarray]) -> None:
        self.key, self.copies, self.piece, self.crossed, self.group, self.factor = (
            rows[name].to_numpy() for name in ["vector_key", "copies", "piece", "crossed", "group", "factor"]
        )
        self.unit = unit_vectors(rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1))
        size = self.unit.shape[1]
        if size not in turns:
            turns[size] = rotations(size, 1)[0]
        self.turned = self.unit @ turns[size]
        self.code = _unpacked(rows["code"])[:, :size]
        self.sign_bits, self.signs = rows["sign_bits"][0].as_py(), rows["signs"]
        # Two buckets may have the same hash, so label and group tell them apart as well.
        keys = [rows[name].to_numpy() for name in BUCKET_ORDER]
        self.edges = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0), True])

    def possible(self, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (i, j) of one bucket whose estimated cosine may reach ``threshold``."""
        sizes = np.diff(self.edges)
        large = sizes > SMALL_BUCKET
        for start, end in zip(self.edges[:-1][large], self.edges[1:][large]):
            about, error = estimates(self.turned[start:end], self.code[start:end], self.factor[start:end])
            i, j = np.nonzero(np.triu(about + CONFIDENCE * error >= threshold, 1))
            yield i + start, j + start
        # The pairs of all small buckets at once: every row with those after it in its bucket.
        row = np.arange(len(self.key))
        after = np.where(np.repeat(large, sizes), 0, np.repeat(self.edges[1:], sizes) - row - 1)
        i = np.repeat(row, after)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(after) - after, after)
        for a, b in self._chunks(i, j):
            about, error = pair_estimates(self.turned[a], self.code[b], self.factor[b])
            near = about + CONFIDENCE * error >= threshold
            yield a[near], b[near]

    def links(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j) of one bucket with a cosine of at least ``threshold`` that share no earlier sign group."""
        found = [np.zeros((2, 0), np.int64)]
        for i, j in self.possible(threshold):
            wanted = ~self.crossed[i] | (self.piece[i] != self.piece[j])  # pairs of one piece have met in the piece's own bucket
            for a, b in self._chunks(i[wanted], j[wanted]):
                near = np.einsum("nd,nd->n", self.unit[a], self.unit[b]) >= threshold
                found.append(np.stack([a[near], b[near]]))
        i, j = np.concatenate(found, axis=1)
        if not len(i):
            return i, j
        linked, places = np.unique(np.r_[i, j], return_inverse=True)
        signs = _unpacked(self.signs.take(linked))
        groups = signs.shape[1] // self.sign_bits
        marks = marks_of(signs[:, : groups * self.sign_bits].reshape(len(linked), groups, -1))
        first, second = places[: len(i)], places[len(i) :]
        met = np.zeros(len(i), bool)
        for group in range(int(self.group[i].max())):
            met |= (marks[first, group] == marks[second, group]) & (group < self.group[i])
        return i[~met], j[~met]

    def reached(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The smallest key that each vector reaches by the links (i, j)."""
        low = self.key.copy()
        while True:
            before = low.copy()
            both = np.minimum(low[i], low[j])
            np.minimum.at(low, i, both)
            np.minimum.at(low, j, both)
            if (low == before).all():
                return low

    def _chunks(self, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(i, j) in parts whose vectors fit into some 32 MB."""
        rows = max(1, (1 << 22) // self.unit.shape[1])
        for start in range(0, len(i), rows):
            yield i[start : start + rows], j[start : start + rows]


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return np.unpackbits(packed.reshape(len(column), -1), axis=1)


def _linked(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links of all buckets in ``batches``, which come one bucket after the other."""
    turns: dict[int, np.ndarray] = {}

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        shapes = np.stack([pc.list_value_length(rows["embedding"]).to_numpy(), rows["sign_bits"].to_numpy()], axis=1)
        for shape in np.unique(shapes, axis=0):
            buckets_of = _Buckets(rows.filter(pa.array((shapes == shape).all(1))), turns)
            i, j = buckets_of.links(threshold)
            counts = np.zeros(len(buckets_of.key), np.int64)
            np.add.at(counts, i, buckets_of.copies[j])
            np.add.at(counts, j, buckets_of.copies[i])
            some = counts > 0
            columns = [buckets_of.key[some], counts[some], buckets_of.reached(i, j)[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["vector_key", "n_links", "reached"])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
        keys = rows["bucket"].to_numpy()
        whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        yield from found(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None:
        yield from found(rest)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels are linked when their cosine, in double
    precision, is at least ``threshold`` (above 0, at most 1). No link is below it; a pair right at
    it is missed in about one case of 700, closer pairs less often.
    ``n_links`` counts other vectors linked directly, ``component_id`` is the
    smallest vec_id reachable by links, itself included, and ``kept`` marks the
    vector that has it. Vectors that are NULL, empty, zero or hold a NULL or
    non-finite number, and those without label or vec_id, link with nothing.
    Repeated rows count as one vector and come back as often as they occur; a
    vec_id with several vectors stands for each of them apart. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    key = F.when(F.expr(_USABLE), F.xxhash64("label", "embedding")).alias("vector_key")
    rows = vectors.select("vec_id", "embedding", "label", key)
    usable = rows.filter("vector_key is not null")
    owners = usable.select("vector_key", "vec_id").distinct().groupBy("vector_key")
    owners = materialize(owners.agg(F.min("vec_id").cast("bigint").alias("first_id"), F.count("*").alias("copies")), "vector-owners")
    different = usable.select("vector_key", "label", "embedding").dropDuplicates(["vector_key"]).join(owners, "vector_key")
    coded = materialize(coded_vectors(different, threshold), "coded-vectors")
    met = buckets(coded).repartition("bucket").sortWithinPartitions(*BUCKET_ORDER)
    links = materialize(met.mapInArrow(lambda batches: _linked(batches, threshold), _FOUND), "vector-links")
    counts = links.groupBy("vector_key").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("vector_key").alias("a"), F.col("reached").alias("b")))
    linked = materialize(components.withColumnRenamed("node", "vector_key").join(owners, "vector_key"), "linked-vectors")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    groups_of = linked.join(smallest, "component").select("vector_key", "smallest_id")
    found = owners.join(counts, "vector_key", "left").join(groups_of, "vector_key", "left").select(
        "vector_key",
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("smallest_id", "first_id").alias("component_id"),
    )
    own = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "vector_key").join(found, "vector_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        own.alias("component_id"),
        F.col("vec_id").eqNullSafe(own).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
