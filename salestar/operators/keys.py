"""Dense surrogate keys 1..n in a given order, without a single-task sort.

A global ``row_number()`` pulls every row into one task, and
``monotonically_increasing_id`` leaves gaps. So the rows are stored once,
range-partitioned by the ordering columns and sorted, numbered inside each
partition while they are stored again, and shifted by the number of rows in all
earlier partitions. That last table has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.session import materialize

_POSITION_BITS = 33


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_col: str, start: int = 1) -> DataFrame:
    """Add ``key_col`` numbering rows ``start, start+1, ...`` by ``order_cols`` (which must be unique)."""
    rows = materialize(df, "unnumbered")
    ordered = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # The id holds the partition's number above its lower 33 bits and the row's place in them.
    placed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_place", _POSITION_BITS))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (
        placed.groupBy("_part")
        .agg(F.count("*").alias("_rows"))
        .select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    )
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_part").select(
        (F.col("_before") + position + F.lit(start)).cast("bigint").alias(key_col), *df.columns
    )
