"""The keys that all earlier batches have met, kept in few folders however many batches there were.

Every batch adds a folder. Whenever ``FAN`` folders of one size are complete
they are merged into one of the next size, so n batches are read from about
log(n) folders, and each key is rewritten about log(n) times. All names follow
from the number of the batch: a batch that is repeated after a stop writes the
same folders again, and never reads what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salestar.session import path_exists

FAN = 8


def _folder(path: str, first: int, size: int) -> str:
    return f"{path.rstrip('/')}/{size}-{first}"


def _folders(spark: SparkSession, path: str, batches: int) -> list[str]:
    """The largest complete folders that together hold batches 0 to ``batches`` - 1."""
    found, first = [], 0
    while first < batches:
        size = 1
        while first % (size * FAN) == 0 and first + size * FAN <= batches:
            size *= FAN
        while size > 1 and not path_exists(spark, f"{_folder(path, first, size)}/_SUCCESS"):
            size //= FAN
        found.append(_folder(path, first, size))
        first += size
    return found


def read_keys(spark: SparkSession, path: str, batches: int, schema: T.StructType) -> DataFrame:
    """Keys of batches 0 to ``batches`` - 1."""
    return spark.read.schema(schema).parquet(*_folders(spark, path, batches)) if batches else spark.createDataFrame([], schema)


def add_keys(keys: DataFrame, path: str, batch: int) -> None:
    """Store the keys of a batch (numbered from 0, without gaps) and merge folders that have become complete."""
    spark, size = keys.sparkSession, 1
    keys.write.mode("overwrite").parquet(_folder(path, batch, 1))
    while (batch + 1) % (size * FAN) == 0:
        first = batch + 1 - size * FAN
        parts = [_folder(path, first + i * size, size) for i in range(FAN)]
        merged = spark.read.schema(keys.schema).parquet(*parts)
        merged.repartitionByRange(*keys.columns).sortWithinPartitions(*keys.columns).write.mode("overwrite").parquet(_folder(path, first, size * FAN))
        size *= FAN
