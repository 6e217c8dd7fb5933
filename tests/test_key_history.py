"""The key history holds every batch's keys, in few folders, also after a repeated batch."""

from __future__ import annotations

from pyspark.sql import types as T

from salestar.operators.key_history import _folders, add_keys, read_keys
from salestar.session import scratch_path

SCHEMA = T.StructType([T.StructField("key", T.LongType())])


def test_twenty_batches(spark):
    path = scratch_path(spark, "keys")
    for batch in range(20):
        assert sorted(r.key or 0 for r in read_keys(spark, path, batch, SCHEMA).collect()) == list(range(3 * batch))
        assert len(_folders(spark, path, batch)) <= 9
        rows = [(i or None,) for i in range(3 * batch, 3 * batch + 3)]
        for _ in range(2 if batch in (7, 8) else 1):  # a batch repeated after a stop
            add_keys(spark.createDataFrame(rows, SCHEMA).coalesce(1), path, batch)
    assert [f.rsplit("/", 1)[1] for f in _folders(spark, path, 20)] == ["8-0", "8-8", "1-16", "1-17", "1-18", "1-19"]
