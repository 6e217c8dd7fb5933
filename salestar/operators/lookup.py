"""Key lookups of a batch against a large, growing history.

Streams and incremental loads ask, per batch, "which of these keys were met
before?". The batch's distinct keys filter the history first; adaptive
execution broadcasts them when they turn out small, so that the history is
scanned but not shuffled. The result has at most as many rows as the batch has
keys and is then taken from the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def _on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in cols])


def keys_seen_before(history: DataFrame, batch_keys: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``cols`` of ``batch_keys`` that occur in ``history``; NULL matches NULL."""
    probe, known = batch_keys.select(*cols).distinct(), history.select(*cols)
    return known.join(probe, _on(known, probe, cols), "left_semi").distinct()


def new_keys_only(batch: DataFrame, history: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``batch`` whose ``cols`` never occur in ``history``; NULL matches NULL."""
    seen = keys_seen_before(history, batch, cols)
    return batch.join(seen, _on(batch, seen, cols), "left_anti")
