"""Connected components of a link table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a bigint, b bigint).

    ``component`` is the smallest node reachable. Links have no direction;
    links from a node to itself and links with a NULL end are ignored, repeats
    do no harm, and an empty table gives an empty result.

    Every round sends each node the smallest label among its neighbours and
    then the label of that label, so a chain of n nodes needs about log(n)
    rounds. Labels only meet neighbours in joins of two stored tables, which
    adaptive execution can split when one node has very many links. They are never
broadcast, as the driver would have to hold all labels.
    """
    ends = links.filter("a <> b").select("a", "b")
    both = ends.union(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    labels = materialize(labels, "labels")
    state = _state(labels)
    while True:
        heard = (
            both.join(labels.hint("merge"), both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("label"))
        )
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        heard = heard.join(jump.hint("merge"), heard["label"] == jump["via"]).select("node", F.col("further").alias("label"))
        labels = materialize(labels.union(heard).groupBy("node").agg(F.min("label").alias("label")), "labels")
        previous, state = state, _state(labels)
        if state == previous:
            return labels.select("node", F.col("label").alias("component"))


def _state(labels: DataFrame):
    """A digest that changes whenever a label does."""
    return labels.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
