"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.session import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node with a link: the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``. In each pass a node takes the smallest label
    among its own and its neighbours', then the label of the node that this names, which
    roughly doubles how far labels travel. It ends when a pass changes nothing.
    """
    # One pass over the links, which may be costly to find.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ways)).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        offers = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("to"))
                  .agg(F.min("component").alias("offer")))
        lower = labels.join(offers, F.col("node") == F.col("to")).select(
            "node", F.least("component", "offer").alias("next"), "component")
        named = labels.select(F.col("node").alias("named"), F.col("component").alias("further"))
        moved = stored(lower.join(named, F.col("next") == F.col("named"))
                       .select("node", F.least("next", "further").alias("component"),
                               (F.least("next", "further") < F.col("component")).alias("changed")), "labels")
        discard(labels)
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            discard(both)
            return labels
