"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is linked to over any number of ``links`` (``a``, ``b``).

    Each round every node takes the smallest label next to it and then that label's own
    label, so labels travel twice as far each time. Nodes can be of any type with an order.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select("node", F.least("node", "other").alias("label"))
    labels = stored(labels, "component_labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("far"))
        labels = stored(lower.join(jump, "low").select("node", "old", F.least("low", "far").alias("label")), "component_labels")
        if labels.where("label != old").isEmpty():
            return labels.select("node", "label")
