"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``src``, ``dst``).

    Returns ``node`` and ``component``. Every round passes the smallest known
    label over all edges and then follows the label's own label, so a chain of
    n nodes takes about log n rounds. Labels are written to the shared folder
    after each round; nothing but a count of changes reaches the driver.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = stage(both.where("src != dst").distinct(), "links")
    labels = stage(links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m")).select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        heard = links.join(labels, links.dst == labels.node).groupBy("src").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, labels.node == heard.src).select("node", F.col("component").alias("old"), F.least("component", "heard").alias("next"))
        root = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        step = stage(nearer.join(root, "next", "left").select("node", "old", F.least("next", "root").alias("component")), "labels")
        changed = step.where("old != component").limit(1).count()
        labels = step.select("node", "component")
        if not changed:
            return labels
