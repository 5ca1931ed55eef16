"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import Staging


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): every node of `edges` (src, dst) with the smallest node of its component.

    Each round passes labels three ways: along edges, to the node that a
    node's old label names, and from a label to its own label. Together they
    halve the distance to the smallest node, so a chain of n nodes takes in
    the order of log(n) rounds whatever the order of its ids. There is no cap
    on the rounds: they end when no label changed.

    Every step is an aggregation with map-side partial minima or a join, so a
    node with very many edges is never gathered in one place. Each round's
    labels are written to the session's shared folder, where a lost executor
    does not take them along. Nodes may be of any type that orders; rows with
    a null end are ignored, repeated edges and self-loops change nothing.
    """
    staging = Staging(edges.sparkSession)
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = staging.write(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = staging.write(both.groupBy(F.col("src").alias("node")).agg(F.least(F.col("src"), F.min("dst")).alias("label")))
    while True:
        own = labels.select("node", "label", F.col("label").alias("old"))
        along = both.join(labels, both["src"] == labels["node"]).select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        )
        met = own.unionByName(along).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        hooked = (
            met.select(F.explode(F.array(F.struct("node", "label"), F.struct(F.col("old").alias("node"), "label"))).alias("m"))
            .groupBy(F.col("m.node").alias("node")).agg(F.min("m.label").alias("label"))
        )
        hop = hooked.select(F.col("node").alias("via"), F.col("label").alias("hop"))
        jumped = staging.write(
            hooked.join(hop, F.col("label") == F.col("via")).select("node", F.least("label", "hop").alias("label"))
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if changed.isEmpty():
            staging.drop(both, labels)
            return jumped
        staging.drop(labels)
        labels = jumped
