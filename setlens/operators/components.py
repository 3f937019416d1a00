"""Connected components of an undirected edge table.

Every node carries a label, a node of its own component. Each round first
gives every node, and the node that was its label, the smallest label among its
neighbours. So whole groups join others at once. Then every node takes its label's
label (pointer jumping). Labels only decrease, so the loop ends; it stops when no
label changes, leaving each component labelled with its smallest node.

Each round is two joins and two aggregates. The edge list and every round's
labels are written to the session's shared work folder, so no round recomputes
the edges and a lost executor never replays the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.storage import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the component label is the smallest node id in it."""
    both = stored(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .distinct(),
        "edges",
    )
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        spread = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("_nl"))
        seen = labels.join(spread.withColumnRenamed("a", "node"), "node").withColumn("_low", F.least("label", "_nl"))
        own = F.struct("node", F.col("label").alias("_old"), "_low")
        of_label = F.struct(F.col("label").alias("node"), F.when(F.lit(False), F.col("label")).alias("_old"), "_low")
        bids = seen.select(F.inline(F.array(own, of_label)))
        near = bids.groupBy("node").agg(F.max("_old").alias("_old"), F.min("_low").alias("label"))
        parent = near.select(F.col("node").alias("label"), F.col("label").alias("_pl"))
        updated = near.join(parent, "label").select("node", "_old", F.least("label", "_pl").alias("label"))
        updated = stored(updated, "labels")
        labels = updated.select("node", "label")
        if updated.where("label != _old").isEmpty():
            return labels.withColumnRenamed("label", "component")
