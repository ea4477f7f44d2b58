"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songline.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node of ``edges``, itself included.

    ``edges`` has two columns of one type; direction, repeats and loops don't matter, and an edge
    with a null end is ignored. Every node points to a smaller node of its component. In each round
    a node takes the smallest pointer among its neighbours, hands it on to the node that it pointed
    to before, and then follows its new pointer one step. Pointers thus double their reach, and long
    chains settle in a number of rounds that grows with the logarithm of their length. Pointers are
    checkpointed each round; the loop ends when none changes.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    ends = edges.filter(a.isNotNull() & b.isNotNull())
    # Both directions from one row, so that the edges are computed once.
    both = F.array(F.struct(a.alias("node"), b.alias("other")), F.struct(b.alias("node"), a.alias("other")))
    pairs = cut_lineage(ends.select(F.inline(both)).distinct())
    known = cut_lineage(pairs.groupBy("node").agg(F.min(F.least("node", "other")).alias("to")))
    while True:
        seen = (pairs.join(known.select(F.col("node").alias("other"), F.col("to").alias("offer")), "other")
                     .groupBy("node").agg(F.min("offer").alias("offer")))
        offered = known.join(seen, "node").select("node", "to", F.least("to", "offer").alias("new"))
        handed_on = offered.groupBy(F.col("to").alias("node")).agg(F.min("new").alias("handed"))
        # Written once, since the next step reads it twice.
        hooked = cut_lineage(offered.join(handed_on, "node", "left")
                                    .select("node", "to", F.least("new", "handed").alias("new")))
        ahead = hooked.select(F.col("node").alias("new"), F.col("new").alias("ahead"))
        moved = cut_lineage(hooked.join(ahead, "new", "left")
                                  .select("node", F.least("new", "ahead").alias("to"), F.col("to").alias("was")))
        known = moved.select("node", "to")
        if moved.filter(F.col("to") != F.col("was")).isEmpty():
            return known.withColumnRenamed("to", "component")
