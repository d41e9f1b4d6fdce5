"""Connected components of a graph given by its edges.

Every vertex starts as its own label. In each round it takes the smallest label among its
neighbours, then the label of that label (pointer jumping), so labels travel exponentially further.
Each round is checkpointed, which keeps the lineage short and survives lost executors; the rounds
end when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges`` (``src``, ``dst``); component = smallest vertex.

    Edges with a null end are ignored; a vertex linked only to itself is its own component.
    """
    known = edges.where("src is not null and dst is not null")
    both = known.select("src", "dst").union(known.select("dst", "src")).distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("vertex")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = labels.checkpoint()
    while True:
        heard = both.join(labels, both.dst == labels.vertex).select("src", "label", F.lit(None).alias("old"))
        best = heard.union(labels.select("vertex", "label", "label")).groupBy(F.col("src").alias("vertex"))
        best = best.agg(F.min("label").alias("label"), F.min("old").alias("old"))
        ahead = labels.select(F.col("vertex").alias("via"), F.col("label").alias("further"))
        moved = best.join(ahead, best.label == ahead.via, "left").select(
            "vertex", F.least("label", "further").alias("label"), "old"
        )
        moved = moved.checkpoint()
        labels = moved.select("vertex", "label")
        if moved.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
