"""Connected components of an edge list using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``one``, ``other``) to its ``component``, identified by a member node.

    Each iteration relabels every node with the lowest-ranked node among itself and its neighbours, then drops
    self-loops. Ranks are hashes reseeded every two iterations, so a star of any size contracts in two iterations and
    a path in O(log n). The neighbours of a high-degree node are only aggregated, never collected into a list.
    """
    label_maps = []
    edges = materialize(
        edges.filter(F.col("one") != F.col("other")).distinct(), "links"
    )
    while not edges.isEmpty():
        endpoints = F.array("one", "other")
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        candidate_labels = neighbours.select("node", F.explode("ends").alias("name"))
        min_rank_label = F.min_by(
            "name", F.xxhash64("name", F.lit(len(label_maps) // 2))
        )
        label_maps.append(
            materialize(
                candidate_labels.groupBy("node").agg(min_rank_label.alias("component")),
                "names",
            )
        )
        for endpoint, other_endpoint in (("one", "other"), ("other", "one")):
            labels = label_maps[-1].withColumnRenamed("node", endpoint)
            edges = edges.join(labels, endpoint).select(
                other_endpoint, F.col("component").alias(endpoint)
            )
        edges = materialize(
            edges.filter(F.col("one") != F.col("other")).distinct(), "links"
        )

    components = edges.select(
        F.col("one").alias("node"), F.col("other").alias("component")
    ).limit(0)
    for label_map in reversed(label_maps):
        final_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        composed = label_map.join(final_labels, "component", "left")
        components = composed.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(components.hint("rebalance"), "components")
