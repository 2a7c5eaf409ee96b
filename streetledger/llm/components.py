"""Connected components: distributed over an edge DataFrame, or in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize, materialize_with_metrics


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges in place to the union-find array `roots` (node -> minimum of its component)."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := roots[roots]) != roots).any():
            roots[:] = compressed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component, given edges (`node`, `other`).

    Root nodes have no row of their own. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until only stars remain, which takes a logarithmic number of iterations in practice.
    Neither step collects a node's neighbours; both only compute their minimum.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("root")
    edges = edges.filter("node != other").select(*endpoints)
    while True:
        edges = materialize(edges.distinct())
        min_neighbours, degree_metrics = materialize_with_metrics(
            edges.groupBy("node").agg(
                F.min("root").alias("least"), F.count("*").alias("n")
            ),
            n_roots=F.max("n"),
        )
        grandparents = min_neighbours.select(F.col("node").alias("root"), "least")
        large_star_edges, relink_metrics = materialize_with_metrics(
            skew_join(edges, grandparents, "root", "left"), n_links=F.count("least")
        )
        if not relink_metrics["n_links"] and (degree_metrics["n_roots"] or 0) <= 1:
            return edges
        large_star_edges = large_star_edges.select(
            "node", F.coalesce("least", "root").alias("root")
        )
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min("root").alias("least")
        )
        node_to_relink = F.when(
            F.col("root") == F.col("least"), F.col("node")
        ).otherwise(F.col("root"))
        edges = skew_join(large_star_edges, min_neighbours, "node")
        edges = edges.select(node_to_relink.alias("node"), F.col("least").alias("root"))
