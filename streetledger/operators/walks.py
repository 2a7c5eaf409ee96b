"""Cycle-safe hierarchy traversals of arbitrary depth.

There are two kinds. `fold_chains` requires a single parent per node and aggregates values along
the path to the root. `walk_down` and `walk_up` accept arbitrary edges and compute reachability.
Both kinds iterate only over objects that have children. Those are a small fraction of a registry,
and the leaves are attached with a single join.
"""

from collections.abc import Callable, Collection, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.plans.relational import skew_join, union_all
from streetledger.plans.scratch import materialize, materialize_with_metrics

# Factor by which each pass lengthens the chain segment that a row covers.
CHAIN_GROWTH = 4
# Number of hops in each pass of a reachability traversal.
HOPS_PER_PASS = 5
# A traversal that has not converged after this many passes starts doubling its hop length.
PASSES_BEFORE_DOUBLING = 3
# Doubling is skipped if it would multiply the number of edges by more than this factor.
MAX_LINK_GROWTH = 4
# The columns that bound a dated row's validity period. The end is exclusive.
PERIOD_COLUMNS = ("since", "until")

# Combines the value of a chain segment with that of the segment above it. Must be associative.
Fold = Callable[[Column, Column], Column]


def make_concat_fold(separator: str) -> Fold:
    """Return a fold that concatenates strings from the root downwards, skipping nulls."""
    return lambda below, above: F.coalesce(
        F.concat(above, F.lit(separator), below), above, below
    )


def listed(below: Column, above: Column) -> Column:
    """Concatenate arrays from the node up to the root."""
    return F.concat(below, above)


def nearest(below: Column, above: Column) -> Column:
    """Return the first non-null value on the path from the node to the root."""
    return F.coalesce(below, above)


def topmost(below: Column, above: Column) -> Column:
    """Return the value of the chain's root."""
    return above


def flag_parents(
    df: DataFrame, edges: DataFrame, parent: str = "parentobjid"
) -> DataFrame:
    """Add `is_parent`: whether the row's `objectid` appears as a parent in `edges`."""
    parent_ids_df = (
        edges.select(F.col(parent).alias("objectid"))
        .distinct()
        .withColumn("_named", F.lit(1))
    )
    joined_df = df.join(parent_ids_df, "objectid", "left")
    return joined_df.withColumn("is_parent", F.col("_named").isNotNull()).drop("_named")


def fold_chains(
    nodes_df: DataFrame,
    folds: Mapping[str, Fold],
    parent: str = "parentobjid",
    keep_partial: Collection[str] = (),
    is_dated: bool = False,
) -> DataFrame:
    """Replace each column named in `folds` with its fold over the node's ancestor chain.

    A chain is a node, its parent, and so on for as long as the parent is in `nodes_df`. Two columns
    are added: `depth`, the number of hops to the root, and `is_endless`, true if the chain is
    cyclic, i.e. leads into a cycle. A cyclic chain has a null depth and null folded values, except
    that the columns in `keep_partial` keep their fold over the segment that was traversed.

    `nodes_df` must be materialized, with one row per `objectid` and the flag from `flag_parents`.
    Each row starts as a single-node segment and is repeatedly extended by the segment above it
    (pointer jumping), so the number of passes is logarithmic in the depth.

    If `is_dated`, an object instead has one row per validity period (see `PERIOD_COLUMNS`). Its
    periods cover all time, and `is_node` flags those in which it exists. A row is split wherever
    its ancestor chain changes.
    """
    extend = _make_segment_extender(folds, is_dated)
    period_columns = PERIOD_COLUMNS if is_dated else ()
    initial_depth = F.when(F.col("is_node"), 0) if is_dated else F.lit(0)
    segments_df = nodes_df.withColumns({"_next": F.col(parent), "depth": initial_depth})
    parents_df = segments_df.filter("is_parent").select(
        "objectid", "_next", "depth", *period_columns, *folds
    )
    is_unresolved = F.col("_next").isNotNull()
    metric_exprs = {
        "n_open": F.count_if(is_unresolved),
        "longest": F.max(F.when(~is_unresolved, F.col("depth") + 1)),
    }
    for n_passes in count(1):
        parents_df, metrics = materialize_with_metrics(
            _extend_segments(parents_df, extend), **metric_exprs
        )
        # Every chain shorter than the covered segment is resolved by now, and a chain of any length
        # implies chains of all shorter lengths. So after a gap in lengths, only cyclic ones remain.
        if (
            not metrics["n_open"]
            or (metrics["longest"] or 0) < CHAIN_GROWTH**n_passes - 1
        ):
            break
    resolved_columns = {
        name: F.when(~is_unresolved, F.col(name))
        for name in ("depth", *folds)
        if name not in keep_partial
    }
    folded_df = extend(segments_df, parents_df).withColumns(
        {**resolved_columns, "is_endless": is_unresolved}
    )
    return folded_df.select(*nodes_df.columns, "depth", "is_endless")


def detect_cycles(cyclic_df: DataFrame) -> DataFrame:
    """Label nodes of cyclic chains with `cycle_id` (the cycle's smallest id) and `is_on_cycle`."""
    extend = _make_segment_extender({"cycle_id": F.least})
    segment_exprs = (
        "objectid",
        "parentobjid AS _next",
        "0L AS depth",
        "objectid AS cycle_id",
    )
    parents_df = cyclic_df.filter("is_parent").selectExpr(*segment_exprs)
    segment_length, n_parents = 1, parents_df.count()
    while segment_length < n_parents:
        parents_df = materialize(_extend_segments(parents_df, extend))
        segment_length *= CHAIN_GROWTH
    # Each segment now ends on its cycle, and one that starts on a cycle covers the whole cycle.
    cycle_members_df = flag_parents(parents_df, parents_df, "_next").filter("is_parent")
    endpoints_df = extend(cyclic_df.selectExpr(*segment_exprs), parents_df).select(
        "objectid", "_next"
    )
    cycles_df = skew_join(
        endpoints_df,
        cycle_members_df.selectExpr("objectid AS _next", "cycle_id"),
        "_next",
    )
    flagged_df = flag_parents(cycles_df, parents_df, "_next")
    return flagged_df.selectExpr("objectid", "cycle_id", "is_parent AS is_on_cycle")


def _make_segment_extender(
    folds: Mapping[str, Fold], is_dated: bool = False
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that extends each segment by the one at its `_next`, or else ends it."""
    folds = {"depth": lambda below, above: below + above + 1, **folds}
    has_reached_root = F.col("_above_depth").isNull()
    updates = {"_next": F.col("_above__next")}
    for name, fold in folds.items():
        current = F.col(name)
        updates[name] = F.when(has_reached_root, current).otherwise(
            fold(current, F.col(f"_above_{name}"))
        )
    if is_dated:
        updates["since"] = F.greatest("since", "_above_since")
        updates["until"] = F.least("until", "_above_until")

    def extend(segments_df: DataFrame, above: DataFrame) -> DataFrame:
        above = above.selectExpr(
            "objectid AS _next", *[f"{name} _above_{name}" for name in updates]
        )
        # Neither side is partitioned on the join key, so AQE can split skewed parent keys.
        joined_df = segments_df.join(above, "_next", "left")
        joined_df = joined_df.withColumns(updates).drop(
            *[f"_above_{name}" for name in updates]
        )
        return joined_df.filter("since < until") if is_dated else joined_df

    return extend


def _extend_segments(
    segments_df: DataFrame, extend: Callable[..., DataFrame]
) -> DataFrame:
    extended_df = segments_df.filter("_next IS NOT NULL")
    for _ in range(CHAIN_GROWTH - 1):
        extended_df = extend(extended_df, segments_df)
    return extended_df.unionByName(segments_df.filter("_next IS NULL"))


def walk_down(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct (`seed`, `objectid`) pairs for the start nodes and their descendants.

    Start nodes that share a `seed` are traversed together, so each object is visited once per seed.
    """
    edges = edges.select("objectid", "parentobjid")
    parent_to_child = ("parentobjid AS objectid", "objectid AS target")
    reachable_df = _find_reachable(
        starts, _filter_edges_with_children(edges).selectExpr(*parent_to_child)
    )
    return reachable_df.unionByName(
        _expand_frontier(reachable_df, edges.selectExpr(*parent_to_child))
    ).distinct()


def walk_up(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct (`seed`, `objectid`) pairs for the start nodes and their ancestors.

    Siblings have the same ancestors, so the iterative traversal starts from the distinct parents.
    """
    edges = edges.select("objectid", "parentobjid").filter(
        F.col("parentobjid").isNotNull()
    )
    child_to_parent = ("objectid", "parentobjid AS target")
    parents_df = materialize(
        _expand_frontier(starts, edges.selectExpr(*child_to_parent)).distinct()
    )
    ancestors_df = _find_reachable(
        parents_df.selectExpr("objectid AS seed", "objectid"),
        _filter_edges_with_children(edges).selectExpr(*child_to_parent),
    )
    return (
        _expand_frontier(parents_df, ancestors_df.toDF("objectid", "target"))
        .unionByName(starts)
        .distinct()
    )


def find_parent_ancestors(edges: DataFrame) -> DataFrame:
    """Pair each distinct `parentobjid` in `edges` with every `ancestor`, including itself."""
    parents_df = edges.selectExpr("parentobjid AS seed", "parentobjid AS objectid")
    links_df = _filter_edges_with_children(edges).selectExpr(
        "objectid", "parentobjid AS target"
    )
    return _find_reachable(parents_df, links_df).toDF("parentobjid", "ancestor")


def _filter_edges_with_children(edges: DataFrame) -> DataFrame:
    parent_ids_df = edges.selectExpr("parentobjid AS objectid").distinct()
    return skew_join(edges, parent_ids_df, "objectid", "left_semi")


def _expand_frontier(frontier_df: DataFrame, links_df: DataFrame) -> DataFrame:
    return skew_join(frontier_df, links_df, "objectid").selectExpr(
        "seed", "target AS objectid"
    )


def _find_reachable(starts: DataFrame, links_df: DataFrame) -> DataFrame:
    """Run a breadth-first search over `links_df` (`objectid`, `target`), several hops per pass."""
    links_df, link_metrics = materialize_with_metrics(
        links_df.distinct(), n_links=F.count("*")
    )
    max_links = MAX_LINK_GROWTH * link_metrics["n_links"]
    visited_df = frontier_df = starts.select("seed", "objectid").dropna().distinct()
    for n_passes in count(1):
        layers = [visited_df.withColumn("hops", F.lit(0))]
        for hops in range(1, HOPS_PER_PASS + 1):
            frontier_df = _expand_frontier(frontier_df, links_df.dropna()).distinct()
            layers.append(frontier_df.withColumn("hops", F.lit(hops)))
        is_frontier = F.col("hops") == HOPS_PER_PASS
        min_hops_df, pass_metrics = materialize_with_metrics(
            union_all(layers)
            .groupBy("seed", "objectid")
            .agg(F.min("hops").alias("hops")),
            n_open=F.count_if(is_frontier),
        )
        visited_df = min_hops_df.drop("hops")
        frontier_df = min_hops_df.filter(is_frontier).drop("hops")
        if not pass_metrics["n_open"]:
            return visited_df
        if (
            n_passes >= PASSES_BEFORE_DOUBLING
            and _count_two_hop_paths(links_df) <= max_links
        ):
            # Doubled hops skip no nodes as long as the frontier is reset to all visited nodes.
            two_hop_df = _expand_frontier(
                links_df.toDF("seed", "objectid"), links_df
            ).toDF("objectid", "target")
            links_df = materialize(two_hop_df.distinct())
            frontier_df = visited_df


def _count_two_hop_paths(links_df: DataFrame) -> int:
    """Count two-hop paths by summing the product of each node's in-degree and out-degree."""
    endpoints_df = links_df.selectExpr(
        "stack(2, objectid, 0, target, 1) AS (objectid, is_target)"
    )
    path_counts_df = endpoints_df.groupBy("objectid").agg(
        F.expr("sum(is_target) * sum(1 - is_target) AS n")
    )
    return path_counts_df.agg(F.sum("n")).first()[0]
