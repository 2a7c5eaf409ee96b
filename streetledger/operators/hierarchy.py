"""Ancestor and descendant queries over the object hierarchy.

`find_descendants`, `find_ancestors` and `find_objects_under_name` follow edges and traverse retired
objects. Functions that take `nodes` follow ancestor chains, which stop before a retired object.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.model import Registry
from streetledger.operators import walks
from streetledger.operators.objects import filter_active_records, materialize_nodes
from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize

SUBTREE_COUNTS = {
    "n_places": levels.PLACE_LEVELS,
    "n_steads": (levels.PLOT,),
    "n_houses": (levels.HOUSE,),
    "n_apartments": (levels.APARTMENT,),
    "n_rooms": (levels.ROOM,),
    "n_carplaces": (levels.CARPLACE,),
}


def _get_active_seeds(seeds: DataFrame, registry: Registry) -> DataFrame:
    active_ids = filter_active_records(registry.objects).select("objectid")
    active_seeds = skew_join(
        active_ids, seeds.select("objectid").distinct(), "objectid", "left_semi"
    )
    return active_seeds.distinct().selectExpr("objectid AS seed", "objectid")


def find_descendants(seeds: DataFrame, registry: Registry) -> DataFrame:
    """Pair each active seed with itself and all its descendants, following active edges."""
    return walks.walk_down(
        _get_active_seeds(seeds, registry), filter_active_records(registry.edges)
    )


def find_ancestors(seeds: DataFrame, registry: Registry) -> DataFrame:
    """Pair each active seed with itself and all its ancestors, following active edges."""
    edges = filter_active_records(registry.edges).filter(F.col("parentobjid") > 0)
    return walks.walk_up(_get_active_seeds(seeds, registry), edges)


def build_transitive_closure(registry: Registry) -> tuple[DataFrame, DataFrame]:
    """Return the results of `find_descendants` and `find_ancestors` for every object.

    The two are inverse relations, so only parent nodes are traversed and a single join propagates
    their ancestors to their children. That join yields duplicates only for children with multiple
    parents, so only those pairs are shuffled for deduplication.
    """
    active_ids = materialize(
        filter_active_records(registry.objects).select("objectid").dropna().distinct()
    )
    edges = (
        filter_active_records(registry.edges).select("objectid", "parentobjid").dropna()
    )
    parent_edges = materialize(
        edges.groupBy("objectid")
        .agg(F.collect_set("parentobjid").alias("parents"))
        .join(
            active_ids.withColumn("is_active", F.lit(True)).hint("merge"),
            "objectid",
            "left",
        )
        .withColumn("is_forked", F.size("parents") > 1)
        .select(
            "objectid",
            "is_active",
            "is_forked",
            F.explode("parents").alias("parentobjid"),
        )
    )

    def build_pairs(
        children: DataFrame, ancestors: DataFrame, *columns: str
    ) -> DataFrame:
        pairs = skew_join(children, ancestors.hint("merge"), "parentobjid")
        pairs = pairs.filter("ancestor != objectid")
        multi_parent_pairs = pairs.filter("is_forked").select(*columns).distinct()
        self_pairs = active_ids.selectExpr("objectid AS seed", "objectid")
        return self_pairs.union(pairs.filter("NOT is_forked").select(*columns)).union(
            multi_parent_pairs
        )

    parent_ancestors = reachable_ancestors = walks.find_parent_ancestors(parent_edges)
    # Upward traversal stops before a non-positive id, even if that id has a parent of its own.
    if not parent_edges.filter("objectid <= 0").isEmpty():
        reachable_ancestors = walks.find_parent_ancestors(
            parent_edges.filter("parentobjid > 0")
        )
    active_ancestors = materialize(
        skew_join(
            parent_ancestors, active_ids.toDF("ancestor"), "ancestor", "left_semi"
        )
    )
    descendant_pairs = build_pairs(
        parent_edges, active_ancestors, "ancestor", "objectid"
    )
    ancestor_pairs = build_pairs(
        parent_edges.filter("is_active"),
        reachable_ancestors.filter("ancestor > 0"),
        "objectid",
        "ancestor",
    )
    return descendant_pairs, ancestor_pairs


def extract_path_ancestors(edges: DataFrame) -> DataFrame:
    """Explode each stored path into (`objectid`, `ancestor`) rows, with `ancestor` as a string."""
    segments = F.split("path", r"\.")
    ancestor_ids = F.slice(segments, 1, F.size(segments) - 1)
    edges_with_path = edges.filter(F.col("path").isNotNull())
    return edges_with_path.select("objectid", F.explode(ancestor_ids).alias("ancestor"))


def has_ancestor(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `is_ancestor`: whether `ancestor_id` is an ancestor in any current or past object path."""
    relevant_edges = skew_join(
        edges, pairs.select("objectid").distinct(), "objectid", "left_semi"
    )
    path_ancestors = (
        extract_path_ancestors(relevant_edges)
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    keyed_pairs = pairs.withColumn("ancestor", F.col("ancestor_id").cast("string"))
    joined = skew_join(keyed_pairs, path_ancestors, ["objectid", "ancestor"], "left")
    return joined.select(
        *pairs.columns, F.col("_found").isNotNull().alias("is_ancestor")
    )


def find_objects_under_name(registry: Registry, name: str) -> DataFrame:
    """Return the ids of all descendants of places whose current or former name is exactly `name`.

    Only the first hop has to be active, so objects that have since been reparented are included.
    """
    matching_places = registry.places.filter(F.col("name") == name)
    matching_places = matching_places.selectExpr("objectid AS parentobjid").distinct()
    children = skew_join(
        filter_active_records(registry.edges),
        matching_places,
        "parentobjid",
        "left_semi",
    )
    seeds = children.selectExpr("0 AS seed", "objectid")
    return walks.walk_down(seeds, registry.edges).drop("seed")


def hierarchy_closure(nodes: DataFrame) -> DataFrame:
    """Build a closure table with one row per node and ancestor, including the node itself.

    Nodes whose ancestor chain contains a cycle produce no rows.
    """
    ancestor = F.struct(
        F.col("objectid").alias("ancestor_id"), F.col("levelid").alias("ancestor_level")
    )
    nodes = materialize_nodes(nodes)
    chains = walks.fold_chains(
        nodes.withColumn("chain", F.array(ancestor)), {"chain": walks.listed}
    )
    ancestors = chains.select(
        "objectid", F.posexplode("chain").alias("distance", "member")
    )
    return ancestors.select("objectid", "member.*", "distance")


def compute_subtree_counts(nodes: DataFrame) -> DataFrame:
    """Compute the descendant counts by object type and the subtree height of every place.

    Children are pre-aggregated per parent, so only their counts are rolled up the hierarchy.
    """
    nodes = materialize_nodes(nodes)
    level = F.col("levelid")
    child_counts = nodes.groupBy(F.col("parentobjid").alias("objectid")).agg(
        F.lit(1).alias("height"),
        *[
            F.count_if(level.isin(*level_ids)).alias(name)
            for name, level_ids in SUBTREE_COUNTS.items()
        ],
    )
    rollup_nodes = nodes.filter(F.col("is_parent") | levels.is_place(level))
    rollup_nodes = materialize(rollup_nodes.join(child_counts, "objectid", "left"))
    rollup_nodes = rollup_nodes.withColumn(
        "chain", F.array(F.struct("objectid", "levelid"))
    )
    return (
        walks.fold_chains(rollup_nodes, {"chain": walks.listed})
        .select(
            "height", *SUBTREE_COUNTS, F.posexplode("chain").alias("distance", "member")
        )
        .fillna(0)
        .select("member.*", "distance", "height", *SUBTREE_COUNTS)
        .filter(levels.is_place(level))
        .groupBy("objectid", "levelid")
        .agg(
            *[F.sum(name).alias(name) for name in SUBTREE_COUNTS],
            F.max(F.col("distance") + F.col("height")).alias("height"),
        )
    )


def find_hierarchy_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's topmost ancestor and classify it as a root, an orphan or part of a cycle."""
    is_root = F.coalesce("parentobjid", F.lit(0)) == 0
    nodes = materialize_nodes(nodes).withColumns(
        {
            "top_id": F.col("objectid"),
            "status": F.when(is_root, "rooted").otherwise("cut"),
        }
    )
    chains = walks.fold_chains(
        nodes, {"top_id": walks.topmost, "status": walks.topmost}
    )
    chains = materialize(chains)
    cyclic = walks.detect_cycles(chains.filter("is_endless")).select(
        "objectid",
        F.col("cycle_id").alias("top_id"),
        F.when(F.col("is_on_cycle"), "in_cycle")
        .otherwise("below_cycle")
        .alias("status"),
    )
    acyclic = chains.filter(~F.col("is_endless")).select(
        "objectid", "top_id", "depth", "status"
    )
    return acyclic.unionByName(cyclic, allowMissingColumns=True)


def audit_paths(nodes: DataFrame) -> DataFrame:
    """Find nodes whose stored path differs from the path derived from their ancestor chain."""
    nodes = materialize_nodes(nodes, F.col("path").alias("stored_path"))
    nodes = nodes.withColumn("chain_path", F.col("objectid").cast("string"))
    stored_path = F.col("stored_path")
    derived_path = F.col("chain_path")
    problem = (
        F.when(stored_path.isNull(), "missing")
        .when(stored_path.endswith(F.concat(F.lit("."), derived_path)), "cut")
        .otherwise("differs")
    )
    return (
        walks.fold_chains(nodes, {"chain_path": walks.make_concat_fold(".")})
        .filter(~F.col("is_endless") & ~stored_path.eqNullSafe(derived_path))
        .select("objectid", stored_path, derived_path, problem.alias("problem"))
    )
