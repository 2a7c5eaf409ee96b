"""Test graph traversals against pure Python reference results on random and very deep graphs."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streetledger.operators import walks
from streetledger.operators.hierarchy import find_hierarchy_roots
from streetledger.plans.scratch import materialize
from tests.support import to_multiset, collect_object_ids

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
node_ids = st.integers(1, 14)


def pairs(spark, rows, *column_names):
    columns = [pa.array([row[index] for row in rows], pa.int64()) for index in (0, 1)]
    return spark.createDataFrame(pa.table(columns, list(column_names)))


def make_nodes_df(spark, parents):
    edges_df = pairs(spark, list(parents.items()), "objectid", "parentobjid")
    return materialize(
        walks.flag_parents(edges_df, edges_df).withColumn("levelid", F.lit(8))
    )


def get_ancestor_chain(node, parents):
    chain = []
    while node in parents:
        if node in chain:
            return None
        chain.append(node)
        node = parents[node]
    return chain


def find_reachable_nodes(start, edges):
    visited = {start}
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited


@few_examples
@given(parents=st.dictionaries(node_ids, st.none() | node_ids, min_size=8))
def test_fold_chains_preserves_ancestor_order(spark, parents):
    nodes_df = make_nodes_df(spark, parents).withColumn("chain", F.array("objectid"))
    rows = walks.fold_chains(nodes_df, {"chain": walks.listed}).collect()
    assert len(rows) == len(parents)
    for row in rows:
        chain = get_ancestor_chain(row.objectid, parents)
        assert (row.chain, row.is_endless) == (chain, chain is None)
        assert row.depth == (chain and len(chain) - 1)


@few_examples
@given(edges=st.lists(st.tuples(node_ids, node_ids), min_size=10, max_size=25))
def test_traversals_return_each_reachable_node_once_per_seed(spark, edges):
    seeds_df = pairs(spark, [(seed, seed) for seed in (1, 2, 3)], "seed", "objectid")
    edges_df = pairs(spark, edges, "objectid", "parentobjid")
    reversed_edges = [(parent, child) for child, parent in edges]
    for traverse, directed_edges in (
        (walks.walk_up, edges),
        (walks.walk_down, reversed_edges),
    ):
        expected = [
            (seed, node)
            for seed in (1, 2, 3)
            for node in find_reachable_nodes(seed, directed_edges)
        ]
        assert to_multiset(traverse(seeds_df, edges_df)) == to_multiset(expected)


@pytest.mark.parametrize("length", [1, 3, 4, 5, 16, 17, 18])
def test_chain_ending_at_iteration_boundary_is_not_flagged_as_cycle(spark, length):
    parents = {node: node - 1 for node in range(1, length + 1)} | {100: 101, 101: 100}
    depths = dict(
        walks.fold_chains(make_nodes_df(spark, parents), {})
        .select("objectid", "depth")
        .collect()
    )
    assert depths == {node: node - 1 for node in range(1, length + 1)} | {
        100: None,
        101: None,
    }


def test_finds_roots_of_deep_chain_and_long_cycle_with_lower_id_tail(spark):
    chain = range(5000, 8000)
    tail = range(1, 500)
    cycle = range(500, 1500)
    parents = {node: node - 1 for node in chain} | {
        node: node + 1 for node in (*tail, *cycle)
    }
    parents |= {chain[0]: 0, cycle[-1]: cycle[0]}
    expected = [(node, chain[0], node - chain[0], "rooted") for node in chain]
    expected += [(node, cycle[0], None, "below_cycle") for node in tail]
    expected += [(node, cycle[0], None, "in_cycle") for node in cycle]
    assert to_multiset(
        find_hierarchy_roots(make_nodes_df(spark, parents))
    ) == to_multiset(expected)


def test_deep_traversal_finds_all_descendants_as_hop_length_grows(spark):
    edges = [(node, node - 1) for node in range(1, 700)] + [(3, 650), (900, 333)]
    seeds_df = pairs(spark, [(0, 1)], "seed", "objectid")
    reachable_df = walks.walk_down(
        seeds_df, pairs(spark, edges, "objectid", "parentobjid")
    )
    assert collect_object_ids(reachable_df) == [*range(1, 700), 900]


def test_empty_graph_returns_no_rows(spark):
    assert find_hierarchy_roots(make_nodes_df(spark, {})).isEmpty()
    seeds_df = pairs(spark, [], "seed", "objectid")
    assert walks.walk_down(
        seeds_df, pairs(spark, [], "objectid", "parentobjid")
    ).isEmpty()
