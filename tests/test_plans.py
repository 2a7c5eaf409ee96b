"""Tests for query plan scalability: pruning, size-checked broadcasts and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streetledger import files
from streetledger.operators import labels, objects, walks
from streetledger.operators.deltas import replay_deltas
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import (
    with_row_number,
    bloom_filter,
    skew_join,
    get_top_k_by_key,
)
from streetledger.plans.scratch import (
    materialize,
    materialize_small,
    scratch_block,
    new_scratch_path,
    shared_folder,
)
from streetledger.session import session_settings
from streetledger.sources.dataset import Dataset
from tests.support import to_multiset

N_ROWS = 60_000

# With these settings a small table behaves like one that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def crowded(spark):
    """Yield a skewed DataFrame in which a third of the nodes share one parent."""
    parent_expr = "CASE WHEN id < 2 THEN NULL WHEN id % 3 = 0 THEN 1 ELSE id DIV 10 END AS parentobjid"
    df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id AS objectid", parent_expr, "md5(string(id)) AS name"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        yield materialize(df)


def test_skew_join_splits_hot_key_between_aggregations(crowded):
    counts_df = crowded.groupBy("parentobjid").count()
    joined_df = (
        skew_join(crowded, counts_df, "parentobjid")
        .groupBy("parentobjid")
        .agg(F.max("name"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(joined_df)


def test_fold_chains_splits_skewed_parent(crowded):
    nodes_df = materialize(walks.flag_parents(crowded, crowded))
    assert "skew=true" in get_final_plan(
        walks.fold_chains(nodes_df, {"name": walks.make_concat_fold("/")})
    )


def test_replay_deltas_splits_skewed_key(crowded):
    base_df = crowded.selectExpr(
        "coalesce(parentobjid, 0) AS id", "name", "1L AS region"
    )
    deltas_df = base_df.filter("id > 1").withColumn("version_id", F.lit(1))
    assert "skew=true" in get_final_plan(replay_deltas(base_df, deltas_df, "id"))


def test_replay_deltas_broadcasts_only_small_deltas(crowded):
    base_df = crowded.selectExpr("objectid AS id", "name", "1L AS region")
    deltas_df = base_df.filter("id < 10").withColumn("version_id", F.lit(1))
    assert "BroadcastHashJoin" in get_final_plan(
        replay_deltas(base_df, deltas_df, "id", n_records=10)
    )
    assert "BroadcastHashJoin" not in get_final_plan(
        replay_deltas(base_df, deltas_df, "id", n_records=10**9)
    )


def test_row_numbers_across_range_partitions_match_single_window(crowded):
    df = crowded.withColumn("day", F.nullif(F.col("objectid") % 7, F.lit(0)))
    df = df.withColumn("name", F.when(F.col("objectid") % 2 == 0, F.col("name")))
    window = Window.partitionBy("parentobjid").orderBy("day", "objectid")
    expected_df = df.select(
        "*", F.row_number().over(window), F.lag("name").over(window)
    )
    assert to_multiset(
        with_row_number(df, "parentobjid", ["day", "objectid"], "name")
    ) == to_multiset(expected_df)


def test_top_k_applies_partial_limit_before_shuffle(crowded):
    plan = get_final_plan(get_top_k_by_key(crowded, "parentobjid", [F.asc("name")], 3))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    crowded,
):
    keys_df = crowded.filter("objectid % 10 = 0").selectExpr(
        "int(objectid) AS objectid"
    )
    filtered_df = bloom_filter(crowded, keys_df.union(keys_df), "objectid")
    assert filtered_df.filter("objectid % 10 = 0").count() == N_ROWS // 10
    assert filtered_df.count() < N_ROWS // 9
    assert "SortMergeJoin" not in get_final_plan(filtered_df)


def test_labels_shuffle_each_input_once_with_pushdown_and_column_pruning(
    spark, data_dir
):
    registry = Dataset(spark, data_dir).registry
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "8k",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        labelled_df = labels.object_labels(
            objects.get_detailed_nodes(registry), registry.type_words
        )
        plan = get_final_plan(labelled_df.select("objectid", "short_label"))
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("BroadcastHashJoin") == 3
    assert plan.count("EqualTo(isactive,true)") == plan.count("FileScan")
    assert not re.search("startdate|objectguid|path:|Python|NestedLoop|Cartesian", plan)


def test_region_filter_prunes_partitions_and_returns_sorted_rows(spark, data_dir):
    houses_df = Dataset(spark, data_dir).restore_store(["houses"]).read("houses")
    assert re.search(
        r"PartitionFilters: \[[^]]*= 48",
        get_final_plan(houses_df.filter("region = 48")),
    )
    object_ids = [row.objectid for row in houses_df.filter("region = 48").collect()]
    assert object_ids and object_ids == sorted(object_ids)


def test_only_small_table_is_materialized_as_local_relation(spark):
    small_df = materialize_small(spark.range(5), max_rows=5)
    large_df = materialize_small(spark.range(6), max_rows=5)
    assert small_df.isLocal() and small_df.count() == 5
    assert not large_df.isLocal() and large_df.count() == 6


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path):
    overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, overrides), session_settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert new_scratch_path(spark, "test").startswith(f"file:{tmp_path}/")


def test_scratch_block_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_block(spark):
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        assert inner_df.count() == 1
    assert not files.exists(spark, inner_df.inputFiles()[0])
    assert outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
