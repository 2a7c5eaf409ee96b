"""Data profiling for load validation: row counts, cardinality estimates and fan-out quantiles."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.model import DICTIONARY_REGION, Table
from streetledger.plans.relational import union_all

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_table_rows(
    read_table: Callable[[str], DataFrame], tables: Iterable[Table]
) -> DataFrame:
    """Count rows, distinct keys and active rows per region and table, reading tables by name."""
    keys = union_all(
        read_table(table.name).select(
            (
                F.col("region")
                if table.is_regional
                else F.lit(DICTIONARY_REGION).alias("region")
            ),
            F.lit(table.name).alias("table_name"),
            (F.col(table.key) if table.key in table.columns else F.lit(None)).alias(
                "key"
            ),
            (
                F.col("isactive")
                if "isactive" in table.columns
                else F.lit(False).alias("isactive")
            ),
        )
        for table in tables
    )
    return keys.groupBy("region", "table_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("key").alias("n_keys"),
        F.count_if("isactive").alias("n_active"),
    )


def approx_region_profile(edges: DataFrame) -> DataFrame:
    """Count rows and estimate distinct objects, parents and paths, per region and for `all`.

    The table is scanned once; overall estimates come from merging the per-region HLL sketches.
    """
    sketch_inputs = {
        "n_objects": F.col("objectid"),
        "n_parents": F.when(F.col("parentobjid") > 0, F.col("parentobjid")),
        # Hash the path because the sketch would otherwise ignore empty strings.
        "n_paths": F.when(F.col("path").isNotNull(), F.xxhash64("path")),
    }
    sketches = edges.groupBy("region").agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    region_code = F.explode(F.array(F.col("region").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("region_code", region_code)
        .groupBy("region_code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )


def compute_fanout_quantiles(nodes: DataFrame) -> DataFrame:
    """Compute approximate quantiles of children per parent, by parent level and child level."""
    nodes = nodes.filter(F.col("levelid").isNotNull())
    child_counts = nodes.groupBy(
        "parentobjid", F.col("levelid").alias("child_level")
    ).count()
    parents = nodes.selectExpr("objectid AS parentobjid", "levelid AS parent_level")
    quantiles = F.percentile_approx(
        "count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        child_counts.join(parents, "parentobjid")
        .groupBy("parent_level", "child_level")
        .agg(
            F.count("*").alias("n_parents"),
            F.sum("count").alias("n_children"),
            F.max("count").alias("max_children"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
