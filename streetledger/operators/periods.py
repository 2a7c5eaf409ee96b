"""Address history: every address an object has had, with its validity period.

Start and end dates determine which edges and details are valid on a given day, as in
`Registry.as_of`. Instead of evaluating each day, an object's timeline is split wherever one of its
own records starts or ends. The ancestor traversal splits it further where an ancestor changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.model import Registry
from streetledger.operators import walks
from streetledger.operators.addresses import ADDRESS_FOLD
from streetledger.operators.labels import object_labels
from streetledger.operators.objects import (
    DETAIL_COLUMNS,
    union_detail_records,
    deduplicate_objects,
)
from streetledger.plans.relational import skew_join, union_all
from streetledger.plans.scratch import materialize

# Periods are end-exclusive intervals in Unix epoch days. These sentinels mark unbounded ends.
EVER, NEVER = -(2**31), 2**31 - 1


def _get_dated_records(registry: Registry) -> DataFrame:
    """Return registered objects' edges and details, one row per object and non-empty period."""
    details = union_detail_records(registry).select(
        "objectid",
        "source_table",
        "startdate",
        "enddate",
        F.struct(*DETAIL_COLUMNS).alias("detail"),
    )
    edges = registry.edges.select(
        "objectid", "startdate", "enddate", F.struct("id", "parentobjid").alias("edge")
    )
    objects = deduplicate_objects(registry.objects).select("objectid", "levelid")
    matches_level = F.col("source_table") == levels.detail_table(F.col("levelid"))
    period_bounds = F.unix_date("startdate").alias("start"), F.unix_date(
        "enddate"
    ).alias("end")
    return (
        skew_join(
            union_all([details, edges]).filter("startdate < enddate"),
            objects,
            "objectid",
        )
        .filter(matches_level | F.col("edge").isNotNull())
        .groupBy("objectid", "levelid", *period_bounds)
        .agg(F.max("edge").alias("edge"), F.max("detail").alias("detail"))
    )


def _build_state_periods(registry: Registry) -> DataFrame:
    """Split each object's timeline into [`since`, `until`) periods with one `edge` and `detail`."""
    records = materialize(_get_dated_records(registry))
    boundaries = F.explode(F.array(F.lit(EVER), "start", "end")).alias("since")
    until = F.lead("since", 1, NEVER).over(
        Window.partitionBy("objectid").orderBy("since")
    )
    periods = (
        records.select("objectid", boundaries).distinct().withColumn("until", until)
    )
    is_valid_in_period = (F.col("start") <= F.col("since")) & (
        F.col("since") < F.col("end")
    )
    return (
        skew_join(records, periods, "objectid")
        .groupBy("objectid", "levelid", *walks.PERIOD_COLUMNS)
        .agg(
            *[
                F.max(F.when(is_valid_in_period, F.col(name))).alias(name)
                for name in ("edge", "detail")
            ]
        )
    )


def build_address_history(registry: Registry) -> DataFrame:
    """Build each object's address history, merging adjacent periods with the same `address`.

    Periods are numbered by `period_no` and run from `valid_from` (inclusive) to `valid_to`
    (exclusive). Periods without an address are omitted.
    """
    states = _build_state_periods(registry).select("*", "edge.parentobjid", "detail.*")
    nodes = object_labels(
        walks.flag_parents(states, registry.edges), registry.type_words, [True]
    )
    nodes = nodes.select(
        "objectid",
        "parentobjid",
        "is_parent",
        *walks.PERIOD_COLUMNS,
        F.col("edge").isNotNull().alias("is_node"),
        F.col("short_label").alias("address"),
    )
    chains = walks.fold_chains(
        materialize(nodes), {"address": ADDRESS_FOLD}, is_dated=True
    )
    period_window = Window.partitionBy("objectid").orderBy("since")
    continues_previous = (
        F.lag(F.struct("until", "address"))
        .over(period_window)
        .eqNullSafe(F.struct(F.col("since").alias("until"), "address"))
    )
    return (
        chains.filter("is_node AND address IS NOT NULL")
        .withColumn("goes_on", continues_previous)
        .withColumn(
            "period_no", F.count_if(~F.col("goes_on")).over(period_window).cast("int")
        )
        .groupBy("objectid", "period_no", "address")
        .agg(
            F.date_from_unix_date(F.min("since")).alias("valid_from"),
            F.date_from_unix_date(F.max("until")).alias("valid_to"),
        )
        .select("objectid", "period_no", "valid_from", "valid_to", "address")
    )
