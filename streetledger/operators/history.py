"""Record history of places: name changes, retirements and successors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.operators.walks import fold_chains, flag_parents, topmost
from streetledger.plans.relational import (
    collect_true_conditions,
    with_row_number,
    skew_join,
)
from streetledger.plans.scratch import materialize


def get_object_history(places: DataFrame, object_ids: DataFrame) -> DataFrame:
    """Return all records of the given objects, numbered by start date, with the previous name."""
    status = F.when(F.col("isactive"), "active").when(F.col("isactual"), "retired")
    passthrough_columns = (
        "typename",
        "level",
        "previd",
        "nextid",
        "startdate",
        "enddate",
    )
    records = (
        skew_join(
            places, object_ids.select("objectid").distinct(), "objectid", "left_semi"
        )
        .select(
            "id",
            "objectid",
            "name",
            *passthrough_columns,
            status.otherwise("superseded").alias("status"),
        )
        .distinct()
    )
    return with_row_number(
        records, "objectid", ["startdate", "id"], carry="name"
    ).select(
        "id",
        "objectid",
        F.col("position").cast("int").alias("record_no"),
        "name",
        F.col("previous").alias("former_name"),
        *passthrough_columns,
        "status",
    )


def find_successor_objects(places: DataFrame) -> DataFrame:
    """Map each retired place to its active successor, if it has one.

    A place is retired if none of its records is active. Its latest `isactual` record may reference
    a record of a successor, which may itself be retired; `hops` counts the links followed.
    """
    states = materialize(
        places.groupBy("objectid").agg(
            (F.count_if("isactive") > 0).alias("is_live"),
            F.max_by("nextid", F.when(F.col("isactual"), F.col("id"))).alias("link"),
        )
    )
    record_to_object = places.selectExpr("id AS link", "objectid AS heir").distinct()
    active = states.filter("is_live").selectExpr(
        "objectid AS heir", "objectid AS successor_id"
    )
    retired = skew_join(
        states.filter(~F.col("is_live")), record_to_object, "link", "left"
    )
    retired = skew_join(retired, active, "heir", "left").select(
        "objectid", "heir", "successor_id"
    )
    retired = materialize(flag_parents(retired, retired, "heir"))
    resolved = fold_chains(retired, {"successor_id": topmost}, parent="heir")
    hops = F.when(F.col("successor_id").isNotNull(), F.col("depth") + 1)
    return resolved.select("objectid", "successor_id", hops.alias("hops"))


def audit_history(places: DataFrame) -> DataFrame:
    """Find broken record references and validity periods with gaps, overlaps or reversed dates."""

    def null_if_zero(name: str) -> Column:
        return F.when(F.col(name) != 0, F.col(name)).alias(name)

    records = places.select(
        "id",
        "objectid",
        null_if_zero("previd"),
        null_if_zero("nextid"),
        "startdate",
        "enddate",
        "isactive",
    )
    records = materialize(records.distinct())
    prev_records = records.selectExpr("id AS previd", "objectid AS prev_objectid")
    next_records = records.selectExpr(
        "id AS nextid", "objectid AS next_objectid", "startdate AS next_start"
    )
    joined = skew_join(
        skew_join(records, prev_records, "previd", "left"),
        next_records,
        "nextid",
        "left",
    )
    next_is_same_object = F.col("next_objectid") == F.col("objectid")
    checks = {
        "dangling_prev": F.col("previd").isNotNull() & F.col("prev_objectid").isNull(),
        "dangling_next": F.col("nextid").isNotNull() & F.col("next_objectid").isNull(),
        "gap": next_is_same_object & (F.col("next_start") > F.col("enddate")),
        "overlap": next_is_same_object & (F.col("next_start") < F.col("enddate")),
        "reversed": F.col("enddate") < F.col("startdate"),
        "active_but_followed": next_is_same_object
        & F.col("isactive")
        & (F.col("nextid") != F.col("id")),
    }
    return joined.select(
        "id", F.explode(collect_true_conditions(checks)).alias("problem"), "objectid"
    )
