"""Apartment building classifier, used to find buildings that are missing the apartment flag.

Predictions are out-of-fold to avoid label leakage: buildings in even regions are scored by a model
trained on the odd regions, and vice versa.
"""

import logging
from datetime import date
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.learning.scorer import INTERCEPT, Scorer
from streetledger.model import Registry
from streetledger.operators.objects import active_nodes, get_current_records
from streetledger.operators.params import pivot_params
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize
from streetledger.sources.parquet import write_table

log = logging.getLogger(__name__)

BASELINE_SCORER = Scorer({INTERCEPT: 0.0})
# House type has low cardinality, so it is one-hot encoded by its code modulo this number.
NUM_TYPE_BUCKETS = 16

CHILD_LEVELS = {
    "apartments": levels.APARTMENT,
    "rooms": levels.ROOM,
    "carplaces": levels.CARPLACE,
    "houses": levels.HOUSE,
    "plots": levels.PLOT,
}


def _log2_bucket(count_column: str) -> Column:
    return F.ceil(F.log2(F.coalesce(count_column, F.lit(0)) + 1))


def build_building_features(registry: Registry, as_of: date) -> DataFrame:
    """Return each building's `objectid`, `region` and `label`, followed by its feature columns."""
    nodes = materialize(
        active_nodes(registry).select("objectid", "parentobjid", "levelid", "region")
    )
    child_counts = nodes.groupBy("parentobjid").agg(
        *[
            F.count_if(F.col("levelid") == level).alias(name)
            for name, level in CHILD_LEVELS.items()
        ]
    )
    unit_counts = child_counts.selectExpr(
        "parentobjid AS objectid", "apartments", "rooms", "carplaces"
    )
    buildings = (
        nodes.filter(F.col("levelid") == levels.HOUSE)
        .join(get_current_records(registry.houses, "housetype", "addnum1"), "objectid")
        .join(unit_counts, "objectid", "left")
        .transform(pivot_params, registry.params, as_of)
    )
    type_bucket = F.pmod("housetype", F.lit(NUM_TYPE_BUCKETS))
    features = {
        "has_apartments": _log2_bucket("apartments") > 0,
        "has_second_number": F.col("addnum1").isNotNull(),
        "has_cadastral_number": F.col("cadastrnum").isNotNull(),
        **{
            f"{name}_inside": _log2_bucket(name)
            for name in ("apartments", "rooms", "carplaces")
        },
        **{f"{name}_beside": _log2_bucket(name) for name in ("houses", "plots")},
        **{
            f"type_{bucket}": type_bucket.eqNullSafe(bucket)
            for bucket in range(NUM_TYPE_BUCKETS)
        },
    }
    with_sibling_counts = skew_join(
        buildings,
        child_counts.select("parentobjid", "houses", "plots"),
        "parentobjid",
        "left",
    )
    return with_sibling_counts.select(
        "objectid",
        "region",
        F.col("apartmentbuilding").isNotNull().alias("label"),
        *[value.alias(name) for name, value in features.items()],
    )


def predict_apartment_buildings(
    registry: Registry, as_of: date, output_dir: str
) -> DataFrame:
    """Score every building, saving both models and their `quality` table in a new `output_dir`."""
    examples = materialize(build_building_features(registry, as_of))
    spark = examples.sparkSession
    feature_columns = examples.columns[3:]
    fold = F.pmod("region", F.lit(2))

    def train_fold(fold_id: int, model_name: str) -> Scorer:
        scorer = Scorer.fit(
            examples.filter(fold == fold_id), feature_columns, BASELINE_SCORER
        )
        scorer.save(spark, f"{output_dir}/{model_name}")
        return Scorer.load(spark, f"{output_dir}/{model_name}")

    even_model, odd_model = run_concurrently(
        spark,
        [partial(train_fold, 0, "even_regions"), partial(train_fold, 1, "odd_regions")],
    )
    score = F.when(fold == 0, odd_model.probability()).otherwise(
        even_model.probability()
    )
    scores = examples.select(
        "objectid", "region", F.col("label").alias("is_marked"), score.alias("score")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName="areaUnderROC"
    )
    auc = evaluator.evaluate(
        scores.withColumn("label", F.col("is_marked").cast("double"))
    )
    write_table(spark.sql("SELECT :auc AS auc", {"auc": auc}), f"{output_dir}/quality")
    log.info(
        "a marked building outscores an unmarked one in %.1f%% of all pairs", 100 * auc
    )
    return scores
