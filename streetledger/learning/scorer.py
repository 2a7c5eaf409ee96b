"""Logistic regression trained with MLlib, saved as a table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger.plans.scratch import materialize_with_metrics

INTERCEPT = "intercept"
REGULARIZATION = 1e-4
MAX_ITERATIONS = 30
# Round for reproducibility: further digits depend on task completion order.
WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class Scorer:
    """A logistic regression model with one weight per feature column, plus the `INTERCEPT`."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_columns: Sequence[str],
        fallback: "Scorer",
        weight: Column | None = None,
    ) -> "Scorer":
        """Fit a model to the boolean `label` column. Return `fallback` if either class is absent.

        Duplicate examples are first aggregated into one weighted example. With low-cardinality
        features, the optimizer then iterates over a table that doesn't grow with the data.
        """
        total_weight = F.count("*") if weight is None else F.sum(weight)
        weighted_examples, metrics = materialize_with_metrics(
            examples.groupBy(*feature_columns, F.col("label").cast("double")).agg(
                total_weight.alias("weight")
            ),
            labels=F.collect_set("label"),
        )
        if len(metrics["labels"]) < 2:
            return fallback
        assembler = VectorAssembler(
            inputCols=list(feature_columns), outputCol="features"
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
        )
        model = estimator.fit(assembler.transform(weighted_examples))
        coefficients = zip(
            [INTERCEPT, *feature_columns], [model.intercept, *model.coefficients]
        )
        return cls(
            {name: round(float(value), WEIGHT_DECIMALS) for name, value in coefficients}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new Parquet table with columns `feature` and `weight`."""
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        spark.createDataFrame(weights).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load a model written by `save`."""
        return cls(
            dict(
                spark.read.schema("feature string, weight double")
                .parquet(path)
                .collect()
            )
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        margin = F.lit(self.weights[INTERCEPT])
        for feature, weight in self.weights.items():
            if feature != INTERCEPT:
                margin += F.col(feature).cast("double") * weight
        return 1 / (1 + F.exp(-margin))
