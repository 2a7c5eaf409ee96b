"""Quality filter that drops documents with high perplexity under a model of trusted text.

No document is scored by a model that was trained on it, since the leakage would bias its perplexity
downwards. Texts are split into two folds by hash, and each fold is scored by a model trained on the
other fold's trusted text. The threshold is a multiple of a per-language quantile rather than the
quantile itself, so nothing is dropped from a clean corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.llm import kneser_ney
from streetledger.llm.documents import to_keyed_rows, sanitize_text, drop_rejected_rows
from streetledger.llm.staging import staged
from streetledger.plans.relational import skew_join, union_all
from streetledger.plans.scratch import materialize


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the n-gram model's `order` and the perplexity threshold.

    The threshold is `tolerance` times the language's perplexity `quantile`. Short texts have higher
    variance, so log perplexity may exceed the log threshold by `noise / sqrt(n_tokens)`.
    """

    order: int = 3
    quantile: float = 0.7
    tolerance: float = 2.0
    noise: float = 6.0


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as good `quality` and not labelled `toxic`."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return docs.select("doc_id", "text").join(
        trusted_labels.select("doc_id"), "doc_id", "left_semi"
    )


def _fold_id() -> Column:
    return F.pmod(F.xxhash64(sanitize_text()), 2)


@staged
def _score_half(
    docs: DataFrame, trusted: DataFrame, half: int, settings: QualitySettings
) -> DataFrame:
    training_docs = trusted.filter(_fold_id() != half)
    model = kneser_ney.train(training_docs, settings.order)
    scores = kneser_ney.compute_perplexities(docs.filter(_fold_id() == half), model)
    model.head.destroy()
    return scores


def _compute_perplexity_thresholds(
    scored: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute each language's perplexity threshold from its texts that contain words.

    Texts are deduplicated so that copies don't bias the threshold. Rounding bounds the size of the
    histogram that Spark builds to compute the exact quantile.
    """
    log_perplexity = F.when(F.col("has_words"), F.round(F.log("perplexity"), 3)).alias(
        "surprise"
    )
    distinct_texts = scored.select("language", "text_hash", log_perplexity).distinct()
    quantile = F.exp(F.percentile("surprise", settings.quantile))
    return distinct_texts.groupBy("language").agg(
        (settings.tolerance * quantile).alias("language_limit")
    )


@staged
def _verdicts(
    rows: DataFrame, trusted: DataFrame, settings: QualitySettings
) -> DataFrame:
    texts = rows.selectExpr("doc_key AS doc_id", "row.text")
    scores = union_all(_score_half(texts, trusted, fold, settings) for fold in (0, 1))
    rows = rows.select(
        "doc_id",
        "doc_key",
        "row.lang",
        F.coalesce("row.lang", F.lit("")).alias("language"),
        F.xxhash64("text").alias("text_hash"),
    )
    scored = materialize(rows.join(scores, "doc_key"))
    scored = scored.withColumn("has_words", F.col("n_tokens") >= settings.order)
    max_perplexity = F.col("language_limit") * F.exp(
        settings.noise / F.sqrt("n_tokens")
    )
    should_keep = F.col("has_words") & (F.col("perplexity") <= max_perplexity)
    return skew_join(
        scored,
        materialize(_compute_perplexity_thresholds(scored, settings)),
        "language",
    ).select(
        "doc_id",
        "doc_key",
        "lang",
        "n_tokens",
        "perplexity",
        max_perplexity.alias("max_perplexity"),
        should_keep.alias("keep"),
    )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Classify each document (`doc_id`, `text`, `lang`) with a model of the `text` in `trusted`.

    Returns `doc_id`, `doc_key`, `lang`, `n_tokens`, `perplexity`, `max_perplexity` and `keep` for
    every row. Null languages form their own group. Texts without words are always rejected. The
    threshold is inclusive, and if there is no trusted text, every text with words is kept.
    """
    return _verdicts(to_keyed_rows(docs), trusted, settings)


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, with all their columns."""
    rows = to_keyed_rows(docs)
    return drop_rejected_rows(
        rows, _verdicts(rows, trusted, settings).filter(~F.col("keep"))
    )
