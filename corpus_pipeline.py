"""Five-stage pipeline that turns a raw corpus into a training mix.

Each stage takes the session, the previous stage's output, and the corpus directory (see
`streetledger.llm.queries`). All stages except the last preserve the input columns. Null and
duplicate ids, null texts and empty tables are handled as described in `streetledger.llm`, and
extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger.llm import decontamination, mixing, pii, quality, simhash
from streetledger.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from streetledger.llm.staging import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a model fit on trusted documents."""
    trusted_df = quality.select_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, trusted_df)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, updating `n_chars` only where the text length changes."""
    text_length = F.length("text").cast("long")
    original_lengths = F.struct(
        F.col("n_chars").alias("given"), text_length.alias("length")
    )
    masked_df = pii.mask_pii(docs.withColumn("n_chars", original_lengths))
    n_chars = F.when(text_length != F.col("n_chars.length"), text_length).otherwise(
        F.col("n_chars.given")
    )
    return masked_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and add an `epoch` column."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, MIX_BUDGET, MAX_EPOCHS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""

    @staged
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
