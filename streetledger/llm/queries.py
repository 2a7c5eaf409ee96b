"""Predefined reports that run each operator on a corpus folder.

The folder contains these Parquet tables: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html). The
reports summarize texts and spans as counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger.llm import (
    decontamination,
    mixing,
    pii,
    quality,
    simhash,
    url_filter,
    warc,
)
from streetledger.llm.substring_dedup import remove_repeated_passages
from streetledger.llm.suffix_dedup import remove_repeated_bytes
from streetledger.llm.url_filter import Rule
from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's perplexity under a model of trusted text, and whether it is kept."""
    docs = read_corpus_table(spark, folder, "documents")
    trusted = quality.select_trusted_documents(
        docs, read_corpus_table(spark, folder, "labels")
    )
    return quality.classify_quality(docs, trusted).drop("doc_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, folder, "documents")
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(docs, weights, [MIX_BUDGET], MAX_EPOCHS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(F.array_distinct(formatted), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the four base kinds, plus all spans."""
    base_names = [recognizer.name for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*recognizer_names: str) -> Column:
        return F.filter("spans", lambda span: span.recognizer.isin(*recognizer_names))

    return pii.find_pii(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ],
        F.sha2(_format_spans(filter_spans(*base_names)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in scratch space, read them back and describe each record."""
    index = warc.write_archives(
        read_corpus_table(spark, folder, "pages"), new_scratch_path(spark, "warc")
    )
    return warc.describe_payloads(warc.read_archives(index))


def _removed_count() -> Column:
    total = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return total.alias("n_removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document results of removing 13-word sequences seen in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", _removed_count(), digest)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document results of removing all 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document copies or paraphrases a benchmark item."""
    docs, benchmark_items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark_items)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to its path template.

    Pages are joined to document labels using the first number in the URL path as `doc_id`. A page
    is labelled unwanted if its document is labelled toxic or low quality.
    """
    doc_id = F.regexp_extract(url_filter.url_path(), "[0-9]+", 0).try_cast("long")
    pages = read_corpus_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_unwanted = F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias(
        "is_unwanted"
    )
    labels = (
        read_corpus_table(spark, folder, "labels").groupBy("doc_id").agg(is_unwanted)
    )
    return url_filter.classify_urls(
        skew_join(pages, labels, "doc_id", "left"), URL_RULES
    )
