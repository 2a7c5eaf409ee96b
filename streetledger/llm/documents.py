"""Column expressions and joins for tables of documents (`doc_id`, `text`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_SURROGATE_KEY = 1 << 62


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def _surrogate_key(*cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 2) + MIN_SURROGATE_KEY


def doc_key() -> Column:
    """Return the document id, or a surrogate key hashed from the text if the id is null."""
    return F.coalesce(F.col("doc_id").cast("long"), _surrogate_key(sanitize_text()))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` along with non-null `doc_key` and `text` columns."""
    return docs.select(
        "doc_id", doc_key().alias("doc_key"), sanitize_text().alias("text")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the `to_keyed_texts` columns plus the original `row`, resolving key collisions.

    Rows share a `doc_key` only if their text is equal. When different texts have the same id, the
    one with the lowest hash keeps the id as its key and the others get surrogate keys. If there
    are no duplicate ids, the check reads only the id column.
    """
    columns = (
        doc_key().alias("doc_key"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )
    rows = docs.select("doc_id", *columns)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_key")).dropna()
    duplicate_ids, metrics = materialize_with_metrics(
        ids.groupBy("doc_key").count().filter("count > 1"), n=F.count("*")
    )
    if not metrics["n"]:
        return rows
    surrogate = _surrogate_key("doc_key", "text")
    candidates = skew_join(
        rows.select("doc_key", surrogate.alias("claim")), duplicate_ids, "doc_key"
    )
    min_surrogates = materialize(
        candidates.groupBy("doc_key").agg(F.min("claim").alias("holder"))
    )
    key = F.when(F.col("holder") != surrogate, surrogate).otherwise(F.col("doc_key"))
    return skew_join(rows, min_surrogates, "doc_key", "left").withColumn(
        "doc_key", key
    )[rows.columns]


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")


def drop_rejected_rows(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `to_keyed_rows` output with `rejected` on `doc_key`; return the original rows."""
    return rows.join(rejected.select("doc_key"), "doc_key", "left_anti").select("row.*")
