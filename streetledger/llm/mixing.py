"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Each document gets a sampling hash (`lot`) of its id. A source reaches its target with zero or more
full epochs plus one partial epoch, which includes the documents whose hash is below a threshold.
The threshold comes from a histogram of word counts by hash bucket; only the bucket in which the
target is crossed is subdivided further. Documents are never sorted, and the mix for a smaller
budget is always a subset of the mix for a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetledger.llm.documents import doc_key, word_count
from streetledger.llm.staging import staged
from streetledger.plans.relational import with_row_number, skew_join
from streetledger.plans.scratch import materialize, materialize_with_metrics

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10


def _source_key() -> Column:
    """Return a non-null join key that sorts sources by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `pattern`, round-robin by code point with nulls last."""
    sources = docs.select("source", _source_key(), F.lit(0).alias("corpus")).distinct()
    pattern_index = ((F.col("position") - 1) % len(pattern)).cast("int")
    weight = F.lit([float(weight) for weight in pattern])[pattern_index]
    numbered = with_row_number(sources, "corpus", ["source_key"], "source_key")
    return numbered.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate `budget` words by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        state = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("placed"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if state.n_full == prev_n_capped or not state.open_weight:
            return F.least(cap, words_per_weight * weight)
        words_per_weight = max(
            words_per_weight, (budget - state.placed) / state.open_weight
        )
        prev_n_capped = state.n_full


def _refine_boundaries(
    boundaries: DataFrame, doc_sizes: DataFrame, bits: int
) -> DataFrame:
    """Narrow each boundary from 2^(bits + BUCKET_BITS) hashes to the 2^bits containing its target.

    A boundary is the hash range whose leading bits are `prefix`, and `missing` is the number of
    words still needed from that range.
    """
    bucketed = doc_sizes.select(
        "source_key",
        "size",
        F.shiftright("lot", bits + BUCKET_BITS).alias("prefix"),
        F.shiftright("lot", bits).alias("bucket"),
    )
    histogram = (
        skew_join(bucketed, boundaries.drop("size", "n_docs"), ["source_key", "prefix"])
        .groupBy("source_key", "budget_no", "missing", "bucket")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_docs"))
    )
    window = Window.partitionBy("source_key", "budget_no").orderBy("bucket")
    remaining = F.col("missing") - (F.sum("size").over(window) - F.col("size"))
    return (
        histogram.withColumn("missing", remaining)
        .filter((F.col("missing") > 0) & (F.col("missing") <= F.col("size")))
        .withColumnRenamed("bucket", "prefix")
    )


def _compute_sampling_thresholds(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Compute the partial epoch's exclusive hash threshold for each target that needs one."""
    boundaries = targets.select(
        "source_key", "budget_no", "missing", F.lit(0).alias("prefix")
    )
    for bits in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        refined = _refine_boundaries(boundaries, doc_sizes, bits)
        boundaries, metrics = materialize_with_metrics(refined, n_docs=F.max("n_docs"))
        if (metrics["n_docs"] or 0) <= 1:
            break
    round_up = (2 * F.col("missing") >= F.col("size")).cast("long")
    threshold = F.shiftleft(F.col("prefix") + round_up, bits)
    return boundaries.select("source_key", "budget_no", threshold.alias("threshold"))


@staged
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document (`doc_id`, `text`, `source`) per budget.

    A budget is a multiple of the corpus size in words. It is split across sources by `weights`
    (`source`, `weight`), with each source capped at `max_epochs` times its own size. Sampling is
    deterministic, and each source's sampled size is within half a document of its target.

    Returns, per row and budget: `doc_id`, `doc_key`, `source`, `size`, `source_size`, `budget`,
    `target` and `copies`. A null source is treated like any other, and a source without a weight
    is not sampled. An empty text has size 0. Duplicate rows all count and are sampled together.
    """
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(doc_key(), F.lit(seed)), 64 - SAMPLING_HASH_BITS
    )
    columns = (
        doc_key().alias("doc_key"),
        word_count().alias("size"),
        sampling_hash.alias("lot"),
    )
    doc_sizes = materialize(docs.select("doc_id", "source", _source_key(), *columns))
    weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    allocations = F.array(
        *[
            _allocate_budget(sources, budget * total_words, max_epochs)
            for budget in budgets
        ]
    )
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = (
        sources.select("*", F.posexplode(allocations).alias("budget_no", "target"))
        .withColumn("epochs", epochs)
        .withColumn("missing", F.col("target") - epochs * F.col("source_size"))
    )
    rules = targets.join(
        _compute_sampling_thresholds(targets, doc_sizes),
        ["source_key", "budget_no"],
        "left",
    )
    in_partial_epoch = F.col("lot") < F.coalesce("threshold", F.lit(0))
    return skew_join(doc_sizes, materialize(rules), "source_key").select(
        "doc_id",
        "doc_key",
        "source",
        "size",
        "source_size",
        F.lit([float(budget) for budget in budgets])[F.col("budget_no")].alias(
            "budget"
        ),
        "target",
        (F.col("epochs") + in_partial_epoch.cast("long")).cast("int").alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` according to `plan_mix`, emitting one row per planned copy.

    Copies are numbered from 1 in `epoch`, which replaces any existing column of that name.
    """
    plan = plan_mix(docs, weights, [budget], max_epochs, seed)
    sampled = (
        plan.filter(F.col("copies") > 0)
        .select("doc_key", _source_key(), "copies")
        .distinct()
    )
    rows = docs.drop("epoch").select(
        doc_key().alias("doc_key"), _source_key(), F.struct("*").alias("row")
    )
    epoch = F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    return skew_join(rows, sampled, ["doc_key", "source_key"]).select("row.*", epoch)
