"""An n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is estimated with aggregations and joins and stored as one additive weight per observed
n-gram:

    weight(g) = log(P(g) / (backoff(context of g) * P(suffix of g))) + log(backoff(g))

The first term is the gain of `g` over its backoff estimate, and the second is its log backoff
weight as the context of the next token. Unseen n-grams have weight zero. A text's log probability
is therefore the sum of count times weight over its n-grams of all orders, which takes one join.

The vocabulary contains every word in the training text, with no size limit. A unigram backs off to
a fraction of its word shape's probability: shape probabilities follow their frequency in the
vocabulary, and each is divided uniformly over (vocabulary size + 1) spellings. Every token gets
this base log probability, and the weight of an in-vocabulary word corrects for it.

N-grams are shuffled as packed rows and joined per shard. For large models, the n-grams are split
into slices that are joined sequentially, so only one slice's shuffle files are on disk at a time.
The texts to score are tokenised once for all slices, and weights are stored in the same packed
format that the join uses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.llm import ngram_counts
from streetledger.llm.documents import sanitize_text
from streetledger.llm.ngram_counts import (
    KEY_MASK,
    hash_ngrams,
    get_slice_indices,
    read_counts,
)
from streetledger.llm.shards import (
    Records,
    split_by_shard,
    compress,
    decompress,
    rebatch_records,
    coalesce_small_files,
    pack,
    packed_schema,
    group_by_shard,
    get_num_shards,
    assign_shards,
    unify_batch_schemas,
    sum_by,
    get_num_tasks,
    unpack,
)
from streetledger.llm.staging import materialize_parts
from streetledger.llm.token_blocks import read_blocks, build_token_blocks
from streetledger.llm.vocabulary import SHAPE_MASK, SHAPES
from streetledger.llm.words import Batches, splitmix64
from streetledger.plans.relational import skew_join, union_all
from streetledger.plans.scratch import materialize, materialize_with_metrics

# Weights are integer multiples of this many nats, so that their sums don't depend on row order.
WEIGHT_UNIT = 1e-6
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MAX_HEAD_GRAMS = 1_000_000
MAX_ORDER = 4
N_SLICES = 5
MAX_UNSLICED_GRAMS = 1_000_000
# Estimate used only to size shards before counting. Every word takes at least a third of this.
BYTES_PER_WORD = 6
# Number of records a task buffers before packing or aggregating them.
RECORDS_PER_BATCH = 1 << 19
# Packed rows are large and already compressed. Small row groups limit reader memory.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
WEIGHTS_DDL = "shard int, octave int, n_grams int, gram binary, weight binary"
# Fields of an n-gram estimate. `octave` is the frequency bucket, floor(log2(frequency)).
ESTIMATE_DTYPES = {
    "gram": np.int64,
    "probability": np.float64,
    "nats": np.float64,
    "octave": np.int8,
}
# Fields of the record holding a text's partial score from the n-grams in the head.
PARTIAL_SCORE_FIELDS = ("text_key", "n_tokens", "settled")


@dataclass(frozen=True)
class NgramModel:
    """A trained model, with the most frequent n-grams in the broadcast `head`, the rest in `tail`.

    `shape_weights` holds the log probability of a single spelling of each shape. `slices` holds the
    tail in `_encode_weights` format, one DataFrame per slice, partitioned by last token.
    """

    order: int
    shape_weights: np.ndarray
    head: Broadcast
    slices: list[DataFrame]
    n_grams: int
    n_shards: int

    @property
    def n_slices(self) -> int:
        """The number of sequential joins needed to score a text."""
        return len(self.slices)

    @property
    def tail(self) -> DataFrame:
        """The `gram` and `weight` of each n-gram that is not in the head."""

        def decode_batches(batches: Batches) -> Batches:
            return (
                pa.record_batch(_decode_weights(batch), ["gram", "weight"])
                for batch in batches
            )

        return union_all(self.slices).mapInArrow(
            decode_batches, "gram long, weight int"
        )


def _encode_weights(estimates: Records, n_shards: int) -> pa.Table:
    """Compress weights and delta-encoded keys into one row per shard and frequency bucket."""
    order = np.argsort(estimates["gram"])
    order = order[np.argsort(estimates["octave"][order], kind="stable")]
    grams, nats, buckets = (
        estimates[field][order] for field in ("gram", "nats", "octave")
    )
    weights = np.rint(nats / WEIGHT_UNIT).astype(np.int32)
    shards = assign_shards(grams, n_shards)
    starts = np.append(0, np.flatnonzero(np.diff(shards) | np.diff(buckets)) + 1)
    spans = list(pairwise([*starts, len(grams)]))
    columns = {
        "shard": shards[starts].astype(np.int32),
        "octave": buckets[starts].astype(np.int32),
        "n_grams": np.diff(starts, append=len(grams)).astype(np.int32),
        "gram": [
            compress(np.diff(grams[start:stop], prepend=0)) for start, stop in spans
        ],
        "weight": [compress(weights[start:stop]) for start, stop in spans],
    }
    return pa.table(columns)


def _decode_weights(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Decode keys and weights from `_encode_weights` rows, skipping rows of other record types."""
    grams = [np.empty(0, np.int64)]
    weights = [np.empty(0, np.int32)]
    grams += (np.cumsum(decompress(row)) for row in rows["gram"] if row.is_valid)
    weights += (decompress(row, np.int32) for row in rows["weight"] if row.is_valid)
    return [np.concatenate(grams), np.concatenate(weights)]


def _get_num_slices(n_grams: int) -> int:
    return N_SLICES if n_grams > MAX_UNSLICED_GRAMS else 1


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Return the discounts for counts of 1, 2 and 3+, given the counts of counts for 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _add_discounts(counts: DataFrame) -> DataFrame:
    n = F.col("n")
    counts_of_counts = {f"n{k}": F.count_if(n == k) for k in range(1, 5)}
    counts, metrics = materialize_with_metrics(counts, **counts_of_counts)
    d1, d2, d3_plus = discounts(**metrics)
    return counts.withColumn(
        "discount", F.when(n == 1, d1).when(n == 2, d2).otherwise(d3_plus)
    )


def _word_shape() -> Column:
    return F.col("token0").bitwiseAND(SHAPE_MASK).cast("int")


def _compute_spelling_probabilities(vocabulary: DataFrame) -> np.ndarray:
    """Return the probability of a single spelling per shape, given each word's `shape`."""
    n_words = np.zeros(SHAPES.stop)
    for shape, count in vocabulary.groupBy("shape").count().collect():
        n_words[shape] = count
    return (n_words + 1) / (n_words.sum() + len(SHAPES)) / (n_words.sum() + 1)


def _count_highest_order_by_slice(texts: DataFrame, order: int) -> Iterator[DataFrame]:
    """Yield the highest-order n-gram counts, one DataFrame per slice."""
    approx_n_grams = F.sum(F.floor(F.octet_length("text") / BYTES_PER_WORD) + order)
    texts, metrics = materialize_with_metrics(
        texts, n_grams=F.coalesce(approx_n_grams, F.lit(0))
    )
    texts = coalesce_small_files(texts, metrics["n_grams"])
    n_slices = _get_num_slices(metrics["n_grams"])
    n_shards = get_num_shards(metrics["n_grams"] // n_slices)
    for number in range(n_slices):
        yield ngram_counts.count_highest_order(texts, order, number, n_slices, n_shards)


def _log2_buckets(frequencies: np.ndarray) -> np.ndarray:
    return (np.frexp(frequencies)[1] - 1).astype(np.int8)


def _pack_words(n_slices: int, n_shards: int, batches: Batches) -> Batches:
    columns = (
        {name: batch[name].to_numpy() for name in batch.column_names}
        for batch in batches
    )
    for words in rebatch_records(columns, RECORDS_PER_BATCH):
        for number in range(n_slices):
            indices = get_slice_indices(words["token0"], number, n_slices)
            ids, probability, gain, frequency = (
                values[indices] for values in words.values()
            )
            fields = hash_ngrams([ids]), probability, gain, _log2_buckets(frequency)
            rows = pack(dict(zip(ESTIMATE_DTYPES, fields)), fields[0], n_shards)
            yield rows.append_column(
                "slice", pa.array(np.full(len(rows), number, np.int32))
            )


def _estimate_unigrams(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each word's `probability` and `gain` over backoff, and the empty n-gram's weight."""
    spelling_probs = _compute_spelling_probabilities(
        counts.select(_word_shape().alias("shape"))
    )
    prob_by_shape = F.from_json(F.lit(str(spelling_probs.tolist())), "array<double>")
    counts = counts.withColumn("context", F.lit(0).cast("long"))
    aggs = F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("backoff")
    context = materialize(counts.groupBy("context").agg(*aggs))
    backoff_prob = F.col("backoff") * prob_by_shape[_word_shape()]
    probability = (F.col("n") - F.col("discount")) / F.col("total") + backoff_prob
    unigrams = skew_join(counts, context, "context").select(
        "token0",
        probability.alias("probability"),
        F.log(probability / backoff_prob).alias("gain"),
        "frequency",
    )
    return unigrams, context.select(
        F.col("context").alias("gram"),
        F.rint(F.log("backoff") / WEIGHT_UNIT).cast("int").alias("weight"),
    )


def _emit_contributions(
    taken_off: tuple[float, ...],
    number: int,
    n_slices: int,
    n_shards: int,
    batches: Batches,
) -> Batches:
    """Emit the interpolation terms for slice `number`, sharded by lower-order n-gram.

    Each n-gram is keyed by its suffix and carries its discounted probability (`own`) and its
    context's `backoff` weight. Each context is keyed by itself and carries its log backoff weight
    (`cost`). Slices are assigned by last token, which an n-gram shares with its suffix.
    `taken_off` holds the discounts for counts of 1, 2 and 3+.
    """
    for grams, n, frequency in read_counts(batches):
        contexts = hash_ngrams(grams[1:])
        is_first = np.diff(contexts, prepend=-1) != 0
        starts = np.flatnonzero(is_first)
        discount = np.take(taken_off, n - 1, mode="clip")
        totals = np.add.reduceat(n, starts)
        backoffs = np.add.reduceat(discount, starts) / totals

        indices = get_slice_indices(grams[0], number, n_slices)
        slice_grams = grams.take(indices, axis=1)
        context_indices = np.cumsum(is_first)[indices] - 1
        ngrams = {
            "longer": hash_ngrams(slice_grams),
            "suffix": hash_ngrams(slice_grams[:-1]),
            "own": (n[indices] - discount[indices]) / totals[context_indices],
            "backoff": backoffs[context_indices],
            "longer_octave": _log2_buckets(frequency[indices]),
        }
        indices = get_slice_indices(grams[1][starts], number, n_slices)
        costs = {
            "context": contexts[starts[indices]],
            "cost": np.log(backoffs[indices]),
        }
        packed = pack(ngrams, ngrams["suffix"], n_shards), pack(
            costs, costs["context"], n_shards
        )
        yield from unify_batch_schemas(*packed)


def _interpolate_shard(shard: pa.Table) -> Records:
    """Join a shard's estimates with its `_emit_contributions` records.

    Adds log backoff weights to the existing estimates and appends the estimates of the next order.
    """
    grams, probability, nats, buckets = (
        unpack(shard[f], dtype) for f, dtype in ESTIMATE_DTYPES.items()
    )
    suffixes = unpack(shard["suffix"])
    contexts = unpack(shard["context"])
    indices = pc.index_in(np.append(suffixes, contexts), pa.array(grams)).to_numpy()
    discounted_prob, backoff, cost = (
        unpack(shard[field], np.float64) for field in ("own", "backoff", "cost")
    )
    nats = nats + np.bincount(indices[len(suffixes) :], cost, len(grams))
    backoff_prob = backoff * probability[indices[: len(suffixes)]]
    return {
        "gram": np.append(grams, unpack(shard["longer"])),
        "probability": np.append(probability, discounted_prob + backoff_prob),
        "nats": np.append(
            nats, np.log((discounted_prob + backoff_prob) / backoff_prob)
        ),
        "octave": np.append(buckets, unpack(shard["longer_octave"], np.int8)),
    }


def _compute_slice_weights(
    unigrams: DataFrame,
    contributions: list[DataFrame],
    n_shards: int,
    n_stored_shards: int,
) -> DataFrame:
    """Compute a slice's encoded weights from its unigrams and each higher order's contributions."""

    def interpolate_and_pack(shard: pa.Table) -> pa.Table:
        estimates = _interpolate_shard(shard)
        return pa.table(pack(estimates, estimates["gram"], n_shards))

    def interpolate_and_encode(shard: pa.Table) -> pa.Table:
        return _encode_weights(_interpolate_shard(shard), n_stored_shards)

    lower_orders = unigrams
    for next_order in contributions[:-1]:
        shards = group_by_shard(union_all([lower_orders, next_order]), n_shards)
        lower_orders = shards.applyInArrow(interpolate_and_pack, unigrams.schema)
    return group_by_shard(
        union_all([lower_orders, contributions[-1]]), n_shards
    ).applyInArrow(interpolate_and_encode, WEIGHTS_DDL)


def _build_model_tables(texts: DataFrame, order: int) -> Iterator[DataFrame]:
    """Yield the word shapes, then the empty n-gram's `weight` with `n_shards`, then each slice."""
    spark = texts.sparkSession
    counts = {}
    discounts_by_order = {}
    n_grams = {}
    slices = materialize_parts(spark, _count_highest_order_by_slice(texts, order))
    for length in range(order, 1, -1):
        totals = union_all(slices).groupBy().sum(*ngram_counts.COUNT_OF_COUNTS_FIELDS)
        n_grams[length], *counts_of_counts = totals.fillna(0).first()
        counts[length] = coalesce_small_files(union_all(slices), n_grams[length])
        discounts_by_order[length] = discounts(*counts_of_counts)
        if length > 2:
            n_shards = get_num_shards(n_grams[length] // len(slices))
            suffix_counts = (
                ngram_counts.count_suffixes(part, length - 1, n_shards)
                for part in slices
            )
            slices = list(map(materialize, suffix_counts))

    vocabulary = _add_discounts(
        ngram_counts.count_unigrams(counts[2], get_num_shards(n_grams[2]))
    )
    unigrams, empty_gram = _estimate_unigrams(vocabulary)
    yield vocabulary.select(_word_shape().alias("shape"))

    # The counts stay on disk alongside the weights, so halve the slice size to limit disk usage.
    n_slices = _get_num_slices(sum(n_grams.values()))
    n_slices *= 2 if n_slices > 1 else 1
    n_shards = get_num_shards(sum(n_grams.values()) // n_slices)
    # Give every core several shards of document counts during scoring, even with a small model.
    n_stored_shards = n_shards * math.ceil(
        4 * spark.sparkContext.defaultParallelism / n_shards
    )
    empty_gram = (
        spark.range(0, 1, 1, 1).toDF("gram").join(empty_gram, "gram", "left").fillna(0)
    )
    yield empty_gram.select("weight", F.lit(n_stored_shards).alias("n_shards"))

    schema = f"{packed_schema(*ESTIMATE_DTYPES)}, slice int"
    unigrams = materialize(
        unigrams.mapInArrow(partial(_pack_words, n_slices, n_shards), schema)
    )
    schema = packed_schema(
        "longer", "suffix", "own", "backoff", "longer_octave", "context", "cost"
    )
    for number in range(n_slices):
        slice_args = number, n_slices, n_shards
        slice_unigrams = unigrams.where(F.col("slice") == number).drop("slice")
        contributions = [
            counts[length].mapInArrow(
                partial(_emit_contributions, discounts_by_order[length], *slice_args),
                schema,
            )
            for length in sorted(counts)
        ]
        yield _compute_slice_weights(
            slice_unigrams, contributions, n_shards, n_stored_shards
        )


def train(
    texts: DataFrame, order: int = 3, *, max_head: int = MAX_HEAD_GRAMS
) -> NgramModel:
    """Train a model on the `text` column. With no training text, all tokens are equally likely.

    `max_head` limits the number of broadcast n-grams and does not affect scores.
    """
    if not 2 <= order <= MAX_ORDER or max_head < 1:
        raise ValueError(
            f"the order is from 2 to {MAX_ORDER}, and the head isn't empty"
        )
    tables = _build_model_tables(texts.select(sanitize_text().alias("text")), order)
    vocabulary, empty_gram, *parts = materialize_parts(
        texts.sparkSession, tables, **PACKED_WRITE_OPTIONS
    )
    weights = union_all(parts)
    spelling_probs = _compute_spelling_probabilities(vocabulary)
    shape_weights = np.rint(np.log(spelling_probs) / WEIGHT_UNIT).astype(np.int64)
    # Every model includes the empty n-gram as the first entry of its head.
    empty_weight, n_shards = empty_gram.first()
    n_grams, min_head_bucket = 1, 63
    for bucket, bucket_size in sorted(
        weights.groupBy("octave").sum("n_grams").collect(), reverse=True
    ):
        n_grams += bucket_size
        min_head_bucket = bucket if n_grams <= max_head else min_head_bucket
    in_head = F.col("octave") >= min_head_bucket
    head_grams, head_weights = _decode_weights(weights.where(in_head).toArrow())
    head = [np.insert(head_grams, 0, 0), np.insert(head_weights, 0, empty_weight)]
    head_broadcast = texts.sparkSession.sparkContext.broadcast(head)
    slices = [part.where(~in_head).select("shard", "gram", "weight") for part in parts]
    return NgramModel(order, shape_weights, head_broadcast, slices, n_grams, n_shards)


def _count_tail_ngrams(
    shape_weights: np.ndarray,
    order: int,
    head: Broadcast,
    n_slices: int,
    n_shards: int,
    number: int,
    batches: Batches,
) -> Batches:
    """Emit each text's tail n-gram counts and one partial score record for its head n-grams.

    Only n-grams in slice `number` are processed. The first slice also counts all tokens and adds
    their base log probabilities. An n-gram is never more frequent than its suffix, so it is looked
    up in the head only if its suffix was found there.
    """
    head_grams = pd.Index(head.value[0])
    head_weights = np.append(head.value[1], 0)
    for keys, n_tokens, ids, token_indices in read_blocks(batches):
        offsets = np.append(0, np.cumsum(n_tokens))
        partial_scores = np.zeros(len(keys), np.int64)
        if number == 0:
            base_weights = (
                shape_weights[ids & SHAPE_MASK] + head_weights[head_grams.get_loc(0)]
            )
            partial_scores += np.add.reduceat(
                base_weights.take(token_indices), offsets[:-1]
            )
        in_slice = np.zeros(len(ids), bool)
        in_slice[get_slice_indices(ids, number, n_slices)] = True
        positions = np.flatnonzero(in_slice.take(token_indices))
        doc_indices = np.repeat(
            np.arange(len(keys)), np.diff(np.searchsorted(positions, offsets))
        )
        ngram_tokens = [
            ids.take(token_indices[positions - lag]) for lag in range(order)
        ]
        in_head = np.ones(len(positions), bool)
        tail_pairs = []
        for length in range(1, order + 1):
            grams = hash_ngrams(ngram_tokens[:length])
            candidates = np.flatnonzero(in_head)
            head_indices = head_grams.get_indexer(grams[candidates])
            np.add.at(
                partial_scores, doc_indices[candidates], head_weights[head_indices]
            )
            in_head[candidates] = head_indices >= 0
            misses = np.flatnonzero(~in_head)
            tail_pairs.append((keys[doc_indices[misses]], grams[misses]))
        doc_keys, grams = map(np.concatenate, zip(*tail_pairs))
        occurrences = {"doc_key": doc_keys, "asked": grams, "n": np.ones_like(grams)}
        counts = sum_by(occurrences, ["doc_key", "asked"])
        counts["n"] = counts["n"].astype(np.int32)
        scores = dict(
            zip(PARTIAL_SCORE_FIELDS, (keys, n_tokens * (number == 0), partial_scores))
        )
        shard_keys = splitmix64(keys.view(np.uint64)).view(np.int64) & KEY_MASK
        yield from unify_batch_schemas(
            pack(counts, counts["asked"], n_shards), pack(scores, shard_keys, n_shards)
        )


def _sum_weights_by_ngram(shard: pa.Table) -> pd.Series:
    grams, units = _decode_weights(shard)
    weights = pd.Series(units, grams, np.int64)
    return weights if weights.index.is_unique else weights.groupby(level=0).sum()


def _apply_weights(batches: Batches) -> Iterator[Records]:
    """Yield count times weight (`units`) per document n-gram, plus each text's partial score.

    This is a hash join per shard: the weights arrive first and are buffered, then the counts are
    streamed, so they don't need to fit in memory.
    """
    for shard in split_by_shard(batches):
        buffered, weights = [], None
        for batch in shard:
            if weights is None:
                buffered.append(batch)
                if not batch["weight"].null_count:
                    continue
                weights = _sum_weights_by_ngram(pa.Table.from_batches(buffered))
            indices = weights.index.get_indexer(unpack(batch["asked"]))
            matched = np.flatnonzero(indices >= 0)
            units = (
                unpack(batch["n"], np.int32)[matched]
                * weights.to_numpy()[indices[matched]]
            )
            text_keys, n_tokens, partial_scores = (
                unpack(batch[field]) for field in PARTIAL_SCORE_FIELDS
            )
            yield {
                "doc_key": np.append(text_keys, unpack(batch["doc_key"])[matched]),
                "n_tokens": np.append(n_tokens, np.zeros_like(units)),
                "units": np.append(partial_scores, units),
            }


def _join_weights(batches: Batches) -> Batches:
    """Run `_apply_weights` and pre-aggregate `units` by document, leaving token counts unsummed."""
    for records in rebatch_records(_apply_weights(batches), RECORDS_PER_BATCH):
        n_tokens = records.pop("n_tokens")
        token_counts = {
            "doc_key": records["doc_key"][n_tokens > 0],
            "n_tokens": n_tokens[n_tokens > 0],
        }
        yield from unify_batch_schemas(
            pa.record_batch(token_counts), pa.record_batch(sum_by(records, ["doc_key"]))
        )


def _score_slices(docs: DataFrame, model: NgramModel) -> Iterator[DataFrame]:
    """Yield each slice's score (`units`) per `doc_key`. The first slice also has token counts."""
    spark = docs.sparkSession
    n_slices = model.n_slices
    (blocks,) = materialize_parts(
        spark, iter([build_token_blocks(docs, model.order)]), **PACKED_WRITE_OPTIONS
    )
    n_tokens = blocks.agg(F.sum("n_places")).first()[0] or 0
    blocks = coalesce_small_files(blocks, n_tokens // n_slices)
    n_tasks = get_num_tasks(spark, (model.n_grams + model.order * n_tokens) // n_slices)
    count_tail = partial(
        _count_tail_ngrams, model.shape_weights, model.order, model.head, n_slices
    )
    schema = packed_schema("doc_key", "asked", "n", *PARTIAL_SCORE_FIELDS)
    for number, weights in enumerate(model.slices):
        counts = blocks.mapInArrow(partial(count_tail, model.n_shards, number), schema)
        yield (
            union_all([weights, counts])
            .repartition(n_tasks, "shard")
            .sortWithinPartitions("shard", F.col("weight").isNull())
            .mapInArrow(_join_weights, "doc_key long, n_tokens long, units long")
            .groupBy("doc_key")
            .agg(
                F.max("n_tokens").alias("n_tokens"),
                F.sum("n_tokens").alias("n_scored"),
                F.sum("units").alias("units"),
            )
        )


def compute_perplexities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return `doc_key`, `n_tokens` and `perplexity` for each document (`doc_id`, `text`).

    Frequent n-grams would be hot join keys, so they are scored map-side from the broadcast head.
    The rest are counted per document and joined with the model, which is sharded by n-gram.
    """
    slice_scores = union_all(
        materialize_parts(docs.sparkSession, _score_slices(docs, model))
    )
    return slice_scores.groupBy("doc_key").agg(
        F.max("n_tokens").alias("n_tokens"),
        F.exp(-WEIGHT_UNIT * (F.sum("units") / F.max("n_scored"))).alias("perplexity"),
    )
