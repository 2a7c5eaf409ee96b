"""N-gram counting for Kneser-Ney smoothing.

An n-gram's key is a 63-bit hash of its tokens, or 0 for the empty n-gram. Texts are padded on both
sides with `order - 1` boundary tokens, so every context is also an n-gram of the text.

`frequency` is an n-gram's raw occurrence count. At the highest order, `n` equals `frequency`; at
lower orders, it is the continuation count (the number of distinct preceding tokens). Counts are
aggregated by n-gram before they are grouped by context, so even a very frequent context contributes
only one record per following token. A counts table has one row per shard of contexts, holding the
distinct `tokens`, the n-grams' compressed indices into them (`places`) and the compressed `counts`.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from streetledger.llm.shards import (
    Records,
    pack,
    packed_schema,
    group_by_shard,
    sum_by,
    unpack,
)
from streetledger.llm.vocabulary import BOUNDARY_TOKEN, STUTTER_TOKEN, tokens
from streetledger.llm.words import Batches, TokenizedTexts, chunk_batches, encode_utf8

# A key is the XOR of the tokens, each rotated by this many bits for every token that follows it.
HASH_ROTATION_BITS = 21
KEY_MASK = (1 << 63) - 1
# The total number of n-grams in a counts row, and the number with each count from 1 to 4.
COUNT_OF_COUNTS_FIELDS = ("n_grams", "n1", "n2", "n3", "n4")


def extract_ngrams(
    token_ids: np.ndarray, text_indices: np.ndarray, n_texts: int, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token and closing boundary, as arrays, last token first."""
    padding = order - 1
    stream = np.full(len(token_ids) + padding * (n_texts + 1), BOUNDARY_TOKEN, np.int64)
    stream[np.arange(len(token_ids)) + padding * (text_indices + 1)] = token_ids
    return [stream[padding - offset : len(stream) - offset] for offset in range(order)]


def hash_ngrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Compute n-gram keys from token arrays ordered last token first."""
    keys = ngrams[0]
    for offset, token_ids in enumerate(ngrams[1:], start=1):
        bits = token_ids.view(np.uint64)
        rotation = HASH_ROTATION_BITS * offset
        keys = keys ^ (bits << rotation | bits >> 64 - rotation).view(np.int64)
    return keys & KEY_MASK


def get_slice_indices(token_ids: np.ndarray, number: int, n_slices: int) -> np.ndarray:
    """Return the indices of the tokens in slice `number`.

    Slices are assigned from bits that neither token shapes nor sharding use.
    """
    return np.flatnonzero((token_ids >> 15 & 0xFFFF) * n_slices >> 16 == number)


def read_counts(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram tokens, `n` and `frequency` of each counts row, grouped by context."""
    for batch in batches:
        for row in batch.to_pylist():
            token_indices = np.frombuffer(zstandard.decompress(row["places"]), np.int32)
            counts = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
            ngrams = np.frombuffer(row["tokens"], np.int64).take(token_indices)
            yield ngrams.reshape(-1, row["n_grams"]), *counts.reshape(2, -1)


def _token_field_names(length: int) -> list[str]:
    """Return the field names for an n-gram's tokens, last token first."""
    return [f"token{offset}" for offset in range(length)]


def _sum_and_pack(
    records: Records, group_fields: list[str], shard_fields: list[str], n_shards: int
) -> pa.RecordBatch:
    sums = sum_by(records, group_fields)
    return pack(sums, hash_ngrams([sums[name] for name in shard_fields]), n_shards)


def _records(shard: pa.Table) -> Records:
    return {
        field: unpack(shard[field]) for field in shard.column_names if field != "shard"
    }


def _count_highest_order_batches(
    order: int, number: int, n_slices: int, n_shards: int, batches: Batches
) -> Batches:
    """Count n-grams, excluding stutter tokens so that they keep the lowest possible probability."""
    for chunk in chunk_batches(batches):
        words, token_fields = TokenizedTexts(
            encode_utf8(chunk["text"])
        ), _token_field_names(order)
        token_ids = tokens(words)
        is_not_stutter = token_ids != STUTTER_TOKEN
        ngrams = extract_ngrams(
            token_ids[is_not_stutter], words.owners()[is_not_stutter], len(chunk), order
        )
        slice_indices = get_slice_indices(ngrams[1], number, n_slices)
        records = {
            name: column[slice_indices] for name, column in zip(token_fields, ngrams)
        }
        yield _sum_and_pack(
            records | {"n": np.ones_like(slice_indices)},
            token_fields,
            token_fields,
            n_shards,
        )


def _count_suffix_batches(length: int, n_shards: int, batches: Batches) -> Batches:
    token_fields = _token_field_names(length)
    for ngrams, n, frequency in read_counts(batches):
        records = dict(
            zip(token_fields, ngrams), n=np.ones_like(n), frequency=frequency
        )
        yield _sum_and_pack(records, token_fields, token_fields, n_shards)


def _partial_suffix_counts(
    higher_order_counts: DataFrame, length: int, n_shards: int
) -> DataFrame:
    schema = packed_schema(*_token_field_names(length), "n", "frequency")
    return higher_order_counts.mapInArrow(
        partial(_count_suffix_batches, length, n_shards), schema
    )


def _aggregate_by_context(
    partial_counts: DataFrame, length: int, n_shards: int
) -> DataFrame:
    token_fields = _token_field_names(length)

    def sum_counts(shard: pa.Table) -> pa.Table:
        return pa.table(
            _sum_and_pack(_records(shard), token_fields, token_fields[1:], n_shards)
        )

    def serialize_shard(shard: pa.Table) -> pa.Table:
        records = _records(shard)
        ngrams = [records[name] for name in token_fields]
        n = records["n"]
        sort_indices = np.argsort(hash_ngrams(ngrams[1:]))
        # Cluster contexts by their last token to improve compression.
        sort_indices = sort_indices[
            np.argsort((ngrams[1][sort_indices] >> 48).astype(np.int16), kind="stable")
        ]
        token_indices, distinct_tokens = pd.factorize(
            np.concatenate([ids[sort_indices] for ids in ngrams])
        )
        counts = np.append(n[sort_indices], records.get("frequency", n)[sort_indices])
        row = {
            "tokens": distinct_tokens.tobytes(),
            "places": zstandard.compress(
                token_indices.astype(np.int32).tobytes(), level=1
            ),
            "counts": zstandard.compress(counts.tobytes(), level=1),
        }
        count_of_counts = len(n), *(np.count_nonzero(n == k) for k in range(1, 5))
        return pa.Table.from_pylist(
            [row | dict(zip(COUNT_OF_COUNTS_FIELDS, count_of_counts))]
        )

    counts = group_by_shard(partial_counts, n_shards).applyInArrow(
        sum_counts, partial_counts.schema
    )
    count_of_counts_ddl = ", ".join(f"{field} long" for field in COUNT_OF_COUNTS_FIELDS)
    schema = f"tokens binary, places binary, counts binary, {count_of_counts_ddl}"
    return group_by_shard(counts, n_shards).applyInArrow(serialize_shard, schema)


def count_highest_order(
    texts: DataFrame, order: int, number: int, n_slices: int, n_shards: int
) -> DataFrame:
    """Count the n-grams in `text` whose context ends with a token in slice `number`."""
    count_batches = partial(
        _count_highest_order_batches, order, number, n_slices, n_shards
    )
    schema = packed_schema(*_token_field_names(order), "n")
    return _aggregate_by_context(
        texts.mapInArrow(count_batches, schema), order, n_shards
    )


def count_suffixes(
    higher_order_counts: DataFrame, length: int, n_shards: int
) -> DataFrame:
    """Derive counts for n-grams of `length` (at least 2) from those of the next higher order."""
    return _aggregate_by_context(
        _partial_suffix_counts(higher_order_counts, length, n_shards), length, n_shards
    )


def count_unigrams(bigram_counts: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per word with `token0`, `n` and `frequency`.

    Unigrams are not grouped by context, since they all share one that would not fit in a shard.
    """

    def sum_counts(shard: pa.Table) -> pa.Table:
        return pa.table(sum_by(_records(shard), ["token0"]))

    shards = group_by_shard(
        _partial_suffix_counts(bigram_counts, 1, n_shards), n_shards
    )
    return shards.applyInArrow(sum_counts, "token0 long, n long, frequency long")
