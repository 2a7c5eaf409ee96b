"""Dictionary-encoded token blocks, so that multi-pass jobs tokenize and hash each text only once.

Each row holds a block of complete texts: their `doc_keys` and `n_tokens`, a compressed dictionary
of the block's distinct `tokens`, and the compressed dictionary indices (`places`) of all `n_places`
tokens. The boundary tokens that end one text also start the next, wrapping around from the last
text to the first.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from streetledger.llm.documents import to_keyed_texts
from streetledger.llm.ngram_counts import extract_ngrams
from streetledger.llm.shards import Records, compress, decompress, rebatch_records
from streetledger.llm.vocabulary import tokens
from streetledger.llm.words import Batches, TokenizedTexts, chunk_batches, encode_utf8

BLOCK_TOKENS = 3 << 18


def _tokenize_batches(order: int, batches: Batches) -> Iterator[Records]:
    for chunk in chunk_batches(batches):
        words = TokenizedTexts(encode_utf8(chunk["text"]))
        yield {
            "doc_keys": chunk["doc_key"].to_numpy().copy(),
            "n_tokens": words.counts + order - 1,
            "tokens": extract_ngrams(tokens(words), words.owners(), len(chunk), order)[
                0
            ],
        }


def _block_to_record_batch(block: Records) -> pa.RecordBatch:
    codes, unique_tokens = pd.factorize(
        block["tokens"], size_hint=len(block["tokens"]) // 4
    )
    # Give frequent tokens small indices, and break ties by token value for delta encoding.
    frequency_key = ~np.minimum(np.bincount(codes), 0xFFFF).astype(np.uint16)
    sort_order = np.argsort(unique_tokens)
    sort_order = sort_order[np.argsort(frequency_key[sort_order], kind="stable")]
    ranks = np.empty(len(sort_order), np.int32)
    ranks[sort_order] = np.arange(len(sort_order))
    row = {
        "doc_keys": block["doc_keys"].tobytes(),
        "n_tokens": block["n_tokens"].tobytes(),
        "tokens": compress(np.diff(unique_tokens[sort_order], prepend=0)),
        "places": compress(ranks.take(codes)),
        "n_places": len(codes),
    }
    return pa.RecordBatch.from_pylist([row])


def _pack_blocks(order: int, size: int, batches: Batches) -> Batches:
    return map(
        _block_to_record_batch, rebatch_records(_tokenize_batches(order, batches), size)
    )


def build_token_blocks(docs_df: DataFrame, order: int) -> DataFrame:
    """Encode documents (`doc_id`, `text`) as token blocks, padded for n-grams of `order`."""
    schema = (
        "doc_keys binary, n_tokens binary, tokens binary, places binary, n_places long"
    )
    texts_df = to_keyed_texts(docs_df).drop("doc_id")
    return texts_df.mapInArrow(partial(_pack_blocks, order, BLOCK_TOKENS), schema)


def read_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Decode each block and yield its `doc_keys`, `n_tokens`, `tokens` and `places` arrays."""
    for batch in batches:
        for row in zip(
            *batch.select(["doc_keys", "n_tokens", "tokens", "places"]).columns
        ):
            doc_keys, n_tokens = (
                np.frombuffer(field.as_buffer(), np.int64) for field in row[:2]
            )
            yield doc_keys, n_tokens, np.cumsum(decompress(row[2])), decompress(
                row[3], np.int32
            )
