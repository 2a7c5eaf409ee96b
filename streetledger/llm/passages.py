"""Split texts into passages with 50% overlap and vectorize them with TF-IDF over hashed terms."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.llm.words import (
    WHITESPACE,
    Batches,
    TokenizedTexts,
    chunk_batches,
    concat_ranges,
    generate_odd_multipliers,
    encode_utf8,
)

SEPARATORS = WHITESPACE + string.punctuation.encode()
TERM_BITS = 18
# Term 0 is reserved for padding short passages and has zero weight.
N_TERMS = (1 << TERM_BITS) + 1


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and tokenize them on whitespace and ASCII punctuation."""
    return TokenizedTexts(encode_utf8(pc.utf8_lower(texts)), SEPARATORS)


def get_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id."""
    return (word_hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32) + 1


class Passages:
    """The passages of a batch of texts, each spanning two consecutive `blocks` of terms.

    Passage `p` belongs to text `owners[p]` and begins with block `first_blocks[p]`, at word offset
    `starts[p]` in that text. Every text with words has at least one passage. Consecutive repeats
    of a word within a block are ignored, so that they cannot dominate the passage's vector.
    """

    def __init__(self, texts: pa.Array, block_words: int):
        words = split_normalized_words(texts)
        self.hashes = words.hashes()
        self.bounds = words.bounds
        n_blocks = np.maximum(2, -(-words.counts // block_words)) * (words.counts > 0)
        block_starts = np.cumsum(n_blocks) - n_blocks
        n_passages = np.maximum(n_blocks - 1, 0)
        self.blocks = np.zeros((n_blocks.sum(), block_words), np.int32)
        offsets = np.repeat(
            block_starts * block_words - words.bounds[:-1], words.counts
        )
        self.blocks.ravel()[offsets + np.arange(len(offsets))] = get_term_ids(
            self.hashes
        )
        self.blocks[:, 1:] *= self.blocks[:, 1:] != self.blocks[:, :-1]
        self.owners = np.repeat(np.arange(len(texts)), n_passages)
        self.first_blocks = block_starts[self.owners] + concat_ranges(n_passages)
        self.starts = concat_ranges(n_passages) * block_words

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting passage and hash of each n-gram of `length` words within a text."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        ngram_starts = np.repeat(self.bounds[:-1], counts) + concat_ranges(counts)
        hashes = np.zeros(max(0, len(self.hashes) - length + 1), np.uint64)
        for offset, multiplier in enumerate(generate_odd_multipliers(length, 0)):
            hashes += self.hashes[offset : offset + len(hashes)] * multiplier
        passage_indices = (
            np.searchsorted(
                self.bounds[self.owners] + self.starts, ngram_starts, "right"
            )
            - 1
        )
        return passage_indices, hashes[ngram_starts]

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage, term, count) arrays of each passage's distinct terms, by passage."""
        terms = np.hstack(
            [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        )
        terms.sort(axis=1)
        is_first = np.ones(terms.shape, bool)
        is_first[:, 1:] = terms[:, 1:] != terms[:, :-1]
        first_indices = np.flatnonzero(is_first)
        return (
            first_indices // terms.shape[1],
            terms.ravel()[first_indices],
            np.diff(first_indices, append=terms.size),
        )

    def tf_idf(
        self, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage, term, TF-IDF weight) arrays and the L2 norm of each passage's vector."""
        passage_indices, terms, counts = self.term_counts()
        weights = counts * idf[terms]
        return (
            passage_indices,
            terms,
            weights,
            np.sqrt(np.bincount(passage_indices, weights * weights)),
        )


def _count_passages(block_words: int, batches: Batches) -> Batches:
    """Count a partition's passages containing each term. Term 0 holds the total passage count."""
    counts = np.zeros(N_TERMS, np.int64)
    n_passages = 0
    for chunk in chunk_batches(batches):
        passages = Passages(chunk["text"], block_words)
        counts += np.bincount(passages.term_counts()[1], minlength=N_TERMS)
        n_passages += len(passages.owners)
    counts[0] = n_passages
    terms = np.flatnonzero(counts)
    yield pa.record_batch({"term": terms, "n": counts[terms]})


def compute_idf(texts: DataFrame, block_words: int) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of all `N_TERMS` terms across passages, and the passage count."""
    count_batches = partial(_count_passages, block_words)
    partial_counts = texts.select("text").mapInArrow(count_batches, "term long, n long")
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_TERMS, np.int64)
    counts[totals["term"].to_numpy()] = totals["n"].to_numpy()
    idf = 1 + np.log((1 + counts[0]) / (1 + counts))
    idf[0] = 0
    return idf.astype(np.float32), int(counts[0])
