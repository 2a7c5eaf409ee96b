"""Cross-document substring deduplication using difference-cover sampling.

A difference cover is a set of residues such that any two positions both fall in the set after the
same small shift. It is therefore enough to hash short n-grams (*anchors*) at cover positions: if
two documents share a window of words, they share an anchor at the same offset within it. Each
shared anchor is then expanded to the windows that contain it, and those are compared by hash.
Document pairs are never generated.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetledger.llm import repeats
from streetledger.llm.documents import doc_key, to_keyed_rows
from streetledger.llm.staging import staged
from streetledger.llm.words import (
    Batches,
    TokenizedTexts,
    chunk_batches,
    concat_ranges,
    generate_odd_multipliers,
    splitmix64,
    encode_utf8,
)
from streetledger.plans.scratch import materialize


def difference_cover(period: int) -> list[int]:
    """Greedily build a small difference cover modulo `period`, e.g. [0, 1, 3] for 7."""

    def count_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a in residues for b in residues})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return sorted(cover)


def _hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the n-gram of `length` words at each position in `starts`."""
    ngram_hashes = np.zeros(max(0, len(word_hashes) - length + 1), np.uint64)
    for offset, multiplier in enumerate(generate_odd_multipliers(length, seed=1)):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)] * multiplier
    return ngram_hashes[starts].view(np.int64)


@dataclass(frozen=True)
class _AnchorSampler:
    window: int
    period: int

    def anchors(self, batches: Batches) -> Batches:
        """Yield the anchor hashes of documents that have at least `window` words."""
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(encode_utf8(chunk["text"]))
            positions = concat_ranges(words.counts)
            doc_lengths = np.repeat(words.counts, words.counts)
            is_valid_start = (positions + anchor_length <= doc_lengths) & (
                doc_lengths >= self.window
            )
            anchor_indices = np.flatnonzero(
                in_cover[positions % self.period] & is_valid_start
            )
            columns = {
                "anchor": _hash_ngrams(words.hashes(), anchor_indices, anchor_length),
                "doc_key": np.repeat(chunk["doc_key"].to_numpy(), words.counts)[
                    anchor_indices
                ],
                "start": positions[anchor_indices].astype(np.int32),
            }
            yield repeats.flag_duplicates(columns, ["anchor"])

    def extensions(self, batches: Batches) -> Batches:
        """Expand the anchors at `starts` into candidate windows with 128-bit hashes.

        A window that also occurs in a document of lower `rank` in the same chunk is a known
        duplicate, so it is salted. `doc_key` almost always equals `rank`, and is set to null when
        it does to reduce shuffle size.
        """
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(encode_utf8(chunk["text"]))
            n_anchors = pc.list_value_length(chunk["starts"]).to_numpy()
            doc_indices = np.repeat(np.arange(len(chunk)), n_anchors)
            anchor_starts = chunk["starts"].flatten().to_numpy()
            doc_offsets = words.bounds[doc_indices]
            max_starts = words.counts[doc_indices] - self.window
            is_candidate = np.zeros(len(words.starts), bool)
            for start in (anchor_starts - shift for shift in range(self.period)):
                is_candidate[
                    (doc_offsets + start)[(start >= 0) & (start <= max_starts)]
                ] = True
            window_indices = np.flatnonzero(is_candidate)
            word_hashes = words.hashes()
            doc_indices = words.owners()[window_indices]
            doc_keys = chunk["doc_key"].to_numpy()[doc_indices]
            starts = window_indices - words.bounds[doc_indices]
            ranks = chunk["rank"].to_numpy()[doc_indices]
            columns = {
                "high": _hash_ngrams(word_hashes, window_indices, self.window),
                "low": _hash_ngrams(
                    splitmix64(word_hashes), window_indices, self.window
                ),
                "rank": ranks,
            }
            grouped = pd.DataFrame(columns).groupby(["high", "low"], sort=False)
            salt = repeats.compute_salts(
                ranks > grouped["rank"].transform("min").to_numpy(), doc_keys, starts
            )
            columns["doc_key"] = pa.array(doc_keys, mask=doc_keys == ranks)
            yield pa.record_batch(
                {**columns, "start": starts.astype(np.int32), "salt": salt}
            )

    def removals(self, batches: Batches) -> Batches:
        """Remove the windows at `starts` from each text."""
        for chunk in chunk_batches(batches):
            texts = encode_utf8(chunk["text"])
            words = TokenizedTexts(texts)
            removed_spans = [[] for _ in texts]
            for row in np.flatnonzero(chunk["starts"].is_valid()):
                starts = chunk["starts"][row].values.to_numpy()
                merged_spans = np.array(
                    repeats.merge_spans(starts, starts + self.window)
                )
                word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
                byte_offsets = np.append(
                    word_starts - words.text_starts[row], len(texts[row])
                )
                texts[row] = repeats.remove_spans(
                    texts[row], *byte_offsets[merged_spans]
                )
                removed_spans[row] = list(zip(*merged_spans.tolist()))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].cast(pa.int64()),
                    "text": pa.array(texts, pa.string()),
                    "n_words": words.counts,
                    "removed": pa.array(removed_spans, repeats.SPANS_TYPE),
                }
            )


def _collect_starts_by_document(df: DataFrame) -> DataFrame:
    """Collect the distinct `start` positions of each document.

    Using a set bounds the array size by the text length, however often the row is duplicated.
    """
    return df.groupBy("doc_key").agg(F.collect_set("start").alias("starts"))


@staged
def _repeated_windows(texts: DataFrame, anchoring: _AnchorSampler) -> DataFrame:
    """Return each `doc_key` with the `starts` of windows also found in a lower-`rank` document."""
    anchors_df = repeats.sort_deterministically(texts.drop("rank")).mapInArrow(
        anchoring.anchors, f"anchor long, doc_key long, start int, {repeats.FLAGS_DDL}"
    )
    shared_anchors_df = materialize(
        _collect_starts_by_document(repeats.find_duplicate_rows(anchors_df, ["anchor"]))
    )
    windows_df = repeats.sort_deterministically(
        texts.join(shared_anchors_df, "doc_key")
    ).mapInArrow(
        anchoring.extensions,
        "high long, low long, rank long, doc_key long, start int, salt int",
    )
    min_rank = F.min("rank").over(Window.partitionBy("high", "low", "salt"))
    duplicates_df = windows_df.withColumn("earliest", min_rank).where(
        "salt != 0 OR rank > earliest"
    )
    return _collect_starts_by_document(
        duplicates_df.withColumn("doc_key", F.coalesce("doc_key", "rank"))
    )


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared verbatim against the original input. A larger
    `period` samples fewer but shorter anchors and doesn't affect the result.

    Returns one row per input row with `doc_id`, the remaining `text`, the input's `n_words`, and
    the `removed` spans as zero-based, end-exclusive word positions. Removing a word also removes
    its trailing whitespace. Null texts are returned as empty strings. Repeats within a document
    are kept, and rows that share an ID are not deduplicated against each other. Rows with a null
    ID rank after all rows with an ID.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be from 1 to the length of a window")
    sampler = _AnchorSampler(window, period)
    texts_df = to_keyed_rows(docs_df).drop("row")
    ranked_df = texts_df.select("doc_key", "text", doc_key().alias("rank"))
    return texts_df.join(
        _repeated_windows(ranked_df, sampler), "doc_key", "left"
    ).mapInArrow(
        sampler.removals,
        f"doc_id long, text string, n_words long, removed {repeats.SPANS_DDL}",
    )
