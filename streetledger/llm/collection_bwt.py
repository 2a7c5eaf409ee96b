"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many texts.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Pass j inserts each text's
suffix of j bytes, stored as the symbol preceding that suffix and its longest common prefix (LCP)
with the previous suffix in sorted order. Each pass reads the previous pass's file sequentially and
writes a new one, holding one block in memory. The same scan computes the inputs of the next pass:
each new symbol's rank (its number of earlier occurrences), and the minimum LCP over the ranges to
its previous and next occurrence.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import IO, NamedTuple
from uuid import uuid4

import numpy as np

from streetledger.sources.task_files import resolve_uri

BLOCK_ENTRIES = 1 << 17
N_SYMBOLS = 256
NO_NEIGHBOUR = -1


class SuffixArray(NamedTuple):
    """A generalized suffix array: all suffixes in order, each with its LCP to its predecessor."""

    text_no: np.ndarray
    offset: np.ndarray
    lcp: np.ndarray


class _InsertionBatch(NamedTuple):
    """Entries to insert in one pass, sorted by `row`, with LCPs to the rows above and below."""

    row: np.ndarray
    symbol: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _merge_insertions(
    source: IO[bytes],
    target: IO[bytes],
    batch: _InsertionBatch,
    size: int,
    entry_dtype: np.dtype,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Copy `source` to `target` while inserting `batch`. Yield each block and its new-entry mask.

    Each entry is packed as `lcp << 8 | symbol`.
    """
    for start in range(0, size, BLOCK_ENTRIES):
        stop = min(start + BLOCK_ENTRIES, size)
        insert_slice = slice(*np.searchsorted(batch.row, [start, stop]))
        insert_rows = batch.row[insert_slice] - start
        block = np.empty(stop - start, entry_dtype)
        is_new = np.zeros(stop - start, bool)
        is_new[insert_rows] = True
        n_existing = len(block) - len(insert_rows)
        block[~is_new] = np.frombuffer(
            source.read(n_existing * entry_dtype.itemsize), entry_dtype
        )
        block[insert_rows] = batch.above[insert_slice] << 8 | batch.symbol[insert_slice]
        predecessor_slice = slice(*np.searchsorted(batch.row, [start - 1, stop - 1]))
        successor_rows = batch.row[predecessor_slice] + 1 - start
        block[successor_rows] = (
            batch.below[predecessor_slice] << 8 | block[successor_rows] & 0xFF
        )
        target.write(block)
        yield block, is_new


def _range_min_lcp(
    entries: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each row range (`lower`, `upper`].

    The ranges are passed in reverse order so that `reduceat` skips the gaps between them.
    """
    bounds = np.column_stack([lower, upper])[::-1].ravel() + 1
    return np.minimum.reduceat(entries, bounds)[-2::-2] >> 8


def _compute_ranks_and_lcps(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]], symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each new entry's rank and its LCPs to the previous and next entry with its symbol."""
    sentinel = len(symbols)
    rank, lcp_above, lcp_below = np.full((3, sentinel + 1), NO_NEIGHBOUR)
    # Per-symbol state carried across blocks: the occurrence count, the minimum LCP since the last
    # occurrence, and, if that occurrence was a new entry, its index (its `lcp_below` is pending).
    symbol_counts = np.zeros(N_SYMBOLS, int)
    running_min_lcp = np.full(N_SYMBOLS, NO_NEIGHBOUR)
    pending_entries = np.full(N_SYMBOLS, sentinel)
    n_processed = 0
    for block, is_new in blocks:
        bwt = block.astype(np.uint8)
        sorted_rows = np.argsort(bwt, kind="stable")
        bucket_starts = np.searchsorted(
            bwt, np.arange(N_SYMBOLS, dtype=np.uint8), sorter=sorted_rows
        )
        bucket_ends = np.append(bucket_starts[1:], len(block))
        present_symbols = np.flatnonzero(bucket_ends > bucket_starts)
        padded = np.append(block, np.full(2, np.iinfo(block.dtype).max, block.dtype))

        leading_min_lcp = _range_min_lcp(
            padded,
            np.full(len(present_symbols), -1),
            sorted_rows[bucket_starts[present_symbols]],
        )
        running_min_lcp[present_symbols] = np.minimum(
            running_min_lcp[present_symbols], leading_min_lcp
        )
        lcp_below[pending_entries[present_symbols]] = running_min_lcp[present_symbols]
        pending_entries[present_symbols] = sentinel

        sorted_positions = np.flatnonzero(is_new.take(sorted_rows))
        new_indices = np.arange(n_processed, n_processed + len(sorted_positions))
        n_processed = n_processed + len(sorted_positions)
        new_symbols = symbols[new_indices]
        positions = np.empty_like(sorted_positions)
        positions[np.argsort(new_symbols, kind="stable")] = sorted_positions
        rank[new_indices], lcp_above[new_indices] = (
            symbol_counts[new_symbols] + positions - bucket_starts[new_symbols],
            running_min_lcp[new_symbols],
        )
        has_neighbour = positions > bucket_starts[new_symbols]
        lcp_above[new_indices[has_neighbour]] = _range_min_lcp(
            padded,
            sorted_rows[positions[has_neighbour] - 1],
            sorted_rows[positions[has_neighbour]],
        )
        has_neighbour = positions + 1 < bucket_ends[new_symbols]
        lcp_below[new_indices[has_neighbour]] = _range_min_lcp(
            padded,
            sorted_rows[positions[has_neighbour]],
            sorted_rows[positions[has_neighbour] + 1],
        )
        pending_entries[new_symbols[~has_neighbour]] = new_indices[~has_neighbour]

        symbol_counts += bucket_ends - bucket_starts
        running_min_lcp = np.minimum(running_min_lcp, block.min() >> 8)
        block_end = np.full(len(present_symbols), len(block))
        running_min_lcp[present_symbols] = _range_min_lcp(
            padded, sorted_rows[bucket_ends[present_symbols] - 1], block_end
        )
    return rank, lcp_above, lcp_below


def _build_bwt_entries(
    symbols: np.ndarray, text_ends: np.ndarray, max_lcp: int, scratch_dir: str
) -> np.ndarray:
    """Build the packed entries for the texts in `symbols`, each of which is preceded by a 0."""
    file_system, root = resolve_uri(scratch_dir)
    path_prefix = f"{root}/bwt-{uuid4().hex}"
    entry_dtype = np.min_scalar_type(max_lcp << 8 | 0xFF)
    cursors = text_ends - 1
    zeros = np.zeros(len(text_ends), int)
    batch = _InsertionBatch(np.arange(len(text_ends)), symbols[cursors], zeros, zeros)
    bucket_sizes, size = np.zeros(N_SYMBOLS, int), 0
    bucket_sizes[0] = len(text_ends)
    file_system.open_output_stream(f"{path_prefix}-{size}", None).close()
    while len(cursors):
        previous_path = f"{path_prefix}-{size}"
        size = size + len(cursors)
        with (
            file_system.open_input_stream(previous_path, None) as source,
            file_system.open_output_stream(f"{path_prefix}-{size}", None) as target,
        ):
            rank, lcp_above, lcp_below = _compute_ranks_and_lcps(
                _merge_insertions(source, target, batch, size, entry_dtype),
                batch.symbol,
            )
        file_system.delete_file(previous_path)
        active_indices = np.argsort(batch.symbol, kind="stable")[
            np.sum(batch.symbol == 0) :
        ]
        first_symbols = batch.symbol[active_indices]
        cursors = cursors[active_indices] - 1
        bucket_sizes += np.bincount(first_symbols, minlength=N_SYMBOLS)
        batch = _InsertionBatch(
            (np.cumsum(bucket_sizes) - bucket_sizes)[first_symbols]
            + rank[active_indices],
            symbols[cursors],
            np.minimum(lcp_above[active_indices] + 1, max_lcp),
            np.minimum(lcp_below[active_indices] + 1, max_lcp),
        )
    with file_system.open_input_stream(f"{path_prefix}-{size}", None) as source:
        entries = np.frombuffer(source.read(), entry_dtype)
    file_system.delete_file(f"{path_prefix}-{size}")
    return entries


def build_suffix_array(
    texts: Sequence[bytes], max_lcp: int, scratch_dir: str
) -> SuffixArray:
    """Build the generalized suffix array of `texts`, including their empty suffixes.

    Texts must not contain the byte 0xFF, which never occurs in UTF-8. Ties between equal suffixes
    are broken by text index. LCPs stop at text boundaries and are capped at `max_lcp`. Temporary
    files are written to `scratch_dir` and deleted afterwards.
    """
    symbols = np.frombuffer(
        b"".join(b"\xff" + text for text in texts), np.uint8
    ) + np.uint8(1)
    lengths = np.array([len(text) for text in texts], int)
    entries = _build_bwt_entries(symbols, np.cumsum(lengths + 1), max_lcp, scratch_dir)

    # LF mapping: the k-th symbol in sorted order maps to row k, the suffix that starts with it.
    # Traverse each text backwards from its empty suffix, recording each row's text and offset.
    bwt = entries.astype(np.uint8)
    lf_mapping, text_no, offset = np.empty((3, len(entries)), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(entries), dtype=np.int32)
    rows = active_texts = np.arange(len(texts))
    for suffix_length in range(lengths.max(initial=0) + 1):
        text_no[rows], offset[rows] = (
            active_texts,
            lengths[active_texts] - suffix_length,
        )
        is_active = bwt[rows] > 0
        rows = lf_mapping[rows[is_active]]
        active_texts = active_texts[is_active]
    return SuffixArray(text_no, offset, entries >> 8)
