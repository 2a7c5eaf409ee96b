"""Exact deduplication of long repeated byte strings using suffix arrays.

Equal substrings are adjacent in a suffix array and have a long common prefix. `collection_bwt`
needs one round per byte of the longest text to build that array, so it is run on short, overlapping
segments rather than whole documents, sharded so that all occurrences of a string are co-located:

1. Each *window*, a substring of the minimum length, selects an *anchor* within itself based only on
   its content (a minimizer). A *segment* is a run of windows that select the same anchor.
2. Equal windows fall in segments with equal anchors, so the anchor is the partition key. A segment
   with a unique anchor can't contain a duplicate.
3. Identical segments are duplicates in their entirety. Only one representative is sent to the
   shard, and only if there is a different segment to compare it with. Within the shard, the anchor
   is replaced by a short ID, which saves one round per byte removed.
4. If an anchor has too many distinct segments for one shard, they are split into single windows,
   each acting as its own anchor. The same applies to an anchor that overlaps itself in periodic
   text, since it starts a new segment of a few windows in every period.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger import files
from streetledger.llm import repeats
from streetledger.llm.collection_bwt import build_suffix_array
from streetledger.llm.documents import to_keyed_rows
from streetledger.llm.staging import staged
from streetledger.llm.words import (
    BYTE_MASKS,
    CHUNK_BYTES,
    Batches,
    chunk_batches,
    splitmix64,
    encode_utf8,
)
from streetledger.plans.relational import skew_join, union_all
from streetledger.plans.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

WINDOWS_PER_SCAN = 1 << 15
SEGMENTS_PER_SHARD = 4096
MAX_VARIANTS = 512
# This byte never occurs in UTF-8. Followed by two more bytes, it forms a shard-local anchor ID.
NAME_MARK, NAME_BYTES = 0xFE, 3
LOCATION_COLUMNS = ["anchor", "lead", "doc_key", "start", "end"]
SEGMENTS_DDL = (
    "anchor long, lead int, is_periodic boolean, high long, low long, doc_key long, "
    f"start int, end int, {repeats.FLAGS_DDL}"
)


def _select_anchors(
    data: bytes, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the anchor changes, and the new anchors' offsets.

    Each window selects the candidate anchor with the smallest prefix hash, the leftmost on ties.
    """
    n_candidates = window - anchor + 1
    n_windows = len(data) - window + 1
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    window_starts = [np.empty(0, int)]
    anchor_starts = [np.empty(0, int)]
    prev_minimizer = -1
    for scan_start in range(0, n_windows, WINDOWS_PER_SCAN):
        prefixes = uint64_view[
            scan_start : min(scan_start + WINDOWS_PER_SCAN, n_windows)
            + n_candidates
            - 1
        ]
        min_hashes = splitmix64(prefixes & BYTE_MASKS[min(anchor, 8)]) << np.uint64(32)
        min_hashes |= np.arange(len(prefixes), dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        minimizers = min_hashes.astype(np.uint32).astype(int) + scan_start
        change_points = np.flatnonzero(np.diff(minimizers, prepend=prev_minimizer))
        window_starts.append(change_points + scan_start)
        anchor_starts.append(minimizers[change_points])
        prev_minimizer = minimizers[-1]
    return np.concatenate(window_starts), np.concatenate(anchor_starts)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 128-bit hash of each span as two 64-bit halves."""
    spans = zip(starts.tolist(), ends.tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()


def _split_into_segments(
    window: int, anchor: int, keys: list[str], batches: Batches
) -> Batches:
    """Split texts into segments and flag duplicates by `keys`.

    The input `start` column is each text's byte offset within its document.
    """
    for chunk in chunk_batches(
        batches, CHUNK_BYTES if anchor < window else CHUNK_BYTES // 8
    ):
        texts = encode_utf8(chunk["text"])
        data = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        change_points, anchor_starts = _select_anchors(data, window, anchor)
        window_ends = np.maximum(bounds[:-1], bounds[1:] - window + 1)
        splits = np.sort(np.concatenate([change_points, bounds, window_ends]))
        text_indices = np.searchsorted(bounds[:-1], splits[:-1], side="right") - 1
        is_segment = (splits[:-1] < splits[1:]) & (
            splits[:-1] < window_ends[text_indices]
        )
        starts = splits[:-1][is_segment]
        ends = splits[1:][is_segment] + window - 1
        text_indices = text_indices[is_segment]
        anchor_starts = anchor_starts[
            np.searchsorted(change_points, starts, side="right") - 1
        ]
        shift = (chunk["start"].to_numpy() - bounds[:-1])[text_indices]
        high, low = _hash_spans(data, starts, ends)
        anchor_hashes = (
            high
            if anchor == window
            else _hash_spans(data, anchor_starts, anchor_starts + anchor)[0]
        )
        columns = {
            "anchor": anchor_hashes,
            "lead": (anchor_starts - starts).astype(np.int32),
            "is_periodic": (np.diff(anchor_hashes, prepend=0) == 0)
            & (np.diff(text_indices, prepend=-1) == 0),
            "high": high,
            "low": low,
            "doc_key": chunk["doc_key"].to_numpy()[text_indices],
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
        yield repeats.flag_duplicates(columns, keys)


def _find_duplicate_segments(
    texts: DataFrame, window: int, anchor: int, keys: list[str]
) -> DataFrame:
    split_fn = partial(_split_into_segments, window, anchor, keys)
    texts = repeats.sort_deterministically(texts)
    segments_df = texts.select("doc_key", "start", "text").mapInArrow(
        split_fn, SEGMENTS_DDL
    )
    return repeats.find_duplicate_rows(segments_df, keys)


def _batch_into_shards(anchor: int, batches: Batches) -> Iterator[list[dict]]:
    """Batch segments into shards, replacing each anchor with a short ID.

    The input must be sorted by anchor. Segments with the same anchor stay in the same shard.
    """
    shard = []
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for _, variants in groupby(segments, itemgetter("anchor")):
        if len(shard) >= 2 * SEGMENTS_PER_SHARD:
            yield shard
            shard = []
        anchor_id = bytes([NAME_MARK, *divmod(len(shard), NAME_MARK)])
        for segment in variants:
            text = segment["text"]
            anchor_offset = segment["lead"]
            shard.append(
                segment
                | {
                    "text": text[:anchor_offset]
                    + anchor_id
                    + text[anchor_offset + anchor :]
                }
            )
    if shard:
        yield shard


def _compare_adjacent_suffixes(
    window: int, anchor: int, folder: str, batches: Batches
) -> Batches:
    """Yield the spans of windows whose suffix shares a full window with an adjacent suffix."""
    encoded_window = window - anchor + NAME_BYTES
    for shard in _batch_into_shards(anchor, batches):
        suffixes = build_suffix_array(
            [segment["text"] for segment in shard], encoded_window, folder
        )
        matches = np.flatnonzero(suffixes.lcp == encoded_window)
        if len(matches):
            matches = np.concatenate([matches - 1, matches])
            # Segments are shorter than two windows, so this stride keeps their spans from merging.
            positions = (
                suffixes.text_no[matches].astype(int) * 2 * window
                + suffixes.offset[matches]
            )
            starts, ends = repeats.merge_spans(positions, positions + window)
            segment_indices, offsets = np.divmod(starts, 2 * window)
            doc_keys, segment_starts = np.array(
                [itemgetter("doc_key", "start")(shard[i]) for i in segment_indices]
            ).T
            span_bounds = (
                segment_starts + offsets,
                segment_starts + offsets + ends - starts,
            )
            yield pa.record_batch(
                [doc_keys, *np.array(span_bounds, np.int32)],
                ["doc_key", "start", "end"],
            )


def _join_segment_text(segments_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's `text`, joining each document once regardless of its segment count."""
    doc_segments_df = segments_df.groupBy("doc_key").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    segments_with_text = F.transform(
        "pieces",
        lambda segment: segment.withField(
            "text", F.substring("text", segment.start + 1, segment.end - segment.start)
        ),
    )
    return skew_join(texts, doc_segments_df, "doc_key").select(
        F.inline(segments_with_text)
    )


@staged
def _repeated_spans(texts: DataFrame, window: int, max_variants: int) -> DataFrame:
    """Return each `doc_key` with the possibly overlapping `spans` of its repeated windows."""
    full_texts_df = texts.withColumn("start", F.lit(0))
    anchor = window // 2 + 1
    segments_df = materialize(
        _find_duplicate_segments(full_texts_df, window, anchor, ["anchor"])
    )
    location_aggs = [F.first(name).alias(name) for name in LOCATION_COLUMNS]
    summary_aggs = F.count("*").alias("copies"), F.max("is_periodic").alias(
        "is_periodic"
    )
    variants_df = materialize(
        segments_df.groupBy("high", "low").agg(*summary_aggs, *location_aggs)
    )
    duplicate_hashes_df = variants_df.filter("copies > 1").select("high", "low")
    fits_in_shard = (F.count("*") <= max_variants) & ~F.max("is_periodic")
    candidate_anchors_df = (
        variants_df.groupBy("anchor")
        .agg(
            fits_in_shard.alias("fits"),
            F.expr("count(*) > 1 AND min(copies) = 1").alias("is_contested"),
        )
        .filter("is_contested")
        .select("anchor", "fits")
    )
    candidates_df = skew_join(
        variants_df.select(*LOCATION_COLUMNS, "copies"), candidate_anchors_df, "anchor"
    )
    candidates_df, metrics = materialize_with_metrics(
        _join_segment_text(candidates_df, texts), fit=F.count_if("fits")
    )

    folder = files.make_folder(
        texts.sparkSession, new_scratch_path(texts.sparkSession, "rounds")
    )
    # Duplicate input rows each produce the same segments, which would overfill their shards.
    deduplicated_df = candidates_df.filter("fits AND copies > 1").distinct()
    sharded_df = candidates_df.filter("fits AND copies = 1").union(deduplicated_df)
    sharded_df = sharded_df.repartition(
        metrics["fit"] // SEGMENTS_PER_SHARD + 1, "anchor"
    )
    match_dfs = (
        sharded_df.sortWithinPartitions("anchor").mapInArrow(
            partial(_compare_adjacent_suffixes, window, anchor, folder),
            "doc_key long, start int, end int",
        ),
        skew_join(segments_df, duplicate_hashes_df, ["high", "low"], "left_semi"),
        _find_duplicate_segments(
            candidates_df.filter("NOT fits"), window, window, ["high", "low"]
        ),
    )
    spans_df = union_all(
        materialize(df.select("doc_key", "start", "end")) for df in match_dfs
    )
    return spans_df.groupBy("doc_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_span_bytes(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches):
        texts = encode_utf8(chunk["text"])
        n_bytes = np.array([len(text) for text in texts])
        removed_spans = [[] for _ in texts]
        for row in np.flatnonzero(chunk["spans"].is_valid()):
            spans = map(np.asarray, chunk["spans"][row].values.flatten())
            merged_spans = np.array(repeats.merge_spans(*spans))
            texts[row], removed_spans[row] = repeats.remove_spans(
                texts[row], *merged_spans
            ), list(zip(*merged_spans.tolist()))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "kept": pa.array(texts, pa.binary()),
                "n_bytes": n_bytes,
                "removed": pa.array(removed_spans, repeats.SPANS_TYPE),
            }
        )


def remove_repeated_bytes(
    docs_df: DataFrame, min_bytes: int = 200, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. `max_variants` limits the number of distinct segments
    per anchor in a shard and doesn't affect the result.

    Returns one row per input row with `doc_id`, the `kept` bytes (which may contain partial
    characters), the input's `n_bytes`, and the maximal `removed` spans as zero-based, end-exclusive
    offsets. Null texts are treated as empty. A duplicate row counts as another occurrence, and IDs
    may be null.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    texts_df = to_keyed_rows(docs_df).select(
        "doc_id", "doc_key", F.col("text").cast("binary")
    )
    spans_df = _repeated_spans(texts_df.drop("doc_id"), min_bytes, max_variants)
    return texts_df.join(spans_df, "doc_key", "left").mapInArrow(
        _remove_span_bytes,
        f"doc_id long, kept binary, n_bytes long, removed {repeats.SPANS_DDL}",
    )
