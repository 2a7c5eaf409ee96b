"""Benchmark decontamination: detect documents that leak benchmark items using LSA retrieval.

The benchmark is processed in blocks of bounded size. For each block, a randomised SVD of the TF-IDF
vectors of its passages and all corpus passages gives a latent space over the block's terms; other
terms can't increase a passage's similarity to an item and only contribute to its norm. Each corpus
passage is projected into that space map-side, and candidates with high cosine similarity to an item
are verified word by word. A verbatim quote may cover too little of its item to score highly, so the
same pass also looks up exact n-gram matches by hash. The corpus text is never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.llm.documents import to_keyed_rows, sanitize_text, drop_rejected_rows
from streetledger.llm.passages import (
    N_TERMS,
    SEPARATORS,
    Passages,
    compute_idf,
    split_normalized_words,
    get_term_ids,
)
from streetledger.llm.randomized_svd import randomized_svd
from streetledger.llm.staging import staged
from streetledger.llm.words import Batches, chunk_batches, concat_ranges
from streetledger.plans.relational import union_all
from streetledger.plans.scratch import materialize, materialize_with_metrics

TILE_ROWS = 128
LEAKS_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
LEAKS_DDL = (
    "doc_key long, item_id long, cosine double, overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and search parameters for leak detection.

    The *overlap* is the IDF-weighted fraction of an item in its longest common subsequence with the
    text. A text leaks an item if the overlap is at least `copy_overlap`, or at least
    `paraphrase_overlap` when the text also contains `answer_share` of the answer, in any order.
    An exact match of `quote_words` consecutive words is a leak regardless of overlap. Items shorter
    than `min_item_words` are skipped because their matches are indistinguishable from chance.

    Corpus passages are `passage_words` long. Longer items are split into parts of twice that length
    and searched about `block_parts` at a time. The latent space has `rank` dimensions and is fitted
    on those parts and every corpus passage. Passages that reach `min_cosine` are verified. A part
    shorter than a passage is diluted by the surrounding words, so its threshold is scaled by the
    square root of the length ratio.
    """

    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.55
    answer_share: float = 0.7
    min_item_words: int = 6
    passage_words: int = 32
    block_parts: int = 2048
    rank: int = 192
    min_cosine: float = 0.3
    quote_words: int = 13

    def __post_init__(self):
        # Parts overlap by `passage_words`, so a longer quote might not fit in any single part.
        if not 1 <= self.quote_words <= self.passage_words + 1:
            raise ValueError("quote_words is from 1 to passage_words + 1")


class _BenchmarkIndex(NamedTuple):
    """Search index for one block of benchmark item parts.

    Term `t` adds `term_vectors[columns[t]]` to a passage's vector. `runs` maps each n-gram length
    to the sorted n-gram hashes used for exact matching and the part index of each hash.
    """

    idf: np.ndarray
    columns: np.ndarray
    term_vectors: np.ndarray
    part_vectors: np.ndarray
    item_ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    runs: dict[int, tuple[np.ndarray, np.ndarray]]


def _split_benchmark_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Split each item into overlapping parts (`item_id`, `text`, `answer`) that cover it fully."""
    separators = f"[{re.escape(SEPARATORS.decode())}]+"
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.array_remove(F.split(sanitize_text(), separators), "").alias("words"),
        answer.alias("answer"),
    ).filter(F.size("words") >= max(1, settings.min_item_words))
    length = 2 * settings.passage_words
    last_start = F.greatest(F.size("words") - length + 1, F.lit(1))
    starts = F.array_append(
        F.sequence(F.lit(1), last_start, F.lit(settings.passage_words)), last_start
    )
    parts = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    return items.select("item_id", F.explode(parts).alias("text"), "answer").distinct()


def _build_tfidf_rows(
    shared: Broadcast, passage_words: int, scale: float, batches: Batches
) -> Batches:
    """Yield the sparse TF-IDF vector of each part and passage, restricted to the indexed terms.

    Before that restriction, vectors have norm 1 for `is_part` rows and norm `scale` otherwise.
    """
    idf, columns = shared.value

    def vectorize(
        texts: pa.Array, block_words: int, target_norm: float
    ) -> pa.RecordBatch:
        passages, terms, weights, norms = Passages(texts, block_words).tf_idf(idf)
        col_indices = columns.take(terms)
        indexed = np.flatnonzero(col_indices > 0)
        passages, col_indices, weights = (
            arr.take(indexed) for arr in (passages, col_indices, weights)
        )
        offsets = np.searchsorted(passages, np.arange(len(norms) + 1)).astype(np.int32)
        values = (target_norm * weights / norms[passages]).astype(np.float32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, arr) for arr in (col_indices, values)
        ]
        return pa.record_batch(list_arrays, ["columns", "values"])

    for chunk in chunk_batches(batches):
        for is_part, *args in (True, passage_words, 1.0), (
            False,
            passage_words // 2,
            scale,
        ):
            if len(texts := chunk["text"].filter(pc.equal(chunk["is_part"], is_part))):
                yield vectorize(texts, *args)


def _project_passages(
    passages: Passages, columns: np.ndarray, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Project passages into the latent space, yielding `TILE_ROWS` vectors at a time."""
    for start in range(0, len(passages.owners), TILE_ROWS):
        first_blocks = passages.first_blocks[start : start + TILE_ROWS]
        terms = passages.blocks[first_blocks[0] : first_blocks[-1] + 2]
        # Sorting groups the unindexed terms together, so positions with only those can be skipped.
        col_indices = np.sort(columns.take(terms)).T
        block_vectors = np.zeros((len(terms), vectors.shape[1]), vectors.dtype)
        for indices in col_indices[col_indices.any(axis=1)]:
            block_vectors += vectors.take(indices, axis=0)
        yield block_vectors[first_blocks - first_blocks[0]] + block_vectors[
            first_blocks - first_blocks[0] + 1
        ]


def _build_ngram_index(
    parts: Passages, quote_words: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build `_BenchmarkIndex.runs`. A part shorter than `quote_words` must match in full."""
    lengths = np.minimum(np.diff(parts.bounds), quote_words)
    ngram_index = {}
    for length in np.unique(lengths).tolist():
        part_indices, hashes = parts.runs(length)
        mask = lengths[part_indices] == length
        ngram_index[length] = (
            np.sort(hashes[mask]),
            part_indices[mask][np.argsort(hashes[mask])],
        )
    return ngram_index


def _build_index(
    block: DataFrame,
    corpus: DataFrame,
    n_passages: int,
    idf: np.ndarray,
    settings: LeakSettings,
) -> _BenchmarkIndex:
    items = block.toArrow().sort_by([(name, "ascending") for name in block.columns])
    parts = Passages(items["text"], settings.passage_words)
    terms = np.union1d(0, parts.blocks)
    columns = np.zeros(N_TERMS, np.int32)
    columns[terms] = np.arange(len(terms))

    # Scale the corpus to the same total weight as the items, so that neither dominates the SVD.
    shared = block.sparkSession.sparkContext.broadcast((idf, columns))
    scale = min(1.0, len(items) / max(1, n_passages)) ** 0.5
    texts = union_all(
        df.select("text", F.lit(df is block).alias("is_part")) for df in (block, corpus)
    )
    to_rows = partial(_build_tfidf_rows, shared, settings.passage_words, scale)
    components = randomized_svd(texts, len(terms), settings.rank, to_rows=to_rows)[1]
    term_vectors = components * idf[terms, None]
    shared.destroy()

    # Normalise cosines by each part's self-similarity, so that they don't depend on how much of
    # the part the projection preserves.
    latent = (
        np.vstack(list(_project_passages(parts, columns, term_vectors)))
        / parts.tf_idf(idf)[3][:, None]
    )
    part_vectors = latent / np.square(latent).sum(axis=1, keepdims=True).clip(1e-12)
    words = np.split(parts.hashes, parts.bounds[1:-1])
    answer_words = split_normalized_words(items["answer"])
    answers = [
        answer if len(answer) else part[-max(1, len(part) // 4) :]
        for part, answer in zip(
            words, np.split(answer_words.hashes(), answer_words.bounds[1:-1])
        )
    ]
    part_vectors = np.ascontiguousarray(part_vectors.T, np.float32)
    item_ids = items["item_id"].to_pylist()
    ngram_index = _build_ngram_index(parts, settings.quote_words)
    return _BenchmarkIndex(
        idf, columns, term_vectors, part_vectors, item_ids, words, answers, ngram_index
    )


def _find_exact_matches(
    passages: Passages, index: _BenchmarkIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of passages where exact matches start, and the matched parts."""
    pairs = []
    for length, (part_hashes, part_indices) in index.runs.items():
        passage_indices, hashes = passages.runs(length)
        hits = np.flatnonzero(pc.is_in(hashes, pa.array(part_hashes)))
        starts, ends = (
            np.searchsorted(part_hashes, hashes[hits], side)
            for side in ("left", "right")
        )
        parts = part_indices[
            np.repeat(starts, ends - starts) + concat_ranges(ends - starts)
        ]
        pairs.append(
            np.repeat(passage_indices[hits], ends - starts) * len(index.words) + parts
        )
    return np.divmod(np.unique(np.concatenate(pairs)), len(index.words))


def weighted_lcs(matches: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum weight of a common subsequence, given a match matrix and row weights."""
    best = np.zeros(matches.shape[1] + 1)
    for gains in (matches * weights[:, None])[matches.any(axis=1)]:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gains))
    return float(best[-1])


def _verify_candidate(
    text: np.ndarray,
    start: int,
    part: int,
    is_exact: bool,
    index: _BenchmarkIndex,
    settings: LeakSettings,
) -> tuple[float, bool] | None:
    """Return `(overlap, has_answer)` if the text around a passage leaks the part, else None."""
    words = index.words[part]
    answer = index.answers[part]
    lo = max(0, start - len(words))
    hi = start + settings.passage_words + len(words)
    matches = words[:, None] == text[lo:hi]
    weights = index.idf[get_term_ids(words)].astype(float)
    weights /= weights.sum()
    min_overlap = min(settings.paraphrase_overlap, settings.copy_overlap)
    if not is_exact and weights @ matches.any(axis=1) < min_overlap - 1e-6:
        return None
    overlap = round(weighted_lcs(matches, weights), 6)
    in_window = np.isin(answer, text[lo : hi + len(answer)])
    has_answer = (
        np.average(in_window, weights=index.idf[get_term_ids(answer)])
        >= settings.answer_share
    )
    threshold = settings.paraphrase_overlap if has_answer else settings.copy_overlap
    return (overlap, bool(has_answer)) if is_exact or overlap >= threshold else None


def _search_index(
    shared: Broadcast, settings: LeakSettings, batches: Batches
) -> Batches:
    index = _BenchmarkIndex(*shared.value)
    length_ratios = np.minimum(
        1, [len(words) / settings.passage_words for words in index.words]
    )
    min_cosines = (settings.min_cosine * np.sqrt(length_ratios)).astype(np.float32)
    for chunk in chunk_batches(batches):
        passages = Passages(chunk["text"], settings.passage_words // 2)
        keys = chunk["doc_key"]
        norms, leaks = passages.tf_idf(index.idf)[3].astype(np.float32), []
        tiles = _project_passages(passages, index.columns, index.term_vectors)
        exact_passages, exact_parts = _find_exact_matches(passages, index)
        for offset, vectors in zip(range(0, len(norms), TILE_ROWS), tiles):
            cosines = (
                vectors / norms[offset : offset + TILE_ROWS, None] @ index.part_vectors
            )
            is_exact = np.zeros(cosines.shape, bool)
            in_tile = slice(
                *np.searchsorted(exact_passages, [offset, offset + TILE_ROWS])
            )
            is_exact[exact_passages[in_tile] - offset, exact_parts[in_tile]] = True
            candidates = np.flatnonzero(is_exact | (cosines >= min_cosines))
            for row, part in zip(*np.divmod(candidates, cosines.shape[1])):
                doc_index = passages.owners[offset + row]
                start = passages.starts[offset + row]
                text = passages.words_of(doc_index)
                if result := _verify_candidate(
                    text, start, part, is_exact[row, part], index, settings
                ):
                    cosine = round(float(cosines[row, part]), 2)
                    leaks.append(
                        (keys[doc_index].as_py(), index.item_ids[part], cosine, *result)
                    )
        if leaks:
            yield pa.record_batch(
                [list(column) for column in zip(*leaks)], LEAKS_SCHEMA
            )


@staged
def _leaks(rows: DataFrame, benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    spark = rows.sparkSession
    texts = rows.select("doc_key", "text")
    idf, n_passages = compute_idf(texts, settings.passage_words // 2)
    parts, metrics = materialize_with_metrics(
        _split_benchmark_items(benchmark, settings), n=F.count("*")
    )
    block_col = F.pmod(F.xxhash64("text"), metrics["n"] // settings.block_parts + 1)
    leak_dfs = [spark.createDataFrame(LEAKS_SCHEMA.empty_table())]
    for (block_id,) in parts.select(block_col).distinct().collect():
        block = parts.filter(block_col == block_id)
        index = _build_index(block, texts, n_passages, idf, settings)
        shared = spark.sparkContext.broadcast(tuple(index))
        leak_dfs.append(
            materialize(
                texts.mapInArrow(partial(_search_index, shared, settings), LEAKS_DDL)
            )
        )
        shared.destroy()
    max_aggs = [F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")]
    return union_all(leak_dfs).groupBy("doc_key", "item_id").agg(*max_aggs)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find the items (`item_id`, `text`, optional `answer`) leaked by documents (`doc_id`, `text`).

    Returns `doc_key`, `item_id`, and the maximum `cosine`, `overlap` and `has_answer` per pair.
    Matching ignores case and ASCII punctuation. If an item has no answer, its last quarter is used
    instead. Null and empty texts never match, and duplicate rows produce a single pair.
    """
    return _leaks(to_keyed_rows(docs), benchmark, settings)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` leaked and the maximum `overlap` for each row."""
    rows = to_keyed_rows(docs)
    leaks = _leaks(rows, benchmark, settings).groupBy("doc_key")
    leaks = leaks.agg(F.count("*").alias("n_items"), F.max("overlap").alias("overlap"))
    rows = rows.select("doc_id", "doc_key").join(leaks, "doc_key", "left")
    rows = rows.fillna(0, ["n_items", "overlap"])
    return rows.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "overlap"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows of `docs` that leak a benchmark item, preserving all columns."""
    rows = to_keyed_rows(docs)
    return drop_rejected_rows(rows, _leaks(rows, benchmark, settings))
