"""Helpers shared by both exact deduplication methods: finding duplicate keys and removing spans.

Keys can be heavily skewed (one passage may appear in a third of all documents), so a shuffle must
never send all rows of a key to one partition. Duplicates are therefore flagged within each chunk of
text first. Only a key's first row in each chunk needs to be compared across chunks; the remaining
rows are salted to spread them across partitions.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetledger.llm.words import splitmix64

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
SPANS_DDL = "array<struct<start:int,end:int>>"
FLAGS_DDL = "salt int, is_repeated boolean"


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same chunks and salts."""
    return texts.sortWithinPartitions("doc_key")


def compute_salts(
    is_resolved: np.ndarray, doc_keys: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return an odd, position-dependent salt for rows resolved within their chunk, otherwise 0."""
    position_hashes = splitmix64(doc_keys.view(np.uint64)) + starts.astype(
        np.uint64
    ) * np.uint64(2)
    return (position_hashes.astype(np.int32) | 1) * is_resolved


def flag_duplicates(
    columns: Mapping[str, np.ndarray], keys: Sequence[str]
) -> pa.RecordBatch:
    """Add `salt` and `is_repeated` to a chunk's rows, which must have `doc_key` and `start`."""
    keys_pdf = pd.DataFrame({key: columns[key] for key in keys}, copy=False)
    is_later_occurrence = keys_pdf.duplicated().to_numpy()
    is_repeated = is_later_occurrence | keys_pdf.duplicated(keep="last").to_numpy()
    salt = compute_salts(is_later_occurrence, columns["doc_key"], columns["start"])
    return pa.record_batch({**columns, "salt": salt, "is_repeated": is_repeated})


def find_duplicate_rows(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows from `flag_duplicates` whose keys occur more than once in the whole table."""
    n_chunks = F.count("*").over(Window.partitionBy(*keys, "salt"))
    rows = flagged.withColumn("is_repeated", F.col("is_repeated") | (n_chunks > 1))
    return rows.where("is_repeated").drop("salt", "is_repeated")


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint ones. Needs at least one span."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def remove_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Return `data` with the given spans removed. The spans must be sorted and disjoint."""
    retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    return b"".join(data[start:end] for start, end in retained_ranges)
