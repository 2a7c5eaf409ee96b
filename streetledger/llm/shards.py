"""Utilities for packing many small numeric records into a few binary rows for shuffling.

Per-row shuffle overhead far exceeds the cost of the two or three numbers in an n-gram. A packed row
has a `shard` column and one binary column per field, holding all of a batch's records for that
shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from streetledger.llm.words import Batches

SHARD_RECORDS = 1 << 18
RECORDS_PER_TASK = 1 << 22

Records = dict[str, np.ndarray]


def get_num_shards(n_records: int) -> int:
    """Return the number of shards needed for each shard to fit in a task's memory."""
    return n_records // SHARD_RECORDS + 1


def get_num_tasks(spark: SparkSession, n_records: int) -> int:
    """Return a task count based on the record count and the available cores.

    The count is kept low because each task has a fixed Python overhead.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return max(min(n_cores, get_num_shards(n_records)), n_records // RECORDS_PER_TASK)


def coalesce_small_files(df: DataFrame, n_records: int) -> DataFrame:
    """Coalesce a table of many small files to the partition count from `get_num_tasks`."""
    return df.coalesce(get_num_tasks(df.sparkSession, n_records))


def group_by_shard(packed_df: DataFrame, n_shards: int) -> GroupedData:
    """Group packed rows by shard, sizing the partition count by the shard and core counts."""
    n_tasks = min(
        n_shards, get_num_tasks(packed_df.sparkSession, n_shards * SHARD_RECORDS)
    )
    return packed_df.repartition(n_tasks, "shard").groupBy("shard")


def packed_schema(*fields: str) -> str:
    """Return the DDL schema for packed rows with the given fields."""
    return ", ".join(["shard int", *(f"{field} binary" for field in fields)])


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition `keys`, which are 63-bit hashes, and return the shard ID of each."""
    return ((keys >> 31) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def pack(records: Records, keys: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Partition records by `keys` and pack them into one row per non-empty shard."""
    shard_ids = assign_shards(keys, n_shards)
    sort_order = np.argsort(shard_ids, kind="stable")
    shard_sizes = np.bincount(shard_ids)
    nonempty_ids = np.flatnonzero(shard_sizes).astype(np.int32)
    bounds = np.append(0, np.cumsum(shard_sizes[nonempty_ids]))
    columns = {"shard": nonempty_ids}
    for field, values in records.items():
        offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(values[sort_order])]
        columns[field] = pa.Array.from_buffers(pa.binary(), len(nonempty_ids), buffers)
    return pa.record_batch(columns)


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Unpack a binary column of packed rows into a flat array, skipping nulls."""
    return np.frombuffer(
        b"".join(row.as_buffer() for row in column if row.is_valid), dtype
    )


def compress(values: np.ndarray) -> bytes:
    """Split a numeric array into byte planes (byte shuffle) and compress it with Zstandard."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(byte_planes), level=1)


def decompress(blob: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of `compress` back into a numeric array."""
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        zstandard.decompress(blob.as_buffer()), np.uint8
    ).reshape(itemsize, -1)
    return np.stack(list(byte_planes), axis=1).view(dtype).ravel()


def rebatch_records(chunks: Iterable[Records], size: int) -> Iterator[Records]:
    """Concatenate consecutive chunks, yielding a batch whenever a field reaches `size` values."""
    buffer, n_buffered = [], 0

    def flush() -> Records:
        records = {
            field: np.concatenate([chunk[field] for chunk in buffer])
            for field in buffer[0]
        }
        buffer.clear()
        return records

    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += max(map(len, chunk.values()))
        if n_buffered >= size:
            yield flush()
            n_buffered = 0
    if buffer:
        yield flush()


def unify_batch_schemas(*batches: pa.RecordBatch) -> Batches:
    """Promote batches to a common schema, filling missing fields with nulls."""
    return pa.concat_tables(
        map(pa.table, batches), promote_options="default"
    ).to_batches()


def split_by_shard(batches: Batches) -> Iterator[Batches]:
    """Yield one iterator of batches per shard. The input must be sorted by shard."""

    def iter_shard_slices() -> Batches:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield batch.slice(start, stop - start)

    return (
        group
        for _, group in groupby(
            iter_shard_slices(), lambda batch: batch["shard"][0].as_py()
        )
    )


def sum_by(records: Records, keys: Sequence[str]) -> Records:
    """Group records by the `keys` fields and sum all other fields."""
    value_fields = [field for field in records if field not in keys]
    grouped = pa.table(records).group_by(keys, use_threads=False)
    sums = grouped.aggregate([(field, "sum") for field in value_fields])
    sums = sums.rename_columns({f"{field}_sum": field for field in value_fields})
    return {field: sums[field].to_numpy() for field in records}
