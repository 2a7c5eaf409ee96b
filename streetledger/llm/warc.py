"""Write web pages as dictionary-compressed WARC archives, and read them back.

Each task writes its own files and trains each file's dictionary on that file's first records,
so no data passes through the driver and every file is self-contained.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from streetledger import files
from streetledger.llm import warc_format
from streetledger.llm.documents import sanitize_text
from streetledger.llm.staging import staged
from streetledger.llm.words import CHUNK_BYTES, Batches
from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize
from streetledger.sources.task_files import resolve_uri

URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Payloads of at least `min_revisit_bytes` are deduplicated. The writer rolls over to a new file
    at `file_bytes`. Each file's dictionary is at most `dictionary_bytes` and is trained on the
    records in its first `sample_bytes`.
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 1 << 30
    dictionary_bytes: int = 112_640
    sample_bytes: int = 1 << 22
    level: int = 3


@staged
def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate's `page_id` with its digest and original, the page of smallest id."""
    digests = materialize(
        pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
        ).select("page_id", "url", F.sha2("payload", 256).alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where(F.col("n_pages") > 1)
    )
    duplicates = skew_join(digests, originals, "digest").where(
        "page_id > original.page_id"
    )
    revisit = F.struct("digest", "original.page_id", "original.url")
    return duplicates.groupBy("page_id").agg(F.min(revisit).alias("revisit"))


def _get_target_uri(page: dict) -> str:
    return quote(page["url"], URI_SAFE_CHARS) if page["url"] else "about:blank"


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{date} {page['page_id']} {_get_target_uri(page)} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["revisit"]
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = original is not None and original["digest"] == digest
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if not is_revisit:
        return warc_format.format_record(
            headers, HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _get_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(headers, HTTP_HEADER_TEMPLATE % len(payload))


def _take_records(records: Iterator[tuple], n_bytes: int) -> list[tuple]:
    """Consume records until their last fields, which hold the bytes, total about `n_bytes`."""
    chunk = []
    while n_bytes > 0 and (record := next(records, None)):
        chunk.append(record)
        n_bytes -= max(len(record[-1]), 64)
    return chunk


def _write_files(
    folder: str, date: str, settings: ArchiveSettings, batches: Batches
) -> Batches:
    """Write a partition's pages to archive files and yield their index entries.

    Each file is written to a hidden temporary path and then renamed. The final name depends on the
    partition and not the attempt, so a retried task overwrites the files of its earlier attempt.
    """
    task = TaskContext.get()
    file_system, root = resolve_uri(folder)
    slices = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = (page for rows in slices for page in rows.to_pylist())
    records = ((page["page_id"], _serialize_record(page, date)) for page in pages)
    for file_index, sample in enumerate(
        iter(lambda: _take_records(records, settings.sample_bytes), [])
    ):
        name = f"pages-{task.partitionId():05d}-{file_index:03d}.warc.zst"
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
        dictionary = warc_format.train_dictionary(
            [record for _, record in sample], settings.dictionary_bytes, settings.level
        )
        compressor = zstandard.ZstdCompressor(
            settings.level, dictionary, write_checksum=True
        )
        page_ids, offsets, lengths = [], [], []
        with file_system.open_output_stream(temp_path, None, CHUNK_BYTES) as file:
            size = (
                file.write(warc_format.build_dictionary_frame(dictionary))
                if dictionary
                else 0
            )
            for page_id, record in chain(sample, records):
                page_ids.append(page_id)
                offsets.append(size)
                lengths.append(file.write(compressor.compress(record)))
                size += lengths[-1]
                if size >= settings.file_bytes and len(page_ids) >= len(sample):
                    break
        file_system.move(temp_path, f"{root}/{name}")
        paths = pa.repeat(f"{folder}/{name}", len(page_ids))
        yield pa.record_batch([page_ids, paths, offsets, lengths], INDEX_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new or empty shared `folder`.

    Among pages with the same payload, the one with the smallest id is written as a `response` and
    the others as `revisit` records. Returns the index: `page_id`, `path`, and the `offset` and
    `length` of the record's frame.

    A null `html` becomes an empty payload, a null or empty URL becomes `about:blank`, and invalid
    URI characters are percent-encoded. A page without an id is always a response. Duplicate rows
    produce duplicate records. A file with too few records to train a dictionary is written without
    one.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    flagged_pages = pages.join(
        _revisits(pages, settings.min_revisit_bytes), "page_id", "left"
    )
    write_partition = partial(
        _write_files, files.make_folder(spark, folder), date, settings
    )
    return materialize(
        flagged_pages.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    )


def _record_to_row(headers: dict[str, str], block: bytes) -> tuple:
    if headers.get("content-type", "").startswith("application/http"):
        block = block.partition(2 * warc_format.CRLF)[2]
    page_id = int(headers["warc-page-id"]) if "warc-page-id" in headers else None
    fields = "warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"
    return page_id, *map(headers.get, fields), block


def _read_files(batches: Batches) -> Batches:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = resolve_uri(uri)
        with file_system.open_input_file(path) as file:
            rows = (
                _record_to_row(*record) for record in warc_format.read_archive(file)
            )
            while chunk := _take_records(rows, CHUNK_BYTES):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], RECORDS_SCHEMA
                )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every `.warc.zst` file in a folder."""
    listing = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.zst")
    return listing.select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Stream the records of the files in the `path` column of an index or of `list_archives`.

    Returns `page_id`, `record_id`, `record_type`, `url`, `refers_to_record` and the `payload`
    without its HTTP headers. A revisit's payload is empty. A corrupt file fails the read.
    """
    paths = materialize(archives.select("path").distinct())
    repartitioned = paths.repartition(max(1, paths.count()))
    return repartitioned.mapInArrow(_read_files, from_arrow_schema(RECORDS_SCHEMA))


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute payload sizes and digests for `read_archives` records, resolving revisits.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-256), `record_type` and `refers_to`,
    the page id of a revisit's response. A revisit takes its size, digest and `refers_to` from its
    response, so they are null if the response is missing.
    """
    payload_stats = materialize(
        records.withColumns(
            {"size": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)}
        ).drop("payload", "url")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = payload_stats.where(~is_revisit)
    targets = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "size",
        "digest",
    ).distinct()
    revisits = payload_stats.where(is_revisit).drop("size", "digest")
    resolved = skew_join(revisits, targets, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
