"""Executor-side functions for listing zip files and streaming XML out of them.

Spark's XML source can't read inside a zip file, so these functions do it on Arrow batches. They
are shipped to the executors along with the tasks.
"""

import io
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import IO
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from streetledger.sources.task_files import resolve_uri

BLOCK_BYTES = 1 << 20
BATCH_RECORDS = 10_000
# Members up to this size are buffered until they have been fully parsed and are known to be valid.
MAX_HELD_BYTES = 8 << 20
CORRUPTION_ERRORS = (expat.ExpatError, zipfile.BadZipFile, zlib.error, EOFError)

Batches = Iterable[pa.RecordBatch]


def _open_zip(stack: ExitStack, uri: str) -> zipfile.ZipFile:
    file_system, path = resolve_uri(uri)
    stream = stack.enter_context(file_system.open_input_file(path))
    if stream.size() < zipfile.sizeEndCentDir:
        raise zipfile.BadZipFile(f"{uri} is too short for a zip file")
    return stack.enter_context(zipfile.ZipFile(stream))


def list_members(tolerant: bool, volumes: Batches) -> Batches:
    """Expand (`file_name`, `volume`) to one row per member, reading only the central directory.

    An invalid zip file raises an error or, if `tolerant`, yields a row with a null member.
    """
    for row in (row for batch in volumes for row in batch.to_pylist()):
        try:
            with ExitStack() as stack:
                entries = _open_zip(stack, row["volume"]).infolist()
            names, sizes = [e.filename for e in entries], [e.file_size for e in entries]
        except zipfile.BadZipFile:
            if not tolerant:
                raise
            names, sizes = [None], [0]
        if names:
            columns = {
                name: pa.repeat(value, len(names)) for name, value in row.items()
            }
            columns |= {"member": pa.array(names, pa.string()), "size": sizes}
            yield pa.record_batch(columns | {"offset": np.cumsum(sizes) - sizes})


class _RecordBuffer:
    """Columnar buffer for the rows parsed from one batch of members."""

    def __init__(self, members: pa.RecordBatch):
        self.members = members
        self._clear()

    def _clear(self) -> None:
        self.indexes, self.numbers, self.malformed = [], [], []
        self.elements, self.pairs, self.ends = [], [], []

    def add_element(self, name: str, pairs: list[str]) -> None:
        """Buffer an element if it has attributes. `pairs` alternates their names and values."""
        if pairs:
            self.elements.append(name)
            self.pairs += pairs
            self.ends.append(len(self.pairs))

    def assign(self, member_index: int, record_offset: int) -> int:
        """Assign pending elements to a member after `record_offset`; return its record count."""
        n_pending = len(self.elements) - len(self.indexes)
        self.indexes += [member_index] * n_pending
        self.numbers += range(record_offset + 1, record_offset + n_pending + 1)
        self.malformed += [False] * n_pending
        return record_offset + n_pending

    def add_blank(self, member_index: int, is_malformed: bool) -> None:
        """Discard pending elements and add one placeholder row for their member."""
        del self.elements[len(self.indexes) :], self.ends[len(self.indexes) :]
        del self.pairs[self.ends[-1] if self.ends else 0 :]
        self.indexes.append(member_index)
        self.numbers.append(None)
        self.malformed.append(is_malformed)
        self.elements.append(None)
        self.ends.append(len(self.pairs))

    def flush(self, min_rows: int) -> Batches:
        """Yield the rows as one batch and clear the buffer, if there are at least `min_rows`."""
        if len(self.indexes) >= min_rows:
            pairs = pa.array(self.pairs, pa.string())
            offsets = np.array([0, *self.ends]) // 2
            attributes = pa.MapArray.from_arrays(
                offsets.astype(np.int32), pairs[0::2], pairs[1::2]
            )
            yield (
                self.members.take(pa.array(self.indexes))
                .append_column("record_no", pa.array(self.numbers, pa.int64()))
                .append_column("element", pa.array(self.elements, pa.string()))
                .append_column("attributes", attributes)
                .append_column("is_malformed", pa.array(self.malformed))
            )
            self._clear()


def _parse(stream: IO[bytes], on_element: Callable | None) -> Iterator[int]:
    """Parse a member incrementally, yielding the total bytes read after each block."""
    parser = expat.ParserCreate("utf-8")
    bytes_read = 0
    parser.ordered_attributes, parser.StartElementHandler = True, on_element
    with stream:
        while block := stream.read(BLOCK_BYTES):
            parser.Parse(block)
            yield (bytes_read := bytes_read + len(block))
    parser.Parse(b"", True)


def _scan_member(
    buffer: _RecordBuffer, member_index: int, open_member: Callable[[], IO[bytes]]
) -> Batches:
    """Parse one member, emitting none of its records if it is corrupt.

    Corruption may only surface at the end, so records are buffered. A member too large to buffer
    is fully validated first, in a much faster pass that collects no records.
    """
    n_records, is_validated = 0, False
    try:
        for bytes_read in _parse(open_member(), buffer.add_element):
            if bytes_read > MAX_HELD_BYTES:
                is_validated = is_validated or all(_parse(open_member(), None))
                n_records = buffer.assign(member_index, n_records)
                yield from buffer.flush(BATCH_RECORDS)
    except CORRUPTION_ERRORS:
        if is_validated:
            raise
        buffer.add_blank(member_index, is_malformed=True)
    else:
        if not buffer.assign(member_index, n_records):
            buffer.add_blank(member_index, is_malformed=False)
    yield from buffer.flush(BATCH_RECORDS)


def _scan(members: Batches, open_source: Callable[[pa.Scalar], IO[bytes]]) -> Batches:
    for batch in members:
        buffer = _RecordBuffer(batch.drop_columns(["source"]))
        for member_index, source in enumerate(batch["source"]):
            yield from _scan_member(buffer, member_index, partial(open_source, source))
        yield from buffer.flush(1)


def _split_xml_documents(stream: IO[bytes]) -> Iterator[bytes]:
    """Split a member into blocks at tag boundaries, wrapping each in its prolog and root element.

    If all resulting documents are well-formed, so is the member, and they contain its records.
    Splitting inside a comment or a nested element produces a malformed document.
    """
    data = stream.read(BLOCK_BYTES)
    start_tags = []
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = lambda *tag: start_tags.append(
        (*tag, parser.CurrentByteIndex)
    )
    parser.Parse(data[: 1 << 16])
    if len(start_tags) < 2 or start_tags[0][1]:
        raise expat.ExpatError("not a plain list of records")
    header = data[: start_tags[1][2]]
    footer = f"</{start_tags[0][0]}>".encode()
    data = data[len(header) :]
    while len(next_block := stream.read(BLOCK_BYTES)) == BLOCK_BYTES:
        split_pos = max(data.rfind(b"<"), 0)
        yield header + data[:split_pos] + footer
        data = data[split_pos:] + next_block
    yield header + data + next_block


def split_zipped(members: Batches) -> Batches:
    """Decompress members into small, unparsed XML documents, as `source` and `block_no`.

    If a member can't be fully split, an empty document is emitted, which scans as malformed.
    """

    def iter_documents(source: dict) -> Iterator[bytes]:
        try:
            with ExitStack() as stack:
                yield from _split_xml_documents(
                    _open_zip(stack, source["volume"]).open(source["member"])
                )
        except CORRUPTION_ERRORS:
            yield b""

    for batch in members:
        for member_index, source in enumerate(batch["source"].to_pylist()):
            member = batch.slice(member_index, 1).drop_columns(["source"])
            for block_no, document in enumerate(iter_documents(source)):
                block = member.append_column(
                    "source", pa.array([document], pa.binary())
                )
                yield block.append_column("block_no", pa.array([block_no]))


def scan_bodies(members: Batches) -> Batches:
    """Scan members whose `source` column holds their XML content."""
    return _scan(members, lambda body: io.BytesIO(body.as_buffer()))


def scan_zipped(members: Batches) -> Batches:
    """Scan members whose `source` references a zip file, kept open across consecutive members."""
    with ExitStack() as stack:
        zip_cache = {}

        def open_source(source: pa.Scalar) -> IO[bytes]:
            volume = source["volume"].as_py()
            if volume not in zip_cache:
                stack.close()
                zip_cache.clear()
                zip_cache[volume] = _open_zip(stack, volume)
            return zip_cache[volume].open(source["member"].as_py())

        yield from _scan(members, open_source)


def pack_volumes(folder: str, members: Batches) -> Batches:
    """Write a task's (`file_name`, `member`, `body`) rows as one volume per archive.

    A row without a member name is written as a plain file. Each file is written to a hidden temp
    path, then renamed to a deterministic per-partition path, so task retries create no duplicates.
    """
    task_context = TaskContext.get()
    file_system, root = resolve_uri(folder)
    volumes, final_paths = {}, {}

    with ExitStack() as stack:

        def open_temp_file(path: str) -> IO[bytes]:
            parent, _, name = path.rpartition("/")
            file_system.create_dir(parent)
            temp_path = f"{parent}/.{name}.{task_context.taskAttemptId()}"
            final_paths[temp_path] = path
            return stack.enter_context(
                file_system.open_output_stream(temp_path, None, BLOCK_BYTES)
            )

        for batch in members:
            for file_name, member, body in zip(*batch.columns):
                file_name, member, body = (
                    file_name.as_py(),
                    member.as_py(),
                    body.as_buffer(),
                )
                if not member:
                    open_temp_file(f"{root}/{file_name}").write(body)
                    continue
                if file_name not in volumes:
                    stream = open_temp_file(
                        f"{root}/{file_name}/volume-{task_context.partitionId():05d}.zip"
                    )
                    volume = zipfile.ZipFile(
                        stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
                    )
                    volumes[file_name] = stack.enter_context(volume)
                volumes[file_name].writestr(member, body.to_pybytes())

    for temp_path, path in final_paths.items():
        file_system.move(temp_path, path)
    yield pa.record_batch({"path": pa.array(final_paths.values(), pa.string())})
