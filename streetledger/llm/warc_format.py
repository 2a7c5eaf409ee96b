"""WARC 1.1 records and their Zstandard container format, as specified by the IIPC.

A `.warc.zst` file may begin with a skippable frame that holds a dictionary. Each record is
compressed as a separate frame, which allows random access by offset. The dictionary compensates
for the poor compression ratio of such small frames.
"""

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import IO

import zstandard

VERSION = b"WARC/1.1"
CRLF = b"\r\n"
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
FRAME_HEADER = "<II"
SAMPLE_BYTES_PER_DICTIONARY_BYTE = 16
MIN_DICTIONARY_BYTES = 1024


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return CRLF.join([VERSION, *lines, b"", block, b"", b""])


def parse_records(stream: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and block. Raise `ValueError` if malformed."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't begin with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(CRLF):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != 2 * CRLF:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is cut off"
            )
        yield headers, block


def train_dictionary(
    records: Sequence[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a dictionary sized in proportion to the records, or return None if they are too few."""
    size = sum(map(len, records)) // SAMPLE_BYTES_PER_DICTIONARY_BYTE
    size = min(max_bytes, max(MIN_DICTIONARY_BYTES, size))
    try:
        return zstandard.train_dictionary(size, list(records), k=200, d=8, level=level)
    except zstandard.ZstdError:
        return None


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that embeds the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack(FRAME_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed


def open_archive(file: IO[bytes]) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the file's dictionary, if any, and seek to the first record."""
    magic, size = struct.unpack(FRAME_HEADER, file.read(8).ljust(8))
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    content = file.read(size)
    if content.startswith(ZSTD_MAGIC):
        content = zstandard.ZstdDecompressor().decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


class _FrameReader(io.RawIOBase):
    """A reader over consecutive frames. Unlike the library's, it detects a truncated frame."""

    def __init__(self, file: IO[bytes], decompressor: zstandard.ZstdDecompressor):
        self.file, self.decompressor = file, decompressor
        self.frame = None
        self.unread = b""
        self.ready = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.ready:
            compressed, self.unread = self.unread or self.file.read(1 << 16), b""
            if not compressed:
                if self.frame:
                    raise ValueError("the archive ends inside a frame")
                return 0
            self.frame = self.frame or self.decompressor.decompressobj()
            self.ready = memoryview(self.frame.decompress(compressed))
            if self.frame.eof:
                self.frame, self.unread = None, self.frame.unused_data
        size = min(len(buffer), len(self.ready))
        buffer[:size], self.ready = self.ready[:size], self.ready[size:]
        return size


def read_archive(file: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream the records of a `.warc.zst` file."""
    return parse_records(
        io.BufferedReader(_FrameReader(file, open_archive(file)), 1 << 16)
    )
