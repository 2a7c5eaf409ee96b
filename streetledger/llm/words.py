"""Vectorized tokenization and hashing of Arrow text batches with NumPy, run on the executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 21
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

Batches = Iterable[pa.RecordBatch]


def chunk_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of whole rows whose `text` totals about `chunk_bytes`."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with good avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd pseudo-random 64-bit integers, deterministically across machines."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class TokenizedTexts:
    """The words of several texts, stored as offsets into a single buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITESPACE):
        self.data = b" ".join([b"", *texts, b" " * 16])
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(is_word_byte), bool)
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = transitions[0::2]
        self.ends = transitions[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Up to 16 bytes are read as two integers."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_block = uint64_view[self.starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_block) + lengths.view(np.uint64)
        over_8 = np.flatnonzero(lengths > 8)
        second_block = (
            uint64_view[self.starts[over_8] + 8]
            & BYTE_MASKS[np.minimum(lengths[over_8] - 8, 8)]
        )
        hashes[over_8] = splitmix64(splitmix64(hashes[over_8]) + second_block)
        over_16 = over_8[lengths[over_8] > 16]
        spans = zip(self.starts[over_16].tolist(), self.ends[over_16].tolist())
        digests = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        ]
        hashes[over_16] = np.array(digests, np.uint64)
        return hashes
