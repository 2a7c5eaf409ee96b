"""Order MinHash: locality-sensitive hashing for edit distance (Marçais et al., 2019).

Standard MinHash treats a text as a set, so it ignores repeated and reordered passages. Order
MinHash tags each k-mer with its occurrence number, selects the smallest few under a permutation,
and hashes them together in text order. Two texts produce the same value only if they share the
selected k-mers, with the same occurrence numbers and in the same order.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.llm.documents import sanitize_text
from streetledger.llm.words import BYTE_MASKS, generate_odd_multipliers, splitmix64

HEX_DIGITS = 8
MAX_RANK_CELLS = 1 << 18
PADDING = b"\xff"
HIGH_HALF_MASK = np.uint64(0xFFFFFFFF00000000)
HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of `n_tuples` hashes, each over `tuple_size` k-mers of `kmer_bytes` bytes."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    n_tuples: int = 32
    seed: int = 1

    def __post_init__(self):
        if not (
            1 <= self.kmer_bytes <= 8 and self.tuple_size >= 1 and self.n_tuples >= 1
        ):
            raise ValueError(
                "k-mers have 1 to 8 bytes, and tuples and fingerprints aren't empty"
            )

    def kmers(self, text: bytes) -> np.ndarray:
        """Hash the k-mer at each position, padding texts that are too short for one tuple."""
        n_kmers = max(len(text) - self.kmer_bytes + 1, self.tuple_size)
        windows = np.ndarray(
            n_kmers, "<u8", text.ljust(n_kmers + 7, PADDING), strides=1
        )
        return splitmix64(windows & BYTE_MASKS[self.kmer_bytes])

    def signature(self, text: bytes, permutations: np.ndarray) -> np.ndarray:
        """Compute one 32-bit hash per permutation. Permutations are given as odd multipliers."""
        kmers = self.kmers(text)
        index = np.arange(len(kmers), dtype=np.uint64)
        # Sort by k-mer, then position, so that occurrences of the same k-mer are adjacent.
        sorted_kmers = np.sort(kmers & HIGH_HALF_MASK | index)
        kmer_keys = sorted_kmers & HIGH_HALF_MASK
        group_starts = index.copy()
        group_starts[1:] *= kmer_keys[1:] != kmer_keys[:-1]
        occurrence = index - np.maximum.accumulate(group_starts)
        occurrence_hashes = splitmix64(kmer_keys | occurrence).astype(np.uint32)

        selected = np.empty((len(permutations), self.tuple_size), np.intp)
        step = max(1, MAX_RANK_CELLS // len(kmers))
        for start in range(0, len(permutations), step):
            ranks = permutations[start : start + step, None] * occurrence_hashes
            for slot in range(self.tuple_size):
                selected[start : start + step, slot] = min_indices = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_indices] = np.iinfo(np.uint32).max
        sorted_positions = np.sort(sorted_kmers[selected].astype(np.uint32), axis=1)
        hashes = np.zeros(len(permutations), np.uint64)
        for kmer in kmers[sorted_positions].T:
            hashes = splitmix64(hashes + kmer)
        return (hashes >> HALF_BITS).astype(">u4")

    def fingerprint(self, column: str) -> Column:
        """Return the fingerprint of a text column as a lowercase hex string."""
        permutations = generate_odd_multipliers(self.n_tuples, self.seed).astype(
            np.uint32
        )

        def order_minhash(texts: pa.Array) -> pa.Array:
            encoded_texts = (text.as_buffer().to_pybytes() for text in texts)
            signatures = (self.signature(text, permutations) for text in encoded_texts)
            return pa.array(
                [signature.tobytes().hex() for signature in signatures], pa.string()
            )

        return F.arrow_udf(order_minhash, "string")(sanitize_text(column))

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Return the fraction of hashes that match between two fingerprint columns, from 0 to 1."""
        starts = F.sequence(
            F.lit(1), F.lit(self.n_tuples * HEX_DIGITS), F.lit(HEX_DIGITS)
        )
        matches = F.filter(
            starts,
            lambda pos: F.substring(left_col, pos, HEX_DIGITS)
            == F.substring(right_col, pos, HEX_DIGITS),
        )
        return F.size(matches) / self.n_tuples


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing one.

    The fingerprint depends only on the text, so ids may be null or duplicated, and identical texts
    get identical fingerprints. Null text is treated as empty. No shuffle is required.
    """
    return docs.withColumn("fingerprint", sketch.fingerprint("text"))


def compare_versions(
    docs: DataFrame, versions: Mapping[str, str], sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Fingerprint each row's `text` and measure its similarity to other text columns.

    `versions` maps a name to a text column. Adds `fingerprint` and, for each name,
    `<name>_fingerprint` and `near_<name>`, replacing any existing columns with those names.
    """
    fingerprint_cols = {
        f"{name}_fingerprint": sketch.fingerprint(column)
        for name, column in versions.items()
    }
    similarity_cols = {
        f"near_{name}": sketch.likeness("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return (
        fingerprint_documents(docs, sketch)
        .withColumns(fingerprint_cols)
        .withColumns(similarity_cols)
    )
