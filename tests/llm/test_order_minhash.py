import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from streetledger.llm.order_minhash import (
    OrderMinHash,
    compare_versions,
    fingerprint_documents,
)
from streetledger.llm.words import generate_odd_multipliers, splitmix64
from tests.llm.corpus import create_documents_df, frame, generate_text


def splitmix64_scalar(value):
    return int(splitmix64(np.array([value % 2**64], np.uint64))[0])


def compute_reference_signature(sketch, text, permutations):
    kmers = sketch.kmers(text).tolist()
    kmer_counts = Counter()
    occurrence_hashes = []
    for kmer in kmers:
        occurrence_hashes.append(
            splitmix64_scalar(kmer >> 32 << 32 | kmer_counts[kmer])
        )
        kmer_counts[kmer] += 1
    for multiplier in permutations.tolist():
        ranked_positions = sorted(
            range(len(kmers)),
            key=lambda pos: occurrence_hashes[pos] * multiplier % 2**32,
        )
        tuple_hash = 0
        for pos in sorted(ranked_positions[: sketch.tuple_size]):
            tuple_hash = splitmix64_scalar(tuple_hash + kmers[pos])
        yield tuple_hash >> 32


@settings(max_examples=60, deadline=None)
@given(st.text("abя ", max_size=60), st.integers(1, 8), st.integers(1, 4))
def test_signature_matches_reference_implementation(text, kmer_bytes, tuple_size):
    sketch = OrderMinHash(kmer_bytes, tuple_size, 6)
    permutations = generate_odd_multipliers(6, 1).astype("u4")
    expected = list(compute_reference_signature(sketch, text.encode(), permutations))
    assert sketch.signature(text.encode(), permutations).tolist() == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(4)
    lines = [generate_text(rng, 40) for _ in range(20)]
    text = "\n".join(lines)
    versions = {
        "same": text,
        "typo": text[:100] + "#" + text[101:],
        "moved": "\n".join(reversed(lines)),
        "repeated": text * 3,
        "other": generate_text(rng, 800),
    }
    ddl = ", ".join(f"{name} string" for name in ["text", *versions])
    versions_df = frame(spark, [(text, *versions.values())], ddl)
    version_columns = {name: name for name in versions}
    row = compare_versions(
        versions_df, version_columns, OrderMinHash(n_tuples=256)
    ).first()
    assert row.near_same == 1 and row.near_typo > 0.95
    assert max(row.near_moved, row.near_repeated) < 0.25 and row.near_other < 0.05


def test_fingerprint_documents_handles_edge_cases(spark):
    long_text = generate_text(random.Random(5), 200_000)
    rows = [(1, None), (2, ""), (None, "я"), (3, long_text), (3, long_text), (4, "я")]
    result = (
        fingerprint_documents(create_documents_df(spark, rows))
        .select("doc_id", "fingerprint")
        .collect()
    )
    fingerprints = dict(result)
    assert len(result) == 6 and {len(value) for value in fingerprints.values()} == {256}
    assert (
        fingerprints[1]
        == fingerprints[2]
        != fingerprints[4]
        == fingerprints[None]
        != fingerprints[3]
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
