import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from streetledger.llm import queries, simhash
from streetledger.llm.components import connected_components
from streetledger.llm.simhash import SimHashSettings
from streetledger.llm.vantage_tree import VantageTree
from tests.llm.corpus import create_documents_df, frame, read_input_table, generate_text


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(fingerprints, radius=4):
    keys = sorted(fingerprints)
    values = np.array([fingerprints[key] for key in keys], np.uint64)
    component_ids = {}
    for start, key in enumerate(keys):
        stack = [start]
        while stack:
            if keys[node := stack.pop()] not in component_ids:
                component_ids[keys[node]] = key
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[node]) <= radius
                ).tolist()
    return component_ids


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(shard_size=400, max_sample=1000),
        SimHashSettings(n_trees=1, shard_size=900),
    ],
)
def test_sharded_trees_match_brute_force_components(spark, settings):
    rng = random.Random(10)
    values = [rng.getrandbits(64) for _ in range(2500)]
    values += [
        flip_random_bits(rng, value, rng.choice([0, 3, 4, 4, 5]))
        for value in values[:1500]
    ]
    values += [flip_random_bits(rng, values[0], rng.randint(0, 6)) for _ in range(2000)]
    for _ in range(60):
        values.append(flip_random_bits(rng, values[-1], 4))
    fingerprints = dict(zip(rng.sample(range(10**6), len(values)), values))
    signed_rows = [
        (key, value - (value >> 63 << 64)) for key, value in fingerprints.items()
    ]
    fingerprints_df = frame(spark, signed_rows, "doc_key long, fingerprint long")
    components_df = simhash.group_fingerprints(fingerprints_df, settings)
    assert dict(
        components_df.select("doc_key", "component_id").collect()
    ) == reference_connected_components(fingerprints)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(2**64, size=50_000, dtype="u8")
    settings = SimHashSettings()
    tree = VantageTree(points, 64, settings.mask(0))
    n_leaves = len(dict(tree.visits(points, None)))
    n_visits = sum(
        len(leaf_queries) for _, leaf_queries in tree.visits(points, settings.reach)
    )
    assert n_visits < 0.03 * n_leaves * len(points)


def test_connected_components_of_path_star_and_self_loop(spark):
    path = random.Random(11).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(200, 500)), (7000, 7000)]
    roots = connected_components(frame(spark, edges, "node long, other long")).collect()
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 500), 999]
    ]
    assert sorted(map(tuple, roots)) == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(random.Random(12), 150_000)
    unique_rows = [
        (1, long_text),
        (2, None),
        (3, "Ка lo"),
        (4, "ка lo"),
        (None, "without an id"),
    ]
    unique_rows += [(8, "one text"), (8, "another text under its id")]
    duplicate_rows = [
        (5, long_text + " more"),
        (6, ""),
        (7, "Ка\tLO "),
        (None, "ка lo"),
        *unique_rows,
    ]
    docs_df = create_documents_df(spark, unique_rows + duplicate_rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(tuple(row[:2]) for row in deduplicated_df.collect()) == Counter(
        unique_rows
    )
    fingerprints = docs_df.select("text", simhash.simhash()).collect()
    assert all(value % 2**64 == reference_simhash(text) for text, value in fingerprints)
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference(spark, data_dir):
    docs = read_input_table(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints).items()
    }
    assert (
        set(map(tuple, queries.near_duplicates(spark, data_dir).collect())) == expected
    )
