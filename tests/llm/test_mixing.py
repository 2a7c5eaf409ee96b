import random
from collections import Counter, defaultdict

import pytest

from streetledger.llm import mixing, queries
from tests.llm.corpus import create_documents_df, frame, read_input_table, generate_text


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets = {}
    remaining_tokens = budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        tokens_per_weight = remaining_tokens / sum(
            weights[source] for source in pending_sources
        )
        capped_sources = [
            s
            for s in pending_sources
            if tokens_per_weight * weights[s] > max_epochs * sizes[s]
        ]
        for source in capped_sources or pending_sources:
            targets[source] = min(
                tokens_per_weight * weights[source], max_epochs * sizes[source]
            )
            remaining_tokens -= targets[source]
    return targets


def assert_near_targets(plan_rows, docs, budget):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source in docs:
        size = len((text or "").encode().split())
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = compute_expected_targets(sizes, weights, budget, 2)
    assert len(plan_rows) == len(docs)
    for row in plan_rows:
        assert row.source_size == sizes[row.source] and 0 <= row.copies <= 2
        assert row.target == pytest.approx(targets[row.source])
        sampled_tokens[row.source] += row.copies * row["size"]
    for source, target in targets.items():
        assert abs(sampled_tokens[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["Zeta", "alpha", "", "я", "\U0001f600", None]
    rows = [
        (n, generate_text(rng, rng.randint(1, 20)), None, rng.choice(sources))
        for n in range(6000)
    ]
    rows += [
        (-1, None, None, "mute"),
        (-2, " \t", None, "mute"),
        (None, "a b c", None, "hot"),
    ]
    return [
        *rows,
        (-3, "x " * 30_000, None, "long"),
        *[(-4, "twin row", None, "alpha")] * 2,
    ]


def test_plan_meets_targets_and_is_monotonic_in_budget(spark, rows):
    docs_df = create_documents_df(spark, rows)
    budgets = (0.2, 0.9, 1.5, 3.0)
    plan = mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, (3, 1, 2)), budgets
    ).collect()
    for budget in budgets:
        budget_rows = [row for row in plan if row.budget == budget]
        assert_near_targets(
            budget_rows,
            [(doc_id, text, source) for doc_id, text, _, source in rows],
            budget,
        )
    copies_by_doc = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.budget):
        copies_by_doc[row.doc_key].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies_by_doc.values())


def test_mix_matches_plan_regardless_of_partitioning(spark, rows):
    docs_df = create_documents_df(spark, rows)
    weights = [("hot", 1.0), (None, 1.0), ("unknown", 5.0)]
    weights = frame(spark, weights, "source string, weight double")
    mix_df = mixing.mix_sources(docs_df, weights, 0.5)
    assert mix_df.columns == [name for name in docs_df.columns if name != "epoch"] + [
        "epoch"
    ]
    plan = mixing.plan_mix(docs_df.repartition(7), weights, [0.5]).collect()
    assert {row.source for row in plan if row.copies} == {"hot", None}
    expected = Counter((row.doc_id, n + 1) for row in plan for n in range(row.copies))
    assert Counter(map(tuple, mix_df.select("doc_id", "epoch").collect())) == expected


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        mixing.mix_sources(docs_df, mixing.assign_cyclic_weights(docs_df, (1,))).count()
        == 0
    )


def test_source_mix_meets_targets_on_input_documents(spark, data_dir):
    docs = read_input_table(data_dir, "documents", "doc_id", "text", "source")
    assert_near_targets(queries.source_mix(spark, data_dir).collect(), docs, 1.5)
