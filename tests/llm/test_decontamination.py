import random
from functools import cache

import numpy as np
import pytest

from streetledger.llm import decontamination, queries
from streetledger.llm.decontamination import LeakSettings, weighted_lcs
from streetledger.llm.randomized_svd import randomized_svd
from tests.llm.corpus import (
    create_documents_df,
    frame,
    read_input_table,
    generate_text,
    spy_on_fit_row_counts,
    words,
)

ITEMS_DDL = "item_id long, text string, answer string"


def test_randomized_svd_matches_exact_top_components(spark):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(700, 5)) * [9, 7, 5, 3, 2] @ rng.normal(size=(5, 90))
    dense[np.abs(dense) < 0.5] = 0
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in dense]
    matrix_df = frame(spark, rows, "columns array<int>, values array<float>")
    values, vectors = randomized_svd(matrix_df, 90, 5)
    _, exact_values, exact_vectors = np.linalg.svd(dense, full_matrices=False)
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.abs(exact_vectors[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-2)


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b, weights = rng.integers(4, size=9), rng.integers(4, size=12), rng.random(9)

        @cache
        def reference_lcs(i, j):
            if i == len(a) or j == len(b):
                return 0
            match_score = reference_lcs(i + 1, j + 1) + weights[i] * (a[i] == b[j])
            return max(reference_lcs(i + 1, j), reference_lcs(i, j + 1), match_score)

        assert weighted_lcs(a[:, None] == b, weights) == pytest.approx(
            reference_lcs(0, 0)
        )


def test_retrieval_has_high_recall_against_exhaustive_search(spark):
    rng = random.Random(13)
    items = [words(rng, rng.randint(14, 150)) for _ in range(60)]
    # Synthetic paraphrases: replace every fifth word.
    paraphrases = [
        [word if i % 5 else "zzz" for i, word in enumerate(item)] for item in items
    ]
    contaminated = [
        words(rng, rng.randrange(50)) + item + words(rng, 9)
        for item in items + paraphrases
    ]
    contaminated = list(map(" ".join, contaminated))
    docs_df = create_documents_df(
        spark,
        list(enumerate(contaminated + [generate_text(rng, 150) for _ in range(100)])),
    )
    benchmark_df = frame(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_DDL
    )

    def find_leak_pairs(**settings):
        leaks_df = decontamination.find_leaks(
            docs_df, benchmark_df, LeakSettings(**settings)
        )
        return set(map(tuple, leaks_df.select("doc_key", "item_id").collect()))

    retrieved = find_leak_pairs(rank=40, block_parts=70)
    exhaustive = find_leak_pairs(min_cosine=-9)
    verbatim_pairs = {(n, n) for n in range(60)}
    true_pairs = {(n, n % 60) for n in range(120)}
    assert verbatim_pairs <= retrieved <= exhaustive <= true_pairs
    assert len(retrieved) >= 0.95 * len(exhaustive) > 100


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    rng = random.Random(18)
    row_counts = spy_on_fit_row_counts(monkeypatch)
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, 16 * 101)) for n in range(250)]
    )
    decontamination.find_leaks(
        docs_df, frame(spark, [(1, generate_text(rng, 30))], ITEMS_DDL)
    )
    assert row_counts == [250 * 100 + 1]


def test_short_items_are_retrieved_with_default_settings(spark):
    rng = random.Random(17)
    items = [words(rng, rng.randint(6, 12)) for _ in range(200)]
    # Synthetic paraphrases: replace every fourth word.
    paraphrases = [
        [word if i % 4 else "zzz" for i, word in enumerate(item)] for item in items
    ]
    contaminated = [
        words(rng, rng.randint(20, 35)) + item + words(rng, 25)
        for item in items + paraphrases
    ]
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, contaminated))))
    benchmark_df = frame(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_DDL
    )

    def find_true_positives(**settings):
        leaks = decontamination.find_leaks(
            docs_df, benchmark_df, LeakSettings(**settings)
        ).collect()
        return {row.doc_key for row in leaks if row.item_id == row.doc_key % len(items)}

    retrieved = find_true_positives()
    exhaustive = find_true_positives(min_cosine=-99)
    assert len(retrieved) >= 0.99 * len(exhaustive) > 300
    assert set(range(len(items))) <= retrieved <= exhaustive


def test_partial_quotes_are_flagged_regardless_of_coverage_and_cosine(spark):
    rng = random.Random(15)
    items = [[f"i{n}w{i}" for i in range(size)] for n, size in enumerate((60, 150))]
    quotes = [(0, items[0][:45]), (0, items[0][:40])]
    quotes += [(1, items[1][start : start + 13]) for start in range(138)]
    texts = [
        words(rng, rng.randrange(50)) + quote + words(rng, 30) for _, quote in quotes
    ]
    # A 12-word overlap is too short, even if the next document starts with the 13th word.
    texts += [words(rng, 30) + items[0][:12], items[0][12:24] + words(rng, 30)]
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    docs_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    benchmark_df = frame(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_DDL
    )
    for settings in LeakSettings(), LeakSettings(min_cosine=9):
        leaks = decontamination.find_leaks(docs_df, benchmark_df, settings).collect()
        assert len(leaks) == len(quotes)
        assert {row[:2] for row in leaks} == {
            (n, item_id) for n, (item_id, _) in enumerate(quotes)
        }


def test_drops_paraphrases_only_with_answer_and_handles_edge_cases(spark):
    rng = random.Random(14)
    question = " ".join(f"q{n}" for n in range(20))
    paraphrase = " ".join(f"q{n}" if n % 3 else "other" for n in range(20))
    items = [(1, question, "forty two")] * 2 + [(2, None), (3, "ka lo"), (None, "")]
    clean = [
        (1, paraphrase),
        (2, None),
        (3, ""),
        (None, generate_text(rng, 40)),
        (1, paraphrase),
    ]
    clean += [(4, " ".join(reversed(question.split())) + " forty two")]
    contaminated = [
        (5, f"{paraphrase}? Forty-two."),
        (None, question.upper().replace(" ", ",\n")),
    ]
    contaminated += [(6, f"{generate_text(rng, 400_000)} {question}")] * 2
    contaminated += [
        (7, f"{'um ' * 24}{question}{' um' * 24}"),
        (1, question),
        (3, question),
    ]
    docs_df = create_documents_df(spark, clean + contaminated)
    benchmark_df = frame(spark, items, ITEMS_DDL)
    result_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert result_df.columns == docs_df.columns
    assert sorted((tuple(row[:2]) for row in result_df.collect()), key=str) == sorted(
        clean, key=str
    )
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count()
        == docs_df.count()
    )
    assert (
        decontamination.build_contamination_report(
            create_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )


def test_report_flags_input_documents_that_quote_a_benchmark_item(spark, data_dir):
    items = [
        text.split() for (text,) in read_input_table(data_dir, "benchmark", "text")
    ]
    report_df = queries.benchmark_leaks(spark, data_dir)
    flags = dict(report_df.select("doc_id", "contaminated").collect())
    for doc_id, text in read_input_table(data_dir, "documents", "doc_id", "text"):
        tokens = (text or "").split()
        bigrams = set(zip(tokens, tokens[1:]))
        max_overlap = max(
            np.mean([bigram in bigrams for bigram in zip(item, item[1:])])
            for item in items
        )
        assert flags[doc_id] == (max_overlap > 0.9) or 0.4 < max_overlap <= 0.9
