import random
from collections import Counter

import corpus_pipeline
from streetledger.plans.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    frame,
    generate_text,
    spy_on_fit_row_counts,
    with_conflicting_columns,
    words,
)


def write_corpus(spark, folder, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(
            frame(spark, docs, f"{DOCUMENTS_DDL}, n_chars long")
        ),
        "labels": frame(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": frame(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text = generate_text(rng, 30)
    clean_rows = [
        (n, generate_text(rng, 400), "xx", ("a", "b", None)[n % 3]) for n in range(120)
    ]
    # A fake email address, low-quality text, a near-duplicate, a benchmark leak and edge cases.
    injected_rows = [
        (200, f"{generate_text(rng, 200)} kim@example.org", "xx", "a"),
        (201, "$$$ ".join(words(rng, 100)), "xx", "a"),
        (202, clean_rows[3][1].replace(" ", "\n", 2), "xx", "a"),
        (
            203,
            f"{generate_text(rng, 100)} {benchmark_text} {generate_text(rng, 100)}",
            "xx",
            "a",
        ),
        (204, None),
        (205, generate_text(rng, 100_000)),
        (None, generate_text(rng, 100), "xx", "a"),
        clean_rows[9],
    ]
    labels = [(n, 1, None) for n in range(80)] + [(201, 0, 0), (None, None, None)]
    docs_df = write_corpus(
        spark, tmp_path, clean_rows + injected_rows, labels, [(1, benchmark_text)]
    )
    expected_dtypes, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = Counter(row.doc_id for row in docs_df.collect())
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        dropped_ids[name] = set(
            input_ids - Counter(row.doc_id for row in docs_df.collect())
        )
    assert list(dropped_ids.values()) == [{201, 204}, {202, 9}, {203}, set()]

    mix_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    masked_rows = mix_df.filter("doc_id = 200").collect()
    assert sorted(row.epoch for row in masked_rows) == [1, 2]
    assert all(
        row.text.endswith(" [EMAIL]") and row.n_chars == len(row.text)
        for row in masked_rows
    )


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(19)
    fit_row_counts = spy_on_fit_row_counts(monkeypatch)
    benchmark_text = generate_text(rng, 30)
    docs = [(n, generate_text(rng, 16 * 101)) for n in range(250)] + [
        (250, benchmark_text)
    ]
    docs_df = write_corpus(spark, tmp_path, docs, [], [(1, benchmark_text)])
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, docs_df, str(tmp_path)
    )
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(250))
    assert fit_row_counts == [250 * 100 + 2]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
