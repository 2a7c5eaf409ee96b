import math
import random
import string
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from streetledger.llm import (
    kneser_ney,
    quality,
    queries,
    shards,
    staging,
    token_blocks,
    vocabulary,
)
from streetledger.llm.words import TokenizedTexts
from streetledger.plans import scratch
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    read_input_table,
    generate_text,
    words,
)


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(g for text in texts for g in self.grams(text, fluent=True))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.totals = Counter()
        self.freed = Counter()
        self.discounts = {}
        for n, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *kneser_ney.discounts(*(counts_of_counts[k] for k in range(1, 5))),
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]
        self.tokens = [token for (token,) in self.counts[1]]
        self.shapes = Counter(token & vocabulary.SHAPE_MASK for token in self.tokens)
        self.n_spellings = len(self.tokens) + 1

    def grams(self, text, fluent=False):
        ids = vocabulary.tokens(TokenizedTexts([(text or "").encode()])).tolist()
        padding = [vocabulary.BOUNDARY_TOKEN] * (self.order - 1)
        ids = (
            padding
            + [i for i in ids if not (fluent and i == vocabulary.STUTTER_TOKEN)]
            + padding
        )
        return list(zip(*(ids[offset:] for offset in range(self.order))))

    def probability(self, ngram, shape=None):
        if not ngram:
            shape_count = self.shapes[shape] + 1
            return (
                shape_count
                / (len(self.tokens) + len(vocabulary.SHAPES))
                / self.n_spellings
            )
        lower_order_prob = self.probability(
            ngram[1:], ngram[-1] & vocabulary.SHAPE_MASK
        )
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def total_probability(self, context):
        """Sum probabilities over all seen words and unseen spellings (represented by shape only)."""
        unseen_counts = {
            shape: self.n_spellings - self.shapes[shape] for shape in vocabulary.SHAPES
        }
        outcomes = dict.fromkeys(self.tokens, 1) | unseen_counts
        return sum(
            n * self.probability((*context, token)) for token, n in outcomes.items()
        )

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert kneser_ney.discounts(100, 0, 20, 10) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order, max_head", [(3, 60), (2, 1)])
def test_perplexity_from_joined_weights_matches_reference(spark, order, max_head):
    rng = random.Random(1)
    train_texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(60)] + [
        "",
        None,
        "ka " * 9,
    ]
    texts = [
        *train_texts[-6:],
        *(generate_text(rng, n) for n in (1, 2, 30, 20_000)),
        "WIN!! NOW!!",
    ]
    model = kneser_ney.train(
        create_documents_df(spark, list(enumerate(train_texts))),
        order,
        max_head=max_head,
    )
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    context = reference_model.grams(train_texts[0])[3][:-1]
    assert reference_model.total_probability(context) == pytest.approx(1)
    assert len(model.head.value[0]) <= max_head < model.tail.count()

    scores_df = kneser_ney.compute_perplexities(
        create_documents_df(spark, [*enumerate(texts), (0, texts[0])]), model
    )
    expected = {
        doc_id: reference_model.perplexity(text) for doc_id, text in enumerate(texts)
    }
    assert dict(scores_df.drop("n_tokens").collect()) == pytest.approx(
        expected, rel=1e-4
    )


def test_model_contains_every_training_word(spark):
    n_words = 40_000
    text = " ".join(f"w{n}" for n in range(n_words))
    model = kneser_ney.train(create_documents_df(spark, [(1, text)]), 2)
    # The empty n-gram, plus a unigram and a bigram for each word and for the boundary token.
    assert len(model.head.value[0]) + model.tail.count() == 1 + 2 * (n_words + 1)


def test_drops_lowercase_word_salad_and_gibberish(spark):
    rng = random.Random(3)
    clean_rows = [(n, generate_text(rng, 500), "xx") for n in range(400)]
    # Synthetic low-quality text: rare words in random order, and random letters.
    word_salad = [rng.choices(WORDS[6000:], k=150) for _ in range(5)]
    letters = string.ascii_lowercase
    gibberish = [
        ["".join(rng.choices(letters, k=8)) for _ in range(150)] for _ in range(5)
    ]
    low_quality_rows = [
        (n, " ".join(text), "xx")
        for n, text in enumerate(word_salad + gibberish, start=1000)
    ]
    filtered_df = quality.drop_low_quality(
        create_documents_df(spark, clean_rows + low_quality_rows),
        create_documents_df(spark, clean_rows),
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(range(400))


def test_drops_low_quality_rows_and_handles_edge_cases(spark):
    rng = random.Random(2)
    clean_rows = [
        (n, generate_text(rng, rng.randint(3, 200)), "xx" if n % 4 else None)
        for n in range(200)
    ]
    edge_case_rows = [
        clean_rows[7],
        (None, generate_text(rng, 50), "xx"),
        (300, generate_text(rng, 50_000), "alone"),
    ]
    # Three kinds of synthetic low-quality text. The last row shares its ID with a clean document.
    low_quality_rows = [
        (400, "!! ".join(words(rng, 80)).upper(), "xx"),
        (401, " | ".join(words(rng, 80)), None),
        (None, "ka " * 80, "xx"),
        (150, "!! ".join(words(rng, 800)).upper(), "xx"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            *edge_case_rows,
            *low_quality_rows,
            (500, None, "xx"),
            (501, " \n", "xx"),
        ],
    )
    filtered_df = quality.drop_low_quality(
        docs_df, create_documents_df(spark, clean_rows[:120])
    )
    assert filtered_df.columns == docs_df.columns
    assert Counter(tuple(row[:3]) for row in filtered_df.collect()) == Counter(
        clean_rows + edge_case_rows
    )


def test_empty_inputs_yield_no_rows_and_uniform_model(spark):
    empty_df = create_documents_df(spark, [])
    settings = quality.QualitySettings(order=2)
    assert quality.classify_quality(empty_df, empty_df, settings).count() == 0
    classified_df = quality.classify_quality(
        create_documents_df(spark, [(1, "a b"), (2, "$$")]), empty_df, settings
    )
    assert {(round(row.perplexity), row.keep) for row in classified_df.collect()} == {
        (len(vocabulary.SHAPES), True)
    }


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    keep_by_id = dict(
        queries.quality_scores(spark, data_dir).select("doc_id", "keep").collect()
    )
    labels = read_input_table(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, label in labels if label == 1]) >= 0.98
    )
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, label in labels if label == 0]) <= 0.1
    )


def test_large_model_is_joined_in_slices_without_changing_scores(spark, monkeypatch):
    rng = random.Random(20)
    join_row_counts = []
    original_join = kneser_ney.skew_join
    train_df = create_documents_df(
        spark, [(n, generate_text(rng, 200)) for n in range(30)]
    )
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, 80)) for n in range(10)] * 2 + [(10, None)]
    )

    def spy_join(ngrams_df, *args):
        join_row_counts.append(ngrams_df.count())
        return original_join(ngrams_df, *args)

    def compute_scores():
        model = kneser_ney.train(train_df, max_head=50)
        return sorted(kneser_ney.compute_perplexities(docs_df, model).collect())

    unsliced_scores = compute_scores()
    monkeypatch.setattr(kneser_ney, "MAX_UNSLICED_GRAMS", 3000)
    monkeypatch.setattr(kneser_ney, "skew_join", spy_join)
    assert compute_scores() == unsliced_scores
    assert max(join_row_counts) <= 3000


def test_perplexity_with_many_shards_and_slices_matches_reference(spark, monkeypatch):
    rng = random.Random(21)
    # Put the same synthetic phrase in every text to skew the data toward one context and suffix.
    train_texts = [
        f"{generate_text(rng, 20)} ba di fo gu {generate_text(rng, 20)}"
        for _ in range(150)
    ]
    texts = [*train_texts[:3], generate_text(rng, 3000), "ba di fo gu " * 500, None]
    monkeypatch.setattr(shards, "SHARD_RECORDS", 500)
    monkeypatch.setattr(kneser_ney, "MAX_UNSLICED_GRAMS", 3000)
    model = kneser_ney.train(
        create_documents_df(spark, list(enumerate(train_texts))), 4, max_head=1
    )
    assert model.n_slices > 1

    monkeypatch.setitem(
        staging.STAGING_SPARK_CONF, "spark.sql.execution.arrow.maxBytesPerBatch", "1k"
    )
    scores_df = kneser_ney.compute_perplexities(
        create_documents_df(spark, list(enumerate(texts)) * 2), model
    )
    expected = dict(
        enumerate(map(ReferenceKneserNeyModel(train_texts, 4).perplexity, texts))
    )
    assert dict(scores_df.drop("n_tokens").collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_scoring_scans_input_once_regardless_of_slice_count(spark, monkeypatch):
    rng = random.Random(23)
    rows_read = spark.sparkContext.accumulator(0)
    train_texts = [generate_text(rng, 100) for _ in range(40)]
    texts = [None, *train_texts[:3], *(generate_text(rng, n) for n in (1, 2, 400)), ""]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(kneser_ney, "MAX_UNSLICED_GRAMS", 3000)
    model = kneser_ney.train(
        create_documents_df(spark, list(enumerate(train_texts))), max_head=500
    )
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    scores_df = kneser_ney.compute_perplexities(
        docs_df.mapInArrow(count_rows, docs_df.schema), model
    )
    expected = dict(
        enumerate(map(ReferenceKneserNeyModel(train_texts, 3).perplexity, texts))
    )
    assert dict(scores_df.drop("n_tokens").collect()) == pytest.approx(
        expected, rel=1e-5
    )
    assert model.n_slices > 1
    assert rows_read.value == len(texts)


@pytest.mark.parametrize("block_tokens", [1, 150])
def test_scores_are_independent_of_token_block_boundaries(
    spark, monkeypatch, block_tokens
):
    rng = random.Random(24)
    train_texts = [generate_text(rng, 30) for _ in range(30)] + [""]
    texts = [
        "",
        *train_texts[:5],
        None,
        generate_text(rng, 1),
        generate_text(rng, 400),
        "ka " * 9,
        None,
    ]
    model = kneser_ney.train(
        create_documents_df(spark, list(enumerate(train_texts))), 4, max_head=40
    )

    monkeypatch.setattr(token_blocks, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setitem(
        staging.STAGING_SPARK_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"
    )
    scores_df = kneser_ney.compute_perplexities(
        create_documents_df(spark, list(enumerate(texts))).coalesce(1), model
    )
    expected = dict(
        enumerate(map(ReferenceKneserNeyModel(train_texts, 4).perplexity, texts))
    )
    assert dict(scores_df.drop("n_tokens").collect()) == pytest.approx(
        expected, rel=1e-5
    )
    expected_token_counts = {
        doc_id: len((text or "").split()) + 3 for doc_id, text in enumerate(texts)
    }
    assert dict(scores_df.drop("perplexity").collect()) == expected_token_counts


def get_file_sizes(folders, pattern):
    sizes = {}
    for path in (path for folder in folders for path in Path(folder).rglob(pattern)):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def test_peak_scratch_and_shuffle_bytes_per_word_are_bounded(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(22)
    original_write = DataFrameWriter.parquet
    bytes_per_step = []
    n_texts, n_words = 2000, 500
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, n_words)) for n in range(n_texts)]
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_block_manager.localDirsString())
    seen_files = set(get_file_sizes(local_dirs, "shuffle_*.data"))

    def spy_write(*args, **kwargs):
        original_write(*args, **kwargs)
        shuffle_files = get_file_sizes(local_dirs, "shuffle_*.data")
        shuffle_bytes = sum(
            size for path, size in shuffle_files.items() if path not in seen_files
        )
        seen_files.update(shuffle_files)
        bytes_per_step.append(
            shuffle_bytes
            + sum(get_file_sizes([tmp_path / "scratch"], "*.parquet").values())
        )

    # Disable shuffle file cleanup so each step's files can be measured after it finishes.
    cleanup_conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    monkeypatch.setitem(staging.STAGING_SPARK_CONF, cleanup_conf_key, "false")
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(kneser_ney, "MAX_UNSLICED_GRAMS", 3000)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/scratch")
    model = kneser_ney.train(docs_df, max_head=5000)
    assert kneser_ney.compute_perplexities(docs_df, model).count() == n_texts
    assert max(bytes_per_step) / (n_texts * n_words) < 30
