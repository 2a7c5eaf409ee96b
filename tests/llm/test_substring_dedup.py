import hashlib
import math
import random
from itertools import product

import pytest

from streetledger.llm import queries, substring_dedup
from streetledger.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    frame,
    read_input_table,
    generate_text,
    words,
)


def reference_substring_dedup(docs, window):
    words_by_id = {doc_id: (text or "").encode().split() for doc_id, text in docs}
    seen, result = set(), {}
    for doc_id in sorted(
        words_by_id, key=lambda doc_id: math.inf if doc_id is None else doc_id
    ):
        windows = list(zip(*(words_by_id[doc_id][offset:] for offset in range(window))))
        removed_positions = {
            start + n
            for start, ngram in enumerate(windows)
            if ngram in seen
            for n in range(window)
        }
        result[doc_id] = len(words_by_id[doc_id]), [
            word
            for i, word in enumerate(words_by_id[doc_id])
            if i not in removed_positions
        ]
        seen.update(windows)
    return result


@pytest.mark.parametrize("period", range(1, 33))
def test_difference_cover_generates_every_residue(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * math.sqrt(period) + 1


@pytest.mark.parametrize("window, period", [(13, 7), (4, 4)])
def test_removals_match_brute_force_reference(spark, window, period):
    rng, texts = random.Random(8), []
    for first_offset, second_offset, length in product(
        range(7), range(7), (window - 1, window)
    ):
        shared_words = words(rng, length)
        texts += [
            " ".join(words(rng, n) + shared_words + words(rng, n % 2))
            for n in (first_offset, second_offset)
        ]
    common_text = generate_text(rng, 60)
    long_text = generate_text(rng, 350_000)
    texts += [
        f"{generate_text(rng, n % 9)}\n{common_text}\t{generate_text(rng, 5)}"
        for n in range(150)
    ]
    texts += [
        common_text.upper(),
        common_text.replace(" ", " \r\n"),
        common_text.replace(" ", " "),
    ]
    texts += ["ka " * 40, "ka " * 13, generate_text(rng, 20) * 3, None, "", " "]
    texts += [long_text, long_text[-900:]]
    texts += [" ".join(["w" * 20 + letter + "w" * 20] * 13) for letter in "ab"]
    docs = [*zip(rng.sample(range(-500, 500), len(texts)), texts), (None, common_text)]
    docs += docs[:3]
    expected = reference_substring_dedup(docs, window)
    rows = remove_repeated_passages(
        create_documents_df(spark, docs), window, period
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.n_words, row.text.encode().split()) == expected[row.doc_id]
        n_removed = sum(end - start for start, end in row.removed)
        assert n_removed == row.n_words - len(expected[row.doc_id][1])


def test_preserves_whitespace_and_handles_texts_sharing_an_id_separately(spark):
    docs = [(1, "b c d"), (2, " a\tb  c d\ne\n\nf b c d"), (2, "x y z"), (2, "x y z w")]
    docs += [(3, "y z w"), (4, "e f b")]
    rows = sorted(
        remove_repeated_passages(create_documents_df(spark, docs), 3, 2).collect()
    )
    assert [row[1::2] for row in rows] == [
        ("b c d", []),
        (" a\te\n\nf ", [(1, 4), (6, 9)]),
        ("x y z", []),
        ("x y z w", []),
        ("", [(0, 3)]),
        ("", [(0, 3)]),
    ]


def test_heavily_duplicated_row_lists_each_window_once(spark):
    rows = [(1, "a b c d", 1), *[(2, "a b c d e", 2)] * 2000]
    texts_df = frame(spark, rows, "doc_key long, text string, rank long")
    repeated_windows = substring_dedup._repeated_windows(
        texts_df, substring_dedup._AnchorSampler(3, 2)
    ).collect()
    assert [(key, sorted(starts)) for key, starts in repeated_windows] == [(2, [0, 1])]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference(spark, data_dir):
    expected = {
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(b" ".join(remaining_words)).hexdigest(),
        )
        for doc_id, (n_words, remaining_words) in reference_substring_dedup(
            read_input_table(data_dir, "documents", "doc_id", "text"), 13
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
