import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import pytest

from streetledger.llm import collection_bwt, queries, suffix_dedup
from streetledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import create_documents_df, frame, read_input_table, generate_text


def reference_suffix_dedup(docs, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    hashes = [
        [hash(text[i : i + window]) for i in range(len(text) - window + 1)]
        for _, text in encoded_docs
    ]
    counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    for (doc_id, text), doc_hashes in zip(encoded_docs, hashes):
        keep_mask = bytearray(b"\1" * len(text))
        for start in (i for i, value in enumerate(doc_hashes) if counts[value] > 1):
            keep_mask[start : start + window] = bytes(window)
        removed_spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, bytes(compress(text, keep_mask)), len(text), removed_spans


@pytest.mark.parametrize("block, max_lcp", [(7, 5), (64, 300), (1 << 17, 200)])
def test_suffix_array_matches_naive_suffix_sort(monkeypatch, tmp_path, block, max_lcp):
    monkeypatch.setattr(collection_bwt, "BLOCK_ENTRIES", block)
    rng = random.Random(block)
    for _ in range(25):
        alphabet = rng.choice(["a", "ab", "ab\0я"])
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 14))).encode()
            for _ in range(8)
        ]
        sorted_suffixes = sorted(
            (t[offset:], n, offset)
            for n, t in enumerate(texts)
            for offset in range(len(t) + 1)
        )
        lcp_lengths = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
        ]
        suffix_array = collection_bwt.build_suffix_array(
            texts, max_lcp, f"file:{tmp_path}"
        )
        assert list(zip(suffix_array.text_no, suffix_array.offset)) == [
            suffix[1:] for suffix in sorted_suffixes
        ]
        assert suffix_array.lcp.tolist() == [
            0,
            *(min(length, max_lcp) for length in lcp_lengths),
        ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window, max_variants", [(200, 20), (9, 512)])
def test_removals_match_brute_force_reference(spark, window, max_variants):
    rng, texts = random.Random(9), []

    def random_letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    for length in [window - 1, window, window + 1] * 10:
        shared_text = random_letters(length)
        texts += [
            random_letters(rng.randrange(300))
            + n
            + shared_text
            + n
            + random_letters(40)
            for n in "12"
        ]
    common_text = generate_text(rng, 70)
    half_window = random_letters(window // 2)
    long_text = random_letters(300_000)
    texts += [random_letters(n) + common_text + random_letters(150) for n in range(100)]
    texts += [
        "x" * window,
        "y" * (window + 1),
        "яb" * 400,
        half_window,
        half_window,
        half_window,
        None,
        "",
        long_text,
    ]
    texts += [
        long_text[32_700:33_100],
        random_letters(250) * 2,
        *[random_letters(700)] * 30,
    ]
    docs = [*enumerate(texts), (None, common_text), (0, texts[0])]
    docs += [(doc_id, random_letters(900)) for doc_id in (0, 1, 2, 70)] + [
        (3, texts[3])
    ] * 300
    rows = remove_repeated_bytes(
        create_documents_df(spark, docs), window, max_variants
    ).collect()
    actual = [
        (doc_id, bytes(remaining_bytes), size, tuple(map(tuple, spans)))
        for doc_id, remaining_bytes, size, spans in rows
    ]
    assert Counter(actual) == Counter(reference_suffix_dedup(docs, window))


def test_heavily_duplicated_row_lists_each_span_once(spark):
    rows = [(1, b"<<abcdefghijklm>>"), *[(2, b"((abcdefghijklm))")] * 2000]
    texts_df = frame(spark, rows, "doc_key long, text binary")
    spans = dict(suffix_dedup._repeated_spans(texts_df, 9, 512).collect())
    assert len(spans[2]) == len(set(spans[2])) < 20


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []


def test_repeated_bytes_query_matches_reference(spark, data_dir):
    docs = read_input_table(data_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, remaining_bytes, size, spans in reference_suffix_dedup(docs, 200)
    }
    assert (
        set(map(tuple, queries.repeated_bytes(spark, data_dir).collect())) == expected
    )
