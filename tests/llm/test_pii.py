"""PII tests. All names, numbers and addresses are synthetic or published examples."""

import hashlib
import random
import re

from streetledger.llm import pii, queries
from tests.llm.corpus import create_documents_df, read_input_table


def is_luhn_valid(digits):
    digit_sums = [
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    ]
    return sum(digit_sums) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(spark, texts, **kwargs):
    spans_df = pii.find_pii(
        create_documents_df(spark, list(enumerate(texts))), **kwargs
    )
    return [row.spans for row in sorted(spans_df.collect())]


def test_base_recognizers_match_reference_regexes(spark):
    rng = random.Random(6)
    fragments = [*"a_@. -+(", "@b.c", ".1", "1.2.3.4", "256", "0", "007", "+49"]
    fragments += [
        ")",
        "4111111111111111",
        "555 0100",
        "я",
        "\U0001f600",
        "\n",
        "0" * 12,
        "9" * 25,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)
    ] + [None]
    spans_per_text = detect_pii_spans(spark, texts, recognizers=pii.BASE_RECOGNIZERS)
    for text, spans in zip(texts, spans_per_text):
        assert [
            (span.kind, span.start, span.end) for span in spans
        ] == reference_pii_spans(text), text
        for span in spans:
            span_bytes = text.encode()[span.byte_start : span.byte_end]
            assert span_bytes.decode() == text[span.start : span.end]


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "ref 4111-1111-1111-1112": [],
        "Visa 4111 1111 1111 1111": [("card", 0.95), ("printed_card", 0.95)],
        "part 078-05-1120": [],
        "SSN 078-05-1120": [("ssn", 0.65)],
        "SSN 000-05-1120": [],
        "scores 030 1234 5678": [],
        "hotel 030 1234 5678": [],
        "030 1234 5678 (Téléphone)": [("national_phone", 0.65)],
        "+1 (202) 555-0100 4111111111111111": [
            ("printed_phone", 0.5),
            ("printed_card", 0.6),
        ],
    }
    actual = [
        [(span.recognizer, span.score) for span in spans]
        for spans in detect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_long_texts_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["7" * 300_000, "a" * 300_000, "1 " * 150_000]
    texts += ["a@b" + ".c" * 100_000, "я a@b.c " * 20_000]
    spans_per_text = detect_pii_spans(spark, texts)
    assert [len(spans) for spans in spans_per_text] == [0, 0, 0, 1, 20_000]
    assert spans_per_text[-1][-1].end == len(texts[-1]) - 1


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        "Ещё: kim@example.org, 10.0.0.1.": "Ещё: [EMAIL], [IP].",
        "1.2.3.4@example.org и +44 20 7946 0000": "[EMAIL] и [PHONE]",
        "version 1.2.3 of 2024": "version 1.2.3 of 2024",
        "": "",
        None: None,
    }
    docs_df = create_documents_df(
        spark, [(None, text, text) for text in [*cases, *cases]]
    )
    masked_df = pii.mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns and masked_df.count() == 2 * len(cases)
    assert dict(masked_df.select("lang", "text").collect()) == cases
    assert pii.mask_pii(create_documents_df(spark, [])).collect() == []
    assert detect_pii_spans(spark, []) == []


def test_report_matches_reference_on_input_documents(spark, data_dir):
    texts = dict(read_input_table(data_dir, "documents", "doc_id", "text"))
    for row in queries.personal_data(spark, data_dir).collect():
        spans = reference_pii_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_DETECTORS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
