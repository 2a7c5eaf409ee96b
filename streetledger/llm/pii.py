"""PII detection and masking using only column expressions, with no shuffle.

Each recognizer finds candidate spans with a regular expression, validates them with a checksum or
range check, and boosts their score when context words appear nearby. Weak patterns score below the
threshold, so their matches are reported only next to a context word.

The patterns use possessive quantifiers and lookbehinds wherever these don't change the matches.
This keeps Java's regex engine linear and avoids stack overflows on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.llm.documents import sanitize_text
from streetledger.plans.relational import prevent_pushdown

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
MIN_SCORE = 0.5


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima by stride doubling, in O(n log n), not O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(value, F.get(acc, i - stride))
            ),
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        )
        return F.aggregate(levels, values, scan_step)

    return _evaluate_once(values, scan)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""
    reversed_digits = F.transform(
        F.split(F.reverse(digits), ""), lambda digit: digit.cast("int")
    )
    terms = F.transform(
        reversed_digits,
        lambda n, i: F.when(i % 2 == 0, n).when(n < 5, 2 * n).otherwise(2 * n - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064, MOD 97-10)."""
    rotated = F.concat(F.substring(iban, 5, F.length(iban)), F.left(iban, F.lit(4)))
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return remainder == 1


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "))
    return F.length(compact).between(15, 34) & passes_mod_97(compact)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one `kind` of PII. Matches are leftmost and non-overlapping."""

    name: str
    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    validator: Callable[[Column], Column] | None = None


# Context words for each kind of PII, in English, French, German and Spanish.
EMAIL_CONTEXT_WORDS = ("email", "mail", "contact", "courriel", "correo")
IP_CONTEXT_WORDS = ("ip", "host", "server", "client", "login")
CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "kreditkarte",
    "tarjeta",
)
PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
ACCOUNT_CONTEXT_WORDS = ("iban", "account", "bank", "compte", "konto", "cuenta")
SSN_CONTEXT_WORDS = ("ssn", "social security")

EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
FORMATTED_CARD_PATTERN = (
    r"[2-6](?<![0-9]{2})(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
)
FORMATTED_PHONE_PATTERN = r"(?:\+1 )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}(?![0-9])"
NATIONAL_PHONE_PATTERN = (
    r"[0-9](?<![0-9+].)(?<![0-9)][ ./-].)[0-9]{1,4}(?:[ /-][0-9]{2,8}+){1,4}+"
)
IBAN_PATTERN = (
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
    r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])"
)
SSN_PATTERN = r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"

BASE_RECOGNIZERS = (
    Recognizer("email", "email", EMAIL_PATTERN, 0.8, EMAIL_CONTEXT_WORDS),
    Recognizer("ip", "ip", IP_PATTERN, 0.6, IP_CONTEXT_WORDS, _is_ip),
    Recognizer("card", "card", CARD_PATTERN, 0.6, CARD_CONTEXT_WORDS, _is_card),
    Recognizer("phone", "phone", PHONE_PATTERN, 0.6, PHONE_CONTEXT_WORDS, _is_phone),
)
# The broad card and phone patterns greedily consume an adjacent number and then fail validation.
# The formatted patterns still detect these cases.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "printed_card",
        "card",
        FORMATTED_CARD_PATTERN,
        0.6,
        CARD_CONTEXT_WORDS,
        _is_card,
    ),
    Recognizer(
        "printed_phone", "phone", FORMATTED_PHONE_PATTERN, 0.5, PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "national_phone",
        "phone",
        NATIONAL_PHONE_PATTERN,
        0.3,
        PHONE_CONTEXT_WORDS,
        _is_phone,
    ),
    Recognizer("iban", "iban", IBAN_PATTERN, 0.8, ACCOUNT_CONTEXT_WORDS, _is_iban),
    Recognizer("ssn", "ssn", SSN_PATTERN, 0.3, SSN_CONTEXT_WORDS, _is_ssn),
)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    if not recognizer.context:
        return F.lit(recognizer.score)
    window_size = F.lit(CONTEXT_CHARS)
    context_text = F.concat_ws(
        " ", F.right(before, window_size), F.left(after, window_size)
    )
    context_pattern = "|".join(map(re.escape, recognizer.context))
    has_context_word = context_text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{context_pattern})(?!\p{{L}})"
    )
    boosted_score = min(1.0, round(recognizer.score + CONTEXT_BONUS, 6))
    return F.when(has_context_word, boosted_score).otherwise(recognizer.score)


def _apply_recognizer(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's matches as spans, with null for those that fail validation.

    Spark returns the matched text but not its position, so each end offset is computed as the
    cumulative length of the matches and the gaps before them.
    """

    def end_offsets(
        matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        lengths = F.transform(
            matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
        )
        return _prefix_scan(lengths, lambda a, b: a + b)

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(match: Column, i: Column) -> Column:
            is_valid = (
                recognizer.validator(match.value)
                if recognizer.validator
                else F.lit(True)
            )
            span = F.struct(
                (match.end - F.length(match.value)).alias("start"),
                F.lit(rank).alias("rank"),
                match.end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.lit(recognizer.name).alias("recognizer"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
                (match.byte_end - F.octet_length(match.value)).alias("byte_start"),
                match.byte_end.alias("byte_end"),
            )
            return F.when(is_valid, span)

        matches_with_offsets = F.arrays_zip(
            matches,
            end_offsets(matches, gaps, F.length),
            end_offsets(matches, gaps, F.octet_length),
        )
        return F.transform(
            matches_with_offsets.cast(
                "array<struct<value:string,end:int,byte_end:int>>"
            ),
            to_span,
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        spans = _evaluate_once(gaps, lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = F.concat(
        *[
            _apply_recognizer(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    return F.sort_array(F.filter(candidates, lambda span: span.score >= min_score))


def _mask_spans(data: Column, spans: Column) -> Column:
    """Decode UTF-8 bytes to text, replacing each group of overlapping spans with one tag."""

    def build_masked_text(max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = F.when(i > 0, F.get(max_ends, i - 1)).otherwise(0)
            prefix = F.substring(data, prev_end + 1, span.byte_start - prev_end).cast(
                "string"
            )
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(span.byte_start >= prev_end, F.concat(prefix, tag))

        suffix = F.substring(data, F.element_at(max_ends, -1) + 1, F.length(data)).cast(
            "string"
        )
        return F.concat_ws("", F.transform(spans, mask_span), suffix)

    return _evaluate_once(
        _prefix_scan(F.transform(spans, lambda span: span.byte_end), F.greatest),
        build_masked_text,
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in each row's `text` that score at least `min_score`.

    Each span has `start` and `end` (zero-based code point offsets, end exclusive), the equivalent
    UTF-8 offsets `byte_start` and `byte_end`, its `kind`, `recognizer` and `score`, and `rank`, the
    recognizer's index in `recognizers`. Spans are sorted by start and rank, and those from
    different recognizers may overlap. Rows are processed independently, so ids may be null or
    duplicated. Null or empty text has no spans.
    """
    spans = _evaluate_once(
        sanitize_text(), lambda text: _find_spans(text, recognizers, min_score)
    )
    return docs.select("doc_id", prevent_pushdown(spans).alias("spans"))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return all rows, replacing each `find_pii` span in `text` with a tag such as `[EMAIL]`.

    Overlapping spans are merged under the first span's tag. Texts without spans (including nulls)
    and all other columns are unchanged.
    """

    def mask_text(text: Column) -> Column:
        def apply_mask(spans: Column) -> Column:
            masked = _evaluate_once(
                text.cast("binary"), lambda data: _mask_spans(data, spans)
            )
            return F.when(F.size(spans) > 0, masked)

        return _evaluate_once(_find_spans(text, recognizers, min_score), apply_mask)

    return docs.withColumn(
        "text", F.coalesce(_evaluate_once(sanitize_text(), mask_text), "text")
    )
