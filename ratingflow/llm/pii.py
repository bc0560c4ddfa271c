"""PII detection and masking using only built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator such as a checksum accepts or rejects each one, and the surrounding
context words raise or lower its score.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.columns import prevent_filter_pushdown
from ratingflow.llm.documents import select_keyed_texts, sanitize_text
from ratingflow.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = "build checksum commit invoice isbn order serial sku version"

_SPANS_SCHEMA = (
    "array<struct<start: int, precedence: int, end: int, kind: string, score: double>>"
)
_UTF32_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    :param pattern: Java regex whose leftmost, non-overlapping matches are the candidates. Matches must be non-empty.
    :param needs: character class that occurs in every match, used as a prefilter to skip texts quickly.
    :param confirm: match validator. An invalid match is dropped, and its substrings are not retried.
    :param score: base score of a valid match, before the context adjustment.
    :param context: space-separated context words that raise the score.
    """

    kind: str
    pattern: str
    needs: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        number = F.ascii(digit) - ord("0")
        return (
            F.when(index % 2 == 0, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: (acc + x) % 10) == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an IBAN has valid mod-97 check digits, ignoring spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# Lookbehinds and possessive quantifiers do not change the matches here. They prevent quadratic time and stack
# overflows on very long runs. The first five kinds reach ``MIN_SCORE`` in any context; the rest need context words.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        confirm=lambda match: F.lit(True),
        score=0.9,
        context="contact email mail mailto write",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="0-9",
        confirm=_is_ip_address,
        score=0.7,
        context="address client host ip login server",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        needs="0-9",
        confirm=_is_card,
        score=0.8,
        context="amex card credit cvv debit expires mastercard payment visa",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        confirm=_is_phone,
        score=0.7,
        context="call cell fax mobile phone tel telephone",
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        needs="0-9",
        confirm=passes_mod97,
        score=0.8,
        context="account bank iban transfer",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="0-9",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9+)][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="0-9",
        confirm=lambda match: match.rlike(r"^\(?[2-9]"),
        score=0.3,
        context="call cell fax mobile phone tel telephone",
    ),
    Recognizer(
        kind="secret",
        pattern=r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        needs="0-9",
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=0.3,
        context="apikey bearer credential key passwd password secret token",
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans scoring at least ``min_score``, sorted by ``start`` and then by recognizer order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap.
    """

    def detect_spans(bound_text: Column) -> Column:
        candidates = F.concat(
            *(
                _score_matches(bound_text, recognizer, i)
                for i, recognizer in enumerate(recognizers)
            )
        )
        accepted = F.sort_array(
            F.filter(candidates, lambda span: span["score"] >= min_score)
        )
        prefilter_chars = "".join(
            dict.fromkeys(recognizer.needs for recognizer in recognizers)
        )
        return F.when(bound_text.rlike(f"[{prefilter_chars}]"), accepted).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(text, detect_spans)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the result of ``detect_pii_spans``, for each row of ``docs``.

    Null or empty text has no spans. ``min_score`` is inclusive. Duplicate rows get identical results, null IDs
    are preserved, and empty input returns no rows.
    """
    spans = detect_pii_spans(F.col("text"), recognizers, min_score)
    return select_keyed_texts(docs).select(
        "doc_id", prevent_filter_pushdown(spans).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text and text without PII are unchanged.
    """

    def apply_mask(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(sanitize_text(), spans)).otherwise(
            F.col("text")
        )

    return docs.withColumn(
        "text",
        let(detect_pii_spans(sanitize_text(), recognizers, min_score), apply_mask),
    )


def _score_matches(text: Column, recognizer: Recognizer, precedence: int) -> Column:
    """Return the recognizer's candidate spans, with a null score for those that fail validation.

    Splitting on the pattern yields the gaps between matches. Offsets are the cumulative gap and match lengths.
    Context comes from the adjacent gaps, so it never extends past a neighbouring candidate of the same kind.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_size = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_size), F.left(gaps[i + 1], context_size)
            )
            score = F.when(
                recognizer.confirm(matches[i]),
                let(context, lambda words: _context_adjusted_score(recognizer, words)),
            )
            return F.struct(
                end - F.length(matches[i]),
                F.lit(precedence),
                end,
                F.lit(recognizer.kind),
                score,
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span).cast(
            _SPANS_SCHEMA
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _context_adjusted_score(recognizer: Recognizer, context: Column) -> Column:
    def has_any(words: str) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split()) or '(?!)'})(?!\p{{L}})"
        ).cast("int")

    delta = CONTEXT_BONUS * has_any(
        recognizer.context
    ) - NEGATIVE_CONTEXT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
    return F.least(F.round(recognizer.score + delta, 6), F.lit(1.0))


def _mask_spans(text: Column, spans: Column) -> Column:
    def apply_mask(utf32_bytes: Column, max_ends: Column) -> Column:
        def substr(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_MARK), byte_slice), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(substr(prev_end, span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, mask_segment), ""),
            substr(F.array_max(max_ends), F.length(text)),
        )

    # Slicing UTF-8 requires a scan from the start of the string; fixed-width UTF-32 allows random access.
    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(running_max_ends, lambda ends: apply_mask(encoded, ends)),
    )
