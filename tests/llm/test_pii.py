"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic or published examples."""

import hashlib
import random
import re

from ratingflow.llm.pii import find_pii, mask_pii
from ratingflow.llm.queries import personal_data
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS
from tests.support import get_executed_plan, collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = sorted(
        (match.start(), rule_index, pii_type, match.end())
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    counts = (
        sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_RULES
    )
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_pii_counts_and_spans_match_reference_patterns(
    spark, sample_docs, docs_of, tmp_path
):
    rng = random.Random(0)
    parts = [
        *"a_@.-+ ()é😀\n079",
        "255",
        "256",
        "0000000000001",
        "1.2.3.4",
        "b@c.de",
        CARD_NUMBER,
        "+49 30 1234567",
        "٣",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "99999999999999999999.1.1.1",
        *(text for text, in collect_sorted_rows(sample_docs, "text")),
    ]
    docs_of(texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = personal_data(spark, str(tmp_path))
    assert collect_sorted_rows(result.drop("spans")) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))


def test_masking_validates_checksums_and_context(docs_of):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.": "Pay to [IBAN] or [IBAN].",
        "Pay to GB83 WEST 1234 5698 7654 33.": None,
        f"😀 {CARD_NUMBER}, not 4111 1111 1111 1112": "😀 [CARD], not 4111 1111 1111 1112",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "SSN: 000-45-6789": None,
        "Part 123-45-6789": None,
        "Call (212) 555-0100 today": "Call [LOCAL_PHONE] today",
        "Call about order 212-555-0100": None,
        'API_KEY = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'API_KEY = "[SECRET]"',
        "commit 0a1b2c3d4e5f6a7b8c9d0e1f": None,
        "version 10.0.0.1": "version [IP]",
        "﻿me@10.0.0.1.example﻿ é": "﻿[EMAIL]﻿ é",
    }
    result = collect_sorted_rows(mask_pii(docs_of(cases)))
    assert [text for _, text in result] == [
        masked or original for original, masked in cases.items()
    ]


def test_handles_long_runs_and_many_spans(docs_of):
    texts = ["1 " * 200_000, "a" * 300_000 + "@", "a@" + "b." * 100_000 + "c"]
    texts += ["é a@b.cd" * 20_000, f"{LONG_TEXT} {CARD_NUMBER}"]
    expected = [*texts[:2], "[EMAIL]", "é [EMAIL]" * 20_000, f"{LONG_TEXT} [CARD]"]
    assert collect_sorted_rows(mask_pii(docs_of(texts))) == list(enumerate(expected))


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    assert collect_sorted_rows(find_pii(odd_docs), "spans") == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(mask_pii(odd_docs)) == collect_sorted_rows(odd_docs)
    assert find_pii(odd_docs.limit(0)).count() == 0
