"""Fuzz tests that check thousands of randomly corrupted synthetic strings against Python's built-in parsers."""

import json
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ratingflow.functions.text import category_tokens
from ratingflow.functions.vectors import (
    format_bracketed,
    parse_bracketed,
    parse_vector_lenient,
)
from ratingflow.operators.vector_tables import parse_valid_vectors
from ratingflow.sources.csv_files import read_csv, read_csv_inferred, write_csv
from tests.odd_rows import BOWL, BYTE_ORDER_MARK, NO_BREAK_SPACE
from tests.support import collect_sorted_rows

WHITESPACE_CHARS = [
    " ",
    "\t",
    "\r",
    "\n",
    "\x0b",
    "\x85",
    NO_BREAK_SPACE,
    "\N{IDEOGRAPHIC SPACE}",
    "\N{LINE SEPARATOR}",
]


def generate_corrupted_texts(
    originals: list[str], fragments: list[str], n: int = 20_000
) -> list[str]:
    """Generate ``n`` variants of ``originals``, each with up to three random insertions, replacements or deletions."""
    rng, texts = random.Random(0), []
    for _ in range(n):
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *fragments])
                + text[offset + rng.choice([0, 0, 1, 3]) :]
            )
        texts.append(text)
    return texts


def parse_floats(text: str) -> list[float]:
    tokens = [token.strip() for token in text.split(",")]
    try:
        return (
            [float(token) for token in tokens]
            if re.fullmatch(r"[-+.a-zA-Z0-9]*", "".join(tokens))
            else []
        )
    except ValueError:
        return []


def test_vector_parsing_matches_python(table):
    fragments = [
        *"+-.,eEfdx_[0",
        "nan",
        "NaN",
        "inf",
        "INFINITY",
        "e38",
        "e-50",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "\x00",
    ]
    texts = sorted(
        set(
            generate_corrupted_texts(
                ["0.5,-1.25,3e2", "7"], fragments + WHITESPACE_CHARS
            )
        )
    )
    df = table("id string, features string", *zip(texts, texts))
    lenient_vectors = dict(
        collect_sorted_rows(df.select("id", parse_vector_lenient("features")))
    )
    assert lenient_vectors == {
        text: [x if x == x else 0 for x in parse_floats(text)] for text in texts
    }

    with np.errstate(over="ignore"):
        float32_vectors = {
            text: np.array(parse_floats(text), np.float32) for text in texts
        }
    valid_vectors = {
        text: vector.tolist()
        for text, vector in float32_vectors.items()
        if len(vector) and np.isfinite(vector).all()
    }
    assert dict(collect_sorted_rows(parse_valid_vectors(df, "id"))) == valid_vectors


def test_category_tokenization_matches_python(table):
    texts = generate_corrupted_texts(
        ["Food, Ice Cream,Bars"], [",", "\N{ZERO WIDTH SPACE}", *WHITESPACE_CHARS]
    )
    tokens = dict(
        collect_sorted_rows(
            table("text string", *zip(texts)).select("text", category_tokens("text"))
        )
    )
    assert tokens == {
        text: [token.strip() for token in text.split(",")] for text in texts
    }


def test_arbitrary_text_round_trips_through_csv(spark, table, tmp_path):
    texts = generate_corrupted_texts(
        ["", "ab", "a, b"],
        [
            '"',
            '""',
            ",",
            "\\",
            "#",
            "'",
            "\r\n",
            "\x00",
            BOWL,
            BYTE_ORDER_MARK,
            *WHITESPACE_CHARS,
        ],
    )
    df = table(
        "a string, b string, c string", *zip(texts, texts[1:], [None, *texts[::-1]])
    )
    write_csv(df, str(tmp_path))
    for loaded_df in (
        read_csv(spark, str(tmp_path), df.schema),
        read_csv_inferred(spark, str(tmp_path), df.columns),
    ):
        assert (
            collect_sorted_rows(df.exceptAll(loaded_df))
            == collect_sorted_rows(loaded_df.exceptAll(df))
            == []
        )


def test_arbitrary_floats_round_trip_through_text(table):
    floats = (
        np.random.default_rng(0)
        .integers(2**32, size=(200, 500), dtype=np.uint32)
        .view(np.float32)
    )
    vectors_df = table("v array<float>", *zip(floats))
    assert (
        vectors_df.filter(
            ~parse_bracketed(format_bracketed("v")).eqNullSafe(F.col("v"))
        ).count()
        == 0
    )
