"""Synthetic text data for tests."""

import random

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate random text in sentences of ten words."""
    word_list = words(n_words, seed)
    return " ".join(
        " ".join(word_list[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


LONG_TEXT = generate_prose(60_000, seed=-1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, LONG_TEXT),
    (6, "x" * 50_000),
    (7, generate_prose(80, seed=-7)),
    (7, generate_prose(80, seed=-7)),
    (8, generate_prose(80, seed=-8)),
    (8, generate_prose(80, seed=-9)),
    (None, generate_prose(80, seed=-10)),
    (None, generate_prose(80, seed=-11)),
    (-(2**63), "﻿Ä 😀 中文\x00 <|endoftext|> " + generate_prose(60, seed=-12)),
]
CONFLICTING_COLUMN_NAMES = """_metadata _share a.b class_id count digest file ids kept labels length n_words node partition piece
    position rank row serial shard size slot spans text_hash toxic weight""".split()
