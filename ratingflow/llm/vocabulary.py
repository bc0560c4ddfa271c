"""Load a byte-level BPE vocabulary and compute the lookahead bound of its merges."""

import json
import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from ratingflow.errors import InputError
from ratingflow.llm.pretokens import FIRST_MARKER, character_classes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Marker byte that terminates each text in a multi-text stream.
END_OF_TEXT = b"\xff"
NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a tokenizer. ``END_OF_TEXT`` is assigned the id after the last real token.

    :param spellings: the byte sequence of each token id.
    :param widths: the byte length of each token id, after special tokens are replaced with markers.
    :param byte_ids: the token id of each single byte or marker.
    :param pairs: the two ids of each merge packed into one integer, in priority order.
    :param merged: the token id produced by each merge.
    :param markers: mapping from each special token's bytes to its marker byte.
    :param classes: the ``character_classes`` lookup table.
    :param lookahead: the result of ``compute_lookahead_bound`` for the merges.
    """

    spellings: pa.Array
    widths: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    markers: dict[bytes, bytes]
    classes: np.ndarray
    lookahead: int

    @property
    def end_id(self) -> int:
        """The token id of ``END_OF_TEXT``."""
        return len(self.spellings)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NO_MERGE`` if the pair has none."""
        return self.pairs.get_indexer(
            left.astype(np.int64) * len(self.widths) + right
        ).astype(np.uint32)


def compute_lookahead_bound(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return a lookahead, in bytes, that guarantees a token is final (Berglund and van der Merwe, 2023).

    When merges are applied in order to a prefix of the input, only its end is initially unstable. The unstable
    region extends left over a token only if a merge could join that token with the next one, which must be the
    token most recently marked unstable or a rightward extension of it. The bound is the byte length of the
    longest such chain of merges with increasing rank.
    """
    chain_bytes = defaultdict(int)
    prefixes = defaultdict(set)
    for left, right in merges:
        right_chain_bytes = max(
            chain_bytes[token] for token in (right, *prefixes[right])
        )
        chain_bytes[left] = max(chain_bytes[left], len(left) + right_chain_bytes)
        prefixes[left + right] |= {left, *prefixes[left]}
    return max(chain_bytes.values(), default=0)


def build_vocabulary(
    ids: Mapping[bytes, int],
    merges: Sequence[tuple[bytes, bytes]],
    specials: Mapping[bytes, int],
    classes: np.ndarray,
) -> Vocabulary:
    """Build the lookup tables for the given tokens, which must include all 256 single bytes."""
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        merge_ranks.get(token, -1) >= rank
        for rank, pair in enumerate(merges)
        for token in pair
    ):
        raise InputError(
            "a merge uses a token that only a later merge makes, so no lookahead is sufficient"
        )
    if len(specials) > END_OF_TEXT[0] - FIRST_MARKER:
        raise InputError(
            f"there are markers for only {END_OF_TEXT[0] - FIRST_MARKER} special tokens"
        )

    id_to_token = {
        token_id: token
        for table in (ids, specials)
        for token, token_id in table.items()
    }
    token_bytes = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
    ]
    widths = np.array([*map(len, token_bytes), len(END_OF_TEXT)])
    widths[list(specials.values())] = 1
    sorted_specials = sorted(specials, key=len, reverse=True)
    byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.uint32)
    byte_ids[FIRST_MARKER : FIRST_MARKER + len(specials)] = [
        specials[token] for token in sorted_specials
    ]
    byte_ids[END_OF_TEXT[0]] = len(token_bytes)
    return Vocabulary(
        spellings=pa.array(token_bytes, pa.large_binary()),
        widths=widths,
        byte_ids=byte_ids,
        pairs=pd.Index(
            [ids[left] * len(widths) + ids[right] for left, right in merges], np.int64
        ),
        merged=np.array([ids[left + right] for left, right in merges], np.uint32),
        markers={
            token: bytes([marker])
            for marker, token in enumerate(sorted_specials, FIRST_MARKER)
        },
        classes=classes,
        lookahead=compute_lookahead_bound(merges),
    )


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format, by default from the ``TOKENIZER_DIR`` directory.

    Only the submitting machine needs the file and that library. The lookup tables are shipped with the job.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config = json.loads(file.read_bytes())
    if not _is_plain_byte_level(config):
        raise InputError(
            f"{file} is not a byte-level BPE tokenizer that leaves its text unchanged"
        )

    # The file stores printable bytes as is and maps the rest, in order, to code points starting at U+0100.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(unprintable, 0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(codepoint_to_byte).encode("latin-1")

    model = config["model"]
    return build_vocabulary(
        {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [
            tuple(map(to_bytes, pair.split(" ") if isinstance(pair, str) else pair))
            for pair in model["merges"]
        ],
        {token["content"].encode(): token["id"] for token in config["added_tokens"]},
        character_classes(),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
