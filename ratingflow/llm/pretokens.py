"""Pre-tokenization for byte-level BPE: find where text is split before merges are applied.

A pretoken is an English contraction, a whitespace run, or a run of letters, numbers or other characters with an
optional leading space. Each boundary depends only on a few characters on either side, so a stream can be split
with bounded lookbehind and lookahead.
"""

import numpy as np

from ratingflow.llm.batches import concat_ranges

LETTER, NUMBER, OTHER, SPACE, MARKER = range(5)
# Bytes at or above this value never occur in UTF-8. Each represents a whole token and forms its own pretoken.
FIRST_MARKER = 0xF5
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# A boundary depends on the current character, the four before it and the two after it, at up to four bytes each.
LOOKBEHIND_BYTES, LOOKAHEAD_BYTES = 20, 12

# Higher Unicode planes contain no letters, numbers or whitespace.
_CODE_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Unicode adds letters every year, so the classes come from the ``tokenizers`` library, which defines the
    tokenizer format. Python's own tables may use a different Unicode version.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify_char(char: str) -> int:
        examples = {LETTER: "a", NUMBER: "1", SPACE: "\t"}
        return next(
            (
                kind
                for kind, example in examples.items()
                if len(pretokenize(example + char)) == 1
            ),
            OTHER,
        )

    classes = np.full(_CODE_POINTS, OTHER, np.uint8)
    classes[:128] = [classify_char(chr(code_point)) for code_point in range(128)]
    code_points = np.r_[128:0xD800, 0xE000:_CODE_POINTS]
    non_ascii_chars = "".join(map(chr, code_points.tolist()))
    for _, (start, end) in pretokenize(non_ascii_chars):
        classes[code_points[start:end]] = classify_char(non_ascii_chars[start])
    return classes


def pretoken_start_mask(text: bytes, classes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a pretoken. ``text`` is UTF-8 and may contain marker bytes."""
    data = np.frombuffer(text + bytes([FIRST_MARKER] * 4), np.uint8)
    lookup = np.r_[
        classes[:128], [OTHER] * (FIRST_MARKER - 128), [MARKER] * (256 - FIRST_MARKER)
    ].astype(np.uint8)
    byte_classes = np.frombuffer(bytearray(data).translate(lookup), np.uint8)
    lead_indices = np.flatnonzero((data >= 0xC0) & (data < FIRST_MARKER))
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    code_points = data[lead_indices] & (0x7F >> widths)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset < widths,
            code_points << 6 | data[lead_indices + offset] & 0x3F,
            code_points,
        )
    byte_classes[concat_ranges(lead_indices, widths)] = np.repeat(
        classes.take(code_points, mode="clip"), widths
    )

    is_start = byte_classes == MARKER
    is_start[0] = True
    is_start[1:] |= byte_classes[1:] != byte_classes[:-1]
    # Split off the last whitespace character before visible text. A plain space joins the following pretoken.
    is_last_space = (byte_classes[:-1] == SPACE) & (byte_classes[1:] < SPACE)
    is_start[:-1] |= is_last_space & (data[:-1] < 128)
    is_start[lead_indices[is_last_space[lead_indices + widths - 1]]] = True
    is_start[1:] &= ~(is_last_space & (data[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[: len(text)]
