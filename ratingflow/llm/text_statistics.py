"""Text statistics (counts and ratios) using only built-in Spark functions, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.columns import prevent_filter_pushdown
from ratingflow.llm.documents import select_keyed_texts
from ratingflow.llm.expressions import let, filter_duplicates_by_key

WINDOW_WORDS = 3

# Maps each ratio to its (numerator, denominator) columns. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``RATIOS`` and the following counts for each row of ``docs``.

    * ``n_words``: words delimited by ASCII whitespace. ``word_chars`` is their total length in code points.
    * ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals`` and ``n_non_letters`` use Unicode categories.
    * ``n_lines``: non-blank lines. ``n_dup_lines`` counts those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.

    All values are 0 for null or empty text.
    """
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Most characters are lowercase ASCII letters or spaces. Strip them once to speed up the later regex passes.
    remaining_chars = F.regexp_replace(text, "[a-z ]+", "")
    count_structs = F.struct(
        let(words, _word_counts).alias("words"),
        let(lines, _line_counts).alias("lines"),
        let(remaining_chars, _character_counts).alias("characters"),
    )
    nested_df = select_keyed_texts(docs).select(
        "doc_id", prevent_filter_pushdown(count_structs).alias("of")
    )
    counts_df = nested_df.select(
        "doc_id", "of.words.*", "of.lines.*", "of.characters.*"
    )
    return counts_df.withColumns(
        {
            name: F.coalesce(F.try_divide(*pair), F.lit(0.0))
            for name, pair in RATIOS.items()
        }
    )


def _word_counts(words: Column) -> Column:
    repeated = F.when(
        F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
    ).otherwise(0)
    return _counts_struct(
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_repeat_words=repeated,
    )


def _line_counts(lines: Column) -> Column:
    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _character_counts(text: Column) -> Column:
    exclusions = {
        "n_symbols": "[^#*$%&|<>]+",
        "n_capitals": r"\P{Lu}+",
        "n_non_letters": r"[\s\p{L}\p{M}]+",
    }
    return _counts_struct(
        **{
            name: F.length(F.regexp_replace(text, regex, ""))
            for name, regex in exclusions.items()
        }
    )


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find candidates, then by text to rule out collisions."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hash_and_start = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = filter_duplicates_by_key(
        hash_and_start, lambda packed: F.shiftright(packed, 32)
    )
    ngrams = F.transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(2**31 - 1).cast("int")),
    )
    repeat_starts = filter_duplicates_by_key(ngrams, lambda ngram: ngram["words"])[
        "start"
    ]
    positions = F.transform(
        repeat_starts,
        lambda start: F.array(*(start + offset for offset in range(WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))
