"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article blocks share a few tag paths that contain long, punctuated text, while menus, notices and adverts use other
paths. Each path is therefore scored by its text length and punctuation count, both in total and per block. Scores
are smoothed so that headings, lists and quotations inherit the score of the surrounding paragraphs. Blocks that
score close enough to the page's best path are classified as content.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.errors import require_columns
from ratingflow.functions.columns import named
from ratingflow.llm.batches import split_batches
from ratingflow.llm.documents import sanitize_text
from ratingflow.llm.html_blocks import (
    CONTAINERS,
    HEADINGS,
    Block,
    TagPath,
    parse_page_blocks,
)

# A block is content if its score is at least this fraction of the page's highest score.
THRESHOLD = 0.6
# Score multipliers: per level of container nesting, and for blocks outside the article on pages that mark one.
ANCESTOR_SCORE_FACTOR = 0.7
OUTSIDE_ARTICLE_SHARE = 0.05

_PUNCTUATION = re.compile("[!,.:;?、。！，？،؟।]")


@dataclass(slots=True)
class _TagPathStats:
    blocks: int = 0
    chars: int = 0
    plain_chars: int = 0
    punctuation: int = 0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.chars += len(block.text)
        self.plain_chars += len(block.text) - block.link_chars
        self.punctuation += len(_PUNCTUATION.findall(block.text))

    def fused(self) -> float:
        """Return the geometric mean of non-link text length and punctuation count, each in total and per block."""
        text_ratio = self.plain_chars / self.blocks
        punctuation_ratio = self.punctuation / self.blocks
        return (
            self.plain_chars
            * text_ratio
            * (1 + self.punctuation)
            * (1 + punctuation_ratio)
        ) ** 0.25


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return a page's content blocks in document order, one per line, or an empty string if there are none."""
    blocks, paths = parse_page_blocks(html)
    blocks = [block for block in blocks if not block.furniture]
    scores = _score_blocks(blocks, paths)
    min_score = threshold * max(scores, default=0)
    return "\n".join(
        block.text
        for block, score in zip(blocks, scores)
        if score > 0 and score >= min_score
    )


def extract_main_text(
    pages: DataFrame,
    passthrough_columns: Sequence[str] = ("page_id", "url"),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the ``main_text`` of each row's ``html``, with ``passthrough_columns`` unchanged, including nulls.

    Null, empty or textless HTML yields an empty ``text``. Pages are parsed in full, even if long or malformed. All
    paths tied for the highest score count as content. Duplicate rows get identical text, and empty input returns
    no rows.
    """
    require_columns(pages.columns, [*passthrough_columns, "html"], "a table of pages")
    inputs = pages.select(
        F.struct(*map(named, passthrough_columns)).alias("carried"),
        sanitize_text("html").alias("text"),
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = [main_text(html, threshold) for html in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["carried"], pa.array(texts, batch["text"].type)], batch.schema
            )

    return inputs.mapInArrow(extract, inputs.schema).select("carried.*", "text")


def _score_blocks(blocks: Sequence[Block], paths: Sequence[TagPath]) -> list[float]:
    path_stats = defaultdict(_TagPathStats)
    for block in blocks:
        path_stats[block.path].add(block)
    smoothed = _smooth_scores(
        {path: stats.fused() for path, stats in path_stats.items()}, paths
    )

    scores, propagated_score = [], 0.0
    for block in reversed(blocks):
        score = (
            smoothed[block.path]
            * path_stats[block.path].plain_chars
            / path_stats[block.path].chars
        )
        propagated_score = (
            max(score, propagated_score) if block.path.tag in HEADINGS else score
        )
        scores.append(
            propagated_score
            if block.in_article
            else propagated_score * OUTSIDE_ARTICLE_SHARE
        )
    return scores[::-1]


def _smooth_scores(
    scores: dict[TagPath, float], paths: Sequence[TagPath]
) -> dict[TagPath, float]:
    """Raise each path's score to the maximum in its container, or to a decayed ancestor score if that is higher."""
    container, max_score = {}, defaultdict(float)
    for path in paths:
        container[path] = path if path.tag in CONTAINERS else container[path.parent]
        max_score[container[path]] = max(
            max_score[container[path]], scores.get(path, 0)
        )
    subtree_max = defaultdict(float, max_score)
    for path in reversed(paths[1:]):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])

    for path in paths[1:]:
        if path.tag == "article":
            max_score[path] = subtree_max[path]
        # Containers directly under the body are independent page regions, so they do not inherit a score.
        elif path.tag in CONTAINERS and container[path.parent].tag != "body":
            max_score[path] = max(
                max_score[path],
                ANCESTOR_SCORE_FACTOR * max_score[container[path.parent]],
            )
    # Text directly inside a container, with no enclosing tag such as a paragraph, keeps its unsmoothed score.
    unsmoothed_tags = CONTAINERS - {"article"}
    return {
        path: score if path.tag in unsmoothed_tags else max_score[container[path]]
        for path, score in scores.items()
    }
