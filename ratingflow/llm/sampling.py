"""Size-bounded sampling of labelled texts for classifier training."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import split_batches
from ratingflow.llm.linear import SparseRows
from ratingflow.sources.scratch import materialize_with_metrics

_SAMPLING_RANGE = 2**53


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the number of distinct texts in a sample and their total size in bytes."""

    max_rows: int = 20_000
    max_bytes: int = 64 * 2**20


def draw(df: DataFrame, key: Column, fraction: float, max_rows: int) -> DataFrame:
    """Sample about ``fraction`` of the rows, up to ``max_rows``, selected and ordered by a hash of ``key``."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLING_RANGE))
    return (
        df.filter(key_hash < int(min(fraction, 1) * _SAMPLING_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_features(
    texts: DataFrame,
    labelled_df: DataFrame,
    label_names: Sequence[str],
    featurize: Callable[[pa.Array], SparseRows],
    limits: SampleLimits,
) -> tuple[DataFrame, np.ndarray]:
    """Sample the labelled texts and return their features and a label matrix with one column per label.

    Features are a DataFrame of sparse ``row``, ``column`` and ``value`` entries. Texts are deduplicated and their
    labels averaged; a label missing from every duplicate is NaN. The sample and its order depend only on the
    texts, not on their partitioning.

    :param texts: ``text_hash`` and ``text``.
    :param labelled_df: ``text_hash``, the text's ``n_bytes`` and a ``labels`` struct with the ``label_names`` fields.
    """
    mean_labels = F.array(
        *(F.avg(F.col("labels")[name].cast("double")) for name in label_names)
    )
    deduped_df = labelled_df.groupBy("text_hash").agg(
        F.max("n_bytes").alias("n_bytes"), mean_labels.alias("labels")
    )
    deduped_df, metrics = materialize_with_metrics(
        deduped_df, "labelled", n_bytes=F.sum("n_bytes")
    )
    fraction = min(
        limits.max_rows / (metrics["rows"] or 1),
        limits.max_bytes / (metrics["n_bytes"] or 1),
    )
    sample = draw(deduped_df, F.col("text_hash"), fraction, limits.max_rows).toArrow()
    sample = sample.filter(
        pc.less_equal(
            pc.cumulative_sum(sample["n_bytes"].cast(pa.int64())), limits.max_bytes
        )
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = featurize(batch["text"])
            rows = batch["row"].take(features.rows)
            columns = features.columns.astype(np.int32)
            yield pa.record_batch(
                {
                    "row": rows,
                    "column": columns,
                    "value": features.values.astype(np.float32),
                }
            )

    row_ids = pa.table(
        {
            "text_hash": sample["text_hash"],
            "row": np.arange(len(sample), dtype=np.int32),
        }
    )
    sample_df = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(row_ids)), "text_hash"
    ).select("row", "text")
    entries = sample_df.distinct().mapInArrow(
        extract_features, "row int, column int, value float"
    )
    return entries, pc.list_flatten(sample["labels"]).to_numpy().reshape(
        len(sample), len(label_names)
    )


def collect_sparse_matrix(entries: DataFrame, shape: tuple[int, int]) -> SparseRows:
    """Collect some or all of a sample's entries into a sparse matrix on the driver, in deterministic order."""
    table = (
        entries.select("row", "column", "value")
        .toArrow()
        .sort_by([("row", "ascending"), ("column", "ascending")])
    )
    return SparseRows(shape, *(column.to_numpy() for column in table.columns))
