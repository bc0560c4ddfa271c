"""A k-d tree over weighted points that stay in Spark. Only the splits, about two per leaf, are held in memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.matrices import to_matrix

# Histogram cells per pass across all nodes, and the minimum per node, which takes precedence.
CELLS_PER_PASS = 2**16
MIN_CELLS_PER_NODE = 16

# Maps each point's node, coordinates and weight to the histogram cells, values and weights to aggregate.
_Binning = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as split dimensions and values per level, plus the leaf count of each node below the last level.

    The children of node ``n`` are ``2n``, for coordinates at or below the split value, and ``2n + 1``.
    """

    levels: tuple[tuple[np.ndarray, np.ndarray], ...]
    leaves: np.ndarray

    def node_of(self, coordinates: np.ndarray) -> np.ndarray:
        """Return the node that each point reaches after the last level of splits."""
        node = np.zeros(len(coordinates), np.int64)
        for split_dims, split_values in self.levels:
            node = 2 * node + (
                _take_per_row(coordinates, split_dims[node]) > split_values[node]
            )
        return node

    def leaf_of(self, coordinates: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point. Leaves are numbered consecutively from 0."""
        return np.cumsum(self.leaves)[self.node_of(coordinates)] - 1


def build_kd_tree(points: DataFrame, n_dimensions: int, n_leaves: int) -> KdTree:
    """Split every node along its widest dimension, at the exact weighted median, until there are ``n_leaves``.

    A node with an odd leaf count is split at the proportional quantile instead of the median. Points with equal
    coordinates stay together, and ties for the widest dimension go to the first.

    :param points: a materialized table of ``coordinates`` (non-negative bigints below 2^62) and a positive ``weight``.
    """
    tree = KdTree((), np.array([n_leaves]))

    def bin_by_dimension(
        node: np.ndarray, coordinates: np.ndarray, weight: np.ndarray
    ) -> tuple:
        cells = node[:, None] * n_dimensions + np.arange(n_dimensions)
        return cells.ravel(), coordinates.ravel(), np.repeat(weight, n_dimensions)

    while tree.leaves.max() > 1:
        low, high, weight = _aggregate_cells(
            points, tree, n_dimensions, bin_by_dimension
        )
        split_dims = np.argmax(high - low, axis=1)
        needs_split = tree.leaves > 1
        left_leaves = (tree.leaves + 1) // 2
        quantiles = left_leaves / np.maximum(tree.leaves, 1)
        low = _take_per_row(low, split_dims) * needs_split
        high = _take_per_row(high, split_dims) * needs_split
        split_values = _weighted_quantiles(
            points, tree, split_dims, quantiles, (low, high, weight[:, 0])
        )
        level = (
            split_dims,
            np.where(needs_split, split_values, np.iinfo(np.int64).max),
        )
        tree = KdTree(
            (*tree.levels, level),
            np.column_stack([left_leaves, tree.leaves - left_leaves]).ravel(),
        )
    return tree


def _weighted_quantiles(
    points: DataFrame,
    tree: KdTree,
    split_dims: np.ndarray,
    quantiles: np.ndarray,
    node_stats: tuple[np.ndarray, ...],
) -> np.ndarray:
    """Return, for each node, the split value whose inclusive cumulative weight fraction is closest to its quantile.

    Each pass builds a histogram of the candidate range and narrows the range to the cell containing the quantile,
    until that cell has a single value. Tasks pre-aggregate locally, so points are never shuffled or sorted.
    """
    low, high, range_weight = node_stats
    remaining_weight = range_weight * quantiles
    n_cells = max(MIN_CELLS_PER_NODE, CELLS_PER_PASS // len(low))

    def bin_within_range(
        node: np.ndarray, coordinates: np.ndarray, weight: np.ndarray
    ) -> tuple:
        value = _take_per_row(coordinates, split_dims[node])
        start = low[node]
        end = high[node]
        cell = node * n_cells + (value - start) // ((end - start) // n_cells + 1)
        in_range = (start <= value) & (value <= end)
        return cell[in_range], value[in_range], weight[in_range]

    while (low < high).any():
        lows, highs, weights = _aggregate_cells(points, tree, n_cells, bin_within_range)
        cumulative_weights = np.cumsum(weights, axis=1)
        target_cell = np.argmax(cumulative_weights >= remaining_weight[:, None], axis=1)
        low, high, range_weight = (
            _take_per_row(table, target_cell) for table in (lows, highs, weights)
        )
        remaining_weight = remaining_weight - (
            _take_per_row(cumulative_weights, target_cell) - range_weight
        )
    return np.where(2 * remaining_weight >= range_weight, low, low - 1)


def _aggregate_cells(
    points: DataFrame, tree: KdTree, cells_per_node: int, binning: _Binning
) -> np.ndarray:
    """Return the minimum value, maximum value and total weight per node and histogram cell; zeros for empty cells."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = to_matrix(batch["coordinates"], np.int64)
            binned = binning(
                tree.node_of(coordinates), coordinates, batch["weight"].to_numpy()
            )
            yield pa.record_batch(list(binned), ["cell", "value", "weight"])

    cells = points.select("coordinates", "weight").mapInArrow(
        bin_batches, "cell bigint, value bigint, weight bigint"
    )
    cell_ids, *aggregates = (
        cells.groupBy("cell")
        .agg(F.min("value"), F.max("value"), F.sum("weight"))
        .toArrow()
        .columns
    )
    summary = np.zeros((3, len(tree.leaves) * cells_per_node), np.int64)
    summary[:, cell_ids.to_numpy()] = [aggregate.to_numpy() for aggregate in aggregates]
    return summary.reshape(3, -1, cells_per_node)


def _take_per_row(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    return table[np.arange(len(table)), column]
