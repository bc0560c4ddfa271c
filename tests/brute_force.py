"""Brute-force reference implementations of the algorithms, for small inputs."""

from collections import Counter

import numpy as np


def prune(
    pairs: list[tuple], min_user: int, min_business: int, max_iterations: int | None
) -> tuple[list[tuple], list[tuple]]:
    """Apply k-core filtering to (..., user, business) rows. Return the remaining rows and per-iteration counts."""
    history = []
    while True:
        user_counts = Counter(row[-2] for row in pairs)
        active_user_rows = [row for row in pairs if user_counts[row[-2]] >= min_user]
        business_counts = Counter(row[-1] for row in active_user_rows)
        remaining_rows = [
            row for row in active_user_rows if business_counts[row[-1]] >= min_business
        ]
        distinct_counts = [
            len({row[column] for row in remaining_rows}) for column in (-2, -1)
        ]
        history.append(
            (
                len(history) + 1,
                len(pairs),
                len(active_user_rows),
                len(remaining_rows),
                *distinct_counts,
            )
        )
        if len(remaining_rows) == len(pairs) or len(history) == max_iterations:
            return remaining_rows, history
        pairs = remaining_rows


def dot(left, right) -> float:
    """Compute the dot product, summing from left to right."""
    total = 0.0
    for a, b in zip(left, right, strict=True):
        total += float(a) * float(b)
    return total


def top_k(query, items: dict, k: int) -> list[tuple[str, float]]:
    """Return the k highest-scoring (id, score) pairs, breaking ties by id."""
    scored = [(item_id, dot(query, vector)) for item_id, vector in items.items()]
    return sorted(scored, key=lambda match: (-match[1], match[0]))[:k]


def rate(
    model: dict,
    categories: str | None,
    user_vector: list | None,
    item_vector: list | None,
) -> float:
    """Predict one rating. ``model`` is a row of the weights table with its lists converted to arrays."""
    tokens = (
        [] if categories is None else [token.strip() for token in categories.split(",")]
    )
    category_flags = [label in tokens for label in model["categories"]]
    values = np.array(
        [*category_flags, *(user_vector or [0] * 10), *(item_vector or [0] * 10)], float
    )
    for layer in "123":
        inputs = values if layer == "1" else np.maximum(values, 0)
        values = (
            model[f"w{layer}"].reshape(-1, len(inputs)) @ inputs + model[f"b{layer}"]
        )
    return float(5 / (1 + np.exp(-values[0])))


def forward(network, features: list[float]) -> float:
    """Run a forward pass on one dense feature vector."""
    values = np.nan_to_num(np.array(features, float), posinf=0, neginf=0)
    for depth, (weights, biases) in enumerate(network.layers()):
        values = weights @ (np.maximum(values, 0) if depth else values) + biases
    return float(5 / (1 + np.exp(-values[0])))


def quantize_to_int8(model: dict) -> dict:
    """Simulate symmetric per-unit int8 quantization on a row of the weights table."""
    quantized = {}
    for layer in "123":
        units = (
            model[f"w{layer}"].astype(np.float32).reshape(len(model[f"b{layer}"]), -1)
        )
        scales = [max(abs(unit)) / 127 or 1 for unit in units]
        quantized[f"w{layer}"] = np.concatenate(
            [np.round(unit / scale) * scale for unit, scale in zip(units, scales)]
        )
    return model | quantized


def rmse(pairs) -> float:
    """Compute the root mean squared error over pairs of numbers."""
    return float(np.sqrt(np.mean([(a - b) ** 2 for a, b in pairs])))


def within_rank_error(
    values: list[float], estimate: float, quantile: float, relative_error: float
) -> bool:
    """Return whether the estimate is one of the values and within the allowed rank error of the quantile."""
    n_below = sum(v < estimate for v in values)
    n_at_most = sum(v <= estimate for v in values)
    n = len(values)
    return (
        n_below < n_at_most
        and n_below <= (quantile + relative_error) * n + 1
        and n_at_most >= (quantile - relative_error) * n - 1
    )
