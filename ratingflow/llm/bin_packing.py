"""Per-partition bin packing and lower bounds on the optimal bin count."""

import numpy as np

_MAX_CUTOFFS = 512
_MAX_STEPS = 8


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in, and return the zero-based bin ids."""
    bin_ids = np.empty(len(lengths), np.int64)
    n_bins = 0
    # Bit ``r`` of ``free_space_mask`` is set if some bin has a remaining capacity of exactly ``r``.
    bins_by_free_space = [[] for _ in range(capacity)]
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count using the dual-feasible functions of Fekete and Schepers (2001).

    A dual-feasible function transforms lengths so that any items that fit in a bin still fit, making the transformed
    total divided by the capacity a lower bound. One family maps lengths below a cutoff to zero and lengths above
    ``capacity - cutoff`` to the full capacity. The other rounds down to one of ``k`` steps. Returns the tightest
    bound from both families and their compositions.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    cutoffs = np.append(0, sizes[2 * sizes <= capacity])
    cutoffs = cutoffs[:: len(cutoffs) // _MAX_CUTOFFS + 1, None]
    resized = np.where(
        sizes > capacity - cutoffs, capacity, np.where(sizes < cutoffs, 0, sizes)
    )
    bounds = [-(-(resized @ counts).max() // capacity)]
    for k in range(1, _MAX_STEPS + 1):
        steps, remainder = np.divmod((k + 1) * np.arange(capacity + 1), capacity)
        rounded = np.where(
            remainder == 0, k * np.arange(capacity + 1), steps * capacity
        )
        bounds.append(-(-(rounded[resized] @ counts).max() // (k * capacity)))
    return int(max(bounds))
