"""Column expression helpers for processing large arrays in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")),
            array,
            combine_at_offset,
        )

    def combine_at_offset(array: Column, offset: Column) -> Column:
        return F.transform(
            array,
            lambda x, i: F.when(i >= offset, combine(array[i - offset], x)).otherwise(
                x
            ),
        )

    return let(values, scan)


def filter_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Sorting the elements must also sort their keys."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            ),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
