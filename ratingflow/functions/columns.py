"""Helpers for referencing columns and avoiding repeated expression evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse the same text once per reference. A generator blocks this pushdown. Use the result
    directly in ``select`` or ``withColumn``.
    """
    return F.explode_outer(F.array(expr))
