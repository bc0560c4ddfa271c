"""Non-retryable errors caused by invalid job input."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a job's input is missing, empty or not in the expected format."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise ``InputError`` listing any required columns that are missing."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{input_name} lacks the column(s) {', '.join(missing)}")
