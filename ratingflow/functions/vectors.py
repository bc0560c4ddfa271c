"""Column expressions for vectors stored as arrays or strings.

Higher-order functions are avoided because their lambdas disable whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingflow.functions.columns import as_column
from ratingflow.functions.text import WHITE_SPACE

# Spark's cast also accepts Java literals such as 0.5f and 0x1p3, so validate with a regex first.
# Possessive quantifiers prevent a stack overflow in the regex engine on long vectors.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NAN = r"[+-]?+(?i:nan)"
_INFINITY = r"[+-]?+(?i:inf(?:inity)?+)"


def _list_pattern(token: str, width: int | None = None) -> str:
    padded = f"{WHITE_SPACE}*+(?:{token}){WHITE_SPACE}*+"
    quantifier = "*+" if width is None else f"{{{width - 1}}}+"
    return rf"\A{padded}(?:,{padded}){quantifier}\z"


def is_decimal_list(text: Column | str, width: int | None = None) -> Column:
    """Check whether the text is a non-empty list of comma-separated decimals, of length ``width`` if given."""
    return as_column(text).rlike(_list_pattern(_DECIMAL, width))


def parse_decimal_list(text: Column | str, element_type: str = "float") -> Column:
    """Parse comma-separated numbers into an array. Non-numeric tokens become null elements."""
    return F.split(F.regexp_replace(text, WHITE_SPACE, ""), ",").try_cast(
        f"array<{element_type}>"
    )


def parse_vector_lenient(text: Column | str) -> Column:
    """Parse model input as doubles, replacing NaN with 0. Null, blank or malformed text returns an empty array."""
    is_valid = as_column(text).rlike(_list_pattern(f"{_DECIMAL}|{_NAN}|{_INFINITY}"))
    numbers = parse_decimal_list(F.regexp_replace(text, _NAN, "0"), "double")
    return F.when(is_valid, numbers).otherwise(F.array().cast("array<double>"))


def all_finite(vector: Column | str) -> Column:
    """Check whether a vector is non-empty and has no null, NaN or infinite elements."""
    # When the value is not found, array_contains returns null if any element is null, and false otherwise.
    no_nulls = ~F.array_contains(vector, F.lit(float("-inf")).cast("float"))
    return F.coalesce(no_nulls & (F.array_max(vector) < float("inf")), F.lit(False))


def zeros(width: int | Column, element_type: str = "float") -> Column:
    """Return a zero vector of length ``width``."""
    return F.array_repeat(F.lit(0).cast(element_type), width)


def pad_with_zeros(
    vector: Column | str, width: int, element_type: str = "float"
) -> Column:
    """Right-pad a vector with zeros to length ``width``."""
    return F.concat(vector, zeros(width - F.size(vector), element_type))


def dot(left: Column | str, right: Column | str, width: int) -> Column:
    """Compute the dot product of two vectors of length ``width``, summing left to right in double precision."""
    left, right = as_column(left), as_column(right)
    return sum(
        (left[i].cast("double") * right[i].cast("double") for i in range(width)),
        F.lit(0.0),
    )


def format_vector(vector: Column | str) -> Column:
    """Serialize a vector as a comma-separated string that round-trips without loss of precision."""
    return F.array_join(as_column(vector).cast("array<string>"), ",", "null")


def format_bracketed(vector: Column | str) -> Column:
    """Format a vector as ``[1.0,2.0]``. Null input returns null."""
    return F.concat(F.lit("["), format_vector(vector), F.lit("]"))


def parse_bracketed(text: Column | str) -> Column:
    """Parse the output of ``format_bracketed``. Spaces after commas are allowed."""
    inner = F.btrim(text, F.lit("[] "))
    empty = F.array().cast("array<float>")
    return F.when(inner == "", empty).otherwise(
        F.split(inner, ",").try_cast("array<float>")
    )


def vector_columns(vector: str, width: int, prefix: str) -> list[str]:
    """Return SQL expressions that expand an array into columns ``<prefix>0``, ``<prefix>1`` and so on."""
    return [f"`{vector}`[{i}] AS `{prefix}{i}`" for i in range(width)]
