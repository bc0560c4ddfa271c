"""Column expressions for matching and parsing business categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingflow.functions.columns import as_column

WHITE_SPACE = r"\p{IsWhite_Space}"

# Food businesses are identified by a case-insensitive substring match on their categories.
RESTAURANT_PATTERN = "(?i)food|restaurant"


def is_restaurant(categories: Column | str) -> Column:
    """Check for a food category, including substring matches such as "Seafood". Null input returns null."""
    return as_column(categories).rlike(RESTAURANT_PATTERN)


def category_tokens(categories: Column | str) -> Column:
    """Split on commas and trim each label, keeping empty and duplicate labels. Null input returns an empty array."""
    trimmed = F.regexp_replace(categories, rf"\A{WHITE_SPACE}++|{WHITE_SPACE}++\z", "")
    tokens = F.split(trimmed, f"{WHITE_SPACE}*+,{WHITE_SPACE}*+")
    return F.coalesce(tokens, F.array().cast("array<string>"))
