"""Restaurant filtering, the category vocabulary and category flags.

Flags are stored sparsely as ``category_idxs``, the short list of a business's vocabulary indices. They
are expanded into multi-hot vectors with hundreds of elements only where an output requires it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.text import category_tokens, is_restaurant
from ratingflow.functions.vectors import zeros
from ratingflow.joins import semi_join, lookup_join
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.sources.tables import create_small_dataframe

# A label is included in the vocabulary if it occurs at least MIN_CATEGORY_COUNT times and does not
# contain GENERIC_LABEL, which applies to nearly every restaurant.
MIN_CATEGORY_COUNT = 10
GENERIC_LABEL = "Restaurant"


def restaurants(businesses: DataFrame) -> DataFrame:
    """Filter businesses to restaurants."""
    return businesses.filter(is_restaurant("categories"))


def join_restaurants(
    reviews: DataFrame, businesses: DataFrame, *columns: str
) -> DataFrame:
    """Keep the rows that match a restaurant and add the given restaurant columns."""
    lookup = restaurants(businesses).select("business_id", *columns)
    return (
        lookup_join(reviews, lookup, "business_id")
        if columns
        else semi_join(reviews, lookup)
    )


def _frequent_labels(businesses: DataFrame, min_count: int) -> DataFrame:
    labels = restaurants(businesses).select(
        F.explode(category_tokens("categories")).alias("category")
    )
    return (
        labels.filter(~F.col("category").contains(GENERIC_LABEL))
        .groupBy("category")
        .agg(F.count("*").alias("freq"))
        .filter(F.col("freq") >= min_count)
    )


def build_vocabulary(
    businesses: DataFrame, min_count: int = MIN_CATEGORY_COUNT
) -> DataFrame:
    """Return the frequent restaurant labels as ``category``, ``idx`` and ``freq``, indexed in code-point order."""
    numbered = add_row_numbers(
        _frequent_labels(businesses, min_count), [], ["category"]
    )
    return numbered.select(
        "category", (F.col("position") - 1).cast("int").alias("idx"), "freq"
    )


def vocabulary_labels(
    businesses: DataFrame, min_count: int = MIN_CATEGORY_COUNT
) -> list[str]:
    """Collect the vocabulary as a sorted list, for file schemas or model input layouts, which are also in memory."""
    return sorted(
        row.category
        for row in _frequent_labels(businesses, min_count).select("category").collect()
    )


def vocabulary_from_labels(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """Build a vocabulary DataFrame from a list of labels, such as those of a saved model."""
    return create_small_dataframe(spark, enumerate(labels), "idx int, category string")


def index_categories(
    businesses: DataFrame, vocabulary: DataFrame, *columns: str
) -> DataFrame:
    """Return each business's distinct vocabulary indices in ascending order, along with the given columns."""
    label = F.explode_outer(category_tokens("categories")).alias("category")
    labels = businesses.select("business_id", *columns, label)
    indexed = lookup_join(
        labels, vocabulary.select("category", "idx"), "category", "left"
    )
    return indexed.groupBy("business_id", *columns).agg(
        F.sort_array(F.collect_set("idx")).alias("category_idxs")
    )


def multi_hot(width: int, element_type: str = "int") -> Column:
    """Encode ``category_idxs`` as a multi-hot array of length ``width``."""

    # Build one run of zeros per set flag, which is several times faster than testing each index.
    def build_segment(prev_idx: Column, idx: Column) -> Column:
        flag = F.array_repeat(F.lit(1).cast(element_type), (idx < width).cast("int"))
        return F.array(zeros(idx - prev_idx - 1, element_type), flag)

    segments = F.zip_with(
        F.array_prepend("category_idxs", -1),
        F.array_append("category_idxs", width),
        build_segment,
    )
    return F.flatten(F.flatten(segments))
