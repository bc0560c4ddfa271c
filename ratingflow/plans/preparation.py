"""Jobs that build training and evaluation splits from raw businesses and reviews."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.errors import InputError
from ratingflow.functions.numbers import nan_to_null
from ratingflow.functions.vectors import vector_columns
from ratingflow.joins import flag_matching_keys, lookup_join, skew_lookup_join
from ratingflow.operators.categories import (
    MIN_CATEGORY_COUNT,
    index_categories,
    multi_hot,
    join_restaurants,
    restaurants,
    vocabulary_from_labels,
    vocabulary_labels,
)
from ratingflow.operators.k_core import (
    MAX_ROUNDS,
    MIN_RATINGS,
    PruningResult,
    prune_to_k_core,
)
from ratingflow.operators.ratings import (
    PAIR_COLUMNS,
    RATING_COLUMNS,
    count_rows_and_ids,
    deduplicate_ratings,
    deduplicate_reviews,
    standardize,
    drop_null_ids,
)
from ratingflow.operators.splits import (
    MIN_USER_ROWS,
    RATING_FILE_SPLITS,
    SEED,
    SPLITS,
    SplitNames,
    flag_known_ids,
    mark_warm_rows,
    split_by_time,
    split_by_time_cumulative,
    split_each_user_at_random,
)
from ratingflow.operators.vector_tables import get_latest_per_id
from ratingflow.plans.result import JobResult, finalize_job
from ratingflow.session import run_concurrently
from ratingflow.sources import filesystem
from ratingflow.sources.csv_files import write_csv
from ratingflow.sources.exports import (
    CATEGORY_PREFIX,
    read_ratings,
    read_vector_export,
    write_vocabulary,
)
from ratingflow.sources.json_lines import read_json_lines
from ratingflow.sources.schemas import get_table_schema
from ratingflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    run_with_metrics,
)
from ratingflow.sources.tables import create_small_dataframe, write_table

ENRICHED_SPLITS = SplitNames("train", "validation", "production")
_RATING_FILE_COLUMNS = ("review_id", *RATING_COLUMNS, "date", "city", "split")
_ENRICHED_SCHEMA = (
    "review_id string, user_id string, business_id string, rating double, date timestamp_ntz, "
    "city string, user_latent_vector string, item_latent_vector string, split string"
)


@dataclass(frozen=True)
class PreparedRatings:
    """Restaurant ratings after k-core pruning, and their warm-start rows labelled with a ``split``."""

    pruned: PruningResult
    splits: DataFrame


def prepare_ratings(
    businesses: DataFrame,
    reviews: DataFrame,
    min_ratings: int = MIN_RATINGS,
    max_rounds: int | None = MAX_ROUNDS,
) -> PreparedRatings:
    """Select restaurant ratings, prune sparse ids, split by time, and drop businesses unseen in training."""
    return _prune_and_split(
        _select_restaurant_ratings(businesses, reviews), min_ratings, max_rounds
    )


def _prune_and_split(
    ratings: DataFrame,
    min_ratings: int = MIN_RATINGS,
    max_rounds: int | None = MAX_ROUNDS,
) -> PreparedRatings:
    pruned = prune_to_k_core(ratings, min_ratings, min_ratings, max_rounds)
    # Pruning already materialized the ratings and the remaining ids, so there is no need to materialize its output.
    n_rows = pruned.history[-1].rows_after
    splits = split_by_time(
        pruned.ratings, "review_id", names=RATING_FILE_SPLITS, stored_rows=n_rows
    ).drop("position", "n")
    return PreparedRatings(
        pruned,
        mark_warm_rows(splits, train=RATING_FILE_SPLITS.train)
        .filter("kept")
        .drop("kept"),
    )


def compute_stage_counts(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count rows, users and businesses at each ``stage`` from the raw reviews to the final splits."""
    deduped = reviews.groupBy("review_id", *PAIR_COLUMNS, "date").agg(
        F.count("*").alias("copies")
    )
    deduped = flag_matching_keys(
        deduped, restaurants(businesses).select("business_id"), "is_restaurant"
    )
    deduped, metrics = materialize_with_metrics(
        deduped, "distinct-reviews", raw_rows=F.sum("copies")
    )
    restaurant_reviews = (
        drop_null_ids(deduped).filter("is_restaurant").drop("copies", "is_restaurant")
    )
    prepared, deduped_counts, restaurant_counts = run_concurrently(
        reviews.sparkSession,
        lambda: _prune_and_split(restaurant_reviews),
        lambda: count_rows_and_ids(deduped).first(),
        lambda: count_rows_and_ids(restaurant_reviews).first(),
    )
    last_round = prepared.pruned.history[-1]
    split_counts = {
        split: counts
        for split, *counts in count_rows_and_ids(prepared.splits, "split").collect()
    }
    stages = {
        # Duplicates affect the row count but not the distinct id counts.
        "raw": (
            metrics["raw_rows"] or 0,
            deduped_counts.n_users,
            deduped_counts.n_businesses,
        ),
        "distinct": deduped_counts,
        "restaurants": restaurant_counts,
        "pruned": (last_round.rows_after, last_round.n_users, last_round.n_businesses),
        **{name: split_counts.get(name, (0, 0, 0)) for name in RATING_FILE_SPLITS},
    }
    schema = "stage string, n_rows bigint, n_users bigint, n_businesses bigint"
    return create_small_dataframe(
        reviews.sparkSession,
        [(stage, *counts) for stage, counts in stages.items()],
        schema,
    )


def prepare_rating_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_ratings: int = MIN_RATINGS,
    max_rounds: int = MAX_ROUNDS,
    min_category_count: int = MIN_CATEGORY_COUNT,
) -> JobResult:
    """Build training, validation and production ratings with features from raw businesses and reviews.

    Reads ``businesses.json`` and ``reviews.json`` in ``input_dir``. Overwrites the CSV directories
    ``ratings/split=<name>`` and the ``category_metadata`` vocabulary in ``output_dir``.
    """
    businesses, reviews = _read_raw(spark, input_dir)
    prepared, (labels, features) = run_concurrently(
        spark,
        lambda: prepare_ratings(businesses, reviews, min_ratings, max_rounds),
        lambda: _build_business_features(businesses, min_category_count),
    )
    # Features are joined last, so that pruning and splitting shuffle narrow rows.
    ratings = lookup_join(prepared.splits, features, "business_id").select(
        *_RATING_FILE_COLUMNS, "category_idxs"
    )

    # The partitioned write needs rows sorted by split, which is far cheaper before adding the multi-hot columns.
    encoded = ratings.sortWithinPartitions("split").withColumn(
        "flags", multi_hot(len(labels))
    )
    wide_df = encoded.selectExpr(
        *_RATING_FILE_COLUMNS, *vector_columns("flags", len(labels), CATEGORY_PREFIX)
    )
    split_counts = _write_splits(
        wide_df, write_csv, f"{output_dir}/ratings", RATING_FILE_SPLITS
    )
    write_vocabulary(
        vocabulary_from_labels(spark, labels), f"{output_dir}/category_metadata"
    )
    report = {
        **_build_pruning_report(prepared.pruned),
        **split_counts,
        "categories": len(labels),
    }
    return finalize_job("prepare_rating_splits", ratings, report)


def prepare_enriched_splits(
    spark: SparkSession, input_dir: str, output_dir: str
) -> JobResult:
    """Enrich restaurant reviews with city and latent vector strings, and split them 70/15/15 by time per user.

    Reads ``businesses.json``, ``reviews.json`` and the CSV directories ``user_vectors`` and
    ``item_vectors`` in ``input_dir``. Overwrites the Parquet partitions ``enriched/split=<name>`` in
    ``output_dir``; a single job writes all three, and they are published together on completion.
    """
    businesses, reviews = _read_raw(spark, input_dir)
    user_vectors = _read_latest_vector_strings(
        spark, f"{input_dir}/user_vectors", "user_id", "user_latent_vector"
    )
    item_vectors = _read_latest_vector_strings(
        spark, f"{input_dir}/item_vectors", "business_id", "item_latent_vector"
    )
    ratings = _select_restaurant_ratings(businesses, reviews).withColumnRenamed(
        "stars", "rating"
    )
    is_first = F.col("position") == 1
    is_active = F.col("n") >= MIN_USER_ROWS
    splits, user_metrics = materialize_with_metrics(
        split_by_time_cumulative(
            ratings, "review_id", min_rows=1, names=ENRICHED_SPLITS
        ),
        "histories",
        users=F.count_if(is_first),
        active_users=F.count_if(is_first & is_active),
    )
    business_features = businesses.select("business_id", "city").join(
        item_vectors, "business_id", "left"
    )
    with_user_vectors = skew_lookup_join(
        splits.filter(is_active), user_vectors, "user_id", "left"
    )
    enriched = skew_lookup_join(
        with_user_vectors, business_features, "business_id", counted_in=splits
    )
    enriched = enriched.select(*StructType.fromDDL(_ENRICHED_SCHEMA).names)

    split_counts = _write_splits(
        enriched, write_table, f"{output_dir}/enriched", ENRICHED_SPLITS
    )
    filesystem.mark_complete(spark, f"{output_dir}/enriched")
    return finalize_job(
        "prepare_enriched_splits",
        read_enriched_splits(spark, output_dir),
        {**user_metrics, **split_counts},
    )


def read_enriched_splits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``prepare_enriched_splits``, raising ``InputError`` if it is missing or incomplete."""
    if not filesystem.is_complete(spark, f"{output_dir}/enriched"):
        raise InputError(f"no complete enriched splits in {output_dir}")
    return spark.read.schema(_ENRICHED_SCHEMA).parquet(f"{output_dir}/enriched")


def resplit_rating_files(
    spark: SparkSession, rating_files: list[str], output_dir: str, seed: int = SEED
) -> JobResult:
    """Combine rating CSV files, deduplicate, prune sparse ids, and randomly split 60/20/20 per user.

    Overwrites the CSV directories ``ratings/split=<name>`` in ``output_dir`` with the rows whose business
    appears in training; empty splits get no directory. If pruning removes every row, the job reports
    an error and leaves the existing output unchanged.
    """
    combined = standardize(read_ratings(spark, rating_files))
    if "date" not in combined.columns:
        combined = combined.withColumn("date", F.lit(None).cast("timestamp_ntz"))
    deduped, metrics = materialize_with_metrics(
        deduplicate_ratings(combined, "row_no"), "distinct", merged=F.sum("n_rows")
    )
    pruned = prune_to_k_core(deduped.drop("n_rows"))
    splits = mark_warm_rows(
        split_each_user_at_random(pruned.ratings, "row_no", seed=seed).drop(
            "position", "n"
        )
    )

    report = {
        "merged": metrics["merged"] or 0,
        "deduplicated": pruned.history[0].rows_before,
        **_build_pruning_report(pruned),
    }
    if not pruned.history[-1].rows_after:
        return finalize_job(
            "resplit_rating_files", splits, report, error="pruning left no ratings"
        )
    split_counts = _write_splits(
        splits.filter("kept").drop("kept"), write_csv, f"{output_dir}/ratings", SPLITS
    )
    return finalize_job("resplit_rating_files", splits, {**report, **split_counts})


def keep_warm_holdout(rating_files: DataFrame) -> JobResult:
    """Keep holdout rows whose business appears in the training file, and report removed row counts per file."""
    is_train = F.col("file_name") == RATING_FILE_SPLITS.train
    holdout = flag_known_ids(
        rating_files.filter(~is_train), rating_files.filter(is_train)
    )
    holdout = materialize(holdout, "held-out")
    removed_counts = holdout.groupBy("file_name").agg(
        F.count_if(~F.col("business_known"))
    )
    warm_holdout = holdout.filter("business_known").select(
        *rating_files.columns, "user_known"
    )
    return finalize_job(
        "keep_warm_holdout",
        warm_holdout,
        {"rows_removed": dict(removed_counts.collect())},
    )


def _read_raw(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the restaurants, materialized because several steps reuse them, and the reviews without their text."""
    business_schema = get_table_schema(
        "businesses", "business_id", "city", "categories"
    )
    businesses = read_json_lines(spark, f"{input_dir}/businesses.json", business_schema)
    reviews = read_json_lines(
        spark,
        f"{input_dir}/reviews.json",
        get_table_schema("reviews", "review_id", *RATING_COLUMNS, "date"),
    )
    return materialize(restaurants(businesses), "restaurants"), reviews


def _build_business_features(
    businesses: DataFrame, min_category_count: int
) -> tuple[list[str], DataFrame]:
    """Return the category vocabulary and each business's city and category indices."""
    labels = vocabulary_labels(businesses, min_category_count)
    features = index_categories(
        businesses, vocabulary_from_labels(businesses.sparkSession, labels), "city"
    )
    return labels, materialize(features, "business-features")


def _read_latest_vector_strings(
    spark: SparkSession, path: str, id_column: str, output_column: str
) -> DataFrame:
    latest = get_latest_per_id(
        read_vector_export(spark, path, id_column), id_column, "features"
    )
    return latest.withColumnRenamed("features", output_column)


def _select_restaurant_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    ratings = drop_null_ids(reviews).withColumn("stars", nan_to_null("stars"))
    return join_restaurants(
        deduplicate_reviews(ratings, *RATING_COLUMNS, "date"), businesses
    )


def _build_pruning_report(pruned: PruningResult) -> dict:
    return {
        "rows_after_pruning": [step.rows_after for step in pruned.history],
        "converged": pruned.converged,
    }


def _write_splits(
    df: DataFrame, write_fn: Callable, path: str, split_names: SplitNames
) -> dict:
    """Write ``df`` partitioned by split in a single job and return the row counts."""
    count_exprs = {
        f"{name}_rows": F.count_if(F.col("split") == name) for name in split_names
    }
    return run_with_metrics(
        df, lambda observed: write_fn(observed, path, ["split"]), **count_exprs
    )[1]
