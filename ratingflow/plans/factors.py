"""Factor model jobs: id mapping, training, hyperparameter selection and vector export."""

from dataclasses import asdict
from functools import partial, reduce
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.vectors import vector_columns
from ratingflow.joins import semi_join
from ratingflow.models.als import PRESETS, AlsSettings, fit_factors
from ratingflow.models.storage import export_factors, save_factors
from ratingflow.operators.evaluation import measure_errors
from ratingflow.operators.id_maps import IdMaps
from ratingflow.operators.ratings import (
    ID_COLUMNS,
    RATING_COLUMNS,
    explode_by_entity,
    filter_trainable_ratings,
)
from ratingflow.operators.splits import RATING_FILE_SPLITS, SPLITS, hold_out_at_random
from ratingflow.operators.vector_tables import pad_to_common_width
from ratingflow.plans.result import JobResult, finalize_job
from ratingflow.session import run_concurrently
from ratingflow.sources.exports import read_ratings, read_vector_export
from ratingflow.sources.runs import flatten_metrics, new_run_id, record_run
from ratingflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from ratingflow.sources.tables import create_small_dataframe, write_table

_COMPARISON_SCHEMA = (
    "preset string, n_train bigint, n_scored bigint, baseline_rmse double, "
    "train_rmse double, validation_rmse double, best boolean"
)


def build_id_maps(
    spark: SparkSession, training_file: str, id_maps_dir: str
) -> JobResult:
    """Map each user and business in a rating CSV file to a compact integer index, and save both maps."""
    id_maps = IdMaps.of(read_ratings(spark, training_file, numbered=False)).save(
        id_maps_dir
    )
    result_df = _union_by_kind(id_maps.users, id_maps.businesses, "idx").withColumn(
        "idx", F.col("idx").cast("int")
    )
    return finalize_job(
        "build_id_maps",
        result_df,
        {"users": id_maps.users.count(), "businesses": id_maps.businesses.count()},
    )


def train_als_model(
    spark: SparkSession,
    training_file: str,
    id_maps_dir: str,
    output_dir: str,
    settings: AlsSettings = PRESETS["evaluated"],
) -> JobResult:
    """Train and evaluate ALS on an 80/20 split of a rating CSV file, and record the run.

    The factors are saved to ``models/<run id>`` in ``output_dir``, and the returned predictions are computed
    from those saved tables. Test rows with an unseen user or business are counted but not scored.
    """
    ratings = hold_out_at_random(
        _read_trainable_ratings(spark, training_file), "row_no", seed=settings.seed
    )
    id_maps = IdMaps.load(spark, id_maps_dir)
    run_id = new_run_id()
    factors = fit_factors(
        ratings.filter(F.col("split") == SPLITS.train), "row_no", id_maps, settings
    )
    saved_factors = save_factors(factors, f"{output_dir}/models/{run_id}")
    predictions = write_table(
        saved_factors.predict(ratings), f"{output_dir}/predictions/{run_id}"
    )

    metrics = flatten_metrics(measure_errors(predictions, "split"))
    metrics["test_n_unpredicted"] = metrics.get("test_n_rows", 0) - metrics.get(
        "test_n_scored", 0
    )
    record_run(spark, output_dir, run_id, "train_als_model", asdict(settings), metrics)
    return finalize_job("train_als_model", predictions, {"run_id": run_id, **metrics})


def export_latent_vectors(
    spark: SparkSession,
    training_file: str,
    id_maps_dir: str,
    output_dir: str,
    settings: AlsSettings = PRESETS["exported"],
) -> JobResult:
    """Fit factors on an entire rating CSV file and export them with their original ids for serving.

    Overwrites the CSV directories ``user_vectors`` and ``item_vectors`` in ``output_dir``.
    """
    ratings = _read_trainable_ratings(spark, training_file)
    id_maps = IdMaps.load(spark, id_maps_dir)
    factors = save_factors(
        fit_factors(ratings, "row_no", id_maps, settings),
        scratch_path(spark, "factors"),
    )
    export_factors(factors, id_maps, output_dir)

    counts = (
        explode_by_entity(ratings)
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("n_ratings"))
    )
    result_df = counts.join(
        _union_by_kind(factors.users, factors.businesses, "features"),
        ["kind", "entity_id"],
    )
    report = {"users": factors.users.count(), "businesses": factors.businesses.count()}
    return finalize_job("export_latent_vectors", result_df, report)


def compare_presets(
    rating_files: DataFrame, output_dir: str, presets: dict[str, AlsSettings] = PRESETS
) -> JobResult:
    """Fit each preset on the training file, record its run, and flag the one with the lowest validation RMSE.

    The baseline predicts the training mean and is evaluated only on rows that the factors can also score.
    If there are no such validation rows, the first preset is flagged as best.
    """
    spark = rating_files.sparkSession
    train = RATING_FILE_SPLITS.train
    validation = RATING_FILE_SPLITS.validation
    is_train = F.col("file_name") == train
    ratings = filter_trainable_ratings(rating_files).filter(
        F.col("file_name").isin(train, validation)
    )
    ratings, stats = materialize_with_metrics(
        ratings.select("row_no", "file_name", *RATING_COLUMNS),
        "ratings",
        mean=F.avg(F.when(is_train, F.col("stars"))),
    )
    id_maps = IdMaps.of(ratings.filter(is_train))
    warm_ratings = semi_join(
        semi_join(ratings, id_maps.users.select("user_id")),
        id_maps.businesses.select("business_id"),
    )
    baseline_predictions = warm_ratings.withColumn(
        "prediction", F.lit(stats["mean"]).cast("double")
    )
    baseline_rmse = flatten_metrics(
        measure_errors(baseline_predictions, "file_name")
    ).get(f"{validation}_rmse")
    run_ids = {name: new_run_id() for name in presets}

    def fit_and_record(name: str, settings: AlsSettings) -> tuple:
        factors = fit_factors(ratings.filter(is_train), "row_no", id_maps, settings)
        metrics = {
            **flatten_metrics(measure_errors(factors.predict(ratings), "file_name")),
            "baseline_rmse": baseline_rmse,
        }
        record_run(
            spark,
            output_dir,
            run_ids[name],
            "compare_presets",
            {"preset": name, **asdict(settings)},
            metrics,
        )
        counts = (metrics.get(f"{split}_n_scored", 0) for split in (train, validation))
        return (
            name,
            *counts,
            baseline_rmse,
            *(metrics.get(f"{split}_rmse") for split in (train, validation)),
        )

    rows = run_concurrently(
        spark,
        *(
            partial(fit_and_record, name, settings)
            for name, settings in presets.items()
        ),
    )
    best = min(rows, key=lambda row: inf if row[-1] is None else row[-1])
    comparison = create_small_dataframe(
        spark, [(*row, row is best) for row in rows], _COMPARISON_SCHEMA
    )
    return finalize_job(
        "compare_presets", comparison, {"best": best[0], "run_ids": run_ids}
    )


def expand_latent_vectors(
    spark: SparkSession,
    vectors_dir: str,
    output_dir: str,
    id_column: str = "user_id",
    prefix: str = "user_vec_",
) -> JobResult:
    """Parse a CSV export of vector strings into fixed-width numeric vectors, zero-filling malformed rows.

    Overwrites the Parquet table ``wide_vectors`` in ``output_dir``, which has one column per component.
    """
    vectors, width = pad_to_common_width(
        read_vector_export(spark, vectors_dir, id_column)
    )
    wide_df = vectors.selectExpr(
        "row_no", id_column, *vector_columns("components", width, prefix)
    )
    write_table(wide_df, f"{output_dir}/wide_vectors")
    result_df = vectors.select("row_no", id_column, "n_parsed", "components")
    return finalize_job("expand_latent_vectors", result_df, {"width": width})


def _read_trainable_ratings(spark: SparkSession, path: str) -> DataFrame:
    return materialize(
        filter_trainable_ratings(read_ratings(spark, path)).select(
            "row_no", *RATING_COLUMNS
        ),
        "ratings",
    )


def _union_by_kind(
    users: DataFrame, businesses: DataFrame, value_column: str
) -> DataFrame:
    """Union two (id, value) tables into one with ``kind``, ``entity_id`` and the value column."""
    tables = zip(ID_COLUMNS, (users, businesses))
    labelled = (
        df.toDF("entity_id", value_column).select(F.lit(kind).alias("kind"), "*")
        for kind, df in tables
    )
    return reduce(DataFrame.unionByName, labelled)
