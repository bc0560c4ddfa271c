"""CLI command definitions.

Jobs that take paths are registered directly. Jobs that take DataFrames are wrapped here to read
their inputs from the Parquet tables in ``data_dir``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import SparkSession

from ratingflow import queries
from ratingflow.errors import InputError
from ratingflow.models.encoders import (
    EMBEDDING_WIDTH,
    MAX_TOKENS,
    HashingEncoder,
    OnnxEncoder,
)
from ratingflow.models.training import TrainingSettings
from ratingflow.plans import (
    factors,
    ingestion,
    networks,
    preparation,
    promotion,
    recommending,
    reporting,
    retraining,
)
from ratingflow.plans.new_data import retrain_on_arrivals
from ratingflow.plans.result import JobResult, finalize_job
from ratingflow.queries.inputs import (
    load_features_with_text,
    read_rating_file,
    load_served_model,
    load_stored_factors,
)
from ratingflow.queries.recommendations import city_candidates
from ratingflow.recommend.responses import DEFAULT_K
from ratingflow.sources.keyed_table import KeyedTable
from ratingflow.sources.scratch import run_with_metrics
from ratingflow.sources.tables import read_table, stream_table, write_table
from ratingflow.streaming import (
    deliveries,
    prediction_metrics,
    request_metrics,
    service_monitor,
    serving,
)
from ratingflow.streaming.sinks import LiveTable, start_upsert_stream

# Metric name -> (source log table, aggregation function, upsert key columns).
TRACKED_METRICS = {
    "request-rate": (
        "request_log",
        request_metrics.request_rate,
        ["window_start", "instance", "status_class"],
    ),
    "error-rate": ("request_log", request_metrics.error_rate, ["window_start"]),
    "mean-latency": (
        "request_log",
        request_metrics.mean_latency,
        ["window_start", "instance"],
    ),
    "latency-buckets": (
        "request_log",
        request_metrics.latency_buckets,
        ["window_start", "le"],
    ),
    "latency-quantiles": (
        "request_log",
        request_metrics.latency_quantiles,
        ["window_start"],
    ),
    "hourly-latency": (
        "request_log",
        request_metrics.hourly_latency_percentiles,
        ["hour_start", "handler"],
    ),
    "predictions": (
        "prediction_log",
        prediction_metrics.prediction_distribution,
        ["day", "model_version", "bin"],
    ),
    "model-error": (
        "prediction_log",
        prediction_metrics.model_error,
        ["day", "model_version"],
    ),
}


def get_available_queries() -> dict[str, Callable]:
    """Return all built-in queries, keyed by name."""
    names = [module.name for module in pkgutil.iter_modules(queries.__path__)]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in names
        if name not in queries.HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> JobResult:
    """Run a built-in query and show its first rows, or write the full result to ``output`` as Parquet."""
    df = _resolve_choice(name.replace("-", "_"), get_available_queries())(
        spark, data_dir
    )
    if output is None:
        df.show(truncate=60)
        return finalize_job(name, df, {})
    return finalize_job(
        name,
        *run_with_metrics(df, lambda observed_df: write_table(observed_df, output)),
    )


def embed_review_texts(
    spark: SparkSession,
    lines_dir: str,
    output_dir: str,
    model: str | None = None,
    tokenizer: str | None = None,
    width: int = EMBEDDING_WIDTH,
    max_tokens: int = MAX_TOKENS,
    wrapped: bool = False,
) -> JobResult:
    """Embed valid review lines with an ONNX ``model`` and ``tokenizer``, or with the hashing encoder by default.

    ``max_tokens`` is the encoder's context length; the report counts the texts that exceed it.
    """
    if bool(model) != bool(tokenizer):
        raise InputError("give both a model and a tokenizer, or neither")
    encoder = (
        OnnxEncoder(model, tokenizer, max_tokens=max_tokens)
        if model
        else HashingEncoder(width, max_tokens)
    )
    return ingestion.embed_review_texts(
        spark, lines_dir, output_dir, encoder, width, wrapped
    )


def merge_feedback_ratings(spark: SparkSession, data_dir: str, table: str) -> JobResult:
    """Merge user feedback ratings from production into a stored training table."""
    train_df = read_rating_file(spark, data_dir, "training")
    feedback_df = read_table(spark, data_dir, "prediction_log")
    return ingestion.merge_feedback(train_df, feedback_df, table)


def compare_als_presets(
    spark: SparkSession, data_dir: str, output_dir: str
) -> JobResult:
    """Train both ALS presets, log a run for each, and report the better one."""
    return factors.compare_presets(
        read_table(spark, data_dir, "rating_files"), output_dir
    )


def train_mlp_with_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> JobResult:
    """Train the MLP with mean review embeddings as additional features, and save it with its feature layout."""
    ratings_df = read_table(spark, data_dir, "rating_files")
    features = load_features_with_text(spark, data_dir)
    return networks.train_on_rating_files(ratings_df, features, output_dir, settings)


def rerank_with_text(
    spark: SparkSession, data_dir: str, weights_table: str, output_dir: str
) -> JobResult:
    """Re-rank the candidates for city requests with a model saved by ``train-mlp-with-text``."""
    candidates_df = city_candidates(spark, data_dir)
    features = load_features_with_text(spark, data_dir)
    return networks.rerank_with_network(
        candidates_df, features, weights_table, output_dir
    )


def retrain_with_new_data(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> JobResult:
    """Merge new feedback and review deliveries, then train a new model version on the result."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("rating_files", "prediction_log", "reviews", "businesses")
    )
    return retrain_on_arrivals(
        *tables,
        stream_table(spark, data_dir, "review_lines"),
        work_dir,
        training=settings,
    )


def retrain_models(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> JobResult:
    """Train, evaluate and save a new version of both models, or resume an interrupted run."""
    tables = (
        read_table(spark, data_dir, name) for name in ("rating_files", "businesses")
    )
    version = retraining.retrain(*tables, models_dir, training=settings)
    return finalize_job(
        "retrain_models",
        version.predictions(),
        {"version": version.name, **version.metrics()},
    )


def promote_model_version(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    policy: promotion.PromotionPolicy = promotion.PromotionPolicy(),
) -> JobResult:
    """Retrain if the served model has degraded, and promote the new version through staging and canary."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("prediction_log", "rating_files", "businesses")
    )
    return promotion.promote(
        *tables, load_served_model(spark, data_dir), models_dir, policy
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    k: int = DEFAULT_K,
    approximate: bool = False,
) -> JobResult:
    """Write exact or approximate top-k recommendations for every user with a stored vector."""
    job = (
        recommending.recommend_approximately
        if approximate
        else recommending.recommend_to_users
    )
    return job(load_stored_factors(spark, data_dir), output_dir, k)


def reviews_to_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str
) -> JobResult:
    """Prepare raw reviews, train both models, and generate recommendations for requests that specify a city."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("businesses", "reviews", "rec_requests")
    )
    return recommending.recommend_from_reviews(*tables, output_dir)


def serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    user_vectors: str,
    item_vectors: str,
    table: str,
    lateness: str | None = None,
    every: str | None = None,
) -> JobResult:
    """Serve recommendations for the request stream using CSV directories of user and item vectors."""
    requests_df = stream_table(spark, data_dir, "rec_requests")
    stream = serving.serve_requests(
        requests_df, user_vectors, item_vectors, table, lateness=lateness, every=every
    )
    return _run_stream(stream)


def upsert_user_vectors(
    spark: SparkSession,
    exports: str,
    table: str,
    numbered: bool = False,
    every: str | None = None,
) -> JobResult:
    """Upsert user vectors into a table as CSV exports arrive in a directory."""
    return _run_stream(
        serving.ingest_vector_exports(spark, exports, table, numbered, every)
    )


def merge_review_deliveries(
    spark: SparkSession, data_dir: str, table: str, every: str | None = None
) -> JobResult:
    """Upsert the stream of delivered review lines into a stored review table."""
    lines_df = stream_table(spark, data_dir, "review_lines")
    reviews_df = read_table(spark, data_dir, "reviews")
    return _run_stream(deliveries.merge_deliveries(lines_df, reviews_df, table, every))


def monitor_service_metrics(
    spark: SparkSession,
    data_dir: str,
    table: str,
    lateness: str | None = None,
    every: str | None = None,
) -> JobResult:
    """Update the service dashboard table from the stream of counter samples."""
    samples_df = stream_table(spark, data_dir, "metric_samples")
    return _run_stream(
        service_monitor.monitor_service(samples_df, table, lateness, every)
    )


def track(
    spark: SparkSession,
    metric: str,
    data_dir: str,
    table: str,
    lateness: str | None = None,
    every: str | None = None,
) -> JobResult:
    """Compute a streaming metric from the request or prediction log and upsert it into a table.

    Supported metrics are request-rate, error-rate, mean-latency, latency-buckets, latency-quantiles,
    hourly-latency, predictions and model-error.
    """
    source, metric_fn, key_columns = _resolve_choice(metric, TRACKED_METRICS)
    metric_df = metric_fn(stream_table(spark, data_dir, source), lateness=lateness)
    return _run_stream(start_upsert_stream(metric_df, key_columns, table, every))


def export_table(spark: SparkSession, table: str, output: str) -> JobResult:
    """Export the current snapshot of a streaming table for tools that only read plain Parquet."""
    df = KeyedTable.open(spark, table).read()
    return finalize_job(
        "export_table",
        *run_with_metrics(df, lambda observed_df: write_table(observed_df, output)),
    )


def _resolve_choice[T](name: str, choices: dict[str, T]) -> T:
    if name not in choices:
        raise InputError(f"{name} is not one of {', '.join(sorted(choices))}")
    return choices[name]


def _run_stream(stream: LiveTable) -> JobResult:
    df = stream.result()
    progress = stream.query.lastProgress
    report = {
        "table": stream.table.path,
        "last_batch": progress and progress.batchId,
        **stream.report,
    }
    return finalize_job("stream", df, report)


COMMANDS = (
    preparation.prepare_rating_splits,
    preparation.prepare_enriched_splits,
    preparation.resplit_rating_files,
    ingestion.ingest_review_lines,
    embed_review_texts,
    merge_feedback_ratings,
    reporting.data_quality_report,
    reporting.profile_file,
    reporting.profile_prepared_file,
    factors.build_id_maps,
    factors.train_als_model,
    factors.export_latent_vectors,
    factors.expand_latent_vectors,
    compare_als_presets,
    networks.train_mlp_model,
    networks.train_on_prepared_files,
    train_mlp_with_text,
    rerank_with_text,
    networks.score_feature_file,
    retrain_models,
    retrain_with_new_data,
    promote_model_version,
    promotion.export_released_vectors,
    recommend_all_users,
    recommending.recommend_validation_users,
    reviews_to_recommendations,
    serve_recommendations,
    upsert_user_vectors,
    merge_review_deliveries,
    monitor_service_metrics,
    track,
    export_table,
    query,
)
