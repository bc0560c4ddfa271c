"""Streaming results must match batch results despite restarts, duplicates and late data."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratingflow.cli import main
from ratingflow.commands import TRACKED_METRICS
from ratingflow.errors import InputError
from ratingflow.queries import streams
from ratingflow.sources.schemas import TABLE_SCHEMAS
from ratingflow.sources.tables import read_table, stream_table
from ratingflow.streaming import request_metrics, serving
from ratingflow.streaming.service_monitor import monitor_service
from ratingflow.streaming.sinks import start_upsert_stream
from tests.brute_force import within_rank_error
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

NOON = datetime(2025, 3, 1, 12)


def write_input_batches(source_dir: str, table_name: str, input_dir: Path):
    """Write a shuffled table as two files that share 20% of its rows, yielding the input directory after each."""
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    (input_dir / f"{table_name}.parquet").mkdir()
    for batch_id, batch in enumerate(
        (rows[: len(rows) * 3 // 5], rows[len(rows) * 2 // 5 :])
    ):
        pq.write_table(batch, input_dir / f"{table_name}.parquet/{batch_id}.parquet")
        yield str(input_dir)


@pytest.fixture
def deliver(table, tmp_path):
    """Return a helper that appends rows to a Parquet table in the test's temporary directory."""
    return lambda name, *rows: table(TABLE_SCHEMAS[name], *rows).write.parquet(
        f"{tmp_path}/{name}.parquet", "append"
    )


def make_request_log_row(request_id: int, offset_minutes: int) -> tuple:
    return (
        request_id,
        NOON + timedelta(minutes=offset_minutes),
        NOON,
        "web",
        "/recommend",
        500,
        0.2,
    )


@pytest.fixture
def request_log(spark, deliver, tmp_path):
    """Return the request log as a streaming DataFrame seeded with one request."""
    deliver("request_log", make_request_log_row(1, 0))
    return stream_table(spark, str(tmp_path), "request_log")


@pytest.mark.parametrize("metric", ["request-rate", "latency-buckets", "model-error"])
def test_restarted_stream_matches_batch_result(spark, odd_dir, tmp_path, metric):
    table_name, transform, keys = TRACKED_METRICS[metric]
    for input_dir in write_input_batches(odd_dir, table_name, tmp_path):
        result_df = start_upsert_stream(
            transform(stream_table(spark, input_dir, table_name)),
            keys,
            f"{tmp_path}/out",
        ).result()
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(transform(read_table(spark, odd_dir, table_name))),
    )


def test_late_counter_samples_update_service_metrics(spark, odd_dir, tmp_path):
    for input_dir in write_input_batches(odd_dir, "metric_samples", tmp_path):
        result_df = monitor_service(
            stream_table(spark, input_dir, "metric_samples"), f"{tmp_path}/out"
        ).result()
    assert_matches_sql(result_df, odd_dir, streams.MONITOR_SERVICE_METRICS_SQL)


def test_monitor_shares_one_state_row_across_overlapping_windows(
    spark, deliver, tmp_path
):
    series = ("http_requests_total", "api", "web", "/recommend", "2xx", None)
    deliver(
        "metric_samples",
        *(
            (NOON + timedelta(seconds=offset), *series, 2.0 * offset)
            for offset in (90, 105)
        ),
    )
    stream = monitor_service(
        stream_table(spark, str(tmp_path), "metric_samples"), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(stream.result(), "rps") == [(2.0,)] * 3
    assert stream.query.recentProgress[0]["stateOperators"][0]["numRowsUpdated"] == 1


@pytest.mark.parametrize(("lateness", "counted"), [(None, 4), ("10 minutes", 3)])
def test_late_rows_are_dropped_only_with_watermark(
    request_log, deliver, tmp_path, lateness, counted
):
    buckets_df = request_metrics.latency_buckets(request_log, [0.25], lateness)
    for rows in (
        [make_request_log_row(2, 60)],
        [make_request_log_row(3, 0), make_request_log_row(4, 55)],
    ):
        deliver("request_log", *rows)
        result_df = start_upsert_stream(
            buckets_df, ["window_start", "le"], f"{tmp_path}/out"
        ).result()
    assert (
        sum(row.n_requests for row in result_df.filter("le = '0.25'").collect())
        == 4 * counted
    )


def test_running_stream_updates_sink_table(request_log, deliver, tmp_path):
    error_rate_df = request_metrics.error_rate(request_log)
    stream = start_upsert_stream(
        error_rate_df, ["window_start"], f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        assert collect_sorted_rows(stream.table.read(), "rps_5xx") == [(1 / 60,)] * 4
        deliver("request_log", make_request_log_row(2, 0))
        stream.query.processAllAvailable()
        assert collect_sorted_rows(stream.table.read(), "rps_5xx") == [(2 / 60,)] * 4
    finally:
        stream.query.stop()


def test_hourly_percentiles_are_within_rank_error(spark, odd_dir):
    durations_sql = """
        SELECT date_trunc('hour', ts), handler, list(1000 * duration_s) FROM (SELECT DISTINCT * FROM request_log)
        WHERE handler IS NOT NULL AND isfinite(duration_s) AND duration_s >= 0 GROUP BY ALL"""
    estimates = collect_sorted_rows(
        streams.stream_latency_percentiles_approx(spark, odd_dir)
    )
    for row, (*key, values) in zip(
        estimates, sorted(run_sql(odd_dir, durations_sql)[1]), strict=True
    ):
        assert row[:3] == (*key, len(values))
        assert all(
            within_rank_error(values, ms, quantile, 0.005)
            for ms, quantile in zip(row[3:], (0.5, 0.95, 0.99))
        )


def test_requests_are_served_exactly_once_across_vector_updates(
    spark, deliver, tmp_path
):
    users_path = tmp_path / "users.csv"
    items_path = tmp_path / "items.csv"
    users_path.write_text('user_id,features\nu,"0,1"\nu,"1,0"\nu,damaged\n')

    def serve():
        requests_df = stream_table(spark, str(tmp_path), "rec_requests")
        return serving.serve_requests(
            requests_df, str(users_path), str(items_path), f"{tmp_path}/out", rank=2
        ).result()

    request_params = [("u", None), ("u", 0), ("u", -1), (None, 1), ("U", 1)]
    first_batch = [
        (i, NOON, user, k, None) for i, (user, k) in enumerate(request_params)
    ]
    deliver("rec_requests", *first_batch, *first_batch)
    items_path.write_text('business_id,features\na,"1,2,3"\n')
    with pytest.raises(InputError, match="0 business vectors"):
        serve()
    items_path.write_text('business_id,features\na,"1,9"\nb,"2,0"\n')
    serve()
    items_path.write_text('business_id,features\nc,"5,5"\n')
    deliver(
        "rec_requests", first_batch[0], (5, NOON - timedelta(days=30), "u", 1, None)
    )
    assert collect_sorted_rows(serve().drop("user_id")) == [
        (0, "ok", ["b", "a"], [2.0, 1.0]),
        (1, "ok", [], []),
        (2, "invalid", [], []),
        (3, "invalid", [], []),
        (4, "unknown_user", [], []),
        (5, "ok", ["c"], [5.0]),
    ]


@pytest.mark.parametrize(
    ("numbered", "vector_of_a"), [(True, [2.0]), (False, [3.0, 4.0])]
)
def test_new_exports_are_upserted_into_vector_store(
    spark, tmp_path, numbered, vector_of_a
):
    (tmp_path / "in").mkdir()
    exports = [
        "row_no,user_id,features\n8,a,1\n9,a,2\n5,b,5\n",
        'features,user_id,row_no\n"3,4",a,1\nNaN,b,99\n7,,98\n',
    ]
    for i, text in enumerate(exports):
        (tmp_path / f"in/export {i}.csv").write_text(text)
        result_df = serving.ingest_vector_exports(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", numbered
        ).result()
    assert collect_sorted_rows(result_df, "user_id", "vector") == [
        ("a", vector_of_a),
        ("b", [5.0]),
    ]


def test_upserted_vector_changes_next_response(spark, deliver, tmp_path):
    exports_dir = tmp_path / "in"
    items_path = tmp_path / "items.csv"
    store_path = f"{tmp_path}/store"
    exports_dir.mkdir()
    items_path.write_text('business_id,features\na,"1,0"\nb,"0,1"\n')

    def upsert_and_send_request(request_id: int, features: str) -> None:
        (exports_dir / f"{request_id}.csv").write_text(
            f'user_id,features\nu,"{features}"\n'
        )
        serving.ingest_vector_exports(spark, str(exports_dir), store_path).result()
        deliver("rec_requests", (request_id, NOON, "u", 1, None))

    upsert_and_send_request(1, "1,0")
    requests_df = stream_table(spark, str(tmp_path), "rec_requests")
    stream = serving.serve_requests(
        requests_df,
        store_path,
        str(items_path),
        f"{tmp_path}/out",
        rank=2,
        every="200 milliseconds",
    )
    try:
        stream.query.processAllAvailable()
        upsert_and_send_request(2, "0,1")
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert stream.report == {"user_vectors": 1, "business_vectors": 2}
    assert collect_sorted_rows(stream.table.read(), "request_id", "business_ids") == [
        (1, ["a"]),
        (2, ["b"]),
    ]


@pytest.mark.parametrize(
    "command", [["track", "predictions"], ["monitor-service-metrics"]], ids=str
)
def test_cli_runs_stream_with_watermark(spark, sample_dir, tmp_path, command):
    assert (
        main([*command, sample_dir, str(tmp_path), "--lateness", "1 hour"], spark) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/changes/0-0").count() > 0


def test_separate_job_can_export_sink_table(spark, request_log, deliver, tmp_path):
    command = ["export-table", f"{tmp_path}/out", f"{tmp_path}/plain"]
    assert main(command, spark) == 1
    for request_id in (2, 3):
        deliver("request_log", make_request_log_row(request_id, 0))
        start_upsert_stream(
            request_metrics.error_rate(request_log), ["window_start"], f"{tmp_path}/out"
        ).result()
    assert main(command, spark) == 0
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/plain"), "rps_5xx")
        == [(3 / 60,)] * 4
    )
