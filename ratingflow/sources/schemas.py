"""Explicit table schemas, which avoid an extra pass for schema inference."""

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "businesses": (
        "business_id string, name string, city string, state string, "
        "latitude double, longitude double, is_open int, categories string"
    ),
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, "
        "useful int, funny int, cool int, date timestamp_ntz, text string"
    ),
    "review_lines": "line_no bigint, file_name string, line string",
    "rating_files": (
        "row_no bigint, file_name string, user_id string, business_id string, "
        "stars double, date timestamp_ntz, city string"
    ),
    "user_vectors": "row_no bigint, file_name string, user_col bigint, features string, user_id string",
    "item_vectors": "business_id string, item_col bigint, features string",
    "review_embeddings": (
        "review_id string, user_id string, business_id string, "
        "date string, stars double, embedding array<float>"
    ),
    "mlp_models": (
        "model_id string, categories array<string>, w1 array<float>, b1 array<float>, "
        "w2 array<float>, b2 array<float>, w3 array<float>, b3 array<float>"
    ),
    "rec_requests": "request_id bigint, ts timestamp_ntz, user_id string, k int, city string",
    "request_log": (
        "request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, "
        "instance string, handler string, status int, duration_s double"
    ),
    "metric_samples": (
        "ts timestamp_ntz, metric string, job string, instance string, "
        "handler string, status string, le string, value double"
    ),
    "prediction_log": (
        "prediction_id bigint, ts timestamp_ntz, model_version string, "
        "user_id string, business_id string, prediction double, stars double"
    ),
}


def get_table_schema(table_name: str, *columns: str) -> StructType:
    """Return a table's schema, optionally restricted to ``columns`` in the order given."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return StructType([schema[name] for name in columns]) if columns else schema
