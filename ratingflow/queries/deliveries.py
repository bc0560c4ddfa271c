"""Queries that audit incoming review lines and upsert them into the reviews table."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.review_lines import KEY_FIELDS, count_verdicts, judge_lines
from ratingflow.sources.scratch import scratch_path
from ratingflow.sources.tables import read_table, stream_table
from ratingflow.streaming.deliveries import merge_deliveries

_STRING_FIELDS = ", ".join(
    f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN nullif(doc ->> '$.{name}', '') END AS {name}"
    for name in (*KEY_FIELDS, "text")
)
VALIDATED_LINES_CTE = f"""
fields AS (
    SELECT line_no, file_name, doc, {_STRING_FIELDS},
        CASE WHEN json_type(doc, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.stars' AS DOUBLE) END AS stars
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM review_lines)
),
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN review_id || user_id || business_id || date IS NULL THEN 'missing_field'
        WHEN text IS NULL THEN 'bad_text' ELSE 'valid' END AS verdict
    FROM fields
)"""


def review_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each incoming file by validation result (valid or the rejection reason)."""
    return count_verdicts(judge_lines(read_table(spark, data_dir, "review_lines")))


REVIEW_LINE_AUDIT_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no FROM judged GROUP BY ALL
"""


def merge_review_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews table after upserting the stream of incoming review lines."""
    lines = stream_table(spark, data_dir, "review_lines")
    reviews = read_table(spark, data_dir, "reviews")
    return merge_deliveries(lines, reviews, scratch_path(spark, "reviews")).result()


MERGE_REVIEW_DELIVERIES_SQL = f"""
WITH {VALIDATED_LINES_CTE},
delivered AS (SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS parsed FROM judged WHERE verdict = 'valid')
SELECT * FROM (
    SELECT review_id, user_id, business_id, if(isnan(stars), NULL, stars) AS stars, date, text, NULL::BIGINT AS line_no
    FROM reviews
    UNION ALL
    SELECT review_id, user_id, business_id, stars,
        CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = date THEN parsed END, text, line_no
    FROM delivered
) QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC NULLS LAST) = 1
"""
