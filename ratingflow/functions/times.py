"""Timestamp expressions that are independent of the session time zone. Tables store UTC as TIMESTAMP_NTZ."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingflow.functions.columns import as_column

# Review dates use the format yyyy-MM-dd HH:mm:ss.
_REVIEW_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_review_time(text: Column | str) -> Column:
    """Parse a review timestamp, returning null if it is invalid or not in the expected format."""
    text = as_column(text)
    return F.when(text.rlike(_REVIEW_TIME), text.try_cast("timestamp_ntz"))


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as a label such as ``2019-3``."""
    return F.concat_ws("-", year, month)


def ntz_to_timestamp(timestamp_ntz: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, as required for watermarks."""
    since_epoch = as_column(timestamp_ntz) - F.expr(_EPOCH)
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ, truncated to the second."""
    return F.expr(_EPOCH) + F.make_dt_interval(secs=F.unix_seconds(timestamp))


def hour_start(timestamp_ntz: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(timestamp_ntz).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_ntz))


def week_start(timestamp_ntz: Column | str) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return F.trunc(as_column(timestamp_ntz).cast("date"), "week")
