"""Time arithmetic on timezone-naive UTC values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_ms(epoch_ms: str) -> Column:
    return F.expr(f"{_EPOCH} + ({epoch_ms}) * INTERVAL '0.001' SECOND")


def to_epoch_ms(timestamp: str) -> Column:
    """Convert to epoch milliseconds, rounding up to preserve "at or before" for sub-millisecond timestamps."""
    return F.expr(
        f"CAST(ceil(CAST({timestamp} - {_EPOCH} AS DECIMAL(20, 6)) * 1000) AS BIGINT)"
    )


def local_time(epoch_ms: str = "createdtime", tz_offset: str = "tzo") -> Column:
    """Return the viewer's local time, truncated to seconds.

    ``tz_offset`` is UTC minus local time in minutes, as browsers report it. The result is null unless
    ``epoch_ms`` is a 13-digit epoch timestamp and ``tz_offset`` is an integer of at most four digits.
    """
    is_valid = rf"{epoch_ms} BETWEEN {10**12} AND {10**13 - 1} AND {tz_offset} RLIKE r'\A *[+-]?[0-9]{{1,4}} *\z'"
    return from_epoch_ms(
        f"IF({is_valid}, {epoch_ms} DIV 1000 * 1000 - try_cast({tz_offset} AS BIGINT) * {MINUTE_MS}, NULL)"
    )


def partition_hour_from_path(file_path: str = "file_path") -> Column:
    """Return the partition hour of a file directly under ``year=/month=/day=/hour=``, or null for other files."""
    partition_pattern = r"(?:\A|/)(year=(?!0000)\d{4}/month=\d\d/day=\d\d/hour=(?:[01]\d|2[0-3]))/[^/]*\z"
    partition_path = f"regexp_extract({file_path}, r'{partition_pattern}', 1)"
    hour_str = f"regexp_replace({partition_path}, 'year=(.*)/month=(.*)/day=(.*)/hour=(.*)', '$1-$2-$3 $4:00:00')"
    return F.expr(f"try_cast({hour_str} AS TIMESTAMP_NTZ)")


def log_date() -> Column:
    """Return a record's partition date."""
    return F.expr("CAST(log_hour AS DATE) AS log_date")


def in_partition_date(day: date) -> Column:
    """Check whether a record's partition date is ``day``, using a range to allow pruning by Parquet statistics."""
    return F.expr(
        f"log_hour >= TIMESTAMP_NTZ '{day}' AND log_hour < TIMESTAMP_NTZ '{day + timedelta(days=1)}'"
    )


def dates_between(start_ms: int, end_ms: int) -> list[date]:
    """Return the UTC dates between two epoch timestamps, inclusive."""
    return [
        date(1970, 1, 1) + timedelta(day)
        for day in range(start_ms // DAY_MS, end_ms // DAY_MS + 1)
    ]
