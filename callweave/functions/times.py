"""Time zone handling and timestamp arithmetic, parsing and formatting."""

from datetime import UTC, date, datetime
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName, to_column

# When the tables were exported. Time-dependent jobs use this as the default current time.
SNAPSHOT_TIME = datetime(2024, 4, 10, 15, 0, tzinfo=UTC)

MICROS_PER_SECOND = 1_000_000

TimestampLike = datetime | date | str

_ISO_WITH_OFFSET = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MINUTES_THEN_OFFSET = r"\A(.{16})(?=[Z+-])"


@cache
def _get_supported_zones() -> str:
    """Return the comma-separated IANA time zone names supported by both Python and the JVM."""
    jvm_zones = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    # Spark accepts these three as short IDs although the JVM does not list them.
    spark_zones = {*jvm_zones.strip("[]").split(", "), "EST", "HST", "MST"}
    return ",".join(sorted(available_timezones() & spark_zones))


def is_valid_zone(zone: ColumnOrName) -> Column:
    """Check whether ``zone`` exactly matches a supported IANA name. Unknown zones would fail the Spark job."""
    return F.coalesce(
        F.array_contains(F.split(F.lit(_get_supported_zones()), ","), to_column(zone)),
        F.lit(False),
    )


def zone_or_utc(zone: ColumnOrName) -> Column:
    """Return ``zone`` if it is valid, otherwise UTC."""
    return F.when(is_valid_zone(zone), to_column(zone)).otherwise("UTC")


def local_date(timestamp: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the local date of ``timestamp`` in ``zone``, which must be a valid time zone."""
    return F.to_date(F.from_utc_timestamp(timestamp, to_column(zone)))


def as_datetime(value: TimestampLike) -> datetime:
    """Convert a datetime, date, ISO 8601 string or ``"now"`` to an aware datetime. Naive values are assumed UTC."""
    dt = datetime.now(UTC) if value == "now" else datetime.fromisoformat(str(value))
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(value: TimestampLike) -> Column:
    """Return ``as_datetime(value)`` as a literal timestamp column."""
    return F.lit(as_datetime(value).isoformat()).cast("timestamp")


def micros(seconds: ColumnOrName) -> Column:
    """Convert a duration in seconds to integer microseconds."""
    return F.round(to_column(seconds).cast("double") * MICROS_PER_SECOND).try_cast(
        "bigint"
    )


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_micros(F.try_add(F.unix_micros(timestamp), micros(seconds)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end`` as an exact decimal."""
    elapsed_micros = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(18,0)")
    return (elapsed_micros / MICROS_PER_SECOND).cast("decimal(18,6)")


def to_iso(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-03-01T09:05:07.120000+00:00``."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def from_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset; return null for any other format."""
    matched = F.regexp_extract(text, _ISO_WITH_OFFSET, 0)
    return F.try_to_timestamp(F.regexp_replace(matched, _MINUTES_THEN_OFFSET, "$1:00"))
