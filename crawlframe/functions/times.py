"""UTC calendar buckets and exact durations, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_to_interval(ts: str, seconds: int) -> Column:
    """Round `ts` down to the start of its epoch-aligned interval of length `seconds`."""
    micros = f"unix_micros({ts})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS_PER_SECOND}))"
    )


def floor_to_utc_hour(ts: str) -> Column:
    """Round `ts` down to the start of its UTC hour."""
    return floor_to_interval(ts, 3600)


def to_utc_date(ts: str) -> Column:
    """Return the UTC date of `ts`."""
    return expr(
        f"date_from_unix_date(int({_floor_div(f'unix_micros({ts})', MICROS_PER_DAY)}))"
    )


def millis_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in whole milliseconds, rounded toward negative infinity."""
    return expr(_floor_div(f"(unix_micros({end}) - unix_micros({start}))", 1000))


def _floor_div(dividend: str, divisor: int) -> str:
    return f"({dividend} - pmod({dividend}, {divisor})) DIV {divisor}"


def format_rfc3339(ts: str) -> str:
    """Build SQL that formats a timestamp as RFC 3339 in UTC, rounded down to whole seconds."""
    utc_ts = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({ts}) * INTERVAL 1 MICROSECOND"
    return f"""date_format({utc_ts}, "yyyy-MM-dd'T'HH:mm:ss'Z'")"""
