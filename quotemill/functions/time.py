"""Calendar helpers that read and build UTC instants.

All of them work on epoch arithmetic, so their results do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column) -> Column:
    """Year of a timestamp in UTC; null for a null timestamp."""
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    """Month of a timestamp in UTC; null for a null timestamp."""
    return F.month(utc_date(ts))


def utc_midnight(day: Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def date_key_to_timestamp(key: Column) -> Column:
    """A ``YYYY-MM-DD`` key as 00:00 UTC of that date; null if not a real date."""
    day = F.when(
        F.coalesce(key.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.lit(False)),
        F.try_to_date(key, "yyyy-MM-dd"),
    )
    return utc_midnight(day)


def run_stamp_date(stamp: Column) -> Column:
    """The date written in a ``YYYYMMDDTHHMMSSZ`` run stamp."""
    return F.when(
        F.coalesce(stamp.rlike(r"^\d{8}"), F.lit(False)),
        F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd"),
    )


def run_stamp_time(stamp: Column) -> Column:
    """A ``YYYYMMDDTHHMMSSZ`` stamp read as a UTC instant; null if not real."""
    return F.when(
        F.coalesce(stamp.rlike(r"^\d{8}T\d{6}Z$"), F.lit(False)),
        F.try_to_timestamp(
            F.concat(F.substring(stamp, 1, 15), F.lit("+0000")),
            F.lit("yyyyMMdd'T'HHmmssxx"),
        ),
    )
