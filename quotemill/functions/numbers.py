"""Reading numbers and epoch times out of JSON leaves.

Document leaves are parsed as strings (``from_json`` with string fields keeps
a number's text), so one unreadable element never nulls a whole array.  The
helpers below turn that text into typed values, giving null for anything
that is not a decimal number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as JSON writes it, optionally with an exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+$"

# Latest instant representable in a four-digit year: 9999-12-31 23:59:59 UTC.
_MAX_EPOCH_SECONDS = 253402300799
# Earliest instant of year 1: 0001-01-01 00:00:00 UTC.
_MIN_EPOCH_SECONDS = -62135596800


def _numeric(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_NUMBER), F.lit(False))


def read_double(text: Column) -> Column:
    """A decimal number as double; null for other text (``'n/a'``, ``''``)."""
    return F.when(_numeric(text), text.try_cast("double"))


def read_volume(text: Column) -> Column:
    """A decimal number truncated toward zero to bigint.

    ``'1200.0'`` reads 1200 and ``'1.2E7'`` reads 12000000; whole numbers are
    cast exactly, others through a wide decimal.  Values beyond bigint give
    null.
    """
    exact = text.try_cast("bigint")
    via_decimal = text.try_cast("decimal(38,10)").try_cast("bigint")
    return F.when(
        _numeric(text),
        F.when(text.rlike(_INTEGER), exact).otherwise(via_decimal),
    )


def epoch_to_timestamp(text: Column) -> Column:
    """Epoch seconds as a UTC timestamp; null when unreadable or past 9999."""
    seconds = F.when(_numeric(text), text.try_cast("decimal(38,6)"))
    in_range = seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(
        in_range, F.timestamp_micros((seconds * F.lit(1000000)).cast("bigint"))
    )


def whole_epoch(text: Column) -> Column:
    """The epoch element as bigint when it is a whole number within bigint."""
    seconds = F.when(_numeric(text), text.try_cast("decimal(38,6)"))
    return F.when(seconds == F.floor(seconds), seconds.try_cast("bigint"))
