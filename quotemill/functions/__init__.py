"""Column-level helpers shared by the operators (pure ``Column -> Column``)."""

from quotemill.functions.json import (
    is_json,
    is_json_null,
    has_key,
    is_json_object,
    strip_space,
    top_level_keys,
)
from quotemill.functions.numbers import (
    epoch_to_timestamp,
    read_double,
    read_volume,
    whole_epoch,
)
from quotemill.functions.time import (
    date_key_to_timestamp,
    hour_start,
    run_stamp_date,
    run_stamp_time,
    utc_date,
    utc_midnight,
    utc_month,
    utc_year,
)

__all__ = [
    "date_key_to_timestamp",
    "epoch_to_timestamp",
    "hour_start",
    "has_key",
    "is_json",
    "is_json_null",
    "is_json_object",
    "read_double",
    "read_volume",
    "run_stamp_date",
    "run_stamp_time",
    "strip_space",
    "top_level_keys",
    "utc_date",
    "utc_midnight",
    "utc_month",
    "utc_year",
    "whole_epoch",
]
