"""Writers: partitioned Parquet tables replaced one partition at a time.

Every writer uses dynamic partition overwrite, so writing a batch replaces
exactly the partitions present in the batch and leaves all others alone.
A rerun of the same batch therefore rewrites the same partitions with the
same rows, which makes every load safe to repeat after a failure.  Readers
pass the full schema, so partition values come back with their declared
types (a symbol ``0700123`` stays text).
"""

from quotemill.sinks.tables import (
    CURATED_SCHEMA,
    LANDING_SCHEMA,
    QUARANTINE_SCHEMA,
    SUMMARY_SCHEMA,
    read_curated,
    read_landing,
    read_quarantine,
    read_summaries,
    write_curated,
    write_landing,
    write_quarantine,
    write_summaries,
)

__all__ = [
    "CURATED_SCHEMA",
    "LANDING_SCHEMA",
    "QUARANTINE_SCHEMA",
    "SUMMARY_SCHEMA",
    "read_curated",
    "read_landing",
    "read_quarantine",
    "read_summaries",
    "write_curated",
    "write_landing",
    "write_quarantine",
    "write_summaries",
]
