"""Readers: the project's tables and the landing folder listing."""

from quotemill.sources.landing import (
    checkpoint_files,
    checkpoint_per_symbol,
    data_files,
    dated_paths,
    error_files,
    read_landing_folder,
)
from quotemill.sources.tables import read_table

__all__ = [
    "checkpoint_files",
    "checkpoint_per_symbol",
    "data_files",
    "dated_paths",
    "error_files",
    "read_landing_folder",
    "read_table",
]
