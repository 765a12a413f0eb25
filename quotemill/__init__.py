"""quotemill: a PySpark engine for daily market-data intake and bar curation.

The package turns logged provider answers into validated intake outcomes,
flattens the providers' JSON documents into one typed table of
open/high/low/close/volume bars, and maintains a curated Parquet table
partitioned by symbol, year and month.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's built-in functions;
only the sinks run jobs.
"""

PROVIDERS = ("alpha_vantage", "yahoo", "finnhub")

__all__ = ["PROVIDERS"]
