"""Jobs: each reads the project's tables from a data folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; the folder holds ``responses``,
``run_requests``, ``watchlist``, ``landed_files`` and ``curated_bars`` as
Parquet.  Jobs that write (landing, quarantine, summaries, the curated
table) write under the session's shared checkpoint folder and return what
they read back.
"""
