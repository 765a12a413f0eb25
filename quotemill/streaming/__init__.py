"""Structured Streaming versions of the intake, landing and load jobs.

Streams read an append-only folder (the response log or the landing
listing shipped as Parquet files) and keep their results in tables under a
caller-given folder.  Every sink is written with ``foreachBatch`` so that a
micro-batch replays idempotently after a restart: aggregates are kept as a
change log partitioned by batch id (a replayed batch overwrites its own
partition), and tables are rewritten partition by partition.
"""
