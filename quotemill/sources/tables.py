"""Access to the Parquet tables of a data folder (``<root>/<name>.parquet``)."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data folder; Spark prunes columns and filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
