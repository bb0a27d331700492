"""Summary tables that are replaced on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from isobar.session import materialize


def overwrite_summary(summary: DataFrame, path: str) -> None:
    """Write ``summary`` as Parquet at ``path``, replacing what was there: a rerun adds no rows."""
    summary.write.mode("overwrite").parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A summary folder's current content: the rows stay as read when a later run replaces them."""
    return materialize(spark.read.parquet(path))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder such as the landed observations; one without files has no rows."""
    return spark.read.schema(schema).parquet(path)
