"""How the corpus operators run Python on the executors and keep intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    What follows reads files instead of repeating the work, also after an
    executor is lost. The folder stays, since the returned rows are read lazily.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType
) -> DataFrame:
    """``df.mapInArrow``, with the folder this package was imported from on the workers' Python path.

    Workers of one machine then find the package wherever the session was
    started; a cluster gets it with its other Python files.
    """
    environment = df.sparkSession.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if (home := str(Path(__file__).resolve().parents[2])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
    return df.mapInArrow(function, schema)


def struct(**fields: T.DataType) -> T.StructType:
    """A schema of nullable fields."""
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def take_lines_out(docs: DataFrame, numbers: str) -> DataFrame:
    """``docs`` without the lines of ``text`` whose numbers, from 0, are in the array column ``numbers`` (null: none)."""
    left = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains(numbers, number))
    return docs.withColumn("text", F.when(F.col(numbers).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
