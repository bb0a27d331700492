"""Tables kept in versions: readers see one whole state, the newest or an earlier one.

A version is a folder with the rows that it adds or changes. It counts once Spark
has written its success mark, and only behind all versions before it, so a reader
never sees part of one. The state of a version is each key's latest row up to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.sources.store import path_exists


@dataclass
class VersionedTable:
    """A table below ``path`` with one row for each ``key``; NULL is a value like any other."""

    path: str
    schema: T.StructType
    key: tuple[str, ...]

    def newest(self, spark: SparkSession) -> int:
        """The number of the newest whole version, 0 before the first."""
        version = 0
        while path_exists(spark, f"{self._folder(version + 1)}/_SUCCESS"):
            version += 1
        return version

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def rows(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The rows written up to ``version``, with the ``version`` that wrote each."""
        newest = self.newest(spark)
        last = newest if version is None else version
        if last > newest:
            raise ValueError(f"the newest version is {newest}, not {last}")
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.IntegerType())])
        if not last:
            return spark.createDataFrame([], schema)
        folders = [self._folder(v) for v in range(1, last + 1)]
        return spark.read.schema(schema).option("basePath", self.path).parquet(*folders)

    def latest(self, rows: DataFrame) -> DataFrame:
        """Of ``rows``, the newest of each key."""
        # Column by column: values of a fixed width need no sort, a struct of them does.
        values = [F.max_by(c, "version").alias(c) for c in rows.columns if c not in self.key]
        return rows.groupBy(*self.key).agg(*values).select(*rows.columns)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table's state in ``version``, by default the newest."""
        rows = self.rows(spark, version)
        return (rows if version == 1 else self.latest(rows)).drop("version")

    def publish(self, rows: DataFrame, version: int) -> None:
        """Make ``rows``, one a key, the changes of ``version``; a version that is already there stays as it is."""
        newest = self.newest(rows.sparkSession)
        if version > newest + 1:
            raise ValueError(f"version {version} can't follow version {newest}")
        if version == newest + 1:
            # What an attempt that failed left of this version is replaced.
            rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(version))

    def publish_state(self, rows: DataFrame, version: int) -> None:
        """Make ``rows`` the state of ``version``; only those that are new or changed are written."""
        spark, names = rows.sparkSession, self.schema.fieldNames()
        before = self.rows(spark, min(version - 1, self.newest(spark)))
        given = F.col("version") == version
        both = before.unionByName(rows.select(*names, F.lit(version).alias("version")))
        # One pass over both finds each key's stored and its given values.
        values = [c for c in names if c not in self.key]
        compared = both.groupBy(*self.key).agg(
            F.max(given).alias("__given"),
            F.min(given).alias("__only_given"),
            *[F.max_by(c, F.when(given, F.col("version"))).alias(c) for c in values],
            *[F.max_by(c, F.when(~given, F.col("version"))).alias(f"__stored_{c}") for c in values],
        )
        changed = F.col("__only_given")
        for c in values:
            changed |= ~F.col(c).eqNullSafe(F.col(f"__stored_{c}"))
        self.publish(compared.where(F.col("__given") & changed), version)
