"""The serving store: the window tables the live jobs append to and the dashboard reads.

Two backends share one interface, ``append(batch, batch_id)`` and ``read(...)``:

- ``JdbcStore``: a database table through Spark's JDBC source and sink. Address
  and credentials are parameters and never enter a DataFrame.
- ``TableStore``: a Parquet folder, for lakes and for running without a database.

With ``key`` set, an append is idempotent: rows whose key is already stored are
skipped, so a micro-batch delivered again after a failure adds nothing. The
check reads only the stored keys inside the batch's ``window_start`` range,
which Parquet row-group statistics or the database index prune.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_COLUMN = "window_start"


def _null_safe_keys(df: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    # Equi-join columns that treat NULL as one value (a NULL city is a key).
    cols: dict[str, Column] = {}
    names: list[str] = []
    for k in key:
        cols[f"__{k}_null"] = F.col(k).isNull()
        cols[f"__{k}_val"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
        names += [f"__{k}_null", f"__{k}_val"]
    return df.withColumns(cols), names


def rows_not_stored(batch: DataFrame, stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows of ``batch`` whose key is not in ``stored`` (NULL matching NULL), one per key."""
    # Microseconds since 1970 mean the same on the driver as in Spark, in every time zone.
    micros = F.unix_micros(TIME_COLUMN)
    bounds = batch.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        if TIME_COLUMN in key:
            return batch.dropDuplicates(list(key))
        candidates = stored
    else:
        candidates = stored.where(F.col(TIME_COLUMN).between(*(F.timestamp_micros(F.lit(b)) for b in bounds)))
    known = candidates.select(*key, F.lit(True).alias("__stored"))
    both = batch.withColumn("__stored", F.lit(False)).unionByName(known, allowMissingColumns=True)
    # One shuffle finds repeated and stored keys alike.
    values = [F.max_by(c, ~F.col("__stored")).alias(c) for c in batch.columns if c not in key]
    found = both.groupBy(*key).agg(F.max("__stored").alias("__stored"), *values)
    return found.where(~F.col("__stored")).select(*batch.columns)


def split_predicates(
    column: str, lower: datetime, upper: datetime, parts: int
) -> list[str]:
    """SQL predicates that cut ``column`` into ``parts`` ranges covering every row once.

    The first range also takes NULL and everything below ``lower``; the last
    takes everything from its start on; inner bounds are half-open.
    """
    if parts <= 1:
        return ["1 = 1"]
    step = (upper - lower) / parts
    bounds = [lower + step * i for i in range(1, parts)]
    lits = [f"TIMESTAMP '{b.strftime('%Y-%m-%d %H:%M:%S.%f')}'" for b in bounds]
    preds = [f"{column} < {lits[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(lits, lits[1:])]
    preds.append(f"{column} >= {lits[-1]}")
    return preds


def path_exists(spark: SparkSession, path: str) -> bool:
    """True for a file or folder that Spark's file systems can see."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


@dataclass
class TableStore:
    """A serving table kept as a Parquet folder at ``path``.

    A stateful stream hands closed windows over in as many partitions as it
    shuffles to. Appends are rebalanced, so the size of a batch sets the number
    of its files, and the stateful stage upstream keeps its full parallelism.

    Corrections are appended to a folder of their own with a growing revision, so
    nothing that is being read is rewritten. Every read takes a key's latest
    correction in place of its stored row, and adds the corrections of keys that
    were never stored.
    """

    path: str
    schema: T.StructType
    key: tuple[str, ...] | None = None

    def read(
        self,
        spark: SparkSession,
        split: tuple[datetime, datetime, int] | None = None,
    ) -> DataFrame:
        """Every stored row, none before the first append.

        ``split`` is for databases: Spark already reads a Parquet folder in parallel.
        """
        if not self.exists(spark):
            stored = spark.createDataFrame([], self.schema)
        else:
            stored = spark.read.schema(self.schema).parquet(self.path)
        if not path_exists(spark, self.corrections_path):
            return stored
        if not self.key:
            raise ValueError(f"{self.path} has corrections; name its key to read them")
        row = F.struct(*self.schema.fieldNames())
        revised = self._corrections(spark).groupBy(*self.key).agg(F.max_by(row, "revision").alias("row"))
        latest = revised.select("row.*")
        left, names = _null_safe_keys(stored, self.key)
        right, _ = _null_safe_keys(latest, self.key)
        kept = left.join(right.select(*names), names, "left_anti").select(*self.schema.fieldNames())
        return kept.unionByName(latest)

    @property
    def corrections_path(self) -> str:
        """Where the corrections are, beside the table."""
        return f"{self.path}-corrections"

    def _corrections(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("revision", T.LongType())])
        return spark.read.schema(schema).parquet(self.corrections_path)

    def correct(self, rows: DataFrame) -> None:
        """Replace the stored rows that have the keys of ``rows``, or add them; no rows write nothing."""
        if not self.key:
            raise ValueError("only a table with a key can be corrected")
        if rows.isEmpty():
            return
        spark, last = rows.sparkSession, None
        if path_exists(spark, self.corrections_path):
            last = self._corrections(spark).agg(F.max("revision")).first()[0]
        revised = rows.select(*self.schema.fieldNames(), F.lit((last or 0) + 1).cast("long").alias("revision"))
        revised.hint("rebalance").write.mode("append").parquet(self.corrections_path)

    def exists(self, spark: SparkSession) -> bool:
        """True once anything has been appended."""
        return path_exists(spark, self.path)

    def append(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Append ``batch``; with a key, skip the rows whose key is already stored."""
        batch = batch.select(*self.schema.fieldNames())
        spark = batch.sparkSession
        if self.key and self.exists(spark):
            batch.persist()
            try:
                rows = rows_not_stored(batch, self.read(spark), self.key)
                rows.hint("rebalance").write.mode("append").parquet(self.path)
            finally:
                batch.unpersist()
        else:
            rows = batch.dropDuplicates(list(self.key)) if self.key else batch
            rows.hint("rebalance").write.mode("append").parquet(self.path)

    def as_batch_writer(self):
        """A ``foreachBatch`` function that appends each micro-batch here."""
        return lambda df, batch_id: self.append(df, batch_id)


@dataclass
class JdbcStore:
    """A serving table in a database reached through JDBC.

    ``max_connections`` bounds how many connections one append opens (one per
    partition written).
    """

    url: str
    table: str
    schema: T.StructType
    properties: dict[str, str] = field(default_factory=dict)
    key: tuple[str, ...] | None = None
    max_connections: int = 8

    def read(
        self,
        spark: SparkSession,
        split: tuple[datetime, datetime, int] | None = None,
    ) -> DataFrame:
        """Every stored row; ``split=(lower, upper, parts)`` reads ranges of ``window_start`` in parallel."""
        if split is None:
            table = spark.read.jdbc(self.url, self.table, properties=self.properties)
        else:
            preds = split_predicates(TIME_COLUMN, *split)
            table = spark.read.jdbc(self.url, self.table, predicates=preds, properties=self.properties)
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def append(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Append ``batch``; with a key, skip the rows whose key is already stored."""
        batch = batch.select(*self.schema.fieldNames())
        if self.key:
            batch.persist()
            try:
                rows = rows_not_stored(batch, self.read(batch.sparkSession), self.key)
                self._write(rows)
            finally:
                batch.unpersist()
        else:
            self._write(batch)

    def _write(self, rows: DataFrame) -> None:
        rows.repartition(self.max_connections).write.mode("append").jdbc(
            self.url, self.table, properties=self.properties
        )

    def as_batch_writer(self):
        """A ``foreachBatch`` function that appends each micro-batch here."""
        return lambda df, batch_id: self.append(df, batch_id)


Store = TableStore | JdbcStore
