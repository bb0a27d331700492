"""Session helpers: the shared folder, reliable checkpoints, streaming settings."""

from __future__ import annotations

from isobar import session


def test_streaming_settings_fill_only_unset_values(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
        session.configure_streaming(spark)
        assert spark.conf.get(key).endswith("HDFSBackedStateStoreProvider")
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle
        session.configure_streaming(spark, shuffle_partitions=5)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        if before:
            spark.conf.set(key, before)
        else:
            spark.conf.unset(key)


def test_work_dirs_are_fresh_and_below_the_shared_root(spark):
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    root = session.shared_root(spark)
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    stable = session.materialize(df)
    assert stable.count() == 100
    assert "LogicalRDD" in stable._jdf.queryExecution().optimizedPlan().toString()
