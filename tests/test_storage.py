"""Tests for versioned output, shared folders and caching."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error

from hydroprofile import filesystem, runtime
from hydroprofile.plans.charts import export_chart_tables
from hydroprofile.sources import versioned
from hydroprofile.sources.versioned import AppendedTable, VersionedTable
from tests.comparison import collect_rows
from tests.faults import crash_after


def ids(df):
    return sorted(row.id for row in df.collect())


def test_versions_support_snapshot_and_incremental_reads(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path / "odd [name], {really}"))
    assert table.latest() is None
    v1_df = table.write(spark.range(2))
    table.write(v1_df.withColumn("id", col("id") + 10))
    assert table.latest() == 2
    assert (ids(v1_df), ids(table.read())) == ([0, 1], [10, 11])
    assert (ids(table.read_since()), ids(table.read_since(1))) == (
        [0, 1, 10, 11],
        [10, 11],
    )


@pytest.mark.parametrize("compacted_bytes, n_files", [(2**20, 2), (0, 10)])
def test_read_since_avoids_per_batch_metadata_reads(
    spark, tmp_path, monkeypatch, compacted_bytes, n_files
):
    monkeypatch.setattr(versioned, "BATCHES_PER_SPAN", 3)
    monkeypatch.setattr(versioned, "MAX_COMPACTED_BYTES", compacted_bytes)
    for version in range(0, 20, 2):
        AppendedTable(spark, tmp_path).write(
            spark.range(version, version + 1, 1, 1), version
        )
    table = AppendedTable(spark, tmp_path, "id bigint")
    with patch.object(filesystem, "read_json", wraps=filesystem.read_json) as read_json:
        all_batches_df = table.read_since()
    assert (read_json.call_count, len(all_batches_df.inputFiles())) == (2, n_files)
    assert ids(all_batches_df) == list(range(0, 20, 2))
    assert ids(table.read_since(2, up_to=13)) == [4, 6, 8, 10, 12]
    assert (table.has(6), table.has(7), table.latest(up_to=7)) == (True, False, 6)
    with pytest.raises(ValueError, match="already has version 18"):
        table.write(spark.range(1), 18)


def test_direct_parquet_read_returns_only_latest_chart_export(
    spark, awkward_dir, tmp_path
):
    output_dir = f"{tmp_path}/two runs"
    for _ in range(2):
        export_summary = export_chart_tables(spark, awkward_dir, output_dir).collect()
        for chart, n_rows, n_readings in export_summary:
            counts = [
                row.n for row in spark.read.parquet(f"{output_dir}/{chart}").collect()
            ]
            assert (len(counts), sum(counts)) == (n_rows, n_readings)


def test_publish_recovers_from_crash_after_write(spark, tmp_path):
    versioned.publish(str(tmp_path), {"table": spark.range(1)})
    with crash_after(VersionedTable, "write"):
        versioned.publish(str(tmp_path), {"table": spark.range(2)})
    versioned.publish(str(tmp_path), {"table": spark.range(7, 8)})
    assert ids(spark.read.parquet(f"{tmp_path}/table")) == [7]


def test_with_settings_does_not_modify_caller_session(spark):
    key = "spark.sql.shuffle.partitions"
    assert (
        runtime.with_settings(spark.range(1), {key: "77"}).sparkSession.conf.get(key)
        == "77"
    )
    rdd_session = spark.sparkContext.emptyRDD().toDF("id long").sparkSession
    assert spark.conf.get(key) == rdd_session.conf.get(key) != "77"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1))
    with pytest.raises(Exception, match="made up for the test"):
        table.write(
            spark.range(1).select(raise_error("made up for the test").cast("long"))
        )
    assert ids(table.read()) == [0]
    table.write(spark.range(5, 6))
    assert (table.latest(), ids(table.read())) == (2, [5])


def test_write_preserves_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("mine")
    VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    assert notes_path.read_text() == "mine"


def test_write_reorders_and_casts_columns_to_declared_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint, sent timestamp_ntz")
    table.write(spark.sql("SELECT timestamp'2026-01-02 03:04:05' AS sent, 7 AS id"))
    assert collect_rows(table.read()) == [(7, datetime(2026, 1, 2, 3, 4, 5))]


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    empty_df = VersionedTable(
        spark, str(tmp_path), "a bigint, b struct<c string>"
    ).read()
    assert (empty_df.columns, collect_rows(empty_df)) == (["a", "b"], [])
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir, second_dir = (runtime.scratch_folder(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(runtime.shared_folder(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={runtime.CHECKPOINT_SETTING: "hdfs:/shared"}
    )
    assert runtime.shared_folder(session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_persisted_releases_only_caches_it_created(spark):
    uncached_df = spark.range(3)
    cached_df = spark.range(4).persist()
    with runtime.persisted(uncached_df), runtime.persisted(cached_df):
        assert uncached_df.storageLevel.useMemory
    assert not uncached_df.storageLevel.useMemory
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_in_parallel(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
