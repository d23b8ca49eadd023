"""Tests that streaming results do not depend on batch boundaries, arrival order or restarts."""

from unittest.mock import patch

import pytest

from hydroprofile.plans import streams, timeseries
from hydroprofile.runtime import setting
from hydroprofile.schema import FEED_SCHEMA
from hydroprofile.sources.tables import FEED, stream_table
from hydroprofile.sources.versioned import VersionedTable
from hydroprofile.streaming import readings as jobs
from hydroprofile.streaming.jobs import STATE_PARTITIONS
from tests.builders import (
    generate_edge_case_tables,
    message,
    generate_ocean_measures,
    readings,
    write_part,
    write_tables,
)
from tests.comparison import assert_same_table, collect_rows, run_sql
from tests.faults import crash_after

FEED_JOBS = {
    streams.stream_clean_ingest: streams.CLEAN_MESSAGES_SQL,
    streams.stream_depth_profile: streams.FEED_DEPTH_PROFILE_SQL,
    streams.stream_quality_monitor: streams.DAILY_FEED_QUALITY_SQL,
    streams.stream_score_temperature: streams.SCORED_MESSAGES_SQL,
    streams.stream_water_type_profile: streams.FEED_WATER_TYPE_PROFILE_SQL,
}
ALL_JOBS = FEED_JOBS | {streams.stream_monthly_series: timeseries.MONTHLY_SERIES_SQL}


def name(job):
    return job.__name__


@pytest.mark.parametrize("job", ALL_JOBS, ids=name)
def test_job_resumes_without_losing_or_duplicating_rows(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    source_table = "reading_feed" if job in FEED_JOBS else "float_readings"
    rows = tables.pop(source_table)
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")
    for batch in (rows[1::2], rows[::2]):
        write_part(data_dir, source_table, batch)
        assert_same_table(
            job(spark, data_dir, output_dir), run_sql(ALL_JOBS[job], data_dir)
        )
    assert_same_table(
        job(spark, data_dir, output_dir), run_sql(ALL_JOBS[job], data_dir)
    )


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    """Write partitioned copies of the input tables and return their directory.

    The archive and feed are partitioned by a column that no stream reads. The feed is also
    partitioned by its temperature QC flag.
    """
    data_dir = tmp_path_factory.mktemp("partitioned")
    layouts = {
        "float_readings": ["load"],
        FEED: ["load", "temp_adjusted_qc"],
        "water_types": [],
    }
    for table, partition_columns in layouts.items():
        source_df = spark.read.parquet(f"{awkward_dir}/{table}.parquet")
        output_df = source_df.selectExpr(
            "*", "pmod(hash(latitude), 2) AS load"
        ).coalesce(1)
        output_df.write.partitionBy(*partition_columns).parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", ALL_JOBS, ids=name)
def test_results_do_not_depend_on_input_partitioning(
    spark, awkward_dir, partitioned_dir, job
):
    assert_same_table(job(spark, partitioned_dir), run_sql(ALL_JOBS[job], awkward_dir))


@pytest.mark.parametrize(
    "job, writes",
    [
        (streams.stream_quality_monitor, 1),
        (streams.stream_depth_profile, 1),
        (streams.stream_water_type_profile, 3),
    ],
)
def test_batch_replay_after_crashes_is_idempotent(
    spark, awkward_dir, tmp_path, job, writes
):
    for _ in range(writes):
        with crash_after(VersionedTable, "write"):
            job(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        job(spark, awkward_dir, str(tmp_path)), run_sql(ALL_JOBS[job], awkward_dir)
    )


def test_depth_profile_is_readable_while_streaming_and_applies_corrections(
    spark, tmp_path
):
    write_part(tmp_path, FEED, [message(1, 1, 5, "10"), message(2, 2, 5, "20")])
    feed = stream_table(spark, str(tmp_path), FEED, FEED_SCHEMA)
    job = jobs.DepthProfileJob(feed, str(tmp_path / "job"))
    assert job.read().isEmpty()
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_rows(job.read()) == [("Surface (<100)", 15, 2)]
        update = message(3, 1, 6, "4", pressure="1000")
        retraction = message(4, 2, 6, "20", flag="4")
        write_part(tmp_path, FEED, [update, retraction, message(5, 1, 1, "99")])
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_rows(job.read()) == [("Very Deep (>1000)", 4, 1)]
    finally:
        query.stop()


def test_scoring_reuses_original_model_after_restart(spark, tmp_path):
    def append_and_score(message_id, archive):
        write_part(tmp_path, FEED, [message(message_id, 1, 1, "10")])
        feed = stream_table(spark, str(tmp_path), FEED, FEED_SCHEMA)
        return jobs.scoring_job(
            feed, readings(spark, archive), str(tmp_path / "job")
        ).catch_up()

    append_and_score(1, generate_ocean_measures(20))
    first_row, second_row = append_and_score(
        2, generate_ocean_measures(20) + 100
    ).collect()
    assert first_row.prediction == second_row.prediction


def test_deduplicates_redeliveries_before_and_after_id_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hydroprofile.streaming.jobs.BATCHES_PER_BITMAP", 3)
    batches = [[1, 1, -70], [2, 1], [], [3, 2], [4, -70], [5, 1, 2, 3, 4, 2**62]]
    for message_ids in batches:
        write_part(
            tmp_path,
            FEED,
            [message(message_id, 1, 1, "10") for message_id in message_ids],
        )
    feed = stream_table(spark, str(tmp_path), FEED, FEED_SCHEMA, batch_bytes=1)
    job = jobs.clean_ingest_job(feed, str(tmp_path / "job"))
    stored_ids = sorted(row.message_id for row in job.catch_up().collect())
    assert job.batches.latest() == len(batches) - 1
    assert stored_ids == [-70, 1, 2, 3, 4, 5, 2**62]


def test_state_partition_count_is_independent_of_session_config(
    spark, awkward_dir, tmp_path
):
    with setting(spark, "spark.sql.shuffle.partitions", 5000):
        with patch.object(
            type(spark.conf), "set", side_effect=AssertionError("a setting changed")
        ):
            streams.stream_quality_monitor(spark, awkward_dir, str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert len(list(tmp_path.glob("*/checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS
