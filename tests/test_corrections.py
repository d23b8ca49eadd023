"""Tests for upserting the correction feed and incrementally refreshing stored means."""

import math
import re

import pytest

from hydroprofile.functions.keys import year_month
from hydroprofile.operators import corrections, membership
from hydroprofile.operators.corrections import CorrectedTable, RunningMeans
from hydroprofile.operators.membership import IdSet
from hydroprofile.plans import corrections as jobs
from hydroprofile.plans.inputs import raw_archive
from hydroprofile.runtime import setting, small_table
from hydroprofile.schema import ARCHIVE_SCHEMA, FEED_SCHEMA
from hydroprofile.sources.versioned import VersionedTable
from tests.builders import generate_edge_case_tables, message
from tests.comparison import assert_same_table, get_physical_plan, collect_rows, run_sql
from tests.faults import crash_after


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with readings 0 and 1 in January (10, 20 degrees) and 2 in February (30)."""
    values = enumerate([("2020-01", "10"), ("2020-01", "20"), ("2020-02", "30")])
    rows = [
        (obs_id, month, "0", "0", "0", temp, "1", "1")
        for obs_id, (month, temp) in values
    ]
    return CorrectedTable(
        spark, str(tmp_path / "table"), small_table(spark, rows, ARCHIVE_SCHEMA)
    )


def merge(table, *messages):
    table.merge(small_table(table.spark, messages, FEED_SCHEMA))


def read_temperatures_by_id(table):
    return dict(collect_rows(table.read().select("obs_id", "temp_adjusted")))


def test_stale_messages_are_ignored_after_snapshot(table):
    merge(
        table,
        message(5, 0, 9, "11"),
        message(6, 1, 9, "21", flag="4"),
        message(7, 8, 9, "x"),
    )
    table.store_copy()
    merge(table, message(8, 0, 2, "12"), message(9, 1, 2, "22"), message(4, 8, 9, "82"))
    assert read_temperatures_by_id(table) == {0: 11, 2: 30}
    merge(table, message(10, 1, 9, "23"), message(11, 8, 10, "83"))
    assert read_temperatures_by_id(table) == {0: 11, 1: 23, 2: 30, 8: 83}


def test_running_means_handle_group_changes_and_recover_from_extreme_values(
    table, tmp_path
):
    series = RunningMeans(table, str(tmp_path / "series"), "year_month", year_month())

    def refresh_and_collect():
        series.refresh()
        return sorted(collect_rows(series.read()))

    assert refresh_and_collect() == [("2020-01", 2, 15), ("2020-02", 1, 30)]
    merge(table, message(1, 0, 1, "Infinity"), message(2, 2, 1, "1e300"))
    assert refresh_and_collect() == [("2020-01", 3, math.inf)]
    merge(table, message(3, 0, 2, "0.5"))
    merge(table, message(4, 2, 2, "7", time="2020-03"))
    assert (
        refresh_and_collect()
        == refresh_and_collect()
        == [("2020-01", 2, 10.25), ("2020-03", 1, 7)]
    )


@pytest.mark.parametrize("max_pending", [0.2, 100])
def test_incremental_merges_match_single_batch_merge(
    spark, awkward_dir, tmp_path, monkeypatch, max_pending
):
    monkeypatch.setattr(corrections, "MAX_PENDING_SHARE", max_pending)
    target = CorrectedTable(spark, str(tmp_path), raw_archive(spark, awkward_dir))
    feed = generate_edge_case_tables()["reading_feed"]
    for batch_index in range(3):
        merge(target, *feed[batch_index::3])
    assert_same_table(target.read(), run_sql(jobs.UPSERT_CORRECTIONS_SQL, awkward_dir))


@pytest.mark.parametrize("from_copy", [False, True])
def test_small_merge_pushes_down_id_range_filters(
    spark, awkward_dir, tmp_path, from_copy
):
    target = CorrectedTable(spark, str(tmp_path), raw_archive(spark, awkward_dir))
    if from_copy:
        target.store_copy()
    merge(target, message(1, 650, 1, "10"), message(2, 6250, 1, "10"))
    with setting(spark, "spark.sql.maxMetadataStringLength", 5000):
        pushed_filters = " ".join(
            re.findall(
                "PushedFilters: .*", get_physical_plan(target.differences_since(0))
            )
        )
    for low, high in ((640, 703), (6208, 6271)):
        assert (
            f"GreaterThanOrEqual(obs_id,{low}),LessThanOrEqual(obs_id,{high})"
            in pushed_filters
        )


def test_monthly_refresh_is_idempotent_after_crash(spark, awkward_dir, tmp_path):
    expected = run_sql(jobs.REFRESH_MONTHLY_SERIES_SQL, awkward_dir)
    with crash_after(CorrectedTable, "merge"):
        jobs.refresh_monthly_series(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        jobs.refresh_monthly_series(spark, awkward_dir, str(tmp_path)), expected
    )

    rerun_df = jobs.refresh_monthly_series(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        rerun_df.drop("previous_count"), expected.drop_columns("previous_count")
    )
    merged_df = jobs.upsert_corrections(spark, awkward_dir, str(tmp_path))
    assert_same_table(merged_df, run_sql(jobs.UPSERT_CORRECTIONS_SQL, awkward_dir))


def test_upsert_recovers_from_crash_after_each_write(spark, awkward_dir, tmp_path):
    for _ in range(2):
        with crash_after(VersionedTable, "write"):
            jobs.upsert_corrections(spark, awkward_dir, str(tmp_path))
    jobs.upsert_corrections(spark, awkward_dir, str(tmp_path))
    stored_df = CorrectedTable(spark, str(tmp_path / "readings")).read()
    assert_same_table(stored_df, run_sql(jobs.UPSERT_CORRECTIONS_SQL, awkward_dir))


@pytest.mark.parametrize(
    "limit, join", [(100, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_id_sets_are_exact_and_broadcast_only_when_small(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_WORDS", limit)
    member_ids = [-(2**63), -65, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    non_member_ids = [1 - 2**63, -64, -2, 1, 62, 65, 128, 2**63 - 2]
    id_set = IdSet.of(
        small_table(spark, [(i,) for i in member_ids * 2], "obs_id bigint")
    )
    all_ids_df = small_table(
        spark, [(i,) for i in member_ids + non_member_ids], "obs_id bigint"
    )
    assert (
        sorted(row.obs_id for row in id_set.members(all_ids_df).collect()) == member_ids
    )
    assert (
        sorted(row.obs_id for row in id_set.others(all_ids_df).collect())
        == non_member_ids
    )
    assert join in get_physical_plan(id_set.others(all_ids_df))
