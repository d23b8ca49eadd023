"""Tests for cleaning and auditing raw readings. The corrupted values are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, lit

from hydroprofile.operators import audit, cleaning
from hydroprofile.plans import quality, sampling
from hydroprofile.plans.inputs import raw_archive
from hydroprofile.runtime import setting, small_table
from hydroprofile.schema import CORE, FLAGS, ID
from tests.builders import edge_archive
from tests.comparison import assert_same_table, collect_rows


def ids(df):
    return sorted(row[ID] for row in df.select(ID).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_coerce_numeric_parses_numbers_and_nulls_invalid_strings(spark, ansi):
    numbers = {
        " 1.5\t": 1.5,
        "+2": 2.0,
        "9954E-1": 995.4,
        "-inf": -math.inf,
        "+Infinity": math.inf,
    }
    expected = numbers | dict.fromkeys(["", " ", "abc", "1,5", "−1", "5 °C", "٣", None])
    raw_df = small_table(
        spark, [(t, t) for t in [*expected, "nAn"]], "raw string, x string"
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        actual = dict(collect_rows(cleaning.coerce_numeric(raw_df, ["x"])))
    assert math.isnan(actual.pop("nAn"))
    assert actual == expected


def test_coerce_numeric_preserves_column_order_and_special_characters(spark):
    raw_df = edge_archive(spark).withColumn("sensor.id (`raw`)", lit("x"))
    assert cleaning.coerce_numeric(raw_df).columns == raw_df.columns


def test_each_cleaning_step_drops_expected_rows(spark):
    filtered_df = cleaning.filter_quality(edge_archive(spark))
    assert ids(filtered_df) == list(range(1, 12))
    typed_df = cleaning.coerce_numeric(cleaning.select_core(filtered_df, keep=[ID]))
    assert typed_df.columns == [ID, *CORE]
    assert ids(cleaning.drop_incomplete(typed_df)) == list(range(1, 8))


@pytest.mark.parametrize("flag", FLAGS)
def test_quality_filter_is_skipped_and_logged_when_flag_column_is_missing(
    spark, caplog, flag
):
    flagged_df = edge_archive(spark)
    for raw_df in (
        flagged_df.drop(flag),
        flagged_df.withColumnRenamed(flag, flag.upper()),
    ):
        caplog.clear()
        assert ids(cleaning.clean(raw_df, keep=[ID])) == [*range(1, 8), 12, 13, 14]
        assert "Quality filter skipped" in caplog.text


def test_quality_filter_supports_integer_flags_and_custom_accepted_values(spark):
    raw_df = edge_archive(spark).withColumn(FLAGS[0], col(FLAGS[0]).cast("int"))
    assert ids(cleaning.filter_quality(raw_df, accept=["1", "4"])) == list(range(1, 13))


@pytest.mark.parametrize("column", CORE)
def test_clean_raises_on_missing_required_column(spark, column):
    with pytest.raises(ValueError, match=column):
        cleaning.clean(edge_archive(spark).drop(column))


def test_clean_is_idempotent(spark, awkward_dir):
    clean_df = quality.clean_readings(spark, awkward_dir)
    assert_same_table(cleaning.clean(clean_df, keep=[ID]), clean_df)


def test_clean_readings_is_registered_in_catalog(spark, awkward_dir):
    clean_df = quality.clean_readings(spark, awkward_dir)
    assert_same_table(spark.table("clean_readings"), clean_df)


@pytest.mark.parametrize("finite", [False, True])
def test_is_clean_predicate_matches_clean(spark, awkward_dir, finite):
    raw_df = raw_archive(spark, awkward_dir)
    assert ids(raw_df.filter(cleaning.is_clean(raw_df, finite))) == ids(
        cleaning.clean(raw_df, [ID], finite)
    )


def test_missing_and_nan_counts(spark):
    raw_df = edge_archive(spark)
    assert collect_rows(audit.missing_counts(raw_df)) == [(1, 0, 0, 0)]
    assert collect_rows(audit.nan_counts(cleaning.coerce_numeric(raw_df))) == [
        (0, 0, 0, 1)
    ]
    assert ("pres_adjusted", 15, 0, 0, 13, 2) in collect_rows(
        audit.audit_measures(raw_df)
    )


def test_rejected_rows_report_first_failed_check(spark):
    assert sorted(collect_rows(audit.rejected_readings(edge_archive(spark)))) == [
        (8, "time", "missing", None),
        (9, "latitude", "missing", ""),
        (10, "temp_adjusted", "nan", "NaN"),
        (11, "pres_adjusted", "unparseable", "abc"),
        (12, "pres_adjusted_qc", "flag", "4"),
        (13, "temp_adjusted_qc", "flag", "1.0"),
        (14, "pres_adjusted_qc", "flag", None),
        (15, "pres_adjusted_qc", "flag", None),
    ]


def test_every_row_is_either_clean_or_rejected(spark, awkward_dir):
    clean_ids = ids(quality.clean_readings(spark, awkward_dir))
    rejected_ids = ids(quality.rejected_readings(spark, awkward_dir))
    assert sorted(clean_ids + rejected_ids) == ids(raw_archive(spark, awkward_dir))


def test_stage_counts_match_actual_row_counts(spark, larger_dir):
    raw_df = raw_archive(spark, larger_dir)
    split_df = sampling.split_train_test(spark, larger_dir)
    counts = quality.stage_counts(spark, larger_dir).first()
    assert counts.asDict() == {
        "n_raw": raw_df.count(),
        "n_quality": cleaning.filter_quality(raw_df).count(),
        "n_clean": split_df.count(),
        "n_train": split_df.filter("split = 'train'").count(),
        "n_test": split_df.filter("split = 'test'").count(),
        "n_sample": sampling.sample_to_size(spark, larger_dir).count(),
    }
    assert counts.n_sample < counts.n_clean


def test_stage_counts_are_zero_for_empty_input(spark, empty_dir):
    assert collect_rows(quality.stage_counts(spark, empty_dir)) == [(0,) * 6]
