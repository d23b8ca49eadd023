"""Tests that compare summaries of synthetic readings with hand-calculated values."""

import math

import pytest

from hydroprofile.functions.values import try_cast_double
from hydroprofile.operators import audit, evaluation, statistics, timeseries
from hydroprofile.runtime import small_table
from tests.builders import edge_archive, readings
from tests.comparison import get_physical_plan, collect_rows

SURFACE = "Surface (<100)"
DEEP = "Deep (500-1000)"


@pytest.fixture(scope="module")
def two_places(spark):
    """Return readings for one warm and one cold location.

    The warm location is measured in two Januaries and a July, the cold one only in the later
    January. Edge cases include one deep reading and one malformed date.
    """
    rows = [
        ("2010-01-05", 1, 50, 19),
        ("2010-01-20", 1, 50, 21),
        ("2015-07-01", 1, 50, 21.65),
        ("2020-01-09", 1, 50, 23),
        ("2020-01-09", 61, 50, 5),
        ("2020-01-09", 61, 600, 2),
        ("2020/01/09", 1, 50, 99),
    ]
    measures = [(latitude, -1, pressure, temp) for _, latitude, pressure, temp in rows]
    return readings(spark, measures, [row[0] for row in rows])


def assert_rows(df, *expected):
    assert sorted(collect_rows(df)) == [pytest.approx(row) for row in expected]


def test_seasonal_cycle_aggregates_readings_across_years(two_places):
    # January's surface values are 19, 21, 23 and 5, which deviate from the mean by 2, 4, 6 and 12.
    assert_rows(
        timeseries.seasonal_cycle(two_places),
        (DEEP, 1, 1, 1, 2, None),
        (SURFACE, 1, 4, 2, 17, math.sqrt(200 / 3)),
        (SURFACE, 7, 1, 1, 21.65, None),
    )


def test_anomalies_show_warming_even_when_raw_mean_decreases(two_places):
    # The January surface baseline is 21 for the warm location and 5 for the cold one.
    assert_rows(
        timeseries.monthly_anomalies(two_places),
        ("2010-01", SURFACE, 2, 20, 21, -1),
        ("2015-07", SURFACE, 1, 21.65, 21.65, 0),
        ("2020-01", DEEP, 1, 2, 2, 0),
        ("2020-01", SURFACE, 2, 14, 13, 1),
    )


def test_trend_is_fitted_to_monthly_means_and_requires_two_months(two_places):
    assert_rows(
        timeseries.temperature_trends(two_places),
        (0, -1, SURFACE, 4, 3, 3),
        (6, -1, DEEP, 1, 1, None),
        (6, -1, SURFACE, 1, 1, None),
    )


def test_residuals_are_positive_when_model_underpredicts(two_places):
    scored_df = two_places.filter("time LIKE '____-01%'").selectExpr(
        "*", "20D AS prediction"
    )
    assert_rows(
        evaluation.residual_map(scored_df),
        (0, -1, SURFACE, 3, 1, math.sqrt(11 / 3)),
        (12, -1, DEEP, 1, -18, 18),
        (12, -1, SURFACE, 1, -15, 15),
    )


def test_duplicates_must_match_on_time_and_all_measures(spark):
    measures = [(1, 2, 3, 5), (1, 2, 3, 4), (1, 2, 3, 4), (1, 2, 3, 4), (1, 2, 3, 4)]
    df = readings(spark, measures, ["a", "b", "a", "a", "a"])
    assert collect_rows(audit.find_duplicate_readings(df)) == [(2, "a", 1, 2, 3, 4, 3)]


def test_quality_summary_counts_rows_per_float_after_each_cleaning_step(spark):
    raw_df = edge_archive(spark).selectExpr(
        "*", "IF(obs_id < 6, '901', NULL) AS platform_number"
    )
    assert set(collect_rows(audit.quality_summary(raw_df))) == {
        ("901", 5, 5, 5, 1),
        (None, 10, 6, 2, 0.2),
    }


def test_qc_passes_only_when_both_flags_are_exactly_one(spark):
    assert set(collect_rows(audit.flag_counts(edge_archive(spark)))) == {
        ("1", "1", 11, True),
        ("4", "1", 1, False),
        ("1", "1.0", 1, False),
        (None, "1", 1, False),
        (None, None, 1, False),
    }


def test_try_cast_double_does_not_parse_units_as_type_suffixes(spark):
    cases = {
        "54.5F": None,
        "5.d ": None,
        "54.5 ": 54.5,
        "5.": 5,
        "-INF": -math.inf,
        "1e1": 10,
    }
    text_df = small_table(spark, zip(cases), "text string")
    assert dict(collect_rows(text_df.select("text", try_cast_double("text")))) == cases


def test_try_cast_double_returns_null_for_hexadecimal_strings(spark):
    text_df = small_table(spark, zip(["0x1p3", " -0X.8P1", "0x10"]), "text string")
    assert collect_rows(text_df.select(try_cast_double("text"))) == [(None,)] * 3


@pytest.fixture(scope="module")
def crowded_month(spark):
    """Return 90,000 readings from 30,000 profiles in a single month.

    The temperature is 30,000 for a third of the rows and equals the row ID for the rest.
    """
    return spark.range(90_000).selectExpr(
        "concat('2020-01-', id % 30000) AS time",
        "IF(id < 3000, string(id), NULL) AS platform_number",
        "double(id % 100) AS latitude",
        "double(id % 10000 DIV 100) AS longitude",
        "50D AS pres_adjusted",
        "double(IF(id BETWEEN 30000 AND 59999, 30000, id)) AS temp_adjusted",
    )


def test_large_coverage_counts_are_within_tolerance_and_use_one_shuffle(crowded_month):
    coverage_df = timeseries.monthly_coverage(crowded_month)
    assert get_physical_plan(coverage_df).count("Exchange (") == 1
    assert coverage_df.first()[1:] == pytest.approx(
        (90_000, 3000, 30_000, 10_000), rel=0.03
    )


def test_approximate_quantiles_stay_within_rank_tolerance_on_skewed_data(crowded_month):
    percentiles = 5, 25, 35, 65, 95
    result = statistics.depth_band_quantiles(
        crowded_month, percentiles, accuracy=100
    ).first()
    assert result[1:] == pytest.approx(
        (90_000, 4500, 22_500, 30_000, 30_000, 85_500), abs=900
    )
    assert result.p35 == result.p65 == 30_000
