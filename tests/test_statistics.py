"""Tests for descriptive statistics, derived columns and monthly series."""

import math

import numpy as np
import pytest

from hydroprofile.operators import adhoc, derived, statistics, timeseries
from hydroprofile.operators.cleaning import clean
from hydroprofile.plans import features
from hydroprofile.plans import statistics as jobs
from hydroprofile.plans.inputs import clean_archive
from tests.builders import edge_archive, readings
from tests.comparison import collect_rows


@pytest.fixture(scope="module")
def edge(spark):
    return clean(edge_archive(spark), keep=["obs_id"])


def test_depth_profile_sorts_by_depth_and_assigns_boundaries_to_deeper_band(edge):
    assert collect_rows(statistics.depth_profile(edge)) == [
        ("Surface (<100)", 18.0, 2),
        ("Mid (100-500)", 10.5, 2),
        ("Deep (500-1000)", 3.5, 2),
        ("Very Deep (>1000)", -1.0, 1),
    ]


def test_depth_bands_are_configurable(edge):
    profile_df = statistics.depth_profile(edge, edges=[500], labels=["upper", "lower"])
    assert collect_rows(profile_df) == [("upper", 14.25, 4), ("lower", 2.0, 3)]
    with pytest.raises(ValueError):
        derived.with_depth_band(edge, edges=[500, 100], labels=["a", "b", "c"])


def test_monthly_series_is_sorted_and_does_not_fill_gaps(edge):
    series_df = timeseries.monthly_series(edge)
    expected = [("2020-01", 2, 18.0), ("2020-02", 2, 10.5), ("2020-04", 3, 2.0)]
    assert collect_rows(series_df) == expected
    assert collect_rows(timeseries.earliest_months(series_df, 2)) == expected[:2]


def test_temperature_overview(edge):
    assert collect_rows(statistics.temperature_overview(edge)) == [(7, -1.0, 20.0, 9.0)]


def test_temperature_equal_to_mean_is_labelled_zero(edge):
    above_mean_df = derived.label_above_mean(edge).where("label = 1")
    assert sorted(row.obs_id for row in above_mean_df.collect()) == [1, 2, 3]


def test_constant_temperatures_are_all_labelled_zero(spark, constant_dir):
    labelled_df = features.label_above_mean(spark, constant_dir)
    assert collect_rows(labelled_df.select("threshold", "label").distinct()) == [
        (0.1, 0.0)
    ]


def test_correlation_is_null_for_constant_measures(spark, constant_dir):
    pairs = jobs.measure_correlations(spark, constant_dir).collect()
    assert [pair.correlation for pair in pairs] == [None] * 6


def test_single_row_has_null_stddev_and_infinities_propagate(spark):
    def get_temperature_stats(rows):
        return statistics.summary_stats(
            readings(spark, rows), ["temp_adjusted"]
        ).first()

    assert get_temperature_stats([[0, 0, 0, 4]]).stddev is None
    stats = get_temperature_stats([[0, 0, 0, 4], [0, 0, 0, math.inf], [0, 0, 0, 5]])
    assert (stats.mean, stats.max_value) == (math.inf, math.inf)
    assert math.isnan(stats.stddev)


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_band_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    banded_pdf = (
        derived.with_depth_band(clean_archive(spark, data_dir)).toArrow().to_pandas()
    )
    estimates = jobs.depth_band_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4
    for row in estimates:
        values = np.sort(
            banded_pdf.temp_adjusted[banded_pdf.depth_range == row.depth_range]
        )
        assert row.measurement_count == len(values)
        rank_tolerance = 0.001 * len(values) + 1
        for fraction, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), row[2:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - fraction * len(values)).min() <= rank_tolerance


def test_query_readings_runs_ad_hoc_sql(edge):
    statement = "SELECT obs_id FROM mine WHERE year_month = '2020-04' AND depth_range LIKE 'Very%'"
    assert collect_rows(adhoc.query_readings(edge, statement, view="mine")) == [(7,)]
