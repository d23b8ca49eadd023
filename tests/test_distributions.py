"""Tests for running totals, exact quantiles, histograms, density estimates and chart tables."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hydroprofile.operators import charts, distributions, ranking
from hydroprofile.operators.timeseries import monthly_series
from hydroprofile.plans import charts as jobs
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.runtime import setting, small_table
from hydroprofile.sources.versioned import read_published
from tests import brute_force
from tests.comparison import assert_same_table, matrix, collect_rows

_rng = np.random.default_rng(3)
DISTRIBUTIONS = {
    "two humps": np.concatenate([_rng.normal(4, 1, 2000), _rng.normal(20, 4, 900)]),
    "one value in three": np.concatenate(
        [_rng.normal(9, 5, 2000), np.full(1000, 3.25)]
    ),
    "far outliers": np.concatenate([_rng.normal(9, 5, 3000), [-9999.0, 99999.0]]),
    "no spread in the middle": np.array([1.0, *[5.0] * 30, 9.0]),
    "two rows": np.array([-0.5, 0.25]),
}


def make_temperature_df(spark, values):
    return small_table(
        spark, [(float(value),) for value in values], "temp_adjusted double"
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.integers(-20, 20).map(lambda v: v / 4), min_size=1, max_size=200)
)
def test_running_totals_and_quantiles_are_correct_across_partitions(spark, values):
    counts_df = distributions.value_counts(make_temperature_df(spark, values))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        ranked_df, totals = ranking.with_running_totals(counts_df, "value", ["n"])
    assert totals == {"n": len(values)}
    assert all(
        row.n_below == sum(v < row.value for v in values) for row in ranked_df.collect()
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = ranking.exact_quantiles(ranked_df, len(values), probabilities)
    assert actual == pytest.approx(np.quantile(values, probabilities))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_histogram_matches_numpy(spark, shape):
    values = DISTRIBUTIONS[shape]
    bins_per_rule = [
        len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("sturges", "fd")
    ]
    counts, edges = np.histogram(
        values, min(max(bins_per_rule), distributions.MAX_BINS)
    )
    histogram_df = distributions.temperature_histogram(
        make_temperature_df(spark, values)
    )
    expected = np.column_stack([np.arange(len(counts)), edges[:-1], edges[1:], counts])
    np.testing.assert_allclose(collect_rows(histogram_df), expected, atol=1e-9)


def test_histogram_accepts_custom_bin_count(spark):
    histogram_df = distributions.temperature_histogram(
        make_temperature_df(spark, [0, 0.5, 3]), bins=3
    )
    assert collect_rows(histogram_df) == [
        (0, 0.0, 1.0, 2),
        (1, 1.0, 2.0, 0),
        (2, 2.0, 3.0, 1),
    ]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_density_matches_brute_force_kde(spark, shape):
    values = DISTRIBUTIONS[shape]
    density_df = distributions.temperature_density(make_temperature_df(spark, values))
    x, bandwidth, density = matrix(
        density_df, "x", "bandwidth", "density", order_by="point"
    ).T
    np.testing.assert_allclose(
        x, np.linspace(values.min(), values.max(), 200), atol=1e-9
    )
    np.testing.assert_allclose(bandwidth, values.std(ddof=1) * len(values) ** -0.2)
    expected = brute_force.kernel_density(values, x, bandwidth[0])
    np.testing.assert_allclose(density, expected, atol=2e-4 * expected.max())


def test_density_is_accurate_when_bandwidth_is_far_below_grid_spacing(spark):
    values = DISTRIBUTIONS["two humps"]
    density_df = distributions.temperature_density(
        make_temperature_df(spark, values), 12, bandwidth=0.01
    )
    x, density = matrix(density_df, "x", "density", order_by="point").T
    expected = brute_force.kernel_density(values, x, 0.01)
    np.testing.assert_allclose(density, expected, atol=2e-4 * expected.max())


def test_constant_temperature_has_single_bin_and_null_density(spark, constant_dir):
    assert collect_rows(jobs.temperature_histogram(spark, constant_dir)) == [
        (0, 0.1, 0.1, 30)
    ]
    density = collect_rows(jobs.temperature_density(spark, constant_dir))
    assert density == [(point, 0.1, None, None) for point in range(200)]


def test_density_is_empty_for_empty_input(spark, empty_dir):
    assert jobs.temperature_density(spark, empty_dir).isEmpty()


def test_chart_export_overwrites_previous_run_and_matches_individual_charts(
    spark, constant_dir, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "not" / "yet" / "there")
    jobs.export_chart_tables(spark, constant_dir, output_dir)
    jobs.export_chart_tables(spark, awkward_dir, output_dir)
    df = finite_archive(spark, awkward_dir)
    expected_tables = {
        "temp_distribution": distributions.temperature_histogram(df),
        "temp_distribution_density": distributions.temperature_density(df),
        "pressure_temp_relationship": charts.pressure_temperature_grid(df),
        "geo_distribution": charts.geographic_grid(df),
        "temp_time_series": monthly_series(df).withColumnRenamed(
            "measurement_count", "n"
        ),
    }
    for name, expected in expected_tables.items():
        assert_same_table(read_published(spark, output_dir, name), expected)
