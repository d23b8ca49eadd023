"""Tests for vertical profile operators, using small synthetic profiles."""

import math

import numpy as np
import pytest

from hydroprofile.operators import heat, profiles
from tests.builders import readings
from tests.comparison import collect_rows


def make_profile(spark, *points):
    """Build one profile from (pressure, temperature) pairs, assigning IDs in input order."""
    return readings(spark, [(10, 20, *point) for point in points])


def values(df):
    return sorted(collect_rows(df.drop("time", "latitude", "longitude")))


def test_summary_breaks_min_and_max_pressure_ties_by_lowest_id(spark):
    df = make_profile(spark, (900, 4), (5, 20), (900, 6), (5, 22), (100, 8))
    assert values(profiles.profile_summary(df)) == [(5, 5, 900, 20, 4, 12)]


def test_levels_are_interpolated_across_gaps_but_never_extrapolated(spark):
    df = make_profile(spark, (15, 20), (12, 99), (55, 12), (55, 0), (75, 11))
    assert values(profiles.at_standard_levels(df)) == [
        (20, 19),
        (30, 17),
        (50, 13),
        (75, 11),
    ]


def test_exact_level_match_uses_measured_temperature(spark):
    df = make_profile(spark, (10, 20), (11, 19), (20, 15), (21, 14))
    assert values(profiles.at_standard_levels(df)) == [(10, 20), (20, 15)]


def test_thermocline_is_shallowest_interval_with_steepest_gradient(spark):
    df = make_profile(spark, (0, 20.1), (50, 20), (200, 9.9), (1000, 4))
    assert values(profiles.thermoclines(df)) == [(50, 75, pytest.approx(10.1 / 150))]


def test_no_thermocline_when_temperature_never_decreases_with_depth(spark):
    assert profiles.thermoclines(
        make_profile(spark, (0, -1.7), (100, -1.7), (500, 1))
    ).isEmpty()


def test_spike_detection_checks_both_neighbours_with_lower_threshold_at_depth(spark):
    steep_gradient = (0, 25), (50, 24), (60, 12), (70, 11.5)
    spike_segment = (
        (100, 15),
        (200, 11),
        (300, 2),
        (400, 9),
        (600, 8),
        (700, 11),
        (800, 7),
        (900, 6.5),
    )
    spikes_df = profiles.temperature_spikes(
        make_profile(spark, *steep_gradient, *spike_segment)
    )
    assert values(spikes_df) == [(6, 300, 2, 7), (9, 700, 11, 3)]


@pytest.mark.parametrize("block_dbar", [1, 25, 1000])
@pytest.mark.parametrize("spike", [20, 40, -1])
def test_spike_is_reported_instead_of_valid_reading_at_same_pressure(
    spark, spike, block_dbar
):
    df = make_profile(
        spark, (0, 30), (10, 10), (20, 10), *[(20, spike)] * 2, (30, 10), (40, 10)
    )
    spikes_df = profiles.temperature_spikes(df, block_dbar)
    assert values(spikes_df) == [(3, 20, spike, abs(spike - 10))]


def test_closely_spaced_and_out_of_range_pressures_are_distinct_levels(spark):
    closely_spaced = [(5.01, 9), (5.02, 19), (5.03, 9)]
    out_of_range = [(2e4, 9), (3e4, 12), (1e300, 9)]
    spikes_df = profiles.temperature_spikes(
        make_profile(spark, *closely_spaced, *out_of_range)
    )
    assert values(spikes_df) == [(1, 5.02, 19, 10), (4, 3e4, 12, 3)]


@pytest.mark.parametrize("block_dbar", [10, 5000])
def test_integral_clips_to_bounds_and_averages_readings_at_same_pressure(
    spark, block_dbar
):
    df = make_profile(spark, (0, 21), (100, 10), (100, 12), (900, 3), (950, 50))
    # Trapezoidal rule with 20 degrees at 10 dbar, 11 at 100 dbar and 5 at 700 dbar.
    expected = 90 * 15.5 + 600 * 8
    assert values(profiles.temperature_integrals(df, 10, 700, block_dbar)) == [
        (expected,)
    ]
    assert profiles.temperature_integrals(df, 10, 951, block_dbar).isEmpty()


@pytest.mark.parametrize(
    "whole_readings, block_dbar", [(0, 10), (0, 5000), (50, 50), (1000, 50)]
)
def test_whole_profile_and_blockwise_integrals_match_numpy(
    spark, whole_readings, block_dbar
):
    rng = np.random.default_rng(0)
    repeated_pressures = rng.integers(-2, 90, 300) * 10.0
    pressures_by_profile = {
        ("2020-01", 0.0): repeated_pressures,
        ("2020-01", 1.0): [10, 10, 700, 700, 700],
        ("2020-02", 1.0): [-1e4, 3, 3, 2e4, 2e4, 1e300],
        ("2020-03", 1.0): [9.99, 10.01, 699.99, 700.01],
        (None, 1.0): repeated_pressures,
        ("", 1.0): [0, 350, 900],
        ("too shallow", 1.0): [0, 699],
        ("too deep", 1.0): repeated_pressures + 50,
        ("one level", 1.0): [10] * 60,
    }
    measures, times, expected = [], [], {}
    for (time, latitude), pressures in pressures_by_profile.items():
        temps = rng.uniform(-2, 30, len(pressures))
        # Longitudes 0.0 and -0.0 must be grouped as the same location.
        measures += [
            (latitude, math.copysign(0, t - 14), p, t) for p, t in zip(pressures, temps)
        ]
        times += [time] * len(pressures)
        levels = np.unique(pressures)
        if levels[0] <= 10 and levels[-1] >= 700:
            means = [temps[pressures == p].mean() for p in levels]
            clipped_levels = levels.clip(10, 700)
            interpolated = np.interp(clipped_levels, levels, means)
            expected[time, latitude, 0] = (
                np.diff(clipped_levels) @ (interpolated[1:] + interpolated[:-1]) / 2
            )
    df = readings(spark, measures, times)
    duplicated_df = df.union(df).repartition(3)
    actual = collect_rows(
        profiles.temperature_integrals(
            duplicated_df, 10, 700, block_dbar, whole_readings
        )
    )
    assert len(actual) == 6 and {row[:3]: row[3] for row in actual} == pytest.approx(
        expected, 1e-12
    )


def test_integrals_are_empty_for_empty_input(spark):
    assert profiles.temperature_integrals(readings(spark, []), 10, 700).isEmpty()


def test_heat_content_is_averaged_over_profiles_then_weighted_by_cell_area(spark):
    profile_specs = [
        ("2020-01", 1, 8),
        ("2020-02", 2, 12),
        ("2021-01", 1, 14),
        ("2021-01", 61, 4),
    ]
    profile_specs += [("undated", 1, 99), ("2021-01", 90, 99)]
    measures = [
        (latitude, 0, p, temp) for _, latitude, temp in profile_specs for p in (10, 700)
    ]
    df = readings(
        spark, measures, [time for time, *_ in profile_specs for _ in range(2)]
    )
    heat_per_degree, tropical_weight, polar_weight = 0.00407 * 690, *(
        math.cos(math.radians(lat)) for lat in (2.5, 62.5)
    )
    tropical_share = tropical_weight / (tropical_weight + polar_weight)
    assert collect_rows(heat.heat_series(heat.heat_maps(df))) == [
        pytest.approx((2020, 2, 1, 10 * heat_per_degree, -2 * heat_per_degree)),
        pytest.approx(
            (
                2021,
                2,
                2,
                (4 + 10 * tropical_share) * heat_per_degree,
                2 * tropical_share * heat_per_degree,
            )
        ),
    ]
