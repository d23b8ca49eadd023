"""Tests for k-means fitting and cluster assignment."""

import numpy as np
import pytest

from hydroprofile.models import kmeans, seeding, water_masses
from hydroprofile.models.centres import Centres
from hydroprofile.models.scaling import fit_scaling
from hydroprofile.operators import charts
from hydroprofile.plans import clustering
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.runtime import small_table
from hydroprofile.schema import MEASURES
from hydroprofile.sources.tables import WATER_TYPES, read_table
from hydroprofile.sources.versioned import read_published
from tests import brute_force
from tests.builders import generate_ocean_measures, readings
from tests.comparison import assert_same_table, matrix, collect_rows

FEATURE_COLUMNS = ("z_latitude", "z_longitude", "z_pres", "z_temp")


def types(spark, centres):
    rows = [
        (type_id, f"type {type_id}", *map(float, centre))
        for type_id, centre in enumerate(centres)
    ]
    measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
    return small_table(spark, rows, f"type_id bigint, type_name string, {measures_ddl}")


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    measures = matrix(finite_archive(spark, sample_dir), *MEASURES)
    return brute_force.standardise(measures, like=measures)


@pytest.mark.parametrize("k", [1, 8, 30])
def test_assigns_nearest_centre_and_breaks_ties_by_lowest_id(spark, k):
    measures = generate_ocean_measures(200)
    centres = generate_ocean_measures(k, seed=1)
    centres[-1] = centres[0]
    df = readings(spark, measures)
    assigned_df = Centres(fit_scaling(df, MEASURES), centres).assign(df)
    z_scores = [
        brute_force.standardise(values, like=measures) for values in (measures, centres)
    ]
    sq_distances = brute_force.squared_distances(*z_scores)
    expected = np.column_stack(
        [sq_distances.argmin(axis=1), np.sqrt(sq_distances.min(axis=1))]
    )
    np.testing.assert_allclose(matrix(assigned_df, "cluster_id", "distance"), expected)


@pytest.mark.parametrize("k", [4, 10])
def test_recovers_synthetic_clusters(spark, k):
    rng = np.random.default_rng(2)
    labels = np.arange(600) % k
    df = readings(
        spark,
        generate_ocean_measures(k, seed=4)[labels] + rng.normal(0, 0.05, (600, 4)),
    )
    assigned_df = water_masses.find_water_masses(df, k).centres.assign(df)
    cluster_ids = matrix(assigned_df, "cluster_id")[:, 0]
    assert len(set(zip(labels, cluster_ids))) == len(set(cluster_ids)) == k


def test_kmeans_sweep_matches_individual_fits(spark):
    df = readings(spark, generate_ocean_measures(300))
    models_by_k = kmeans.fit_kmeans_sweep(df, [3, 12], max_iterations=2)
    for k, model in models_by_k.items():
        expected = kmeans.fit_kmeans(df, k, max_iterations=2)
        np.testing.assert_allclose(model.means.points, expected.means.points)


def test_cluster_count_is_capped_by_distinct_points(spark):
    df = readings(spark, [[0.1, 2, 3, 4]] * 9 + [[0.7, 2, 3, 5]] * 3)
    assert sorted(kmeans.fit_kmeans(df).sizes) == [3, 9]


def test_extreme_fill_value_does_not_reduce_cluster_count(spark):
    model = kmeans.fit_kmeans(
        readings(spark, [*generate_ocean_measures(300), [1e7] * 4])
    )
    assert len(model.sizes) == 4
    assert model.sizes.min() == 1


def test_distinct_fill_values_form_separate_clusters(spark):
    fill_rows = [[10, 10, 10, 99999], [10, 10, 10, 40000]]
    model = kmeans.fit_kmeans(
        readings(spark, [*generate_ocean_measures(900), *fill_rows]),
        3,
        ["temp_adjusted"],
    )
    assert sorted(model.sizes) == [1, 1, 900]


def test_seed_grid_respects_max_cells_and_counts_all_rows(spark, monkeypatch):
    monkeypatch.setattr(seeding, "MAX_CELLS", 50)
    df = readings(spark, generate_ocean_measures(500))
    cells, weights = seeding._grid_summary(df, fit_scaling(df, MEASURES))
    assert len(cells) <= 50 and weights.sum() == 500
    model = kmeans.fit_kmeans(df, max_iterations=1)
    assert (len(model.sizes), model.sizes.sum()) == (4, 500)


def test_cluster_sizes_and_assignments_match_reported_centres(
    spark, sample_dir, sample_scores
):
    centres_df = clustering.cluster_centers(spark, sample_dir)
    centres = matrix(centres_df, *FEATURE_COLUMNS, order_by="cluster_id")
    labels = brute_force.squared_distances(sample_scores, centres).argmin(axis=1)
    assert [row.n_rows for row in centres_df.collect()] == np.bincount(labels).tolist()
    assert list(centres[:, 3]) == sorted(centres[:, 3])
    assigned_df = clustering.water_mass_assignments(spark, sample_dir)
    np.testing.assert_array_equal(matrix(assigned_df, "cluster_id")[:, 0], labels)


def test_within_ss_is_close_to_multi_restart_baseline_for_each_k(
    spark, sample_dir, sample_scores
):
    rows = clustering.choose_cluster_count(spark, sample_dir).collect()
    assert [row.k for row in rows] == list(range(2, 9))
    for row in rows:
        assert row.n_rows == len(sample_scores)
        assert row.total_ss == pytest.approx((sample_scores**2).sum())
        assert (
            0.8
            < row.within_ss / brute_force.best_within_ss(sample_scores, row.k)
            < 1.08
        )
        assert row.explained_share == pytest.approx(1 - row.within_ss / row.total_ss)


def test_cluster_profile_and_published_charts_match_assignments(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    profile_df = clustering.water_mass_profile(spark, awkward_dir, output_dir)
    assigned_df = clustering.water_mass_assignments(spark, awkward_dir)
    assert_same_table(profile_df, water_masses.cluster_profile(assigned_df))
    expected_tables = {
        "cluster_centers": clustering.cluster_centers(spark, awkward_dir),
        "water_mass_clusters": charts.geographic_grid(assigned_df, by=["cluster_id"]),
        "temp_pressure_clusters": charts.pressure_temperature_grid(
            assigned_df, by=["cluster_id"]
        ),
    }
    for name, expected in expected_tables.items():
        assert_same_table(read_published(spark, output_dir, name), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_refine_water_types_matches_reference_lloyd_algorithm(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    measures = matrix(finite_archive(spark, data_dir), *MEASURES)
    seeds = matrix(
        read_table(spark, data_dir, WATER_TYPES), *MEASURES, order_by="type_id"
    )
    initial_centres = brute_force.standardise(
        seeds[np.isfinite(seeds).all(axis=1)], like=measures
    )
    z_scores = brute_force.standardise(measures, like=measures)
    centres, labels, iterations = brute_force.lloyd(z_scores, initial_centres)

    refined_df = clustering.refine_water_types(spark, data_dir)
    actual = matrix(refined_df, *MEASURES, "n_rows", "rounds", order_by="type_id")
    np.testing.assert_allclose(
        brute_force.standardise(actual[:, :4], measures), centres, atol=1e-9
    )
    np.testing.assert_array_equal(
        actual[:, 4], np.bincount(labels, minlength=len(initial_centres))
    )
    assert set(actual[:, 5]) == {iterations}


def test_empty_water_type_keeps_initial_centre(spark):
    df = readings(spark, [[1, 5, 10, 2], [3, 5, 30, 4]])
    refined_df = water_masses.refine_water_types(
        df, types(spark, [[0, 0, 0, 0], [90, 9, 900, 90]])
    )
    assert collect_rows(refined_df) == [
        (0, "type 0", 2, 2, 5, 20, 3, 2),
        (1, "type 1", 0, 90, 9, 900, 90, 2),
    ]


def test_readings_are_unassigned_without_valid_water_types(spark):
    df = readings(spark, generate_ocean_measures(3))
    invalid_types_df = types(spark, [[np.inf, 0, 0, 0]])
    assigned_df = water_masses.assign_water_types(df, invalid_types_df)
    assert (
        collect_rows(assigned_df.select("type_id", "type_name", "distance"))
        == [(None,) * 3] * 3
    )
    assert water_masses.refine_water_types(df, invalid_types_df).isEmpty()


def test_assign_water_types_raises_when_max_types_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(water_masses, "MAX_TYPES", 2)
    with pytest.raises(ValueError):
        water_masses.assign_water_types(
            readings(spark, generate_ocean_measures(3)),
            types(spark, generate_ocean_measures(3)),
        )


def test_clustering_handles_constant_and_empty_input(spark, constant_dir, empty_dir):
    assert collect_rows(clustering.cluster_centers(spark, constant_dir)) == [
        (0, 0, 0, 0, 0, 30)
    ]
    assert clustering.water_mass_profile(spark, empty_dir).isEmpty()
    for data_dir, n_rows in ((constant_dir, 30), (empty_dir, 0)):
        actual = clustering.choose_cluster_count(spark, data_dir)
        assert collect_rows(actual) == [(k, n_rows, 0, 0, None) for k in range(2, 9)]
