"""Tests for least-squares regression and leave-one-group-out validation."""

import numpy as np
import pytest

from hydroprofile.models.holdout import linear_holdout
from hydroprofile.models.linear import LinearModel, fit_linear
from hydroprofile.plans import regression
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.schema import MEASURES, REGRESSION_FEATURES
from tests import brute_force
from tests.builders import generate_ocean_measures, readings
from tests.comparison import assert_same_table, matrix, collect_rows


def test_recovers_standardised_coefficients_from_noiseless_data(spark):
    measures = generate_ocean_measures(200)
    slopes = np.array([-0.1, 0.02, -0.005])
    measures[:, 3] = 20 + measures[:, :3] @ slopes
    model = fit_linear(readings(spark, measures))
    expected = slopes * measures[:, :3].std(axis=0, ddof=1)
    assert list(model.slopes.values()) == pytest.approx(expected)
    assert model.intercept == pytest.approx(measures[:, 3].mean())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_predictions_and_coefficients_match_fit_on_training_split(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    measures = matrix(finite_archive(spark, data_dir), *MEASURES)
    predictions_df = regression.linear_predictions(spark, data_dir)
    is_train = matrix(predictions_df, "split")[:, 0] == "train"
    z_scores = brute_force.standardise(measures[:, :3], like=measures[is_train, :3])
    weights = brute_force.least_squares(z_scores[is_train], measures[is_train, 3])

    expected = brute_force.with_intercept(z_scores) @ weights
    np.testing.assert_allclose(
        matrix(predictions_df, "prediction")[:, 0], expected, atol=1e-8
    )
    coefficients = dict(collect_rows(regression.linear_coefficients(spark, data_dir)))
    assert coefficients == pytest.approx(
        dict(zip([*REGRESSION_FEATURES, "intercept"], weights))
    )


def test_slope_is_zero_for_constant_features_and_split_across_collinear_features(spark):
    measures = generate_ocean_measures(100)
    measures[:, 0], measures[:, 1] = 0.1, measures[:, 2] / 7
    slopes = fit_linear(readings(spark, measures)).slopes
    univariate_slope = fit_linear(readings(spark, measures), ["pres_adjusted"]).slopes[
        "pres_adjusted"
    ]
    assert slopes["latitude"] == 0
    assert [slopes["longitude"], slopes["pres_adjusted"]] == pytest.approx(
        [univariate_slope / 2] * 2
    )


@pytest.mark.parametrize("copies", [1, 5])
def test_fit_on_single_distinct_row_predicts_its_temperature(spark, copies):
    model = fit_linear(readings(spark, [[1, 2, 3, 4.5]] * copies))
    assert (
        model.score(readings(spark, generate_ocean_measures(1))).first().prediction
        == 4.5
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = fit_linear(readings(spark, generate_ocean_measures(30)))
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


@pytest.mark.parametrize("pressure", [700, 1e12])
def test_holdout_matches_leave_one_group_out_refit(spark, pressure):
    measures = generate_ocean_measures(300)
    measures[250, 2] = pressure
    groups = np.array(["a"] * 200 + ["b"] * 70 + ["c"] * 29 + ["d"])
    metrics = linear_holdout(
        readings(spark, measures, groups.tolist()), "time"
    ).collect()
    assert len(metrics) == 4
    for row in metrics:
        test, train = measures[groups == row.time], measures[groups != row.time]
        x_train, x_test = (
            brute_force.standardise(rows[:, :3], train[:, :3]) for rows in (train, test)
        )
        weights = brute_force.least_squares(x_train, train[:, 3])
        mse = np.mean((brute_force.with_intercept(x_test) @ weights - test[:, 3]) ** 2)
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.rmse == pytest.approx(np.sqrt(mse))
        assert row.r2 == (
            pytest.approx(1 - mse / test[:, 3].var()) if len(test) > 1 else None
        )


def test_holdout_metrics_are_null_for_single_group(spark):
    metrics_df = linear_holdout(readings(spark, generate_ocean_measures(10)), "time")
    assert collect_rows(metrics_df) == [("2020-01-01", 0, 10, None, None)]


def test_holdout_ignores_constant_feature(spark):
    measures = generate_ocean_measures(90)
    measures[:, 0] = 0.1
    df = readings(spark, measures, list("aaabbc") * 15)
    expected = linear_holdout(df, "time", ["longitude", "pres_adjusted"])
    assert_same_table(linear_holdout(df, "time"), expected)
