"""Tests for feature scaling, vector assembly and the shared model input table."""

import numpy as np
from pyspark.ml.feature import StandardScaler

from hydroprofile.models.scaling import assemble_features, fit_scaling
from hydroprofile.plans import features, sampling
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.schema import MEASURES
from tests import brute_force
from tests.builders import generate_ocean_measures, readings
from tests.comparison import assert_same_table, matrix

Z_SCORE_COLUMNS = ("z_latitude", "z_longitude", "z_pres", "z_depth")


def test_scaled_vectors_match_mllib(spark):
    df = readings(spark, generate_ocean_measures(50))
    feature_columns = MEASURES[::-1]
    vectors_df = assemble_features(df, feature_columns, fit_scaling(df, MEASURES))
    scaler = StandardScaler(
        inputCol="features_unscaled", outputCol="expected", withMean=True
    )
    for row in scaler.fit(vectors_df).transform(vectors_df).collect():
        assert list(row.features_unscaled) == [row[name] for name in feature_columns]
        np.testing.assert_allclose(row.features, row.expected)


def test_model_input_labels_by_global_mean_and_scales_by_training_stats(
    spark, awkward_dir
):
    df = features.model_input_table(spark, awkward_dir)
    measures = matrix(finite_archive(spark, awkward_dir), *MEASURES)
    raw_features = np.column_stack([measures[:, :3], measures[:, 2] / 10])
    is_train = matrix(df, "split")[:, 0] == "train"

    expected = brute_force.standardise(raw_features, like=raw_features[is_train])
    np.testing.assert_allclose(matrix(df, *Z_SCORE_COLUMNS), expected, atol=1e-9)
    is_above_mean = measures[:, 3] > measures[:, 3].mean()
    np.testing.assert_array_equal(matrix(df, "label")[:, 0], is_above_mean)


def test_model_input_uses_shared_split_and_includes_feature_vectors(spark, sample_dir):
    df = features.model_input_table(spark, sample_dir, vectors=True)
    assert_same_table(
        df.select("obs_id", "split"), sampling.split_train_test(spark, sample_dir)
    )
    row = df.first()
    assert list(row.features) == [row[name] for name in Z_SCORE_COLUMNS]
    assert row.features_unscaled[3] == row.features_unscaled[2] / 10


def test_constant_features_scale_to_zero(spark, constant_dir):
    scaled_df = features.standardize_features(spark, constant_dir)
    assert not matrix(scaled_df, *Z_SCORE_COLUMNS[:3], order_by="point_id").any()
