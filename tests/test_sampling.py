"""Tests for previews, train/test splits and sampling."""

import math

import pytest
from pyspark.sql.functions import col, collect_set, expr, when

from hydroprofile.operators import sampling
from hydroprofile.operators.cleaning import clean
from hydroprofile.plans import sampling as jobs
from hydroprofile.plans.inputs import raw_archive
from tests.comparison import assert_same_table, collect_rows

N = 40_000


@pytest.fixture(scope="module")
def numbered(spark):
    return spark.range(N).toDF("obs_id")


def is_within_sampling_error(count, trials, prob):
    return abs(count - trials * prob) <= 4 * math.sqrt(trials * prob * (1 - prob))


def test_split_ratio_holds_in_every_id_range(numbered):
    train_df = sampling.split_train_test(numbered).filter("split = 'train'")
    counts = [
        row["count"]
        for row in train_df.groupBy(expr("obs_id div 2000")).count().collect()
    ]
    assert is_within_sampling_error(sum(counts), N, 0.7)
    assert all(is_within_sampling_error(count, 2000, 0.7) for count in counts)


def test_split_and_sample_do_not_depend_on_partitioning(numbered):
    shuffled_df = numbered.repartition(5)
    assert_same_table(
        sampling.split_train_test(shuffled_df), sampling.split_train_test(numbered)
    )
    assert_same_table(
        *[sampling.sample_to_size(df, 900) for df in (shuffled_df, numbered)]
    )


def test_different_seeds_give_independent_splits(numbered):
    overlap_df = numbered.filter(
        sampling.is_training(seed=1) & sampling.is_training(seed=2)
    )
    assert is_within_sampling_error(overlap_df.count(), N, 0.7 * 0.7)


def test_sample_approximates_target_size_and_is_independent_of_split(numbered):
    sample = sampling.sample_to_size(numbered, 5000)
    assert is_within_sampling_error(sample.count(), N, 5000 / N)
    assert is_within_sampling_error(
        sample.filter(sampling.is_training()).count(), sample.count(), 0.7
    )


def test_sample_keeps_all_rows_when_input_is_within_target_size(numbered):
    assert sampling.sample_to_size(numbered, N).count() == N
    assert sampling.sample_to_size(numbered.limit(0)).count() == 0


def test_rejects_invalid_training_fraction():
    with pytest.raises(ValueError):
        sampling.is_training(70)


def test_each_profile_is_assigned_to_one_split_despite_signed_zeros(spark, awkward_dir):
    profiles = jobs.split_by_profile(spark, awkward_dir).groupBy(
        "time", "latitude", "longitude"
    )
    splits = [
        row.sides for row in profiles.agg(collect_set("split").alias("sides")).collect()
    ]
    assert {len(labels) for labels in splits} == {1}
    assert is_within_sampling_error(splits.count(["train"]), len(splits), 0.7)


@pytest.mark.parametrize("n", [0, 1, 25, 10_000])
@pytest.mark.parametrize("spoiled_below", [-100, 3000])
def test_preview_returns_lowest_clean_ids_regardless_of_leading_invalid_rows(
    spark, awkward_dir, n, spoiled_below
):
    qc_flag = when(col("obs_id") < spoiled_below, "4").otherwise(
        col("temp_adjusted_qc")
    )
    uniform_ids_df = raw_archive(spark, awkward_dir).filter("obs_id < 10000")
    raw_df = uniform_ids_df.withColumn("temp_adjusted_qc", qc_flag)
    expected = sorted(collect_rows(clean(raw_df, keep=["obs_id"])))[:n]
    assert collect_rows(sampling.first_clean_readings(raw_df, n)) == expected


def test_unordered_preview_limits_row_count(numbered):
    assert sampling.preview_rows(numbered, 7, order_by=None).count() == 7
