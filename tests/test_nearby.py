"""Tests for the spatial join between query points and nearby readings."""

import math

import pytest

from hydroprofile.operators import skew
from hydroprofile.operators.nearby import readings_near
from hydroprofile.runtime import small_table
from tests.builders import readings
from tests.comparison import collect_rows

POINTS_SCHEMA = (
    "point_id bigint, latitude double, longitude double, pres_adjusted double"
)
KM_PER_DEGREE = 6371 * math.pi / 180
NO_MATCH_RESULT = (0, None, None, None, None)


def test_matches_across_antimeridian_and_pole_and_counts_duplicates(spark):
    antimeridian = [
        (0, -179.9, 125, 10),
        (0, 179.6, 75, 20),
        (0, 179.9, 125.1, 99),
        (0, 179.4, 99, 9),
    ]
    edge_cases = [(89.9, 180, 5, -1), (90.1, 0, 5, 99), (10, 359.9, 1e300, 7)]
    mooring = [(40, 40, 100 + n / 100, 5 + n % 2) for n in range(1000)] * 2
    cases = {
        (0, 179.9, 100): (2, 15, 10, 20, 0.2 * KM_PER_DEGREE),
        (89.9, 0, 5): (1, -1, -1, -1, 0.2 * KM_PER_DEGREE),
        (10, -0.1, 1e300): (1, 7, 7, 7, 0),
        (40, 40, 105): (2000, 5.5, 5, 6, 0),
        (40, 400, 105): NO_MATCH_RESULT,
        (40, None, 105): NO_MATCH_RESULT,
        (40, 40, math.nan): NO_MATCH_RESULT,
        (-40, 40, 105): NO_MATCH_RESULT,
    }
    points = [*cases, *[(40, 40, 105)] * 300]
    points_df = small_table(
        spark, [(n, *point) for n, point in enumerate(points)], POINTS_SCHEMA
    )
    actual = readings_near(
        points_df, readings(spark, [*antimeridian, *edge_cases, *mooring])
    )
    expected = [
        pytest.approx((n, *cases[point]), abs=1e-6) for n, point in enumerate(points)
    ]
    assert sorted(collect_rows(actual)) == expected


def test_checkpoint_size_does_not_grow_with_reading_count(spark, monkeypatch):
    points_df = small_table(spark, [(1, 40, 40, 105)], POINTS_SCHEMA)
    original_checkpoint = type(points_df).checkpoint
    checkpointed_dfs = []

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(points_df), "checkpoint", record_checkpoint)
    mooring_df = readings(spark, [(40, 40, 100 + n / 1000, 5) for n in range(5000)])
    assert readings_near(points_df, mooring_df).first().n_readings == 5000
    assert sum(df.count() for df in checkpointed_dfs) < 100


def test_salting_preserves_join_matches_and_splits_skewed_keys_into_bounded_tiles(
    spark,
):
    # Key 0 is skewed on the left, key 1 on the right and key 2 on both sides.
    left = spark.range(40_000).selectExpr("if(id < 5, 1, if(id < 3005, 2, 0)) AS key")
    right = spark.range(8_000).selectExpr(
        "if(id < 7, 0, if(id < 2007, 2, 1)) AS key", "id"
    )
    left, right = skew.salt_many_to_many(left, right, "key")
    tile_sizes_df = left.groupBy("key", "tile").count()
    match_counts_df = (
        tile_sizes_df.join(right, ["key", "tile"]).groupBy("id").sum("count")
    )
    assert sorted(collect_rows(match_counts_df)) == list(
        enumerate([36_995] * 7 + [3000] * 2000 + [5] * 5993)
    )
    assert (
        4
        < tile_sizes_df.filter("key = 0").count()
        <= 4 * skew.shuffle_partitions(spark)
    )
    assert (
        max(row["count"] for row in right.groupBy("key", "tile").count().collect())
        < 2000
    )
