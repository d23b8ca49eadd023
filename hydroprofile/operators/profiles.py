"""Vertical profiles: the readings that share a time and a position.

Profile size is unbounded: all readings from a mooring with a stuck clock form a single profile. To
avoid skew, a window runs only over a block of a profile's readings, over a bounded aggregate of
them, or over a profile whose row count is known to be small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hydroprofile.functions.values import sql_double
from hydroprofile.operators.skew import MAX_HOT_KEYS, shuffle_partitions
from hydroprofile.schema import (
    CORE,
    ID,
    LATITUDE,
    LONGITUDE,
    PRESSURE,
    PROFILE,
    TEMPERATURE,
    TIME,
)

# The standard pressures in dbar at which profiles are compared.
STANDARD_LEVELS = (
    10,
    20,
    30,
    50,
    75,
    100,
    150,
    200,
    300,
    400,
    500,
    750,
    1000,
    1500,
    2000,
)

# The standard spike test for floats: the degrees by which a level may deviate from both of its
# neighbours in the upper ocean and below it, and the pressure in dbar that divides the two.
UPPER_SPIKE_LIMIT = 6.0
LOWER_SPIKE_LIMIT = 2.0
UPPER_OCEAN = 500.0

# Profiles are processed in blocks of this many dbar. Invalid pressures clamp to the end blocks.
BLOCK_DBAR = 50.0
SEA_PRESSURES = (0.0, 12_000.0)

# A profile of up to this many readings takes about a megabyte, and is integrated without blocks.
MAX_UNSPLIT_READINGS = 10_000

# With a numeric key first, Spark can sort by prefix instead of comparing full time values.
_GROUP_KEYS = (LATITUDE, LONGITUDE, TIME)


def profile_summary(readings: DataFrame) -> DataFrame:
    """Return each profile's row count, pressure range, and top, bottom and mean temperature.

    Ties between readings at the same pressure are broken by the lowest ``obs_id``.
    """
    statistics = {
        "n_readings": count("*"),
        "min_pres": F.min(PRESSURE),
        "max_pres": F.max(PRESSURE),
        "top_temp": min_by(TEMPERATURE, struct(PRESSURE, ID)),
        "bottom_temp": min_by(TEMPERATURE, struct(-col(PRESSURE), ID)),
        "avg_temp": avg(TEMPERATURE),
    }
    return (
        readings.groupBy(*_GROUP_KEYS)
        .agg(*[statistic.alias(name) for name, statistic in statistics.items()])
        .select(*PROFILE, *statistics)
    )


def at_standard_levels(
    readings: DataFrame, levels: Sequence[float] = STANDARD_LEVELS
) -> DataFrame:
    """Linearly interpolate each profile's ``temperature`` at each ``level`` that it spans.

    Ties between readings at the same pressure are broken by the lowest ``obs_id``.
    """
    levels = sorted({float(level) for level in levels})
    cases = " ".join(
        f"WHEN {PRESSURE} < {sql_double(p)} THEN {i}" for i, p in enumerate(levels)
    )
    layer = F.expr(f"CASE {cases} ELSE {len(levels)} END").alias("layer")
    endpoints = readings.groupBy(*_GROUP_KEYS, layer).agg(
        F.min(struct(PRESSURE, ID, TEMPERATURE)).alias("top"),
        F.min(struct((-col(PRESSURE)).alias("height"), ID, TEMPERATURE)).alias(
            "bottom"
        ),
    )
    # Levels are layer boundaries, so each is between one layer's last reading and the next's first.
    profile_window = Window.partitionBy(*_GROUP_KEYS).orderBy("layer")
    intervals = endpoints.withColumn("previous", lag("bottom").over(profile_window))
    p0 = -col("previous.height")
    p1 = col(f"top.{PRESSURE}")
    spanned_levels = F.filter(lit(levels), lambda p: (p == p1) | ((p0 < p) & (p < p1)))
    t0 = col(f"previous.{TEMPERATURE}")
    t1 = col(f"top.{TEMPERATURE}")
    temp_offset = (t0 - t1) * (p1 - col("level")) / (p1 - p0)
    return intervals.withColumn("level", explode(spanned_levels)).select(
        *PROFILE, "level", (t1 + coalesce(temp_offset, lit(0.0))).alias("temperature")
    )


def thermoclines(
    readings: DataFrame, levels: Sequence[float] = STANDARD_LEVELS
) -> DataFrame:
    """Find the pair of adjacent standard levels with the steepest cooling in each profile.

    Rates are compared to nine decimals, with ties broken by the shallowest pair. A profile with no
    cooling between any of its levels has no thermocline and is omitted.
    """
    profile_window = Window.partitionBy(*_GROUP_KEYS).orderBy("level")
    next_level = lead("level").over(profile_window)
    temp_drop = col("temperature") - lead("temperature").over(profile_window)
    intervals = at_standard_levels(readings, levels).select(
        *PROFILE,
        col("level").alias("top_pres"),
        next_level.alias("bottom_pres"),
        (temp_drop / (next_level - col("level"))).alias("cooling_per_dbar"),
    )
    rate = floor(col("cooling_per_dbar") * 1e9 + 0.5)
    interval = struct("top_pres", "bottom_pres", "cooling_per_dbar")
    steepest = max_by(interval, struct(rate, -col("top_pres"))).alias("steepest")
    return (
        intervals.filter(rate > 0)
        .groupBy(*_GROUP_KEYS)
        .agg(steepest)
        .select(*PROFILE, "steepest.*")
    )


def temperature_spikes(
    readings: DataFrame, block_dbar: float = BLOCK_DBAR
) -> DataFrame:
    """Return the readings whose temperature deviates too far from the levels above and below.

    Readings at equal pressure form a level, whose warmest and coldest are each tested; ties are
    broken by the lowest ``obs_id``. ``excess`` is how far a reading lies outside the temperature
    range of the two neighbouring levels.
    """
    extremes = {
        "warmest": F.max(struct(TEMPERATURE, bitwise_not(ID), ID)),
        "coldest": F.min(struct(TEMPERATURE, ID)),
    }
    levels = _aggregate_by_level(
        readings, struct(*[c.alias(n) for n, c in extremes.items()]), block_dbar
    )

    def build_candidate(extreme: str, sign: int) -> Column:
        current, *neighbours = (
            sign * col(f"{name}.{extreme}.{TEMPERATURE}")
            for name in ("level", *neighbour_exprs)
        )
        excess = when(has_both_neighbours, current - greatest(*neighbours)).alias(
            "excess"
        )
        return struct(f"level.{extreme}.{ID}", f"level.{extreme}.{TEMPERATURE}", excess)

    neighbour_exprs = {"above": lag("level"), "below": lead("level")}
    has_both_neighbours = col("above").isNotNull() & col("below").isNotNull()
    candidates = build_candidate("warmest", 1), build_candidate("coldest", -1)
    limit = when(col(PRESSURE) < UPPER_OCEAN, UPPER_SPIKE_LIMIT).otherwise(
        LOWER_SPIKE_LIMIT
    )

    block_window = Window.partitionBy(*_GROUP_KEYS, "block").orderBy(PRESSURE)
    # Only the first and last level of each block share a window partition across blocks.
    boundary_window = Window.partitionBy(*_GROUP_KEYS, "settled_in").orderBy(PRESSURE)
    return (
        levels.withColumns(
            {name: expr.over(block_window) for name, expr in neighbour_exprs.items()}
        )
        .filter(
            ~has_both_neighbours
            | (greatest(*[c["excess"] for c in candidates]) > limit)
        )
        .withColumn("settled_in", when(has_both_neighbours, col("block")))
        .withColumns(
            {
                name: coalesce(name, expr.over(boundary_window))
                for name, expr in neighbour_exprs.items()
            }
        )
        .select(*PROFILE, PRESSURE, inline(array(*candidates)))
        .filter(col("excess") > limit)
        .select(ID, *PROFILE, PRESSURE, TEMPERATURE, "excess")
    )


def temperature_integrals(
    readings: DataFrame,
    top_dbar: float,
    bottom_dbar: float,
    block_dbar: float = BLOCK_DBAR,
    max_unsplit_readings: int = MAX_UNSPLIT_READINGS,
) -> DataFrame:
    """Compute the ``integral`` of temperature over pressure for profiles spanning both bounds.

    Readings at equal pressure are averaged, and temperature is interpolated linearly across gaps.

    Eagerly counts each profile's readings. A profile with up to ``max_unsplit_readings`` is then
    shuffled once, unsplit. A larger one is first integrated per block and reduced to each block's
    two endpoints, the deeper of which holds the block's partial integral in ``within``.
    """

    def with_trapezoids(points: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the previous point as ``p0`` and ``t0``, and the integral from there as ``step``."""
        p0, t0, p1, t1 = map(col, ("p0", "t0", PRESSURE, TEMPERATURE))
        start = greatest(p0, lit(top_dbar))
        end = least(p1, lit(bottom_dbar))
        fraction = ((start + end) / 2 - p0) / (p1 - p0)
        area = when(start < end, (end - start) * (t0 + fraction * (t1 - t0)))
        lag_cols = {"p0": lag(p1).over(window), "t0": lag(t1).over(window)}
        return points.withColumns(lag_cols).withColumn("step", zeroifnull(area))

    large_profiles, small_profiles = _split_large_profiles(
        readings.select(*CORE), max_unsplit_readings
    )
    levels = _aggregate_by_level(
        large_profiles, avg(TEMPERATURE), block_dbar
    ).withColumnRenamed("level", TEMPERATURE)
    block_window = Window.partitionBy(*_GROUP_KEYS, "block").orderBy(PRESSURE)
    block_endpoints = (
        with_trapezoids(levels, block_window)
        .withColumn(
            "within", when(col("p0").isNotNull(), F.sum("step").over(block_window))
        )
        .withColumn("next", lead(PRESSURE).over(block_window))
        .filter(col("p0").isNull() | col("next").isNull())
        .select(*CORE, "within")
    )

    # Whole profiles compress so well that partitions coalesced by byte size would be large to sort.
    points = (
        small_profiles.unionByName(block_endpoints, allowMissingColumns=True)
        .withColumn("profile_hash", F.hash(*_GROUP_KEYS))
        .repartition(shuffle_partitions(readings.sparkSession), "profile_hash")
    )
    profile_window = Window.partitionBy("profile_hash", *_GROUP_KEYS).orderBy(PRESSURE)
    level_window = profile_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        with_trapezoids(
            points.withColumn(TEMPERATURE, avg(TEMPERATURE).over(level_window)),
            profile_window,
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            ((F.min(PRESSURE) <= top_dbar) & (F.max(PRESSURE) >= bottom_dbar)).alias(
                "spans"
            ),
            F.sum(coalesce("within", "step")).alias("integral"),
        )
        .filter("spans")
        .select(*PROFILE, "integral")
    )


def _split_large_profiles(
    readings: DataFrame, max_readings: int
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those at the times of the largest oversized profiles, and the rest.

    Scans the readings once to count them. The split filters on time alone, so that each side skips
    the other's readings before their numeric columns are parsed.
    """
    time_hash = xxhash64(TIME)
    sizes = readings.groupBy(
        time_hash.alias("time_hash"), F.hash(LATITUDE, LONGITUDE)
    ).count()
    largest = (
        sizes.filter(col("count") > max_readings)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    is_large = time_hash.isin([profile.time_hash for profile in largest])
    return readings.filter(is_large), readings.filter(~is_large)


def _aggregate_by_level(
    readings: DataFrame, agg_expr: Column, block_dbar: float
) -> DataFrame:
    """Return one row per profile and pressure, with ``agg_expr`` as ``level`` and its ``block``."""
    min_pressure, max_pressure = map(lit, SEA_PRESSURES)
    block = floor(least(greatest(PRESSURE, min_pressure), max_pressure) / block_dbar)
    levels = readings.groupBy(*_GROUP_KEYS, PRESSURE).agg(agg_expr.alias("level"))
    return levels.withColumn("block", block)
