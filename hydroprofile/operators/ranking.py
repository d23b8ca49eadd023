"""Running totals and quantiles without a single-partition sort.

Rows are range-partitioned into consecutive blocks. Windows then run within each block, and only
one total per block is needed to compute the blocks' global offsets.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from hydroprofile.runtime import checkpointed

BLOCK = "_block"

_QUANTILE_BUCKETS = 256


def assign_range_blocks(df: DataFrame, *order_by: str) -> DataFrame:
    """Number the range partitions of ``df``, which should have one row per value of ``order_by``.

    Range boundaries come from a sample, so the numbering is checkpointed to keep it stable.
    """
    return checkpointed(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Partition by block id for a window. Hash partitioning would send several to one task."""
    return blocks.repartitionById(max(blocks.rdd.getNumPartitions(), 1), BLOCK)


def with_running_totals(
    df: DataFrame, order_by: str, count_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<count>_below``, the sum over rows with lower ``order_by``; also return grand totals.

    ``df`` must have one row per value of ``order_by``.
    """
    blocks = assign_range_blocks(df, order_by)
    block_totals = (
        blocks.groupBy(BLOCK)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .collect()
    )
    n_blocks = max((row[BLOCK] for row in block_totals), default=0) + 1
    window = (
        Window.partitionBy(BLOCK)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    running_totals, totals = {}, {}
    for name in count_cols:
        sizes = np.zeros(n_blocks, dtype=np.int64)
        sizes[[row[BLOCK] for row in block_totals]] = [
            row[name] for row in block_totals
        ]
        offsets = ", ".join(f"{offset}L" for offset in sizes.cumsum() - sizes)
        offset = expr(f"array({offsets})[{BLOCK}]")
        running_totals[f"{name}_below"] = offset + F.sum(name).over(window) - col(name)
        totals[name] = int(sizes.sum())
    return repartition_by_block(blocks).withColumns(running_totals).drop(BLOCK), totals


def exact_quantiles(
    ranked: DataFrame, total: int, probabilities: Sequence[float]
) -> list[float]:
    """Compute linearly interpolated quantiles from the columns ``value``, ``n`` and ``n_below``."""
    positions = [probability * (total - 1) for probability in probabilities]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    predicate = " OR ".join(
        f"(n_below <= {rank} AND {rank} < n_below + n)" for rank in ranks
    )
    rows = ranked.filter(predicate).collect()
    value_by_rank = {
        rank: row.value
        for row in rows
        for rank in ranks
        if 0 <= rank - row.n_below < row.n
    }

    def interpolate(position: float) -> float:
        low = value_by_rank[math.floor(position)]
        high = value_by_rank[math.ceil(position)]
        return low + (high - low) * (position % 1)

    return [interpolate(position) for position in positions]


def grouped_quantiles(
    values: DataFrame, group_col: str, probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Return each group's size ``n`` and ``quantiles`` of ``value``, within 1/accuracy in rank.

    All rows are counted by value. Values are hashed into a fixed number of buckets, each compressed
    to ``accuracy`` weighted values, so the final stage's input is bounded regardless of row or file
    count. Unlike that of a sketch, the result does not depend on partitioning.
    """

    def with_relative_rank(counts: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("value")
        running_total, total = (
            F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, frame_end))
            for frame_end in (Window.currentRow, Window.unboundedFollowing)
        )
        return counts.withColumn("below", (running_total - col("n")) / total)

    counts = (
        values.groupBy(group_col, "value")
        .agg(count("*").alias("n"))
        .withColumn("share", pmod(xxhash64("value"), lit(_QUANTILE_BUCKETS)))
    )
    compressed = (
        with_relative_rank(counts, group_col, "share")
        .groupBy(group_col, "share", floor(col("below") * accuracy))
        .agg(F.max("value").alias("value"), F.sum("n").alias("n"))
    )
    quantile_sql = ", ".join(
        f"max(value) FILTER (WHERE below = 0 OR below < {q}D)" for q in probabilities
    )
    agg_exprs = F.sum("n").alias("n"), expr(f"array({quantile_sql})").alias("quantiles")
    return with_relative_rank(compressed, group_col).groupBy(group_col).agg(*agg_exprs)
