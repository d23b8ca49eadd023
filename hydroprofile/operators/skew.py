"""Salting for joins on skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from hydroprofile.runtime import checkpointed

# At most this many hot keys are broadcast and salted. Any other holds under 1/20,000 of the rows.
MAX_HOT_KEYS = 20_000
ROWS_PER_PART = 100


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Column | str,
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys and replicating their lookup rows.

    ``salt_by`` distinguishes rows with the same key. If ``lookup`` has one row per key, ``size``
    may name its column of approximate row counts in ``df``; otherwise the rows are counted.
    """
    key_counts = (
        lookup.select(join_key, col(size).alias("count"))
        if size
        else df.groupBy(join_key).count()
    )
    max_salts = 4 * shuffle_partitions(df.sparkSession)
    hot_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_PART)
        .orderBy(desc("count"), join_key)
        .limit(MAX_HOT_KEYS)
        .select(join_key, ceil(col("count") / ROWS_PER_PART).alias("_parts"))
    )
    n_salts = least(coalesce("_parts", lit(1)), lit(max_salts))
    salted = df.join(hot_keys, join_key, "left").withColumn(
        "_part", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, join_key, "left").withColumn(
        "_part", explode_range(n_salts)
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [join_key, "_part"])
        .drop("_part")
    )


def salt_many_to_many(
    left: DataFrame, right: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` salt to both sides of a many-to-many join, for use alongside ``join_key``.

    Each left and right row with the same key share exactly one tile. A key is salted only if one
    side holds a large fraction of an average task's rows, so the number of salts scales with the
    partition count rather than the input size. Both sides are scanned once here to count keys.
    """
    keys = left.select(join_key, lit(True).alias("left")).union(
        right.select(join_key, lit(False))
    )
    count_exprs = [
        count_if("left").alias("_down"),
        count_if(~col("left")).alias("_across"),
    ]
    key_counts = checkpointed(keys.groupBy(join_key).agg(*count_exprs))
    total = key_counts.agg(F.sum(col("_down") + col("_across"))).first()[0] or 0
    rows_per_salt = max(
        total // min(4 * shuffle_partitions(left.sparkSession), MAX_HOT_KEYS),
        ROWS_PER_PART,
    )
    hot_keys = broadcast(
        key_counts.filter(greatest("_down", "_across") > rows_per_salt)
    )
    n_left_salts, n_right_salts = (
        greatest(ceil(col(name) / rows_per_salt), lit(1))
        for name in ("_down", "_across")
    )

    def with_salt(
        df: DataFrame, n_salts: Column, n_replicas: Column, tile: Column
    ) -> DataFrame:
        # Include the partition id in the hash to spread exact duplicate rows across salts.
        salt = pmod(xxhash64(*df.columns, spark_partition_id()), n_salts)
        salted = df.join(hot_keys, join_key, "left").withColumn("_own", salt)
        replicated = salted.withColumn("_copy", explode_range(n_replicas))
        return replicated.select(*df.columns, tile.alias("tile"))

    return (
        with_salt(
            left,
            n_left_salts,
            n_right_salts,
            col("_own") * n_right_salts + col("_copy"),
        ),
        with_salt(
            right,
            n_right_salts,
            n_left_salts,
            col("_copy") * n_right_salts + col("_own"),
        ),
    )


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0).cast("long"), count.cast("long") - 1))
