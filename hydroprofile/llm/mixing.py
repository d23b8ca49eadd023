"""Mix sources using temperature-scaled sampling weights.

A source's weight is its share of the tokens raised to an exponent, normalised: 1 keeps the original
proportions and 0 weights all sources equally. The exponent is found by bisection. Each source is
then read in epochs until its token budget is exhausted, and each epoch is a new permutation of the
source's blocks and of the documents in each block.

A null source is treated as a regular source. Rows with a null ``doc_id`` cannot be scheduled and
are dropped, as are rows without tokens. Rows are deduplicated by ``doc_id``. Ties are broken by id,
so the result does not depend on partitioning. Empty input gives an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, pmod, struct, xxhash64

from hydroprofile.llm.frames import deduplicate_by_id, unique_column_name
from hydroprofile.operators.skew import explode_range, salted_lookup
from hydroprofile.runtime import checkpointed
from hydroprofile.schema import SEED

# An epoch's blocks are ordered within this many buckets, so that no task holds a whole source.
_NUM_BUCKETS = 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source weighting and scheduling.

    The weights are flattened until their normalised entropy reaches ``target_entropy``, provided
    that no source exceeds ``max_epochs``. A target of 1 therefore flattens as far as the epoch
    limit allows. ``token_budget`` defaults to the size of the corpus.
    """

    target_entropy: float = 0.95
    max_epochs: float = 2.0
    token_budget: int | None = None
    block_tokens: int = 2**16
    seed: int = SEED

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError(
                "target_entropy is a share of the largest entropy, from 0 to 1"
            )
        if not (
            self.max_epochs > 0
            and self.block_tokens > 0
            and (self.token_budget or 0) >= 0
        ):
            raise ValueError(
                "max_epochs and block_tokens must be positive, token_budget 0 or more"
            )


def document_sizes(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """Compute token counts once, as a deduplicated, checkpointed ``doc_id, source, n_tokens``."""
    sizes = docs.select(
        "doc_id",
        "source",
        n_tokens.cast("long").alias("n_tokens"),
        _dedup_tiebreaker().alias("variant"),
    )
    return checkpointed(deduplicate_by_id(sizes, col("variant")).drop("variant"))


def source_weights(
    sizes: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute ``n_docs``, ``source_tokens``, ``weight``, ``budget`` and ``exponent`` per source."""
    totals = count("*").alias("n_docs"), F.sum("n_tokens").alias("source_tokens")
    sources = checkpointed(sizes.filter("n_tokens > 0").groupBy("source").agg(*totals))
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2 T) distinct sizes.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    n_tokens, n_sources = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    budget = float(
        n_tokens @ n_sources if config.token_budget is None else config.token_budget
    )
    exponent = choose_exponent(n_tokens, n_sources, budget, config)

    weight = F.pow("source_tokens", exponent) / max(
        float(n_tokens**exponent @ n_sources), 1
    )
    source_budget = least(
        F.round(weight * budget), col("source_tokens") * float(config.max_epochs)
    )
    return sources.withColumns(
        {
            "weight": weight,
            "budget": source_budget.cast("long"),
            "exponent": lit(exponent),
        }
    )


def choose_exponent(
    n_tokens: np.ndarray, n_sources: np.ndarray, budget: float, config: MixtureConfig
) -> float:
    """Choose the weighting exponent, given ``n_sources`` sources of each size in ``n_tokens``."""
    if len(n_tokens) == 0:
        return 1.0
    if budget > config.max_epochs * (n_tokens @ n_sources):
        raise ValueError(
            f"{budget:.0f} tokens take more than {config.max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return n_tokens**exponent / (n_tokens**exponent @ n_sources)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy >= config.target_entropy * np.log(n_sources.sum()) - 1e-12

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / n_tokens
        ).max() <= config.max_epochs

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def schedule_mixture(
    sizes: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Build a schedule from :func:`document_sizes`, with one row per read of a document.

    ``position`` runs from 0 to 1 over each source's budget, so reading in that order interleaves
    the sources in proportion to their weights throughout. A document is included if its midpoint
    falls within the budget, so the budget is met to within half a document.
    """
    sources = (
        source_weights(sizes, config)
        .withColumn("key", xxhash64("source"))
        .drop("source")
    )
    n_blocks = ceil(col("source_tokens") / config.block_tokens)
    keyed_sizes = sizes.filter("n_tokens > 0").withColumn("key", xxhash64("source"))
    doc_blocks = checkpointed(
        salted_lookup(keyed_sizes, sources, "key", "doc_id", size="n_docs").withColumn(
            "block", pmod(_seeded_hash(config, "doc_id"), n_blocks)
        )
    )
    block_window = Window.partitionBy("key", "block", "epoch")
    block_window = block_window.orderBy(
        _seeded_hash(config, "epoch", "doc_id"), "doc_id"
    )
    midpoint = (
        col("block_start")
        + _exclusive_cumsum("n_tokens", block_window)
        + col("n_tokens") / 2
    )
    return (
        doc_blocks.join(_permuted_blocks(doc_blocks, config), ["key", "block"])
        .withColumn("position", midpoint / col("budget"))
        .filter("position <= 1")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "position",
            "weight",
            "exponent",
        )
    )


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the scheduled rows of ``docs``, schema unchanged, in read order within partitions."""
    position_col = unique_column_name(docs, "position")
    positions = schedule.select("doc_id", col("position").alias(position_col))
    rows = deduplicate_by_id(docs, _dedup_tiebreaker()).select(
        "doc_id", struct("*").alias("row")
    )
    return (
        rows.join(positions, "doc_id")
        .sortWithinPartitions(position_col, "doc_id")
        .select("row.*")
    )


def _permuted_blocks(doc_blocks: DataFrame, config: MixtureConfig) -> DataFrame:
    """Permute blocks per epoch and return the per-source token offsets of those within budget."""
    blocks = (
        doc_blocks.filter("budget > 0")
        .groupBy("key", "block", "source_tokens", "budget")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("epoch", explode_range(ceil(col("budget") / col("source_tokens"))))
        .withColumn("draw", _seeded_hash(config, "key", "epoch", "block"))
        .withColumn("shelf", pmod("draw", lit(_NUM_BUCKETS)))
    )
    bucket_keys = ["key", "epoch", "shelf"]
    epoch_window = Window.partitionBy("key", "epoch").orderBy("shelf")
    buckets = blocks.groupBy(*bucket_keys).agg(F.sum("tokens").alias("tokens"))
    buckets = buckets.select(
        *bucket_keys, _exclusive_cumsum("tokens", epoch_window).alias("shelf_start")
    )
    offset_in_bucket = _exclusive_cumsum(
        "tokens", Window.partitionBy(*bucket_keys).orderBy("draw", "block")
    )
    block_start = (
        col("epoch") * col("source_tokens") + col("shelf_start") + offset_in_bucket
    )
    return (
        blocks.join(buckets, bucket_keys)
        .withColumn("block_start", block_start)
        .filter("block_start < budget")
        .select("key", "block", "epoch", "block_start")
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value nearest ``target`` that satisfies a monotone predicate true at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(50):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _exclusive_cumsum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        col_name
    )


def _seeded_hash(config: MixtureConfig, *cols: str) -> Column:
    return xxhash64(lit(config.seed), *cols)


def _dedup_tiebreaker() -> Column:
    """Return a deterministic tiebreaker that picks which row to keep for a duplicated id."""
    return xxhash64("text", "source")
