"""A merge-on-read table of clean readings updated from the feed, with incremental group means.

Corrections are scattered across the archive, so copy-on-write would rewrite every file. Instead, a
merge appends only the changes, reads apply them to the latest snapshot, and the table is compacted
into a new snapshot once the changes exceed a fraction of its size. Snapshots and changes are both
sorted by id, so a merge or refresh reads only the affected id ranges.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hydroprofile.functions.values import try_cast_double
from hydroprofile.operators.cleaning import clean, is_clean
from hydroprofile.operators.membership import IdSet
from hydroprofile.schema import (
    CLEAN_SCHEMA,
    CORE,
    ID,
    MEASURES,
    MESSAGE_ID,
    SENT_AT,
    TEMPERATURE,
)
from hydroprofile.sources.versioned import AppendedTable, VersionedTable

# Compact once pending changes from multiple merges exceed this fraction of the latest snapshot.
MAX_PENDING_SHARE = 0.25

# Temperatures of at least this magnitude are fill values or infinities. They would permanently
# destroy the precision of a running sum, so they are counted per distinct value instead.
_LARGE_VALUE_THRESHOLD = 1000.0

# The state of a reading. Field order matters: struct comparison picks the current state by latest
# send time, then highest message id, with the archive's nulls sorting lowest. A withdrawn reading
# is kept as a tombstone so that an older, late-arriving message cannot restore it.
_STATE_COLUMNS = (SENT_AT, MESSAGE_ID, "withdrawn", *CORE)
_SCHEMA = f"{ID} bigint, {SENT_AT} timestamp_ntz, {MESSAGE_ID} bigint, withdrawn boolean, {CLEAN_SCHEMA}"


class CorrectedTable:
    """Clean readings keyed by ``obs_id``. Each operation commits atomically and is safe to retry.

    The table starts with the clean rows of the raw ``archive``, or empty. Until the first snapshot
    is written, the archive is read in place and must not change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame | None = None
    ):
        self.spark = spark
        self._archive = archive
        self._copies = VersionedTable(spark, f"{folder}/copies", _SCHEMA)
        self._changes = AppendedTable(spark, f"{folder}/changes", _SCHEMA)

    @property
    def version(self) -> int:
        """The number of committed merges."""
        return self._changes.latest() or 0

    def has_copy(self) -> bool:
        """Return whether a snapshot exists, in which case the archive is no longer needed."""
        return self._copies.latest() is not None

    def store_copy(self) -> None:
        """Write a snapshot with all changes applied, so that reads need no join."""
        version = self.version
        if not self._copies.has(version):
            self._copies.write(self._states(version).sortWithinPartitions(ID), version)

    def merge(self, feed: DataFrame) -> None:
        """Apply each reading's latest message: upsert if it is clean, otherwise delete.

        Messages that were already applied, or are superseded by a stored one, are ignored.
        """
        version = self.version
        casts = {name: try_cast_double(name) for name in MEASURES}
        changes = _latest_states(
            feed.withColumns({"withdrawn": ~is_clean(feed), **casts})
        )
        if version > 0:
            stored = self._states_of(IdSet.of(feed), version).filter(
                col(MESSAGE_ID).isNotNull()
            )
            sequence = struct(SENT_AT, MESSAGE_ID)
            stored_sequence = col("rival")
            sequence_by_id = stored.select(ID, sequence.alias("rival"))
            joined = changes.join(sequence_by_id.hint("merge"), ID, "left")
            changes = joined.filter(
                stored_sequence.isNull() | (sequence > stored_sequence)
            ).drop("rival")
        self._changes.write(changes.sortWithinPartitions(ID), version + 1)
        if self._is_copy_due(version + 1):
            self.store_copy()

    def read(self) -> DataFrame:
        """Return the current readings, each with its source ``message_id``, if any."""
        return (
            self._states(self.version)
            .filter("NOT withdrawn")
            .select(ID, *CORE, MESSAGE_ID)
        )

    def differences_since(self, version: int) -> DataFrame:
        """Return the readings added (``sign`` 1) and retracted (``sign`` -1) since ``version``."""
        changes = self._changes.read_since(version)
        added = _latest_states(changes) if self.version > version + 1 else changes
        replaced = self._states_of(IdSet.of(changes), version)
        deltas = added.withColumn("sign", lit(1)).union(
            replaced.withColumn("sign", lit(-1))
        )
        return deltas.filter("NOT withdrawn").select(*CORE, "sign")

    def _states(self, version: int) -> DataFrame:
        """Return one row per reading as of ``version``, including tombstones."""
        snapshot, pending, n_merges = self._parts(version)
        if n_merges == 0:
            return snapshot
        return (
            IdSet.of(pending)
            .others(snapshot)
            .union(_latest_states(pending) if n_merges > 1 else pending)
        )

    def _states_of(self, ids: IdSet, version: int) -> DataFrame:
        """Look up the states for ``ids`` without parsing or shuffling other rows."""
        snapshot, pending, n_merges = self._parts(version, ids.members)
        return _latest_states(snapshot.union(pending)) if n_merges else snapshot

    def _parts(
        self, version: int, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the latest snapshot, pending changes and pending merge count as of ``version``."""
        base_version = self._copies.latest(up_to=version) or 0
        if self._archive is None or self._copies.has(base_version):
            snapshot = row_filter(self._copies.read(base_version))
        else:
            snapshot = _to_initial_states(clean(row_filter(self._archive), keep=(ID,)))
        return (
            snapshot,
            row_filter(self._changes.read_since(base_version, up_to=version)),
            version - base_version,
        )

    def _is_copy_due(self, version: int) -> bool:
        snapshot, pending, n_merges = self._parts(version)
        return n_merges > 1 and pending.count() > MAX_PENDING_SHARE * snapshot.count()


def _to_initial_states(readings: DataFrame) -> DataFrame:
    defaults = {
        SENT_AT: lit(None).cast("timestamp_ntz"),
        MESSAGE_ID: lit(None).cast("bigint"),
        "withdrawn": lit(False),
    }
    return readings.withColumns(defaults).select(ID, *_STATE_COLUMNS)


def _latest_states(states: DataFrame) -> DataFrame:
    """Return each reading's latest state. Partial aggregation reduces hot keys before the shuffle."""
    return (
        states.groupBy(ID)
        .agg(F.max(struct(*_STATE_COLUMNS)).alias("state"))
        .select(ID, "state.*")
    )


class RunningMeans:
    """Incrementally maintained counts and mean temperatures per group of a corrected table.

    A refresh reads only the changes and the id ranges containing the readings they replace.
    """

    def __init__(
        self, table: CorrectedTable, folder: str, group_name: str, group_key: Column
    ):
        self._table = table
        self._name = group_name
        self._group = group_key.cast("string").alias(group_name)
        schema = f"{group_name} string, outsized double, n bigint, total double"
        self._totals = VersionedTable(table.spark, folder, schema)

    def create(self) -> None:
        """Compute and store totals over the full table, unless they already exist."""
        if self._totals.latest() is None:
            self._store(
                self._contributions(self._table.read().withColumn("sign", lit(1)))
            )

    def refresh(self) -> None:
        """Update the totals with the merges committed since they were last stored."""
        self.create()
        stored_version = self._totals.latest()
        if stored_version < self._table.version:
            deltas = self._table.differences_since(stored_version)
            self._store(self._totals.read().union(self._contributions(deltas)))

    def read(self) -> DataFrame:
        """Return each group's ``measurement_count`` and ``avg_temp`` as of the last refresh."""
        n = F.sum("n")
        total = F.sum(coalesce(col("outsized") * col("n"), "total"))
        groups = self._totals.read().groupBy(self._name)
        return groups.agg(n.alias("measurement_count"), (total / n).alias("avg_temp"))

    def _store(self, partial_totals: DataFrame) -> None:
        """Store summed totals under the table's version, so that no merge is applied twice."""
        totals = partial_totals.groupBy(self._name, "outsized").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        self._totals.write(totals.filter(col("n") > 0), self._table.version)

    def _contributions(self, deltas: DataFrame) -> DataFrame:
        temperature = col(TEMPERATURE)
        is_large = F.abs(temperature) >= _LARGE_VALUE_THRESHOLD
        return deltas.select(
            self._group,
            when(is_large, temperature).alias("outsized"),
            col("sign").alias("n"),
            when(is_large, 0.0).otherwise(col("sign") * temperature).alias("total"),
        )
