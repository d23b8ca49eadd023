"""Streaming jobs for incremental archive loads and the live feed."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hydroprofile import filesystem
from hydroprofile.functions.keys import band_order, depth_band
from hydroprofile.models.linear import LinearModel, fit_linear
from hydroprofile.models.scaling import Scaling, fit_scaling
from hydroprofile.models.water_masses import (
    TYPE_ID,
    WaterTypes,
    cluster_profile,
    pooled_profile,
)
from hydroprofile.operators.audit import retention_counts
from hydroprofile.operators.cleaning import clean
from hydroprofile.operators.corrections import CorrectedTable, RunningMeans
from hydroprofile.operators.timeseries import monthly_means
from hydroprofile.schema import BAND, ID, MEASURES, MESSAGE_ID, SENT_AT, TEMPERATURE
from hydroprofile.sources.versioned import VersionedTable
from hydroprofile.streaming.jobs import AppendOnceJob, SnapshotJob, StreamJob


def clean_ingest_job(feed: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends each clean feed message to a table exactly once."""
    return AppendOnceJob(clean(feed, keep=(MESSAGE_ID, ID, SENT_AT)), folder)


def monthly_series_job(archive: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains monthly counts and mean temperatures, including late data."""
    return SnapshotJob(monthly_means(clean(archive)), folder)


def quality_monitor_job(feed: DataFrame, folder: str) -> StreamJob:
    """Create a job that counts all deliveries by send date as failing QC, incomplete or clean."""
    daily = feed.groupBy(col(SENT_AT).cast("date").alias("sent_day")).agg(
        *retention_counts(feed)
    )
    counts = daily.select(
        "sent_day",
        col("n_raw").alias("n_rows"),
        (col("n_raw") - col("n_quality")).alias("n_failed_flags"),
        (col("n_quality") - col("n_clean")).alias("n_incomplete"),
        "n_clean",
    )
    return SnapshotJob(counts, folder)


def scoring_job(feed: DataFrame, readings: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends each clean message exactly once with its predicted temperature.

    The linear model is trained on ``readings`` and saved in ``folder`` when the job is first
    created.
    """
    spark = feed.sparkSession
    model_dir = f"{folder}/model"
    if not LinearModel.is_saved(spark, model_dir):
        fit_linear(readings).save(spark, model_dir)
    model = LinearModel.load(spark, model_dir)
    scored = model.score(clean(feed, keep=(MESSAGE_ID, ID), finite=True))
    return AppendOnceJob(
        scored.select(MESSAGE_ID, ID, TEMPERATURE, "prediction"), folder
    )


def water_type_profile_job(
    feed: DataFrame, readings: DataFrame, types: DataFrame, folder: str
) -> StreamJob:
    """Create a job that maintains counts and means per water type over deduplicated messages.

    The water types and the scaling fitted on ``readings`` are fixed when the job is first created.
    """
    spark = feed.sparkSession
    path = f"{folder}/water_types.json"
    if not filesystem.exists(spark, path):
        initial_types = WaterTypes.from_table(types, fit_scaling(readings, MEASURES))
        filesystem.write_json(spark, path, asdict(initial_types))
    params = filesystem.read_json(spark, path)
    water_types = WaterTypes(**params | {"scaling": Scaling(**params["scaling"])})
    assigned = water_types.assign(clean(feed, keep=(MESSAGE_ID,), finite=True))
    return _TypeProfileJob(assigned.select(MESSAGE_ID, TYPE_ID, *MEASURES), folder)


class _TypeProfileJob(AppendOnceJob):
    """Stores each classified message exactly once and updates the profile incrementally."""

    def __init__(self, assigned: DataFrame, folder: str):
        super().__init__(assigned, folder)
        schema = cluster_profile(assigned, TYPE_ID).schema
        self._profile = VersionedTable(self.spark, f"{folder}/profile", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        if not self._profile.has(batch_id):
            batch_profile = cluster_profile(self.batches.read(batch_id), TYPE_ID)
            combined_profiles = self._profile.read().union(batch_profile)
            self._profile.write(pooled_profile(combined_profiles, TYPE_ID), batch_id)

    def read(self) -> DataFrame:
        return self._profile.read()


class DepthProfileJob(StreamJob):
    """Maintains the depth profile of the feed's readings as corrections arrive.

    Streaming aggregates do not support retractions, so each batch is merged into a table of
    current readings and the depth bands are updated from the rows that merge added and removed.
    """

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed, folder)
        self._readings = CorrectedTable(self.spark, f"{folder}/readings")
        self._bands = RunningMeans(
            self._readings, f"{folder}/bands", BAND, depth_band()
        )

    def read(self) -> DataFrame:
        profile = self._bands.read().select(BAND, "avg_temp", "measurement_count")
        return profile.orderBy(band_order())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._readings.merge(batch_df)
        self._bands.refresh()
