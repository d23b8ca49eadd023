"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output`` processes only new data. To run a job continuously,
create it from ``hydroprofile.streaming`` and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import finite_archive
from hydroprofile.runtime import scratch_folder
from hydroprofile.schema import ARCHIVE_SCHEMA, FEED_SCHEMA, MONTH
from hydroprofile.sources.tables import (
    ARCHIVE,
    FEED,
    WATER_TYPES,
    read_table,
    stream_table,
)
from hydroprofile.streaming import readings as jobs


def stream_clean_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each clean message from the live feed to a table exactly once."""
    job = jobs.clean_ingest_job(
        _read_feed_stream(spark, data_dir), _job_folder(spark, output, "ingest")
    )
    return job.catch_up()


CLEAN_MESSAGES_SQL = f"""
SELECT message_id, obs_id, sent_at, time, latitude, longitude, pres_adjusted, temp_adjusted
FROM ({sql.cleaned(sql.DISTINCT_MESSAGES)})
"""


def stream_monthly_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the monthly series as archive files arrive."""
    archive_df = stream_table(spark, data_dir, ARCHIVE, ARCHIVE_SCHEMA)
    job = jobs.monthly_series_job(
        archive_df, _job_folder(spark, output, "monthly_series")
    )
    return job.catch_up().orderBy(MONTH)


def stream_depth_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the feed's depth profile, applying corrections and retractions."""
    job = jobs.DepthProfileJob(
        _read_feed_stream(spark, data_dir), _job_folder(spark, output, "depth_profile")
    )
    return job.catch_up()


FEED_DEPTH_PROFILE_SQL = f"""
SELECT {sql.DEPTH_RANGE} AS depth_range, avg(temp_adjusted) AS avg_temp,
    count(*) AS measurement_count
FROM ({sql.cleaned(sql.CURRENT_MESSAGES)}) GROUP BY ALL
"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily counts of feed rows that have bad quality flags, are incomplete or are clean."""
    job = jobs.quality_monitor_job(
        _read_feed_stream(spark, data_dir), _job_folder(spark, output, "quality")
    )
    return job.catch_up()


DAILY_FEED_QUALITY_SQL = f"""
SELECT sent_at::DATE AS sent_day, count(*) AS n_rows,
    count(*) FILTER (NOT {sql.FLAGS_PASS}) AS n_failed_flags,
    count(*) FILTER ({sql.FLAGS_PASS} AND NOT {sql.is_complete()}) AS n_incomplete,
    count(*) FILTER ({sql.FLAGS_PASS} AND {sql.is_complete()}) AS n_clean
FROM reading_feed GROUP BY ALL
"""


def stream_score_temperature(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming reading with a linear temperature model trained on the archive."""
    feed_df = _read_feed_stream(spark, data_dir)
    archive_df = finite_archive(spark, data_dir)
    return jobs.scoring_job(
        feed_df, archive_df, _job_folder(spark, output, "scores")
    ).catch_up()


SCORED_MESSAGES_SQL = f"""
WITH {sql.FINITE}
SELECT message_id, obs_id, temp_adjusted, {sql.FITTED} AS prediction
FROM ({sql.cleaned(sql.DISTINCT_MESSAGES, finite=True)})
LEFT JOIN ({sql.least_squares("clean")}) ON true
"""


def stream_water_type_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign incoming readings to water types and update each type's row count and means."""
    feed_df = _read_feed_stream(spark, data_dir)
    archive_df = finite_archive(spark, data_dir)
    types_df = read_table(spark, data_dir, WATER_TYPES)
    folder = _job_folder(spark, output, "water_types")
    return jobs.water_type_profile_job(feed_df, archive_df, types_df, folder).catch_up()


FEED_WATER_TYPE_PROFILE_SQL = f"""
WITH {sql.FINITE}, arrived AS ({sql.cleaned(sql.DISTINCT_MESSAGES, finite=True)})
SELECT type_id, count(*) AS n_rows, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
    avg(pres_adjusted) AS avg_pres, avg(temp_adjusted) AS avg_temp
FROM ({sql.nearest_type("arrived", "message_id")}) GROUP BY ALL
"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, FEED, FEED_SCHEMA)


def _job_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job-specific subdirectory so that several jobs can share one output directory."""
    return f"{output or scratch_folder(spark, 'stream')}/{job_name}_stream"
