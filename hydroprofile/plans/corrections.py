"""Idempotent jobs that apply changes from the feed to stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hydroprofile.functions.keys import year_month
from hydroprofile.operators.corrections import CorrectedTable, RunningMeans
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import raw_archive
from hydroprofile.runtime import scratch_folder
from hydroprofile.schema import MONTH
from hydroprofile.sources.tables import FEED, read_table


def upsert_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored clean table."""
    output = output or scratch_folder(spark, "corrections")
    table = CorrectedTable(spark, f"{output}/readings", raw_archive(spark, data_dir))
    if not table.has_copy():
        table.store_copy()
    table.merge(read_table(spark, data_dir, FEED))
    return table.read()


UPSERT_CORRECTIONS_SQL = f"""
WITH {sql.CLEAN}
SELECT obs_id, time, latitude, longitude, pres_adjusted, temp_adjusted, NULL::BIGINT AS message_id
FROM clean ANTI JOIN reading_feed USING (obs_id)
UNION ALL
SELECT obs_id, time, latitude, longitude, pres_adjusted, temp_adjusted, message_id
FROM ({sql.cleaned(sql.CURRENT_MESSAGES)})
"""


def refresh_monthly_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored monthly series from the feed and return it with the previous counts."""
    output = output or scratch_folder(spark, "series")
    table = CorrectedTable(spark, f"{output}/readings", raw_archive(spark, data_dir))
    series = RunningMeans(table, f"{output}/monthly_totals", MONTH, year_month())
    series.create()
    prev_counts = series.read().select(
        MONTH, col("measurement_count").alias("previous_count")
    )

    table.merge(read_table(spark, data_dir, FEED))
    series.refresh()
    return series.read().join(prev_counts, MONTH, "left").fillna({"previous_count": 0})


REFRESH_MONTHLY_SERIES_SQL = f"""
WITH {sql.CLEAN}, stored AS (
    SELECT left(time, 7) AS year_month, count(*) AS n FROM clean GROUP BY ALL
), recomputed AS (
    SELECT left(time, 7) AS year_month, count(*) AS measurement_count,
        avg(temp_adjusted) AS avg_temp
    FROM ({UPSERT_CORRECTIONS_SQL}) GROUP BY ALL
)
SELECT recomputed.*, coalesce(n, 0) AS previous_count
FROM recomputed LEFT JOIN stored USING (year_month)
"""
