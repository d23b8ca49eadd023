"""Data quality jobs that clean the raw archive and audit the rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.operators import audit, cleaning
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import clean_archive, raw_archive
from hydroprofile.runtime import scratch_folder
from hydroprofile.schema import ID, MEASURES
from hydroprofile.sources.tables import LEGACY_ARCHIVE, read_table
from hydroprofile.sources.versioned import VersionedTable


def clean_readings(
    spark: SparkSession, data_dir: str, view: str = "clean_readings"
) -> DataFrame:
    """Return the clean readings used by all analyses and register them as a temporary view."""
    readings = clean_archive(spark, data_dir)
    readings.createOrReplaceTempView(view)
    return readings


CLEAN_READINGS_SQL = f"""
WITH {sql.CLEAN}
SELECT obs_id, time, latitude, longitude, pres_adjusted, temp_adjusted FROM clean
"""


def clean_unflagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy export. It lacks a flag, so the quality filter is skipped with a warning."""
    return cleaning.clean(read_table(spark, data_dir, LEGACY_ARCHIVE), keep=(ID,))


CLEAN_UNFLAGGED_READINGS_SQL = f"""
SELECT obs_id, time, latitude, longitude, pres_adjusted, temp_adjusted
FROM ({sql.cleaned("legacy_readings", flags="true")})
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's measures to numeric values. Unparseable strings become null."""
    return cleaning.coerce_numeric(raw_archive(spark, data_dir).select(ID, *MEASURES))


COERCE_NUMERIC_SQL = f"""
SELECT obs_id, {", ".join(f"{sql.number(name)} AS {name}" for name in MEASURES)}
FROM float_readings
"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or empty values per measure, as a quick check that requires no parsing."""
    return audit.missing_counts(raw_archive(spark, data_dir))


MISSING_COUNTS_SQL = "SELECT {} FROM float_readings".format(
    ", ".join(
        f"count(*) FILTER (coalesce({name}, '') = '') AS {name}" for name in MEASURES
    )
)


def nan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's values that parse as NaN, such as those from unadjusted profiles."""
    return audit.nan_counts(raw_archive(spark, data_dir))


NAN_COUNTS_SQL = "SELECT {} FROM float_readings".format(
    ", ".join(
        f"count(*) FILTER (isnan({sql.number(name)})) AS {name}" for name in MEASURES
    )
)


def audit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's missing, NaN, numeric and unparseable values before any filtering."""
    return audit.audit_measures(raw_archive(spark, data_dir))


AUDIT_MEASURES_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS measure, count(*) AS n_rows,
    count(*) FILTER (coalesce({name}, '') = '') AS n_missing,
    count(*) FILTER (isnan({sql.number(name)})) AS n_nan,
    count(*) FILTER (NOT isnan({sql.number(name)})) AS n_numeric,
    count(*) FILTER ({name} <> '' AND {sql.number(name)} IS NULL) AS n_unparseable
FROM float_readings
""" for name in MEASURES)


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per flag combination and indicate whether it passes the quality filter."""
    return audit.flag_counts(raw_archive(spark, data_dir))


QUALITY_FLAG_COUNTS_SQL = f"""
SELECT pres_adjusted_qc, temp_adjusted_qc, count(*) AS n_rows, {sql.FLAGS_PASS} AS passes
FROM float_readings GROUP BY pres_adjusted_qc, temp_adjusted_qc
"""


def rejected_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rows rejected by cleaning to a quarantine table, each with its first failed check."""
    output = output or scratch_folder(spark, "rejected")
    quarantine = VersionedTable(spark, f"{output}/quarantine")
    return quarantine.write(audit.rejected_readings(raw_archive(spark, data_dir)))


REJECTED_READINGS_SQL = f"""
WITH fields AS (
    SELECT obs_id, unnest(range(7)) AS place,
        unnest(['pres_adjusted_qc', 'temp_adjusted_qc', 'time', 'latitude', 'longitude',
            'pres_adjusted', 'temp_adjusted']) AS failed_column,
        unnest([pres_adjusted_qc, temp_adjusted_qc, time, latitude, longitude,
            pres_adjusted, temp_adjusted]) AS raw_value
    FROM float_readings
), judged AS (
    SELECT *, CASE
        WHEN place < 2 THEN CASE WHEN raw_value IS DISTINCT FROM '1' THEN 'flag' END
        WHEN place = 2 THEN CASE WHEN raw_value IS NULL THEN 'missing' END
        WHEN coalesce(raw_value, '') = '' THEN 'missing'
        WHEN {sql.number("raw_value")} IS NULL THEN 'unparseable'
        WHEN isnan({sql.number("raw_value")}) THEN 'nan' END AS reason
    FROM fields
)
SELECT obs_id, failed_column, reason, raw_value FROM judged WHERE reason IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY obs_id)
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage: raw, good flags, clean, training, test and sample."""
    return audit.stage_counts(raw_archive(spark, data_dir))


def float_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each float's rows that pass cleaning, to identify faulty floats."""
    return audit.quality_summary(raw_archive(spark, data_dir))


FLOAT_QUALITY_SUMMARY_SQL = f"""
SELECT platform_number, count(*) AS n_raw, count(*) FILTER ({sql.FLAGS_PASS}) AS n_quality,
    count(*) FILTER ({sql.FLAGS_PASS} AND {sql.is_complete()}) AS n_clean,
    n_clean / n_raw AS clean_share
FROM float_readings GROUP BY platform_number
"""


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, which are overrepresented in every analysis."""
    return audit.find_duplicate_readings(clean_archive(spark, data_dir))


REPEATED_READINGS_SQL = f"""
WITH {sql.CLEAN}
SELECT min(obs_id) AS obs_id, time, latitude, longitude, pres_adjusted, temp_adjusted,
    count(*) AS n_copies
FROM clean GROUP BY ALL HAVING n_copies > 1
"""
