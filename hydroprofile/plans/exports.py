"""Ingestion and end-to-end analysis jobs for a directory of CSV exports.

See :class:`~hydroprofile.sources.csv_exports.CsvExports` for ``location`` and ``file_id``.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from hydroprofile.functions.values import try_cast_double
from hydroprofile.models import water_masses
from hydroprofile.models.comparison import (
    FOREST,
    LINEAR,
    LOGISTIC,
    ClassifierComparison,
    RegressorComparison,
    compare_classifiers,
    compare_regressors,
)
from hydroprofile.models.training import DRAW, ModelInput, cached_model_input
from hydroprofile.operators import audit, charts, statistics
from hydroprofile.operators.cleaning import clean, is_clean
from hydroprofile.operators.sampling import sample_to_size
from hydroprofile.runtime import run_in_parallel, small_table
from hydroprofile.schema import CORE, FLAGS, ID, MEASURES, TEMPERATURE, TIME
from hydroprofile.sources.csv_exports import FILE_ID, CsvExports
from hydroprofile.sources.versioned import VersionedTable, publish

# Analysis tables intended for the report rather than for charts, in display order.
REPORT_TABLES = (
    "invalid_exports",
    "measure_audit",
    "stage_counts",
    "summary_stats",
    "depth_profile",
    "monthly_series",
    "classifiers",
    "classifier_importances",
    "regressors",
    "linear_coefficients",
    "regressor_importances",
    "cluster_centers",
    "water_mass_profile",
)


def ingest_exports(
    spark: SparkSession, location: str, output: str, file_id: Column | None = None
) -> DataFrame:
    """Write and return the exports' clean readings; also write a table of the invalid exports."""
    exports = CsvExports(spark, location, file_id)
    tables = {
        "clean_readings": clean(exports.raw_readings(), keep=(FILE_ID,)),
        "invalid_exports": exports.invalid(),
    }
    return publish(output, tables)["clean_readings"]


def analyze_exports(
    spark: SparkSession,
    location: str,
    output: str,
    file_id: Column | None = None,
    cluster_sample: int | None = None,
) -> DataFrame:
    """Run the full analysis, write all result tables to ``output`` and return the findings.

    The exports are parsed once into Parquet. Statistics, charts, models and water masses are then
    computed in parallel from the clean, finite readings. Clustering uses all readings, or a sample
    of approximately ``cluster_sample`` rows if that is set.
    """
    exports = CsvExports(spark, location, file_id)
    readings, rejected = _parse_and_store_exports(exports, output)
    (classifiers, regressors, cluster_sizes), temperature_stats, rejected_stats = (
        run_in_parallel(
            spark,
            lambda: _store_models(readings, output, cluster_sample),
            lambda: _store_statistics_and_charts(readings, output),
            lambda: rejected.agg(
                audit.value_classes(), *audit.retention_counts(rejected)
            ).first(),
        )
    )
    summary_tables = {
        "invalid_exports": exports.invalid(),
        **_audit_tables(
            spark, rejected_stats, classifiers.data, n_clustered=sum(cluster_sizes)
        ),
        "findings": _build_findings_table(
            spark, temperature_stats, classifiers, regressors, len(cluster_sizes)
        ),
    }
    return publish(output, summary_tables)["findings"]


def _parse_and_store_exports(
    exports: CsvExports, output: str
) -> tuple[DataFrame, DataFrame]:
    """Parse and write all records, and return the valid readings and the rejected records.

    Rejected records retain their raw text, so the exports can be audited without reparsing. Each
    record gets a surrogate ID based on its position in its partition. The IDs are written with the
    records, so they are stable across downstream task retries, and duplicates get distinct IDs.
    """
    raw = exports.raw_readings()
    is_valid = is_clean(raw, finite=True)
    parsed = raw.select(
        monotonically_increasing_id().alias(ID),
        TIME,
        *[try_cast_double(name).alias(name) for name in MEASURES],
        is_valid.alias("usable"),
        when(~is_valid, struct(FILE_ID, *CORE, *FLAGS)).alias("raw"),
    )
    records = VersionedTable(exports.spark, f"{output}/records").write(parsed)
    return records.filter("usable").select(ID, *CORE), records.filter(
        "NOT usable"
    ).select("raw.*")


def _store_statistics_and_charts(readings: DataFrame, output: str) -> Row:
    """Write the statistics and chart tables, and return the temperature summary statistics."""
    chart_tables = charts.exploratory_charts(readings)
    stats_tables = {
        "summary_stats": statistics.summary_stats(readings),
        "depth_profile": statistics.depth_profile(readings),
        "monthly_series": chart_tables["temp_time_series"].withColumnRenamed(
            "n", "measurement_count"
        ),
    }
    summary = publish(output, stats_tables | chart_tables)["summary_stats"]
    return summary.filter(col("column_name") == TEMPERATURE).first()


def _store_water_masses(points: DataFrame, output: str) -> list[int]:
    """Write the water mass centroids, profile and chart tables, and return the cluster sizes."""
    tables = water_masses.describe_water_masses(points.select(*MEASURES))
    publish(output, tables)
    return [centroid.n_rows for centroid in tables["cluster_centers"].collect()]


def _store_models(readings: DataFrame, output: str, cluster_sample: int | None) -> list:
    """Run classification, regression and clustering on one cached input and write the results.

    Both supervised tasks use the same train/test split.
    """
    with cached_model_input(readings) as data:
        sample_size = cluster_sample or data.n_rows
        cluster_input = sample_to_size(
            data.points, sample_size, key=[DRAW], size=data.n_rows
        )
        return run_in_parallel(
            readings.sparkSession,
            lambda: _store_classifiers(data, output),
            lambda: _store_regressors(data, output),
            lambda: _store_water_masses(cluster_input, output),
        )


def _store_classifiers(data: ModelInput, output: str) -> ClassifierComparison:
    spark = data.rows.sparkSession
    result = compare_classifiers(data)
    tables = {
        "classifiers": result.table(),
        "classifier_importances": result.forest.importances(spark),
    }
    publish(output, tables)
    return result


def _store_regressors(data: ModelInput, output: str) -> RegressorComparison:
    spark = data.rows.sparkSession
    result = compare_regressors(data)
    tables = {
        "regressors": result.table(),
        "linear_coefficients": result.linear.coefficients(spark),
        "regressor_importances": result.forest.importances(spark),
    }
    publish(output, tables)
    return result


def _audit_tables(
    spark: SparkSession, rejected_stats: Row, data: ModelInput, n_clustered: int
) -> dict[str, DataFrame]:
    """Build the audit tables for all records from ``rejected_stats`` and the valid row counts.

    Every valid record has four numeric values and has passed all cleaning stages.
    """
    measure_counts = [
        (
            measure,
            n_rows + data.n_rows,
            n_missing,
            n_nan,
            n_numeric + data.n_rows,
            n_unparseable,
        )
        for measure, n_rows, n_missing, n_nan, n_numeric, n_unparseable in rejected_stats.value_classes
    ]
    stage_counts = {
        "raw": data.n_rows + rejected_stats.n_raw,
        "good flags": data.n_rows + rejected_stats.n_quality,
        "clean": data.n_rows + rejected_stats.n_clean,
        "finite": data.n_rows,
        "train": data.n_train,
        "test": data.n_test,
        "clustered": n_clustered,
    }
    return {
        "measure_audit": small_table(spark, measure_counts, audit.VALUE_CLASSES_SCHEMA),
        "stage_counts": small_table(
            spark, stage_counts.items(), "stage string, n_rows bigint"
        ),
    }


def _build_findings_table(
    spark: SparkSession,
    temperature_stats: Row,
    classifiers: ClassifierComparison,
    regressors: RegressorComparison,
    n_clusters: int,
) -> DataFrame:
    findings = {
        "n_rows bigint": temperature_stats.n,
        "min_temp double": temperature_stats.min_value,
        "max_temp double": temperature_stats.max_value,
        "mean_temp double": temperature_stats.mean,
        "logistic_auc double": classifiers.auc[LOGISTIC],
        "forest_auc double": classifiers.auc[FOREST],
        "best_classifier string": classifiers.best,
        "linear_rmse double": regressors.rmse[LINEAR],
        "linear_r2 double": regressors.r2[LINEAR],
        "forest_rmse double": regressors.rmse[FOREST],
        "forest_r2 double": regressors.r2[FOREST],
        "best_regressor string": regressors.best,
        "n_clusters int": n_clusters,
    }
    return small_table(spark, [findings.values()], ", ".join(findings))
