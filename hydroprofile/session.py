"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Readings compress well, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or locally if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("hydroprofile").config(map=SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.enabled", False)
            .config("spark.ui.showConsoleProgress", False)
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if local_cores:
        spark.sparkContext.setLogLevel("ERROR")
    return spark
