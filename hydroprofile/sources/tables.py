"""Input table readers. Each table is a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hydroprofile.filesystem import escape_glob

ARCHIVE = "float_readings"
FEED = "reading_feed"
LEGACY_ARCHIVE = "legacy_readings"
TARGET_POINTS = "target_points"
WATER_TYPES = "water_types"

# Process a backlog in micro-batches of this size to limit the work lost if the query stops.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring its schema from the files."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new files from a partitioned or unpartitioned Parquet table."""
    # The file source rejects the path of a single file but accepts a glob that matches it.
    pattern = escape_glob(f"{data_dir}/{name}") + "[.]parquet"
    reader = disable_max_file_age(spark.readStream).option(
        "maxBytesPerTrigger", batch_bytes
    )
    columns = StructType.fromDDL(schema).names
    # Read with a placeholder schema so that the only real columns are the partition columns.
    partition_columns = spark.read.schema("_nothing int").parquet(pattern).columns
    if set(columns).isdisjoint(partition_columns):
        return reader.schema(schema).parquet(pattern, recursiveFileLookup=True)
    full_schema = spark.read.schema(schema).parquet(pattern).schema
    return (
        reader.schema(full_schema).parquet(f"{data_dir}/{name}.parquet").select(columns)
    )


def disable_max_file_age(reader: DataStreamReader) -> DataStreamReader:
    """Prevent a file stream from skipping new files with a modification time over a week old."""
    return reader.option("maxFileAge", "36500d")
