"""Raw and cleaned views of the archive, used as job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.operators.cleaning import clean
from hydroprofile.schema import ID
from hydroprofile.sources.tables import ARCHIVE, read_table


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive, with its measures as strings."""
    return read_table(spark, data_dir, ARCHIVE)


def clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's clean readings with their IDs. Infinite values are retained."""
    return clean(raw_archive(spark, data_dir), keep=(ID,))


def finite_archive(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Return the archive's clean readings whose measures are all finite."""
    return clean(raw_archive(spark, data_dir), keep, finite=True)
