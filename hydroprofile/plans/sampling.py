"""Jobs that sample the clean readings or split them into training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from hydroprofile.operators import sampling
from hydroprofile.plans import sql_fragments as sql
from hydroprofile.plans.inputs import clean_archive, raw_archive
from hydroprofile.schema import ID, PROFILE, SPLIT


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the first 10,000 clean readings in load order."""
    return sampling.first_clean_readings(raw_archive(spark, data_dir))


PREVIEW_ROWS_SQL = f"""
WITH {sql.CLEAN}
SELECT obs_id, time, latitude, longitude, pres_adjusted, temp_adjusted
FROM clean ORDER BY obs_id LIMIT 10000
"""


def sample_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of about 50,000 clean readings."""
    return sampling.sample_to_size(clean_archive(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean reading to the training (70%) or test set shared by all models."""
    return sampling.split_train_test(clean_archive(spark, data_dir)).select(ID, SPLIT)


def split_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 70/30 by profile to prevent train/test leakage between neighbouring readings."""
    split = sampling.split_train_test(clean_archive(spark, data_dir), key=PROFILE)
    return split.select(ID, *PROFILE, SPLIT)
