"""Intermediate tables on shared storage for multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hydroprofile import filesystem
from hydroprofile.llm.arrays import BATCH_BYTES
from hydroprofile.runtime import shared_folder, with_settings

Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its output is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Return the DataFrame in a cloned session that limits Arrow batches to a few megabytes.

    By default, a batch of texts is tens of megabytes, and each task holds several copies of it.
    """
    return with_settings(df, _SMALL_BATCH_CONF)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame as Parquet so that it survives executor loss.

    The files are deleted on exit, so any result used outside the context must be checkpointed.
    """
    table_ids = count()
    with filesystem.temporary_folder(spark, shared_folder(spark), purpose) as folder:

        def materialise(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            with_settings(df, _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF).write.parquet(
                path
            )
            return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))

        yield materialise
