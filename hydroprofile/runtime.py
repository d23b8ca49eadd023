"""Spark runtime helpers for shared storage, caching, session config and concurrent actions."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hydroprofile import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_settings_lock = threading.RLock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    Local mode falls back to a temporary directory. On a cluster it must be configured explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hydroprofile-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is removed when the application ends."""
    return filesystem.make_temporary_folder(spark, shared_folder(spark), purpose)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    checkpoint_dir = shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit, unless the caller has already cached it."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    with _settings_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, leaving the caller's session unchanged."""
    clone = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    # PySpark binds ``RDD.toDF`` to the most recently wrapped session, so rebind it to the caller's.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return clone


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a cloned session with config overrides. Its file splits are unchanged."""
    return from_plan(session_with(df.sparkSession, settings), df._jdf.logicalPlan())


def from_plan(spark: SparkSession, plan) -> DataFrame:
    """Create a DataFrame in the given session from a JVM logical plan."""
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, plan), spark)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or metrics without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
