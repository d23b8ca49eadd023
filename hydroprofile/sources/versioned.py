"""Versioned output with atomic overwrite and append.

Every write goes to a new directory, ``version=<number>-<attempt>``, and is committed by a manifest
in ``_commits``. Readers therefore never see partial output, a failed job leaves the previous result
in place, and a job can read the version that it is replacing. Manifests are numbered consecutively,
so the latest is found by binary search without a directory listing. Nothing is deleted: old
versions expire through the storage retention policy. Each table supports one writer at a time.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hydroprofile import filesystem
from hydroprofile.runtime import run_in_parallel

# Batches are merged into a hierarchy of spans with this fan-in. A span with a small total size is
# compacted into a new directory; a larger one only references the existing directories.
BATCHES_PER_SPAN = 16
MAX_COMPACTED_BYTES = 2**30


class VersionedFolder:
    """A versioned directory of arbitrary content. Version numbers increase but may have gaps."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._n_commits = 0

    def latest(self, up_to: float = math.inf) -> int | None:
        """Return the latest committed version number at or below ``up_to``, if any."""
        return self._newest(up_to).get("version")

    def folder(self, version: int | None = None) -> str | None:
        """Return the directory of the given or latest version, or None if it is not committed."""
        commit = self._newest(math.inf if version is None else version)
        found = commit and version in (None, commit["version"])
        return f"{self.path}/{commit['folder']}" if found else None

    def has(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return self.folder(version) is not None

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield an output directory and commit it as the given or next version on success."""
        latest_version = self.latest()
        commit_number = self._n_commits + 1
        version = (latest_version or 0) + 1 if version is None else version
        if latest_version is not None and version <= latest_version:
            raise ValueError(f"{self.path} already has version {latest_version}")
        dir_name = _unique_version_name("version", version)
        yield f"{self.path}/{dir_name}"
        commit = self._describe(commit_number, version, dir_name)
        filesystem.write_json(self.spark, self._manifest(commit_number), commit)
        self._n_commits = commit_number

    def _describe(self, number: int, version: int, name: str) -> dict:
        return {"version": version, "folder": name}

    def _manifest(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _count_commits(self) -> int:
        def is_missing(number: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest(number))

        low, step = self._n_commits, 1
        while not is_missing(low + step):
            low, step = low + step, 2 * step
        self._n_commits = low + bisect_left(
            range(low + 1, low + step), True, key=is_missing
        )
        return self._n_commits

    def _newest(self, up_to: float) -> dict:
        for commit_number in range(self._count_commits(), 0, -1):
            commit = filesystem.read_json(self.spark, self._manifest(commit_number))
            if commit["version"] <= up_to:
                return commit
        return {}


class VersionedTable(VersionedFolder):
    """A versioned Parquet table. Given a schema, it reads as empty before the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given or next version and return the written rows."""
        if self.schema:
            df = df.select(
                [col(field.name).cast(field.dataType) for field in self.schema]
            )
        with self.new_version(version) as folder:
            # Metrics and model parameters are a few local rows; one file preserves their order.
            (df.coalesce(1) if df.isLocal() else df).write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(filesystem.escape_glob(folder))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        folder = self.folder(version)
        return self._read([folder] if folder else [])

    def _read(self, folders: list[str]) -> DataFrame:
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*map(filesystem.escape_glob, folders))
        if self.schema is None:
            raise FileNotFoundError(f"No complete version of a table in {self.path}")
        columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(columns).limit(0)


class AppendedTable(VersionedTable):
    """An append-only table in which each version is one batch.

    Each manifest also records *spans*: ranges of batches ending at that commit. The number of
    manifests and small directories to read therefore grows logarithmically with the batch count.
    """

    def read_since(self, version: int = -1, up_to: float = math.inf) -> DataFrame:
        """Read all versions after ``version``, up to and including ``up_to``."""
        dir_names, commit_number = [], self._count_commits()
        while commit_number > 0:
            commit = filesystem.read_json(self.spark, self._manifest(commit_number))
            if commit["version"] <= version:
                break
            if commit["version"] > up_to:
                commit_number -= 1
                continue
            largest_span = [
                span for span in commit["spans"] if span["first_version"] > version
            ][-1]
            dir_names += largest_span["folders"]
            commit_number -= largest_span["batches"]
        return self._read([f"{self.path}/{name}" for name in dir_names])

    def _describe(self, number: int, version: int, name: str) -> dict:
        spans = [{"first_version": version, "batches": 1, "folders": [name]}]
        while number % (BATCHES_PER_SPAN * (span_size := spans[-1]["batches"])) == 0:
            span_ends = range(
                number - (BATCHES_PER_SPAN - 1) * span_size, number, span_size
            )
            commits = [
                filesystem.read_json(self.spark, self._manifest(n)) for n in span_ends
            ]
            spans.append(
                self._joined([*(commit["spans"][-1] for commit in commits), spans[-1]])
            )
        return super()._describe(number, version, name) | {"spans": spans}

    def _joined(self, spans: list[dict]) -> dict:
        first_version, dir_names = spans[0]["first_version"], [
            n for span in spans for n in span["folders"]
        ]
        paths = [f"{self.path}/{name}" for name in dir_names]
        sizes = map(partial(filesystem.size, self.spark), paths)
        if len(dir_names) == len(spans) and sum(sizes) <= MAX_COMPACTED_BYTES:
            dir_names = [_unique_version_name("since", first_version)]
            self._read(paths).coalesce(1).write.parquet(f"{self.path}/{dir_names[0]}")
        n_batches = sum(span["batches"] for span in spans)
        return {
            "first_version": first_version,
            "batches": n_batches,
            "folders": dir_names,
        }


def publish(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table under its name, replacing earlier output, and return the written rows.

    Afterwards ``spark.read.parquet(f"{folder}/{name}")`` returns only the new rows in any session,
    with an additional ``version`` partition column derived from the directory name.
    """
    spark = next(iter(tables.values())).sparkSession

    def publish_table(name: str) -> DataFrame:
        table = VersionedTable(spark, f"{folder}/{name}")
        written_df = table.write(tables[name])
        _write_file_sink_log(table)
        return written_df

    return dict(
        zip(
            tables,
            run_in_parallel(spark, *[partial(publish_table, name) for name in tables]),
        )
    )


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of a table written by :func:`publish`, even if it has been moved."""
    return VersionedTable(spark, f"{folder}/{name}").read()


def _write_file_sink_log(table: VersionedTable) -> None:
    """Write a Spark file sink metadata log entry that lists the latest version's files.

    When this log exists, Spark's readers use it instead of listing the directory. Every tenth entry
    is a compact file that supersedes all earlier entries, so only those are written.
    """
    entry_defaults = {
        "action": "add",
        "isDir": False,
        "blockReplication": 1,
        "blockSize": 2**27,
    }
    files = [
        {"path": uri, "size": size, "modificationTime": mtime, **entry_defaults}
        for uri, size, mtime in filesystem.list_data_files(table.spark, table.folder())
    ]

    def log_path(number: int) -> str:
        return f"{table.path}/_spark_metadata/{10 * number - 1}.compact"

    # The log must not have gaps, but an interrupted run may have left a version without an entry.
    number = table.latest()
    while number > 1 and not filesystem.exists(table.spark, log_path(number - 1)):
        number -= 1
    filesystem.write_text(
        table.spark, log_path(number), "\n".join(["v1", *map(json.dumps, files)])
    )


def _unique_version_name(prefix: str, version: int) -> str:
    return f"{prefix}={version:08d}-{uuid.uuid4().hex[:8]}"
