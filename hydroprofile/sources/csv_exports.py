"""Read CSV exports whose headers differ from file to file.

Spark's CSV reader applies one header to all files. This module reads whole lines instead and joins
each record to a per-file lookup table of column positions. That takes a single scan regardless of
the number of layouts, and large files are still split across tasks.

An export is identified by ``file_id``, which defaults to the file path. For multi-part exports with
a header in each part, pass an expression over ``path`` that has the same value for all parts.
"""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat_ws,
    count_if,
    floor,
    get,
    lit,
    min_by,
    octet_length,
    size,
    split,
    struct,
    substring_index,
    when,
)

from hydroprofile.functions.values import all_of
from hydroprofile.operators.skew import explode_range
from hydroprofile.schema import CORE, FLAGS, GOOD_FLAGS
from hydroprofile.sources.csv_headers import (
    read_headers,
    read_records,
    split_fields,
    unquoted,
)

log = logging.getLogger(__name__)

FILE_ID = "file_id"

# Broadcast the column position lookup up to this size; use a sort-merge join above it.
MAX_BROADCAST_BYTES = 256 * 2**20

# Salt the join key with file slices of this size so that a large file does not become a hot key.
SLICE_BYTES = 2**30


def read_observations(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files as strings, using the columns of the first file that has a header."""
    exports = CsvExports(spark, location)
    columns = exports.first_header()
    if not columns:
        raise FileNotFoundError(f"No CSV file with a header in {location}")
    records_df = exports.records(columns)
    positional_df = records_df.toDF(*map(str, range(len(records_df.columns))))
    return positional_df.drop("0").toDF(*columns)


class CsvExports:
    """Reader for the CSV files under a location, snapshotted when their headers are first read."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | list[str],
        file_id: Column | None = None,
    ):
        self.spark = spark
        self.location = location
        self._file_id = (F.col("path") if file_id is None else file_id).alias(FILE_ID)

    def first_header(self) -> list[str]:
        """Return the column names from the first non-empty header, in path order."""
        non_empty_df = self._headers.filter(size("names") > 0)
        return non_empty_df.agg(min_by("names", "path")).first()[0] or []

    def records(self, columns: Sequence[str] = (*CORE, *FLAGS)) -> DataFrame:
        """Return each record's ``file_id`` and string ``columns``, null if not in its header."""
        return self._records(columns).drop("has_flags")

    def raw_readings(self) -> DataFrame:
        """Return the raw records, ready for cleaning.

        The quality filter applies only to files with both flags, so others default to good flags.
        """
        flags = {name: when(F.col("has_flags"), F.col(name)) for name in FLAGS}
        defaulted_flags = {
            name: flag.otherwise(GOOD_FLAGS[0]) for name, flag in flags.items()
        }
        return (
            self._records((*CORE, *FLAGS))
            .withColumns(defaulted_flags)
            .drop("has_flags")
        )

    def validate(self) -> DataFrame:
        """Report each export's column and record counts, missing columns and flag presence."""
        counts_df = read_records(self.spark, self.location).groupBy("path").count()
        return (
            self._headers.join(counts_df, "path", "left")
            .groupBy(
                FILE_ID,
                size("names").alias("n_columns"),
                "missing_columns",
                "has_flags",
            )
            .agg(coalesce(F.sum("count"), lit(0)).alias("n_records"))
            .withColumn("is_valid", F.col("missing_columns") == "")
            .select(
                FILE_ID,
                "n_columns",
                "n_records",
                "missing_columns",
                "is_valid",
                "has_flags",
            )
        )

    def invalid(self) -> DataFrame:
        """Return the exports that are missing required columns, with the missing column names."""
        invalid_df = self._headers.filter(F.col("missing_columns") != "")
        return invalid_df.select(FILE_ID, "missing_columns").distinct()

    @cached_property
    def _headers(self) -> DataFrame:
        missing_columns = array_except(lit(list(CORE)), "names")
        return read_headers(self.spark, self.location).select(
            "path",
            "size",
            "names",
            self._file_id,
            array_join(missing_columns, ",").alias("missing_columns"),
            all_of(array_contains("names", flag) for flag in FLAGS).alias("has_flags"),
        )

    def _records(self, columns: Sequence[str]) -> DataFrame:
        positions = {
            f"place_{i}": array_position("names", col) for i, col in enumerate(columns)
        }
        layouts_df = self._headers.withColumns(positions)
        max_position, size_bytes = _inspect_layouts(layouts_df, list(positions))
        slices = explode_range(_n_slices()).alias("slice")
        lookup_df = layouts_df.select("path", slices, FILE_ID, "has_flags", *positions)
        lookup_df = lookup_df.hint(
            "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge"
        )

        # Split only the line prefix, unless it contains quotes that may enclose commas.
        has_quotes = F.col("start").contains('"')
        fields = when(has_quotes, split_fields(F.col("line"))).otherwise(
            split("start", ",")
        )
        # Unquoting references each value several times, so project it into a column first.
        values = {
            f"at_{pos}": get("fields", F.col(pos).cast("int") - 1) for pos in positions
        }
        parsed = [
            when(~value.isin("", '""'), unquoted(value)) for value in map(F.col, values)
        ]
        return (
            read_records(self.spark, self.location)
            .withColumn("start", substring_index("line", ",", max_position))
            .withColumns(
                {"fields": fields, "slice": floor(F.col("split_start") / SLICE_BYTES)}
            )
            .join(lookup_df, ["path", "slice"])
            .withColumns(values)
            .select(
                FILE_ID,
                *[col.alias(name) for col, name in zip(parsed, columns)],
                "has_flags",
            )
        )


def _n_slices() -> Column:
    return floor(F.col("size") / SLICE_BYTES) + 1


def _inspect_layouts(
    layouts_df: DataFrame, position_cols: Sequence[str]
) -> tuple[int, int]:
    """Return the max field position used and estimated lookup size in bytes. Log invalid files."""
    row_bytes = octet_length(concat_ws("", "path", FILE_ID)) + 8 * (
        len(position_cols) + 8
    )
    is_invalid = F.col("missing_columns") != ""
    max_position, size_bytes, n_invalid, example = layouts_df.agg(
        F.max(array_max(array(*position_cols))),
        F.sum(row_bytes * _n_slices()),
        count_if(is_invalid),
        F.min(when(is_invalid, struct("path", "missing_columns"))),
    ).first()
    if n_invalid:
        log.warning(
            "%d CSV files lack a required column; %s lacks %s", n_invalid, *example
        )
    return max_position or 1, size_bytes or 0
