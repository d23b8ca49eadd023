"""Parse CSV headers, lines and fields on the executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.readwriter import DataFrameReader

from hydroprofile.runtime import checkpointed, from_plan, session_with

# Spark's CSV reader treats a line containing only these characters as blank.
_BLANK = "".join(map(chr, range(ord(" ") + 1)))
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# An open cost and partition size larger than any file force one unsplit file per task.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "16t",
    "spark.sql.files.openCostInBytes": "16t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def read_headers(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Return each file's ``path``, ``size`` and column ``names`` from its first non-blank line.

    Each task stops reading at that line. Blank and zero-byte files get an empty ``names`` array.
    """
    lines_df = _file_reader(session_with(spark, _ONE_FILE_PER_TASK)).text(location)
    non_blank_df = lines_df.filter(btrim("value", lit(_BLANK)) != "")
    file_lines_df = non_blank_df.select(
        _file_path(), "value", col("_metadata.file_size").alias("size")
    )
    names = transform(split_fields(F.max("value")), unquoted)
    headers_df = (
        _first_row_per_partition(file_lines_df)
        .unionByName(_list_input_files(lines_df), allowMissingColumns=True)
        .groupBy("path")
        .agg(
            zeroifnull(F.max("size")).alias("size"),
            coalesce(names, array()).alias("names"),
        )
    )
    return from_plan(spark, checkpointed(headers_df)._jdf.logicalPlan())


def read_records(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Return each non-blank data ``line`` with its file ``path`` and ``split_start`` offset."""
    # Lines never contain a carriage return, so the reader skips headers without splitting fields.
    csv_options = dict.fromkeys(("sep", "quote", "escape"), "\r")
    lines_df = _file_reader(spark).csv(
        location, "line string", header=True, **csv_options
    )
    split_start = col("_metadata.file_block_start").alias("split_start")
    return lines_df.select("line", _file_path(), split_start)


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside quoted fields, preserving the quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, the only supported escape."""
    inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)


def _file_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _file_path() -> Column:
    return col("_metadata.file_path").alias("path")


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition by applying a LocalLimit without its GlobalLimit."""
    return from_plan(df.sparkSession, df.limit(1)._jdf.logicalPlan().child())


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of ``df``, including empty files that scans skip."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    normalized_path = regexp_replace("value", r"^(\w+):///", "$1:/")
    return DataFrame(paths_ds.toDF(), spark).select(normalized_path.alias("path"))
