"""Persist fitted models as plain Parquet tables with a JSON metadata file."""

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hydroprofile import filesystem
from hydroprofile.llm import arrays

_METADATA_FILE = "model.json"
_INDEX_COLUMN = "place"


def write_model(
    model_dir: str, tables: Mapping[str, DataFrame], metadata: Mapping[str, Any]
) -> None:
    """Write a model, failing if one exists. The metadata is written last as a commit marker."""
    spark = next(iter(tables.values())).sparkSession
    if filesystem.exists(spark, f"{model_dir}/{_METADATA_FILE}"):
        raise FileExistsError(f"{model_dir} already holds a model")
    for name, df in tables.items():
        df.write.parquet(f"{model_dir}/{name}")
    filesystem.write_json(
        spark, f"{model_dir}/{_METADATA_FILE}", {"tables": list(tables), **metadata}
    )


def read_model(
    spark: SparkSession, model_dir: str
) -> tuple[dict[str, DataFrame], dict[str, Any]]:
    """Read the tables and metadata written by :func:`write_model`."""
    if not filesystem.exists(spark, f"{model_dir}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"{model_dir} holds no complete model")
    metadata = filesystem.read_json(spark, f"{model_dir}/{_METADATA_FILE}")
    paths = {
        name: filesystem.escape_glob(f"{model_dir}/{name}")
        for name in metadata.pop("tables")
    }
    return {name: spark.read.parquet(path) for name, path in paths.items()}, metadata


def parameter_table(
    spark: SparkSession, **parameters: np.ndarray | pa.Array
) -> DataFrame:
    """Convert arrays or matrices of equal, bounded length to a DataFrame with a row index."""

    def to_column(values: np.ndarray | pa.Array) -> np.ndarray | pa.Array:
        if isinstance(values, np.ndarray) and values.ndim == 2:
            return arrays.list_array(
                np.full(len(values), values.shape[1]), values.ravel()
            )
        return values

    table = pa.table({name: to_column(values) for name, values in parameters.items()})
    return spark.createDataFrame(
        table.append_column(_INDEX_COLUMN, pa.array(np.arange(len(table))))
    )


def collect_parameters(df: DataFrame) -> dict[str, np.ndarray | pa.Array]:
    """Collect a :func:`parameter_table` to the driver as its original arrays and matrices."""

    def to_parameter(column: pa.Array) -> np.ndarray | pa.Array:
        if pa.types.is_list(column.type):
            return column.flatten().to_numpy().reshape(len(column), -1)
        return (
            column.to_numpy()
            if pa.types.is_primitive(column.type)
            else column.cast(pa.string())
        )

    table = df.toArrow().sort_by(_INDEX_COLUMN).drop_columns(_INDEX_COLUMN)
    return {
        name: to_parameter(table[name].combine_chunks()) for name in table.column_names
    }
