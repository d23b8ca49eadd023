"""Column expressions and DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    transform,
)

from hydroprofile.functions.draws import uniform_draw


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it in ``body``, even inside per-element lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, preventing predicate pushdown from recomputing them.

    Catalyst inlines a projected expression into every predicate it pushes below the projection,
    but it does not push predicates through the generator that produced the column.
    """
    struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    temp_col = unique_column_name(df, "computed")
    fields = {name: col(temp_col)[name] for name in columns}
    return (
        df.withColumn(temp_col, explode(array(struct)))
        .withColumns(fields)
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame, order_by: Column) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per ``doc_id``. Drop rows with a null id."""
    row = min_by(F.struct("*"), order_by).alias("row")
    deduplicated = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(row)
    return deduplicated.select(
        *[
            name if name == "doc_id" else col("row")[name].alias(name)
            for name in docs.columns
        ]
    )


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of their values, in deterministic order.

    A prefilter reduces the input to about twice ``max_rows``, so no task sorts more than that.
    """
    draw = uniform_draw("bounded sample", seed, df.columns)
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return df.filter(draw < fraction).orderBy(draw).limit(max_rows)
