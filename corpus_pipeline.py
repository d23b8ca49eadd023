"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. It
processes the full output of the previous stage, and all but the last preserve the columns of
``docs``. See the operator modules for how nulls, duplicate rows and other edge cases are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hydroprofile.filesystem import escape_glob
from hydroprofile.llm import mixing
from hydroprofile.llm.jobs import DOCUMENTS, LABELS
from hydroprofile.llm.near_duplicates import drop_near_duplicates
from hydroprofile.llm.packing import pack_documents
from hydroprofile.llm.personal_data import mask_personal_data
from hydroprofile.llm.quality_classifier import fit_rule_ensemble
from hydroprofile.llm.tokenizing import token_count
from hydroprofile.llm.workspace import with_small_arrow_batches
from hydroprofile.runtime import scratch_folder
from hydroprofile.session import build_session
from hydroprofile.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels table; keep all if it is empty."""
    return fit_rule_ensemble(docs, read_table(spark, sf_dir, LABELS)).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Drop rows with a null id."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    masked = mask_personal_data(with_small_arrow_batches(docs))
    masked = masked.withColumn("n_chars", length("text").cast("long"))
    return masked if "n_chars" in docs.columns else masked.drop("n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their id."""
    sizes = mixing.document_sizes(with_small_arrow_batches(docs), token_count(spark))
    return mixing.apply_schedule(docs, mixing.schedule_mixture(sizes))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including repeats and null texts, into 1,024-token sequences."""
    return pack_documents(with_small_arrow_batches(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_identifiers),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage is written as Parquet to a new directory named after it and read back by the next.
    Without ``output``, results go to shared scratch storage and last until the application exits.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(escape_glob(f"{output}/{name}"))
    return docs


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not on a cluster"
    )
    args = parser.parse_args()
    packed = run(build_session(args.cores), args.data_dir, args.output)
    packed.selectExpr(
        "count_if(offset = 0) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
