"""Jobs that take ``(spark, data_dir)`` and run a corpus operator over a full table.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from hydroprofile.llm import mixing, quality_rules
from hydroprofile.llm.frames import in_fold
from hydroprofile.llm.language_model import fit_language_model
from hydroprofile.llm.near_duplicates import near_duplicate_classes
from hydroprofile.llm.neighbours import build_index
from hydroprofile.llm.packing import pack_documents
from hydroprofile.llm.personal_data import KINDS, with_personal_data
from hydroprofile.llm.quality_classifier import fit_rule_ensemble
from hydroprofile.llm.repeated_passages import remove_repeated_passages
from hydroprofile.llm.secret_scan import common_words, fit_secret_filter
from hydroprofile.llm.tokenizing import token_count
from hydroprofile.runtime import checkpointed
from hydroprofile.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"


def secret_findings(docs: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Return the location of each detected secret, with a SHA-256 digest instead of its value."""
    findings = fit_secret_filter(labelled_findings, common_words(docs)).scan(docs)
    digest = sha2("candidate", 256).alias("secret_sha256")
    return findings.select("doc_id", "path", "start", "end", "score", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return pack_documents(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and results for two policy versions."""
    metrics = checkpointed(
        quality_rules.build_ledger(read_table(spark, data_dir, DOCUMENTS))
    )
    base_failed = ~quality_rules.passes_policy(metrics, quality_rules.BASE_POLICY)
    evaluated = quality_rules.apply_policy(metrics).withColumn(
        "base_failed", base_failed
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    leading_columns = "doc_id", *count_columns, "base_failed", "kept"
    return evaluated.select(*leading_columns, *evaluated.drop(*leading_columns).columns)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner-product matches for vectors whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule (documents, repeats and order) that rebalances the sources."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return mixing.schedule_mixture(mixing.document_sizes(docs, token_count(spark)))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of all repeated 200-byte substrings."""
    return remove_repeated_passages(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, DOCUMENTS))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    plain_spans = F.filter("spans", lambda span: span.plain)
    return with_personal_data(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *[count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out), with_scores=True)
    return model.train_scores.unionByName(model.score(docs.filter(held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(5, 0)
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, LABELS).filter(~held_out)
    )
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
