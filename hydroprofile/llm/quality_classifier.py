"""A document quality classifier based on a small, interpretable ensemble of weighted rules.

Following RuleFit (Friedman and Popescu, 2008), shallow trees are trained on text statistics, the
path to each node becomes a conjunctive rule, and L1-regularised logistic regression selects a
sparse subset. The selected rules are compiled into a single Spark expression, so scoring needs no
Python UDF and no shuffle.

Scores depend only on the text. Null and empty texts have all-zero statistics and are scored
normally, as are duplicate rows. Labels that are null, not 0 or 1, or have no matching document are
ignored. With no labels every score is 0.5; with a single class it is a constant near that class.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, greatest, lit, struct

from hydroprofile import filesystem
from hydroprofile.llm.frames import bounded_sample, with_columns_no_pushdown
from hydroprofile.llm.text_statistics import with_counts
from hydroprofile.llm.trees import Condition, fit_random_forest
from hydroprofile.schema import SEED

THRESHOLD = 0.3

# Maps each statistic to its (numerator, denominator) count columns. None means the raw count.
STATISTICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}

Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_labelled`` labels are used, sampled by hash."""

    max_labelled: int = 20_000
    trees: int = 40
    depth: int = 3
    penalty: float = 5e-4
    seed: int = SEED


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of quality as the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Conjunction, float], ...] = ()

    def sql(self) -> str:
        """Return the log-odds as a SQL expression over the statistics, one rule per line."""
        terms = [
            f"if({' AND '.join(condition.sql() for condition in rule)}, {weight!r}D, 0D)"
            for rule, weight in self.rules
        ]
        return "\n+ ".join([f"{self.intercept!r}D", *terms])

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
        scored_df = self._scored(docs.drop("score", "predicted")).select(
            "row.*", "score"
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return self._scored(docs).filter(col("score") >= threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        filesystem.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by :meth:`save`."""
        payload = filesystem.read_json(spark, path)
        rules = [
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        ]
        return cls(payload["intercept"], tuple(rules))

    def _scored(self, docs: DataFrame) -> DataFrame:
        features_df = _with_statistics(docs.select(struct("*").alias("row"), "text"))
        return with_columns_no_pushdown(
            features_df, {"score": 1 / (1 + exp(-expr(self.sql())))}
        )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> RuleEnsemble:
    """Fit an ensemble to the 0/1 column ``label`` of ``labels``, joined to docs on ``doc_id``."""
    valid_labels = labels.select("doc_id", col(label).cast("double").alias("label"))
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    # Broadcast the bounded label sample to avoid shuffling the texts.
    sampled_labels = broadcast(
        bounded_sample(valid_labels, training.max_labelled, training.seed)
    )
    features_df = _with_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    min_row = F.min(struct(*STATISTICS, "label")).alias("row")
    sample = features_df.groupBy("doc_id").agg(min_row).select("row.*").toArrow()

    train_df = docs.sparkSession.createDataFrame(sample)
    forest = fit_random_forest(
        train_df, list(STATISTICS), training.trees, training.depth, training.seed
    )
    rules, rule_matrix = _distinct_rules(
        (path for tree in forest for path in tree.paths()), sample
    )
    intercept, weights = lasso_logistic(
        rule_matrix, sample["label"].to_numpy(), training.penalty
    )
    selected_rules = [
        (rule, float(weight)) for rule, weight in zip(rules, weights) if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(selected_rules, key=lambda pair: -abs(pair[1])))
    )


def lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float, n_iter: int = 300
) -> tuple[float, np.ndarray]:
    """Minimise mean log-loss plus ``penalty`` times the weights' L1 norm, by coordinate descent.

    ``rule_matrix[i, j]`` is true if row ``i`` matches rule ``j``. Identical rows are grouped first.
    """
    weights = np.zeros(rule_matrix.shape[1] + 1)
    weights[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if rule_matrix.size == 0:
        return float(weights[0]), weights[1:]
    packed = np.packbits(rule_matrix, axis=1)
    _, unique_idx, group_ids = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    freq = np.bincount(group_ids) / len(labels)
    positive_freq = np.bincount(group_ids, labels) / len(labels)
    supports = [
        np.arange(len(unique_idx)),
        *map(np.flatnonzero, rule_matrix[unique_idx].T),
    ]
    log_odds = np.full(len(unique_idx), weights[0])
    for iteration in range(n_iter):
        # Most weights stay at 0, so revisit the zero weights only every tenth iteration.
        for j in (
            range(len(weights)) if iteration % 10 == 0 else np.flatnonzero(weights)
        ):
            rows = supports[j]
            probs = 1 / (1 + np.exp(-log_odds[rows]))
            curvature = freq[rows] @ (probs * (1 - probs)) + 1e-9
            unpenalised = (
                weights[j]
                - (freq[rows] @ probs - positive_freq[rows].sum()) / curvature
            )
            soft_thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - (j > 0) * penalty / curvature, 0
            )
            step = min(max(soft_thresholded - weights[j], -1), 1)
            weights[j] += step
            log_odds[rows] += step
    return float(weights[0]), weights[1:]


def _with_statistics(docs: DataFrame) -> DataFrame:
    count_cols = sorted({name for pair in STATISTICS.values() for name in pair if name})
    return with_counts(docs, count_cols).withColumns(
        {
            name: col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)
            for name, (numerator, denominator) in STATISTICS.items()
        }
    )


def _distinct_rules(
    paths: Iterable[Conjunction], sample: pa.Table
) -> tuple[list[Conjunction], np.ndarray]:
    """Deduplicate paths that match the same sample rows, keeping the shortest.

    Returns the rules and a boolean match matrix of shape (rows, rules).
    """
    values = {name: sample[name].to_numpy() for name in STATISTICS}
    rules_by_mask: dict[bytes, Conjunction] = {}
    for path in sorted(paths, key=lambda path: (len(path), path)):
        condition_masks = [
            (values[feature] > threshold) == above for feature, above, threshold in path
        ]
        rules_by_mask.setdefault(np.all(condition_masks, axis=0).tobytes(), path)
    matches = np.frombuffer(b"".join(rules_by_mask), dtype=bool).reshape(
        len(rules_by_mask), len(sample)
    )
    return list(rules_by_mask.values()), matches.T
