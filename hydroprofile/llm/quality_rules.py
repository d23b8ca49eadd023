"""Heuristic quality filtering using a per-document bitmask of failed rules.

Scanning the texts is the expensive step, so it runs once to build the *ledger*: a narrow table with
each document's measurements and one bit per failed rule. Applying policies, comparing policy
versions and running ablations are bitwise operations on that table. All logic is Spark expressions.

A null or empty text has all-zero measurements and fails ``too_few_words``. A value exactly at a
rule's threshold passes. Each input row produces one ledger row, including duplicates and null ids.
Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty ledger and
ablation counts of 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from hydroprofile.llm.text_statistics import with_counts

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_sentence_marks",
    "n_broken_chars",
    "n_bullet_lines",
    "n_cut_off_lines",
)


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate over the measurements that is true when a document fails."""

    name: str
    fails_if: str


# A rule's index here is its bit position. The ledger stores this order in its schema metadata.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbol_heavy", "100 * n_symbols > 10 * n_words"),
    Rule("shouting", "100 * n_capitals > 50 * n_letters"),
    Rule("broken_encoding", "100 * n_broken_chars > word_chars"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("few_letters", "100 * n_letters < 70 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule("cut_off_lines", "100 * n_cut_off_lines > 30 * n_lines"),
    Rule("no_sentences", "200 * n_sentence_marks < n_words"),
)


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerated`` warning rules."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0


BASE_POLICY = Policy(1, fatal=("too_few_words", "repetitive"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting", "broken_encoding"),
    warnings=(
        "odd_word_length",
        "few_letters",
        "repeated_lines",
        "mostly_bullets",
        "cut_off_lines",
        "no_sentences",
    ),
    tolerated=1,
)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per document with ``doc_id``, the measurements and a ``failures`` bitmask.

    Rule names are stored in that column's metadata, which Parquet preserves, so a saved ledger can
    still be decoded after the rule list changes.
    """
    names = [rule.name for rule in rules]
    if not 0 < len(names) < 64 or len(set(names)) < len(names):
        raise ValueError("A ledger takes 1 to 63 rules, each with a name of its own")
    bits = [
        when(expr(rule.fails_if), 1 << bit).otherwise(0)
        for bit, rule in enumerate(rules)
    ]
    failures = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).cast("long")
    return with_counts(docs.select("doc_id", "text"), MEASUREMENTS).select(
        "doc_id", *MEASUREMENTS, failures.alias("failures", metadata={"rules": names})
    )


def passes_policy(
    ledger: DataFrame, policy: Policy, without: Sequence[str] = ()
) -> Column:
    """Return a predicate for rows that pass the policy, ignoring the rules named in ``without``."""
    failures = col("failures").bitwiseAND(~_encode_rule_mask(ledger, without))
    n_warnings = bit_count(
        failures.bitwiseAND(_encode_rule_mask(ledger, policy.warnings))
    )
    return (failures.bitwiseAND(_encode_rule_mask(ledger, policy.fatal)) == 0) & (
        n_warnings <= policy.tolerated
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and the comma-separated ``failed_rules``."""
    return ledger.withColumns(
        {
            "kept": passes_policy(ledger, policy),
            "policy_version": lit(policy.version),
            "failed_rules": _decode_rule_mask(ledger, col("failures")),
        }
    )


def ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Report each rule's failure count, the data recovered by disabling it, and its overlaps.

    Among the documents that fail a rule, ``always_with`` lists the other rules that all of them
    fail (making this rule redundant), and ``ever_with`` lists those that at least one fails.
    """

    def summarise_rule(name: str) -> Column:
        rule_mask = _encode_rule_mask(ledger, [name])
        fails_rule = col("failures").bitwiseAND(rule_mask) != 0
        is_regained = passes_policy(ledger, policy, without=[name]) & ~passes_policy(
            ledger, policy
        )
        other_failures = when(fails_rule, col("failures").bitwiseAND(~rule_mask))
        return struct(
            lit(name).alias("rule"),
            _sum_if("n_docs", fails_rule).alias("n_failed"),
            _sum_if("n_docs", is_regained).alias("docs_regained"),
            _sum_if("n_words", is_regained).alias("words_regained"),
            _decode_rule_mask(ledger, bit_and(other_failures)).alias("always_with"),
            _decode_rule_mask(ledger, bit_or(other_failures)).alias("ever_with"),
        )

    summaries = array(*map(summarise_rule, _rule_names(ledger))).alias("rules")
    return _aggregate_by_mask(ledger).agg(summaries).select(inline("rules"))


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_now``."""
    group_cols = passes_policy(ledger, old).alias("kept_before"), passes_policy(
        ledger, new
    ).alias("kept_now")
    totals = [F.sum(name).alias(name) for name in ("n_docs", "n_words")]
    return _aggregate_by_mask(ledger).groupBy(*group_cols).agg(*totals)


def _aggregate_by_mask(ledger: DataFrame) -> DataFrame:
    totals = count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failures").agg(*totals)


def _sum_if(col_name: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(col_name))), lit(0))


def _rule_names(ledger: DataFrame) -> list[str]:
    return ledger.schema["failures"].metadata["rules"]


def _encode_rule_mask(ledger: DataFrame, names: Sequence[str]) -> int:
    known = _rule_names(ledger)
    if unknown := set(names) - set(known):
        raise ValueError(f"The ledger has no rule {', '.join(sorted(unknown))}")
    return sum(1 << known.index(name) for name in set(names))


def _decode_rule_mask(ledger: DataFrame, mask: Column) -> Column:
    names = enumerate(_rule_names(ledger))
    return concat_ws(
        ",", *[when(mask.bitwiseAND(1 << bit) != 0, name) for bit, name in names]
    )
