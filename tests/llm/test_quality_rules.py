"""Test the rule ledger against pure-Python counts. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from hydroprofile.llm import jobs
from hydroprofile.llm import quality_rules as rules
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns, words

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_compute_counts(text):
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#😀\xa0  \n\t\r\x0b", k=n % 90)) for n in range(150)
    ]
    texts = [
        None,
        "",
        " \n ",
        "a a a a",
        "x y z x y z",
        generate_text(1, 60_000),
        "la " * 50_000,
        *random_texts,
    ]
    rows = [*enumerate(texts), (None, "a b"), (3, "a a a a")]
    docs_df = with_clashing_columns(
        documents(spark, rows), "n_words", "failures", "_words"
    )
    actual = collect_rows(rules.build_ledger(docs_df).select("doc_id", *COUNT_COLUMNS))
    assert Counter(actual) == Counter(
        (doc_id, *reference_compute_counts(text)) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Return a ledger read back from Parquet, since policies are applied to stored ledgers."""
    texts = {
        1: generate_text(1, 50),
        2: generate_text(2, 49),
        3: generate_text(3, 100).upper(),
        4: generate_text(4, 100).upper().replace(" ", "# "),
        5: " ".join(words(5, 100)),
        6: "\n".join(f"- {word}kalomi {word}" for word in words(6, 40)),
        7: None,
    }
    path = str(tmp_path_factory.mktemp("ledger") / "table")
    rules.build_ledger(documents(spark, texts.items())).write.parquet(path)
    return spark.read.parquet(path)


def test_policy_rejects_on_fatal_rule_or_two_warnings(ledger):
    rows_by_id = {row.doc_id: row for row in rules.apply_policy(ledger).collect()}
    assert {
        doc_id: (row.kept, row.failed_rules) for doc_id, row in rows_by_id.items()
    } == {
        1: (True, ""),
        2: (False, "too_few_words"),
        3: (False, "shouting"),
        4: (False, "symbol_heavy,shouting"),
        5: (True, "no_sentences"),
        6: (False, "mostly_bullets,no_sentences"),
        7: (False, "too_few_words"),
    }


def test_ablations_report_marginal_impact_of_each_rule(ledger):
    stats_by_rule = {
        row.rule: tuple(row[1:]) for row in rules.ablations(ledger).collect()
    }
    assert stats_by_rule["shouting"] == (2, 1, 100, "", "symbol_heavy")
    assert stats_by_rule["symbol_heavy"] == (1, 0, 0, "shouting", "shouting")
    assert stats_by_rule["too_few_words"] == (2, 2, 49, "", "")
    assert stats_by_rule["no_sentences"] == (2, 1, 120, "", "mostly_bullets")
    assert stats_by_rule["repetitive"] == (0, 0, 0, "", "")


def test_compares_policy_versions_without_source_text(ledger):
    changes_df = rules.compare_policies(ledger, rules.BASE_POLICY, rules.CURRENT_POLICY)
    expected = [(False, False, 2, 49), (True, False, 3, 320), (True, True, 2, 150)]
    assert sorted(collect_rows(changes_df)) == expected
    with pytest.raises(ValueError, match="no rule rhymes"):
        rules.apply_policy(ledger, rules.Policy(3, fatal=("rhymes",)))


def test_empty_input_has_no_rule_failures(spark):
    ledger_df = rules.build_ledger(documents(spark, []))
    assert rules.apply_policy(ledger_df).count() == 0
    assert {row.n_failed for row in rules.ablations(ledger_df).collect()} == {0}


def test_filtering_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    ledger_df = rules.build_ledger(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = get_physical_plan(rules.apply_policy(ledger_df).where("kept"))
    assert plan.count(r"\s+") == 1
    assert not re.search("Python|Exchange", plan)


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, larger_dir):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    labelled = (
        jobs.quality_ledger(spark, larger_dir).join(labels_df, "doc_id").toPandas()
    )
    fails_base_rules = (labelled.n_words < 50) | (
        2 * labelled.n_repeat_words > labelled.n_words
    )
    assert labelled.base_failed.equals(fails_base_rules)
    assert not labelled.kept[fails_base_rules].any()
    assert labelled.kept[(labelled.quality == 1) & ~fails_base_rules].mean() > 0.99
    assert labelled.kept[labelled.quality == 0].mean() < 0.05
