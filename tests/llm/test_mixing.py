"""Tests for temperature mixing: exponent selection, token budgets and read order."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, length, lit

from hydroprofile.llm import mixing
from hydroprofile.llm.mixing import MixtureConfig, choose_exponent
from hydroprofile.runtime import small_table
from tests.comparison import assert_same_table, collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

SIZES = "doc_id long, source string, n_tokens long"
TWO_SOURCES = np.array([100.0, 900.0]), np.ones(2), 1000
MIXTURE = MixtureConfig(target_entropy=1.0, max_epochs=2.5, block_tokens=200)


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    # An exponent of 0.5 gives weights of 1/4 and 3/4, and 2.5 epochs of the smaller source.
    entropy = -(0.25 * np.log2(0.25) + 0.75 * np.log2(0.75))
    assert choose_exponent(
        *TWO_SOURCES, MixtureConfig(entropy, max_epochs=9)
    ) == pytest.approx(0.5)
    assert choose_exponent(
        *TWO_SOURCES, MixtureConfig(1.0, max_epochs=2.5)
    ) == pytest.approx(0.5)
    assert choose_exponent(
        *TWO_SOURCES, MixtureConfig(1.0, max_epochs=9)
    ) == pytest.approx(0, abs=1e-4)
    assert choose_exponent(*TWO_SOURCES, MixtureConfig(0.1)) == 1
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(*TWO_SOURCES, MixtureConfig(max_epochs=0.5))


@pytest.fixture(scope="module")
def sizes(spark):
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 40
    return small_table(
        spark, [(n, name, 10 + n % 7) for n, name in enumerate(sources)], SIZES
    )


@pytest.fixture(scope="module")
def schedule(sizes):
    return mixing.schedule_mixture(sizes, MIXTURE).toArrow()


def test_each_source_is_scheduled_in_full_epochs_up_to_token_budget(sizes, schedule):
    corpus = sizes.toPandas().fillna("none")
    scheduled = schedule.to_pandas().fillna("none")
    totals = corpus.groupby("source").n_tokens.sum()
    weights = totals ** scheduled.exponent[0] / (totals ** scheduled.exponent[0]).sum()
    assert (weights * totals.sum() / totals).max() == pytest.approx(2.5)
    for source, rows in scheduled.sort_values("position").groupby("source"):
        budget = weights[source] * totals.sum()
        assert abs(rows.n_tokens.sum() - budget) <= 9
        midpoints = rows.n_tokens.cumsum() - rows.n_tokens / 2
        np.testing.assert_allclose(rows.position * budget, midpoints, atol=1)
        assert (
            rows.epoch.is_monotonic_increasing
            and not rows.duplicated(["doc_id", "epoch"]).any()
        )
        assert set(rows.groupby("epoch").size()[:-1]) <= {
            (corpus.source == source).sum()
        }


def test_blocks_are_contiguous_and_reshuffled_each_epoch(schedule):
    scheduled = schedule.to_pandas().sort_values("position")
    first, second = (
        rows for _, rows in scheduled[scheduled.source == "books"].groupby("epoch")
    )
    assert (first.block.diff() != 0).sum() == first.block.nunique() > 10
    assert list(first.block.unique()[:4]) != list(second.block.unique()[:4])


def test_schedule_is_independent_of_partitioning(sizes, schedule, many_partitions):
    assert_same_table(mixing.schedule_mixture(sizes.repartition(3), MIXTURE), schedule)


def test_edge_case_rows_are_scheduled_once_per_epoch_with_columns_preserved(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, generate_text(3, 40_000), None),
        (4, "x y", "b"),
    ]
    docs = documents(spark, [*rows, rows[3], (None, "no id", "b")])
    docs = with_clashing_columns(docs, "position", "row", "n_tokens", "variant")
    sizes = mixing.document_sizes(docs, coalesce(length("text"), lit(0)) + 1)
    config = MixtureConfig(
        0.0, token_budget=2 * sum(len(text or "") + 1 for _, text, _ in rows)
    )
    mixed = mixing.apply_schedule(docs, mixing.schedule_mixture(sizes, config))
    assert mixed.columns == docs.columns
    assert Counter(collect_rows(mixed)) == Counter(collect_rows(docs)[:4] * 2)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, "a", None)]])
def test_schedule_is_empty_without_tokens(spark, rows):
    assert mixing.schedule_mixture(small_table(spark, rows, SIZES)).collect() == []


@pytest.mark.parametrize(
    "wish",
    [
        {"target_entropy": 2.3},
        {"max_epochs": 0},
        {"block_tokens": 0},
        {"token_budget": -1},
    ],
)
def test_invalid_mixture_config_is_rejected_on_construction(wish):
    with pytest.raises(ValueError, match=next(iter(wish))):
        MixtureConfig(**wish)
