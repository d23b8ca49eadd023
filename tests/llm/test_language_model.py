"""Tests for language model token counts, probability normalisation and held-out performance."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from hydroprofile.llm import arrays, jobs, language_model, maxent
from hydroprofile.llm.language_model import (
    LanguageModel,
    LanguageModelConfig,
    fit_language_model,
)
from hydroprofile.llm.maxent import MaxEnt
from hydroprofile.runtime import setting
from tests.comparison import assert_same_table, collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

SMALL = LanguageModelConfig(
    classes=6, weight_rows=2**13, broadcast_words=40, averaging_steps=2
)


def tokenize(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]


def unigram_scores(counts, text):
    tokens = tokenize(text)
    total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


def test_job_counts_tokens_exactly_and_beats_unigram_baseline_on_holdout(
    spark, larger_dir
):
    docs = pq.read_table(f"{larger_dir}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2 for doc in docs
    }
    train = [doc["text"] for doc in docs if not held_out[doc["doc_id"]]]
    counts = Counter(token for text in train for token in tokenize(text))
    scores = {
        row.doc_id: row
        for row in jobs.language_model_scores(spark, larger_dir).collect()
    }
    for doc in docs:
        row = scores[doc["doc_id"]]
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scores(
            counts, doc["text"]
        )
    beats_baseline = [
        row.score > row.base_score for row in scores.values() if row.held_out
    ]
    assert np.mean(beats_baseline) > 0.9


def test_edge_case_rows_and_rare_words_match_reference_scores(spark):
    train = [
        (1, generate_text(1, 40_000)),
        (2, None),
        *[(3, "É é A\xa0a\x0ba\x1f " + "z" * 99)] * 900,
    ]
    rows = [
        *train,
        (4, ""),
        (5, " \n"),
        (None, "never seen É"),
        (7, generate_text(7, 300)),
    ]
    model = fit_language_model(documents(spark, train), SMALL)
    docs = with_clashing_columns(documents(spark, rows), "row", "word", "score", "n")
    actual = sorted(collect_rows(model.score(docs)), key=lambda row: row[0] or 6)
    counts = Counter(token for _, text in train for token in tokenize(text))
    assert [row[:4] for row in actual] == [
        (n, *unigram_scores(counts, text)) for n, text in rows
    ]
    assert all(-math.inf < row[4] < 0 for row in actual)

    # Word probabilities sum to 1 per slot; shared slots reserve one pseudocount for unseen words.
    vocabulary = model.vocabulary.toArrow().combine_chunks()
    slots, _ = model.lexicon.value.look_up(vocabulary["word"].chunk(0))
    expected_mass = np.bincount(slots, vocabulary["n"].to_numpy() + 1, 36) + (
        np.arange(36) >= 18
    )
    assert expected_mass.tolist() == model.slot_mass.tolist()


def test_slot_probabilities_sum_to_one_and_context_resets_between_documents():
    rng = np.random.default_rng(0)
    network = MaxEnt.unigram(np.arange(1.0, 17.0), classes=4, rows=512)
    network.learn(rng.integers(16, size=5000), np.ones(512, dtype=np.float32), rate=0.5)
    log_probs = [
        network.log10_probabilities(np.array([3, 9, 5, slot]))[-1] for slot in range(16)
    ]
    assert np.sum(10.0 ** np.array(log_probs)) == pytest.approx(1, abs=1e-5)
    two_docs = np.array([7, 8, 0, 4, 2, 0])
    standalone, concatenated = map(
        network.log10_probabilities, (two_docs[3:], two_docs)
    )
    np.testing.assert_allclose(standalone, concatenated[3:], rtol=1e-5)


def test_distributed_training_learns_skip_gram_pattern(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_UPDATES_PER_MERGE", 2)
    rng = random.Random(0)
    # Each word repeats the word three positions earlier.
    texts = [" ".join(rng.choices("abcdefghijkl", k=3) * 15) for _ in range(3000)]
    model = fit_language_model(
        documents(spark, enumerate(texts[50:])).repartition(4), SMALL
    )
    totals = model.score(documents(spark, enumerate(texts[:50]))).toPandas().sum()
    assert (
        totals.base_score / totals.n_tokens < -1
        and totals.score / totals.n_tokens > -0.3
    )


@pytest.mark.parametrize("broadcast_words", [0, 1000])
def test_distinguishes_words_with_same_suffix_as_context_and_target(
    spark, broadcast_words
):
    # The synthetic filler words occupy all dedicated slots, so the pairs share a single slot.
    fillers = " ".join(f"filler{n}" for n in range(SMALL.own_slots))
    pairs = [(f"lead{n}ing", f"{'long' * 5 * n}follow{n}ing") for n in range(6)]
    rng = random.Random(0)
    texts = [" ".join(map(" ".join, rng.choices(pairs, k=4))) for _ in range(1000)]
    texts = [f"{text} {fillers}" for text in texts]
    settings = replace(SMALL, broadcast_words=broadcast_words)
    model = fit_language_model(documents(spark, enumerate(texts)), settings)
    test_texts = [
        f"{first} {second} {fillers}" for first, _ in pairs for _, second in pairs
    ]
    rows = sorted(model.score(documents(spark, enumerate(test_texts))).collect())
    scores = np.reshape([row.score for row in rows], (6, 6))
    assert scores.diagonal().min() > scores[~np.eye(6, dtype=bool)].max() + 1


def test_softmax_covers_vocabulary_and_is_initialised_from_word_counts(
    spark, many_partitions
):
    train = documents(spark, [(n, generate_text(n, 100)) for n in range(8)])
    model = fit_language_model(train, SMALL)
    vocab = model.vocabulary.toPandas()
    oov_codes = np.arange(18, 36)
    codes = np.append(vocab.code, oov_codes)
    mass = np.append(vocab.n + 1, np.ones(18))
    assert len(set(codes)) == model.train_types + 18 > 400
    sequences = np.column_stack(
        [np.tile(codes[[50, 150, 250]], (len(codes), 1)), codes]
    ).ravel()
    trained_probs = 10 ** model.network.log10_probabilities(sequences)[3::4]
    assert trained_probs.sum() == pytest.approx(1, abs=1e-5)
    untrained = replace(model.network, weights=np.zeros_like(model.network.weights))
    np.testing.assert_allclose(
        10 ** untrained.log10_probabilities(codes), mass / mass.sum(), 1e-5
    )

    word_to_code = {
        word.encode() or None: code for word, code in zip(vocab.word, vocab.code)
    }
    for row in model.score(train).collect():
        encoded = np.array(
            [word_to_code[token] for token in tokenize(generate_text(row.doc_id, 100))]
        )
        assert row.score == pytest.approx(
            model.network.log10_probabilities(encoded).sum()
        )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(documents(spark, []), SMALL)
    _, n_tokens, n_known, base_score, score = model.score(
        documents(spark, [(1, "a b")])
    ).first()
    assert (model.train_tokens, n_tokens, n_known, base_score) == (0, 3, 0, 0)
    assert score == pytest.approx(3 * math.log10(1 / 19))
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_texts", [0, 30])
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, n_texts):
    model_dir = str(tmp_path / "model [1]")
    model = fit_language_model(
        documents(spark, [(n, generate_text(n, 80)) for n in range(n_texts)]), SMALL
    )
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, model_dir)
    model.save(model_dir)
    docs = documents(
        spark, [(1, generate_text(1, 80)), (2, None), (3, generate_text(99, 200))]
    )
    assert_same_table(
        LanguageModel.load(spark, model_dir).score(docs), model.score(docs)
    )
    with pytest.raises(FileExistsError):
        model.save(model_dir)


@pytest.mark.parametrize("n_rows", [7, 128, 70_001])
def test_gradient_step_accumulates_updates_to_shared_weight_rows(n_rows):
    codes = np.random.default_rng(0).integers(16, size=1000)
    network = MaxEnt.unigram(np.ones(16), classes=4, rows=n_rows).copy()
    network.learn(codes, np.ones(n_rows, dtype=np.float32), rate=0.5)

    nodes = np.append(np.full(1000, 4), codes // 4).astype(np.uint64)
    gradient = 0.25 - np.eye(4)[np.append(codes // 4, codes % 4)]
    expected = np.zeros((n_rows, 4))
    grad_sq_sums = np.ones(n_rows)
    for context in maxent._context_hashes(codes, np.arange(1000)):
        rows = (np.tile(context, 2) % n_rows + arrays.mix_bits(nodes) % n_rows) % n_rows
        np.add.at(grad_sq_sums, rows, (gradient**2).sum(axis=1))
        np.add.at(expected, rows, -0.5 * gradient / np.sqrt(grad_sq_sums[rows, None]))
    np.testing.assert_allclose(network.weights, expected, atol=1e-5)


def test_training_partitions_are_balanced_across_all_cores(
    spark, monkeypatch, many_partitions
):
    cores = spark.sparkContext.defaultParallelism
    partition_sizes = []

    def record_partition_sizes(texts, *_):
        partition_sizes.append(texts.rdd.glom().map(len).collect())

    monkeypatch.setattr(language_model, "_train_step", record_partition_sizes)
    train = spark.range(300 * cores, numPartitions=3 * cores).selectExpr(
        "string(id % 9) AS text"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        fit_language_model(train, SMALL)
    assert np.sum(partition_sizes, axis=0).tolist() == pytest.approx(
        [300] * cores, rel=0.2
    )
    assert np.sum(partition_sizes) == 300 * cores


def test_driver_does_not_collect_all_merged_deltas_at_once(spark, monkeypatch):
    train_step, peaks = language_model._train_step, []

    def traced_train_step(*args):
        tracemalloc.start()
        try:
            train_step(*args)
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(language_model, "_train_step", traced_train_step)
    train = documents(spark, [(1, generate_text(1, 200))])
    weights = fit_language_model(
        train, LanguageModelConfig(averaging_steps=1)
    ).network.weights
    assert weights.any() and max(peaks) < weights.nbytes / 3


@pytest.mark.parametrize("work", ["training", "scoring"])
def test_task_allocates_one_copy_of_weights_and_releases_it(spark, monkeypatch, work):
    docs = documents(spark, [(1, generate_text(1, 200))])
    settings = LanguageModelConfig(averaging_steps=1)
    memory_usage = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    train_step = language_model._train_step
    map_in_arrow = type(docs).mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def traced_func(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                memory_usage.add([tracemalloc.get_traced_memory()])
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, traced_func, schema)

    def train_with_dense_weights(texts, lexicon, network, settings):
        # Simulate training on a large corpus: all weights are nonzero, so they compress poorly.
        np.random.default_rng(0).random(dtype=np.float32, out=network.weights)
        if work == "training":
            monkeypatch.setattr(type(docs), "mapInArrow", traced_map_in_arrow)
        train_step(texts, lexicon, network, settings)

    monkeypatch.setattr(language_model, "_train_step", train_with_dense_weights)
    model = fit_language_model(docs, settings)
    if work == "scoring":
        monkeypatch.setattr(type(docs), "mapInArrow", traced_map_in_arrow)
        model.score(docs)
    retained_ratio, peak_ratio = (
        np.max(memory_usage.value, axis=0) / model.network.weights.nbytes
    )
    assert 1 <= peak_ratio < 1.5 and retained_ratio < 0.25


def test_job_encodes_each_document_once(spark, monkeypatch, tmp_path):
    rows = [
        *((n, generate_text(n, 30)) for n in range(30)),
        (None, "no id"),
        (3, None),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encode = language_model._encode
    encoded_counts = []

    def encode_spy(texts, *args, **kwargs):
        encoded_counts.append(texts.count())
        return encode(texts, *args, **kwargs)

    monkeypatch.setattr(language_model, "_encode", encode_spy)
    monkeypatch.setattr(
        jobs, "fit_language_model", partial(fit_language_model, settings=SMALL)
    )
    scores = jobs.language_model_scores(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(n for n, _ in rows)
    assert {row.held_out for row in scores} == {False, True}
    assert sum(encoded_counts) == len(rows)


def test_train_scores_match_scoring_after_fit(spark):
    rows = [
        *((n, generate_text(n, 80)) for n in range(30)),
        (None, "z" * 99),
        (3, None),
        (3, None),
    ]
    train = with_clashing_columns(documents(spark, rows), "step", "row")
    model = fit_language_model(train, SMALL, with_scores=True)
    assert_same_table(model.train_scores, model.score(train))


@pytest.mark.parametrize("n_rows", [128, 70_001])
def test_gradient_step_is_independent_of_chunk_size(monkeypatch, n_rows):
    codes = np.random.default_rng(0).integers(64, size=5000)
    results = []
    for chunk_size in (7, 10_000):
        monkeypatch.setattr(maxent, "_DECISIONS_IN_CACHE", chunk_size)
        network = MaxEnt.unigram(np.arange(1.0, 65.0), classes=8, rows=n_rows)
        grad_sq_sums = np.ones(n_rows, dtype=np.float32)
        network.learn(codes, grad_sq_sums, rate=0.5)
        results.append(np.column_stack([network.weights, grad_sq_sums]))
    np.testing.assert_array_equal(*results)


@pytest.mark.parametrize("n_rows", [0, 1, 2048])
def test_weight_deltas_are_compressed_losslessly(n_rows):
    delta = np.random.default_rng(0).normal(size=(n_rows, 32)).astype(np.float16)
    compressed = language_model._compress_delta(delta)
    assert (
        language_model._decompress_delta(pa.py_buffer(compressed)).tobytes()
        == delta.tobytes()
    )
    assert len(compressed) < 0.9 * delta.nbytes + 32
