"""Test Order MinHash clustering against full pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pytest

from hydroprofile.llm import order_minhash
from hydroprofile.llm.components import connected_components
from hydroprofile.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from hydroprofile.llm.order_minhash import OrderMinHash, banded_matches, hash_words
from hydroprofile.llm.workspace import workspace
from hydroprofile.runtime import small_table
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns, words

METHOD = OrderMinHash()


def full_matches(a, b):
    row = np.zeros(len(b) + 1, dtype=int)
    b = np.array(b)
    for item in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == item)))
    return row[-1]


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def cluster_by_brute_force(texts):
    def hash_shingles(text):
        tokens = text.lower().split()
        return [hash(tuple(tokens[i : i + 5])) for i in range(len(tokens) - 4)]

    def are_similar(a, b):
        is_candidate = 2 * len(set(a) & set(b)) > len(set(a))
        return is_candidate and 9 * full_matches(a, b) >= 4 * (len(a) + len(b))

    kmers = [hash_shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if are_similar(kmers[a], kmers[b])]
    return find_connected_components(range(len(texts)), edges)


def apply_random_edits(tokens, n_edits, rng):
    result = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return result


def get_kmers(tokens):
    return METHOD.kmers(hash_words(" ".join(tokens)))


def test_banded_alignment_matches_full_alignment_above_threshold(monkeypatch):
    monkeypatch.setattr(order_minhash, "_ROWS_PER_STRIP", 4)
    rng = random.Random(0)
    for _ in range(600):
        a = rng.choices(range(4), k=rng.randint(1, 50))
        b = [
            item for old in a for item in rng.choice([[old]] * 12 + [[], [old, 2], [7]])
        ] or [0]
        best = full_matches(a, b)
        assert banded_matches(a, b, int(best)) == banded_matches(a, b, 1) == best
        assert METHOD.are_similar(np.array(a), np.array(b)) == (
            9 * best >= 4 * (len(a) + len(b))
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [words(n, 200) for n in range(8)]
    original = get_kmers(sum(parts, []))
    reordered = get_kmers(sum(parts[::-1], []))
    edited = get_kmers(apply_random_edits(sum(parts, []), 7, random.Random(0)))

    def sketch_similarity(a, b):
        return (METHOD.sketch(a) == METHOD.sketch(b)).mean()

    assert len(set(original) & set(reordered)) > 0.97 * len(original)
    assert sketch_similarity(original, reordered) < 0.2 and not METHOD.are_similar(
        original, reordered
    )
    assert sketch_similarity(original, edited) > 0.7 and METHOD.are_similar(
        original, edited
    )
    assert sketch_similarity(get_kmers(parts[0] * 2), get_kmers(parts[0] * 20)) < 0.2


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-50, 50), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (70, 70),
    ]
    rng.shuffle(edges)
    with workspace(spark, "test") as materialize:
        edges_df = materialize(
            small_table(spark, edges, "node long, root long").repartition(4)
        )
        actual = dict(
            collect_rows(connected_components(edges_df, materialize, links_per_task=50))
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_clusters_match_brute_force_with_small_tiles(spark, many_partitions):
    rng = random.Random(0)
    template = words(0, 150)
    passage = words(1, 90)
    # Variants near the threshold, with near-duplicates that cannot be reached via the template.
    variants = [apply_random_edits(template, rng.randint(0, 7), rng) for _ in range(70)]
    near_duplicates = [apply_random_edits(variant, 1, rng) for variant in variants[:40]]
    overlapping = [[*passage, *words(100 + n, 5 + n)] for n in range(40)]
    chain = [words(2, 400)[8 * n : 8 * n + 120] for n in range(12)]
    texts = [
        " ".join(tokens)
        for tokens in (*variants, *near_duplicates, *overlapping, *chain)
    ]
    rng.shuffle(texts)
    expected = cluster_by_brute_force(texts)
    assert 20 < len(set(expected.values())) < 100
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), tile_nodes=16
    )
    assert dict(collect_rows(clusters_df)) == expected


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    retained = [
        (1, None),
        (4, "Two words"),
        (6, "two others"),
        (7, long_text),
        (9, generate_text(9, 70)),
    ]
    dropped = [
        (2, ""),
        (3, " \n"),
        (5, "two  WORDS"),
        (8, f"{long_text} more"),
        (None, "no id"),
    ]
    duplicates = [(n, generate_text(9, 70)) for n in (9, *range(100, 400))]
    docs_df = documents(spark, [*retained, *dropped, *duplicates])
    docs_df = with_clashing_columns(docs_df, "row", "variant", "class_id", "node")
    assert (
        sorted(collect_rows(drop_near_duplicates(docs_df)))
        == collect_rows(docs_df)[: len(retained)]
    )


@pytest.mark.parametrize("rows, expected", [([], []), ([(3, "a"), (3, "b")], [(3, 3)])])
def test_handles_input_without_candidate_pairs(spark, rows, expected):
    assert collect_rows(near_duplicate_classes(documents(spark, rows))) == expected
