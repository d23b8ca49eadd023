"""Test suffix sorting and repeated passage removal against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest

from hydroprofile.llm import jobs
from hydroprofile.llm.repeated_passages import Matching, remove_repeated_passages
from hydroprofile.llm.suffix_array import adjacent_common_prefixes, sort_suffixes
from hydroprofile.runtime import setting
from tests.comparison import get_physical_plan
from tests.llm.corpus import documents, generate_text, with_clashing_columns


def reference_remove_passages(rows, length):
    """Yield the ID, byte size, removed spans and remaining bytes of each distinct row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length] for _, data in rows for i in range(len(data) - length + 1)
    )
    for doc_id, data in set(rows):
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def assert_removal_matches_reference(docs_df, rows, matching):
    actual = remove_repeated_passages(docs_df, matching).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ]
    assert Counter(actual) == Counter(reference_remove_passages(rows, matching.length))


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"aaaab\x00\xff", bytes(range(256))])
@pytest.mark.parametrize("depth", [1, 5, 400])
def test_two_stage_suffix_sort_matches_direct_sort(alphabet, depth):
    rng = random.Random(depth)
    for fraction in (1.0, 0.5, 0.05, 0.0):
        data = bytes(rng.choices(alphabet, k=300)) + b"\x00\xff" + bytes(depth)
        suffix_mask = np.array(
            [rng.random() < fraction for _ in range(300)] + [False, False]
        )
        text = np.frombuffer(data, np.uint8)
        order = sort_suffixes(text, suffix_mask, depth)
        prefixes = [data[start : start + depth] for start in order]
        assert sorted(order) == np.flatnonzero(
            suffix_mask
        ).tolist() and prefixes == sorted(prefixes)
        expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
        assert adjacent_common_prefixes(text, order, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "matching", [Matching(14, 8), Matching(14, 8, crowd=3), Matching(14, 14)]
)
def test_finds_dense_repeats_regardless_of_anchor_partitioning(
    spark, matching, many_partitions
):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("aab" + "é" * (n % 2), k=n % 90))) for n in range(150)
    ]
    rows += [
        (200 + n, (generate_text(n, 9)[:n] * 30)[: 13 + n + n % 2])
        for n in range(1, 30)
    ]
    assert_removal_matches_reference(documents(spark, rows), rows, matching)


def test_removes_200_byte_repeats_and_handles_edge_case_rows(spark):
    passage = "".join(map(str, range(100, 200)))[:200]
    short_passage = "ab" * 99 + "c"
    long_text = generate_text(9, 40_000)
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage}{passage}) {short_passage}."),
        (3, f"[{short_passage}]"),
        (4, passage[:100]),
        (5, passage[100:]),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, "x" * 100_000),
        (9, long_text),
        (10, long_text[150_000:190_000]),
        (11, None),
        (12, ""),
        *[(13, generate_text(13, 80))] * 2,
        (13, generate_text(14, 80)),
        (None, generate_text(15, 80)),
        (None, generate_text(16, 80)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "doc", "data", "anchor", "kept"
    )
    assert_removal_matches_reference(docs_df, rows, Matching())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_and_shuffles_texts_once_for_removal(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_remove_passages(
            zip(*table.to_pydict().values()), 200
        )
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        report_df = jobs.repeated_passage_report(spark, sample_dir)
        # One of the two shuffles is for the spans marked for removal.
        assert get_physical_plan(report_df).count("Exchange (") == 2
        assert sorted(map(tuple, report_df.collect())) == sorted(expected)
    assert (
        get_physical_plan(report_df).partition("Initial Plan")[0].count("Scan parquet")
        == 1
    )
