"""Test secret scanning. All credentials are synthetic random strings."""

import random
import re
import string
from collections import Counter

import pytest

from hydroprofile.llm import secret_scan
from hydroprofile.llm.secret_scan import (
    SecretFilter,
    TrainingConfig,
    find_candidates,
    fit_secret_filter,
)
from hydroprofile.runtime import small_table
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
WORDS = "river stone window garden letter market silver winter".split()


def generate_findings(seed, count):
    rng = random.Random(seed)

    def random_string(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))

    for _ in range(count):
        hexadecimal = random_string("0123456789abcdef")
        alphanumeric = random_string(string.ascii_letters + string.digits)
        # The same string can be secret or harmless depending on its preceding text and file path.
        yield hexadecimal, 'set token = "', '" now', "app.py", True
        yield hexadecimal, 'its sha256 = "', '" now', "app.py", False
        yield alphanumeric, "use ", " there", "app.py", True
        yield alphanumeric, "use ", " there", "tests/app.py", False
        yield "".join(rng.choices(WORDS, k=5)), "use ", " there", "app.py", False
        yield random_string("x"), 'set token = "', None, None, False


@pytest.fixture(scope="module")
def trained(spark):
    rows = [
        *generate_findings(0, 80),
        (None, "", "", "", True),
        ("unlabelled", "", "", "", None),
    ]
    return fit_secret_filter(
        small_table(spark, rows, FINDINGS_SCHEMA),
        WORDS,
        TrainingConfig(max_labelled=400),
    )


def test_held_out_findings_are_classified_correctly(spark, trained):
    findings_df = small_table(spark, generate_findings(1, 60), FINDINGS_SCHEMA)
    scored = trained.score(
        with_clashing_columns(findings_df, "score", "length", "row")
    ).toPandas()
    assert ((scored.score >= 0.5) == scored.is_secret).mean() > 0.98
    assert set(scored.length) == {"the caller's"}


def test_scan_returns_only_secrets_without_python_udfs(spark, trained):
    value = "9f2c4e71ab03d8650c1e7b4a92d3f085"
    text = f'é😀 token = "{value}" {generate_text(1, 30)} sha256 = "{value}" {generate_text(2, 30)} {"".join(WORDS)}'
    secrets_df = trained.scan(
        documents(spark, [(1, text, "app.py"), (2, generate_text(3, 200), "app.py")])
    )
    assert collect_rows(secrets_df.select("doc_id", "start", "end", "candidate")) == [
        (1, 12, 44, value)
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(secrets_df))
    assert trained.scan(documents(spark, [])).collect() == []


def test_candidate_offsets_are_correct_for_edge_case_rows(spark):
    token = "Zk3" * 8
    padded = "Zk3" * 8 + "=="
    blob = "Qx7" * 100_000
    cases = {
        1: (None, []),
        2: ("", []),
        3: (
            f"{token} pwd=a!b#c$d%, x: 'éééééééééé' y={padded}\n",
            [token, "a!b#c$d%", padded],
        ),
        4: (f"{generate_text(4, 30_000)} {blob} {token}", [blob, token]),
        5: (f"ñ {token} " * 3000, [token] * 3000),
        None: (f"key: {token}", [token]),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    docs_df = with_clashing_columns(
        documents(spark, rows * 2), "found", "path", "start"
    )
    candidates = find_candidates(docs_df).collect()
    expected = Counter(
        (doc_id, value) for doc_id, (_, values) in cases.items() for value in values
    )
    assert Counter((row.doc_id, row.candidate) for row in candidates) == expected
    for row in candidates:
        context = cases[row.doc_id][0][
            row.start - len(row.before) : row.end + len(row.after)
        ]
        assert context == row.before + row.candidate + row.after


def test_coverage_counts_each_character_of_overlapping_words_once(spark):
    cases = {
        "RiverStone": 10,
        "x9stonest_riv": 7,
        "ston": 0,
        "": 0,
        "river" * 20_000: 100_000,
    }
    candidates_df = small_table(spark, zip(cases), "candidate string")
    coverage_col = secret_scan.dictionary_coverage(["river", "stone", "nest", "tone"])
    assert dict(collect_rows(candidates_df.select("candidate", coverage_col))) == cases


def test_common_words_are_ranked_by_document_frequency(spark):
    rows = enumerate(
        ["rare rare rare stone", "stone river a", "river stone apple", None]
    )
    assert secret_scan.common_words(documents(spark, rows), 3) == [
        "stone",
        "river",
        "apple",
    ]


def test_untrained_filter_keeps_every_candidate(spark):
    untrained = fit_secret_filter(small_table(spark, [], FINDINGS_SCHEMA), [])
    assert [
        row.score for row in untrained.scan(documents(spark, [(1, "x" * 30)])).collect()
    ] == [1]


def test_saved_filter_round_trips_and_contains_no_secrets(spark, trained, tmp_path):
    path = tmp_path / "filter.json"
    trained.save(spark, str(path))
    assert SecretFilter.load(spark, str(path)) == trained
    saved_json = path.read_text()
    assert not any(
        value in saved_json
        for value, *_, is_secret in generate_findings(0, 80)
        if is_secret
    )
