"""Test PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from hydroprofile.llm import jobs
from hydroprofile.llm.personal_data import (
    KINDS,
    find_spans,
    mask,
    mask_personal_data,
    with_personal_data,
)
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns


def reference_find_matches(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        weighted = [
            d * (1 + pos % 2) for pos, d in enumerate(reversed(extract_digits(value)))
        ]
        return (
            16 <= len(weighted) <= 19
            and sum(d - 9 * (d > 9) for d in weighted) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "kind, written",
    [
        ("email", "jane.roe@example.org"),
        ("email", "jane [at] example [dot] org"),
        ("email", "Jane dot Roe AT mail dot example DOT org"),
        ("email", "jane(at)example.org"),
        ("email", "jane.77 at example.org"),
        ("email", "jаnе＠ехample．org"),
        ("email", "ja\u200bne@exam\u00adple.org"),
        ("email", "oﬃce@example.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "4111.1111.1111.1111"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "two-oh-two five five five, zero one four three"),
        ("phone", "plus vier neun drei null fünf fünf fünf null eins"),
        ("phone", "+1 202‑555‑0143"),
        ("phone", "(202) 555-0143"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, written):
    prefix = "İ😀 ﬁrst\u200b (dot) x one two three; write: "
    text = f"{prefix}{written}; thanks"
    assert (kind, len(prefix), len(prefix + written)) in [
        span[:3] for span in find_spans(text)
    ]
    assert mask(text) == f"{prefix}[{kind.upper()}]; thanks"


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Then one or two left at the dot com party.",
        "It is sold at example.org for 1,299.00, order 2025550143.",
        "One, two, three, go! Version 10.400.2.1 came on 2024-03-01.",
        "Это обычный текст о погоде.",
        "4111 1111 1111 1112",
        "un " * 10,
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert find_spans(text) == [] and mask(text) == text


def test_masks_adjacent_phone_and_card_numbers():
    text = "+1 (202) 555-0143 4111111111111111"
    assert reference_find_matches(text) == [] and mask(text) == "[PHONE] [CARD]"


def test_plain_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"ab_@@...--  +(07é",
        "25",
        "256",
        "1.2",
        "4111111111111111",
        "+1 202",
        " at ",
        "one ",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        spans = find_spans(text)
        assert [span[:3] for span in spans if span.plain] == reference_find_matches(
            text
        ), text
        assert all(0 <= span.start < span.end <= len(text) for span in spans)
        seen_kinds |= {span.kind for span in spans if span.plain}
    assert seen_kinds == set(KINDS)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", "one ", " at ", "a-", "1 "]
)
def test_masks_pii_after_long_repetitive_prefix(unit):
    assert mask(unit * 200_000 + "; jane@example.org").endswith("; [EMAIL]")


def test_masking_preserves_rows_and_other_columns(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.cd"),
        (None, "a@b.cd"),
        (5, f"{long_text} 10.0.0.1"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "spans", "start")
    masked_df = mask_personal_data(docs_df)
    expected = [None, "", "[EMAIL]", "[EMAIL]", f"{long_text} [IP]"]
    assert [row.text for row in masked_df.collect()] == expected
    assert collect_rows(masked_df.drop("text")) == collect_rows(docs_df.drop("text"))
    assert [len(row.spans) for row in with_personal_data(docs_df).collect()] == [
        0,
        0,
        1,
        1,
        1,
    ]
    assert with_personal_data(mask_personal_data(documents(spark, []))).collect() == []


def test_job_reports_each_document_in_single_pass(spark, larger_dir):
    report_df = jobs.personal_data_report(spark, larger_dir)
    assert get_physical_plan(report_df).count(
        "ArrowEvalPython ("
    ) == 1 and "Exchange" not in get_physical_plan(report_df)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc in pq.read_table(f"{larger_dir}/documents.parquet").to_pylist():
        spans, row = reference_find_matches(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
