"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice: as written, and after :mod:`deobfuscation` has normalised homoglyphs,
spelled-out digits and obfuscated separators. Spans from the second pass are mapped back to source
offsets and combined with those from the first. Offsets are in code points, with exclusive ends.
Processing is per row and linear in the text length, with no shuffle.

Null and empty texts have no spans and are left unchanged. All rows are kept, including duplicates
and null ids, and empty input gives an empty result. Only the output column is added or replaced.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import from_arrow_type

from hydroprofile.llm import arrays
from hydroprofile.llm.deobfuscation import normalise
from hydroprofile.llm.frames import sanitized_text

KINDS = ("email", "ip", "card", "phone")

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "plain": pa.bool_(),
        }
    )
)

_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Prefilter: every numeric identifier lies within such a run, so the patterns below scan only those.
_NUMERIC = re.compile(r"[0-9+(][0-9 ().+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Common digit groupings, which are recognised even when adjacent to another number.
_GROUPED_CARD = re.compile(
    r"(?<![0-9])(?=([0-9]{4}([ .-]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4,}+))"
)
_GROUPED_PHONE = re.compile(
    r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}([.-])[0-9]{3}\1)"
    r"[0-9]{4}(?![0-9])"
)
_NATIONAL_PHONE = re.compile(r"(?<![0-9+.-])[0-9](?:-?[0-9]){9,10}(?![.-]?[0-9])")


class Span(NamedTuple):
    """A PII match. ``plain`` is true if the standard patterns find it without deobfuscation."""

    kind: str
    start: int
    end: int
    plain: bool


def with_personal_data(docs: DataFrame, output_col: str = "spans") -> DataFrame:
    """Add an array column of PII spans, sorted by kind (in ``KINDS`` order) and then by offset."""

    @arrow_udf(from_arrow_type(_SPANS))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text.as_py()) for text in texts], _SPANS)

    return docs.withColumn(output_col, find_spans_udf(sanitized_text()))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text``, including obfuscated PII, with placeholders such as ``[EMAIL]``."""

    @arrow_udf("string")
    def mask_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in arrays.split_text_batches(
            pa.record_batch([texts], ["text"]) for texts in text_batches
        ):
            yield pa.array([mask(text.as_py()) for text in batch["text"]], pa.string())

    return docs.withColumn(
        "text", when(col("text").isNotNull(), mask_udf(sanitized_text()))
    )


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text. A partially obfuscated identifier may produce two spans."""
    plain_matches = set(_standard_matches(text))
    normalised = normalise(text)
    normalised_matches = set()
    for kind, *offsets in (
        *_standard_matches(normalised.text),
        *_grouped_number_matches(normalised.text),
    ):
        start, end = normalised.source_span(*offsets)
        if kind in KINDS:
            normalised_matches.add((kind, start, end))
        elif any(map(str.isalpha, text[start:end])):
            # Bare digits could be e.g. an order number, but spelled-out ones imply a phone number.
            normalised_matches.add(("phone", start, end))

    spans: list[Span] = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for match in sorted(
        plain_matches | normalised_matches, key=lambda match: (match[1], -match[2])
    ):
        kind, _, end = match
        if match in plain_matches or end > max_end_by_kind[kind]:
            spans.append(Span(*match, match in plain_matches))
            max_end_by_kind[kind] = max(max_end_by_kind[kind], end)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def mask(text: str) -> str:
    """Replace PII spans with placeholders. Overlapping spans share the first one's placeholder."""
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _standard_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    # Match backwards from each @ to avoid quadratic time on long runs of letters.
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        mailbox = _MAILBOX.match(text[search_start : domain.start()][::-1])
        search_start = domain.end() if mailbox else domain.start()
        if mailbox:
            yield "email", domain.start() - mailbox.end(), domain.end()

    numeric_detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for numeric_run in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in numeric_detectors:
            for match in pattern.finditer(text, *numeric_run.span()):
                if is_valid(match[0]):
                    yield kind, *match.span()


def _grouped_number_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for numeric_run in _NUMERIC.finditer(text):
        for match in _GROUPED_CARD.finditer(text, *numeric_run.span()):
            if _is_card(match[1]):
                yield "card", *match.span(1)
        for kind, pattern in (("phone", _GROUPED_PHONE), ("digits", _NATIONAL_PHONE)):
            for match in pattern.finditer(text, *numeric_run.span()):
                yield kind, *match.span()


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 8 <= sum(map(str.isdigit, candidate)) <= 15
