"""Text statistics, computed as Spark expressions over the full text.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds, and blank
lines are ignored. Null text is treated as empty, so all its counts are 0.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from hydroprofile.llm.frames import (
    with_columns_no_pushdown,
    let,
    unique_column_name,
    sanitized_text,
)

WINDOW_WORDS = 3
_POSITION_BITS = 31


def with_counts(docs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the named counts as long columns, replacing any existing ones. Requires no shuffle."""
    text, words, lines = (
        unique_column_name(docs, name) for name in ("_text", "_words", "_lines")
    )
    split_df = docs.withColumn(text, sanitized_text()).withColumns(
        {
            words: array_remove(split(text, r"\s+"), ""),
            lines: F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = _count_columns(col(text), col(words), col(lines))
    counts_df = with_columns_no_pushdown(
        split_df, {name: counts[name].cast("long") for name in names}
    )
    return counts_df.drop(text, words, lines)


def _count_columns(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    return {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "word_chars": length(concat_ws("", words)),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_sentence_marks": count_chars(".!?。！？।؟"),
        "n_broken_chars": count_chars(r"\x00-\x08\x0E-\x1F�"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_cut_off_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by trigrams that occur at least twice in the text.

    Sorting each trigram's hash, packed with its position, finds candidates cheaply. Sorting those
    few candidates by their words then rules out hash collisions, for an exact count in O(n log n).
    """
    position_mask = 2**_POSITION_BITS - 1

    def find_repeated_positions(words: Column) -> Column:
        def get_ngram(pos: Column) -> list[Column]:
            return [get(words, pos + offset) for offset in range(WINDOW_WORDS)]

        def unpack_ngram(packed: Column) -> Column:
            pos = packed.bitwiseAND(position_mask).cast("int")
            return struct(
                concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
            )

        start_words = F.slice(
            words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0))
        )
        hashed = transform(
            start_words,
            lambda _, pos: shiftleft(xxhash64(*get_ngram(pos)), _POSITION_BITS) + pos,
        )
        candidates = _keep_duplicates(
            hashed, lambda packed: shiftright(packed, _POSITION_BITS)
        )
        repeated = _keep_duplicates(
            transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
        )
        return sort_array(repeated["place"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    return let(let(words, find_repeated_positions), count_covered_words)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
