"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hydroprofile.runtime import small_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ra sun tel vor é ñu bis dan fe gor hul ipe".split()


def words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words. Different seeds share vocabulary but no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with up to twelve words per sentence and four sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, source[0] if source else None, text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return small_table(spark, records, SCHEMA).coalesce(2)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, lit("the caller's")))
