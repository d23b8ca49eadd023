"""Secret scanning with a random forest to filter out false positives.

A high-recall regex finds *candidates*: long opaque tokens and values in assignments. Most are
harmless, such as long words, checksums and placeholders. A forest trained on labelled findings
classifies them by length, character class transitions, dictionary coverage, document path and
surrounding words. Candidate extraction, features and trees are all Spark expressions, and only
candidates are shuffled.

Null and empty texts have no candidates, and a null path is treated as empty. Findings from rows
with the same id, path and text are deduplicated; null ids are preserved. Findings without a label
or a candidate are excluded from training, and with no training data every candidate is kept. Extra
columns are ignored, and empty input produces no findings.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    split,
    struct,
    substr,
    xxhash64,
)

from hydroprofile import filesystem
from hydroprofile.llm.frames import (
    bounded_sample,
    with_columns_no_pushdown,
    sanitized_text,
)
from hydroprofile.llm.trees import Tree, fit_random_forest
from hydroprofile.runtime import checkpointed
from hydroprofile.schema import SEED

CONTEXT_CHARS = 48

_ASSIGNMENT = r"""[=:] {0,3}["']?"""
_CANDIDATE = (
    rf"""{_ASSIGNMENT}[!-~&&[^"',;:=]]{{8,}}+={{0,2}}(?![^\s"',;:])"""
    r"|(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w+/-]{10,}+){0,2}(?:={1,2}(?![\w=]))?"
)

_SHORTEST_WORD, _LONGEST_WORD = 4, 8

# Common words in code and placeholders, which may not rank among the top words of a prose corpus.
_CODE_WORDS = """
    access admin change client config default dummy enter environ example file here insert name
    pass password private public replace sample secret server string test token user value your
""".split()

# Keyword patterns matched against a finding's surrounding text and file path.
_CREDENTIAL_WORDS = r"secret|token|passw|pwd|credential|bearer|auth(?!or\b)|key"
_CHECKSUM_WORDS = (
    r"\b(sha\d*|md5|hash|checksum|digest|commit|revision|etag|uuid)\b|[\W_]id\b"
)
_EXAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|your"
_EXAMPLE_PATHS = (
    r"(^|[^a-z])(tests?|docs?|examples?|samples?|fixtures?|readme)([^a-z]|$)"
)
_SETTINGS_PATHS = (
    r"config|settings|deploy|secret|credential|\.(env|ini|ya?ml|properties)$"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_labelled`` findings are used, sampled by hash."""

    max_labelled: int = 10_000
    trees: int = 24
    depth: int = 8
    seed: int = SEED


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    trees: Sequence[Tree]
    dictionary: Sequence[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add or replace ``score``, the trees' mean probability that the candidate is a secret."""
        input_df = candidates.drop("score").select(
            struct("*").alias("row"), *_evidence_columns()
        )
        # Aggregate over an array to keep the large trees out of codegen, which has a size limit.
        tree_scores = expr(
            f"array({', '.join(tree.sql() for tree in self.trees) or '1D'})"
        )
        total = aggregate(tree_scores, lit(0.0), lambda acc, x: acc + x)
        features_df = with_columns_no_pushdown(
            input_df, _feature_columns(self.dictionary)
        )
        scored_df = with_columns_no_pushdown(
            features_df, {"score": total / max(len(self.trees), 1)}
        )
        return scored_df.select("row.*", "score")

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return the candidates from :func:`find_candidates` that score at least ``threshold``."""
        return self.score(find_candidates(docs, path_col)).filter(
            col("score") >= threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and the dictionary as a new JSON file. Findings are not stored."""
        filesystem.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a filter written by :meth:`save`."""
        payload = filesystem.read_json(spark, path)
        return cls(
            [Tree.from_dict(tree) for tree in payload["trees"]], payload["dictionary"]
        )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per potential secret: ``doc_id, path, start, end, candidate, before, after``.

    Offsets are zero-based code point indices, and ``end`` is exclusive. ``before`` and ``after``
    hold the surrounding text, stopping at adjacent candidates. Label these rows to train a filter.
    """
    texts = docs.select(
        "doc_id", col(path_col).cast("string").alias("path"), sanitized_text()
    )
    matches = regexp_extract_all("text", lit(_CANDIDATE), 0)
    matched_df = with_columns_no_pushdown(texts, {"found": matches}).filter(
        F.size("found") > 0
    )
    split_df = with_columns_no_pushdown(
        matched_df, {"gap": split("text", _CANDIDATE), "variant": xxhash64("text")}
    )
    next_gaps = F.slice("gap", 2, F.size("found")).alias("next_gap")
    matches_with_context = arrays_zip("found", "gap", next_gaps)
    doc_key_cols = "doc_id", "path", "variant"
    assignment_prefix = regexp_extract("piece.found", f"^{_ASSIGNMENT}", 0)
    candidates = (
        split_df.select(
            *doc_key_cols, posexplode(matches_with_context).alias("n", "piece")
        )
        .filter(col("piece.found").isNotNull())
        .select(
            *doc_key_cols,
            "n",
            (F.length("piece.gap") + F.length("piece.found")).alias("advance"),
            substr("piece.found", F.length(assignment_prefix) + 1).alias("candidate"),
            right(concat("piece.gap", assignment_prefix), lit(CONTEXT_CHARS)).alias(
                "before"
            ),
            left("piece.next_gap", lit(CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
        .withColumn(
            "end", F.sum("advance").over(Window.partitionBy(*doc_key_cols).orderBy("n"))
        )
    )
    start = (col("end") - F.length("candidate")).alias("start")
    return candidates.select(
        "doc_id", "path", start, "end", "candidate", "before", "after"
    )


def common_words(docs: DataFrame, size: int = 5000) -> list[str]:
    """Build a dictionary in the corpus's languages: the top short words by document frequency."""
    pattern = rf"(?<![^\s])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?!\S)"
    words = array_distinct(regexp_extract_all(sanitized_text(), lit(pattern), 0))
    doc_freqs = docs.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in doc_freqs.orderBy(desc("count"), "word").limit(size).collect()
    ]


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> SecretFilter:
    """Train on findings with ``candidate, before, after, path`` and a boolean ``is_secret``."""
    words = {word.lower() for word in dictionary if word.isascii() and word.isalpha()}
    words = sorted(words.union(_CODE_WORDS))
    labelled_df = findings.filter(
        col("is_secret").isNotNull() & (F.length("candidate") > 0)
    )
    labelled_df = labelled_df.select(
        *_evidence_columns(), col("is_secret").cast("int").alias("label")
    )
    sample = bounded_sample(labelled_df, training.max_labelled, training.seed)
    features = _feature_columns(words)
    train_df = checkpointed(
        with_columns_no_pushdown(sample, features).select(*features, "label")
    )
    trees = fit_random_forest(
        train_df, list(features), training.trees, training.depth, training.seed
    )
    return SecretFilter(trees, words)


def dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Count the characters in the ``candidate`` column that are covered by a dictionary word."""
    words = ", ".join(f"'{word}'" for word in dictionary)
    # The lookahead captures the letters at every position in one pass, for any candidate length.
    return expr(f"""
        aggregate(
            transform(
                regexp_extract_all(lower(candidate), '(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1),
                ahead -> array_max(filter(
                    sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
                    n -> n <= length(ahead) AND left(ahead, n) IN ({words})))),
            named_struct('covered', 0, 'reach', 0),
            (so_far, word) -> named_struct(
                'covered', so_far.covered + int(greatest(so_far.reach, word) > 0),
                'reach', greatest(so_far.reach, word, 1) - 1),
            so_far -> so_far.covered)
    """)


def _evidence_columns() -> list[Column]:
    names = "candidate", "before", "after", "path"
    return [coalesce(col(name).cast("string"), lit("")).alias(name) for name in names]


def _feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    length = greatest(F.length("candidate"), lit(1))
    before, path = lower("before"), lower("path")
    context = lower(concat_ws(" ", "before", "after"))

    def match_ratio(pattern: str) -> Column:
        return regexp_count("candidate", lit(pattern)) / length

    features = {
        "length": length,
        "transitions": match_ratio("(?:[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++)")
        - 1 / length,
        "letter_digit_transitions": match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "unchanged_neighbours": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "vowels": match_ratio("[aeiouAEIOU]"),
        "marks": match_ratio("[^a-zA-Z0-9]"),
        "dictionary_coverage": dictionary_coverage(dictionary) / length,
        "example_path": path.rlike(_EXAMPLE_PATHS),
        "settings_path": path.rlike(_SETTINGS_PATHS),
        "assigned": before.rlike(f"{_ASSIGNMENT}$"),
        "named_as_credential": before.rlike(rf"({_CREDENTIAL_WORDS})\w*\W*$"),
        "credential_nearby": context.rlike(_CREDENTIAL_WORDS),
        "checksum_nearby": context.rlike(_CHECKSUM_WORDS),
        "example_nearby": context.rlike(_EXAMPLE_WORDS),
    }
    return {name: column.cast("double") for name, column in features.items()}
