"""Sets of ids as bitmaps, for filtering a large table without shuffling it.

A bitmap has one row per non-empty ``word`` of 64 consecutive ids, with the ``bits`` that are set.
Ids are assigned sequentially, so there are usually far fewer words than ids. For the same reason,
tables are stored roughly in id order, and a few range predicates covering a set's ids let a scan
skip most files and pages.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, shiftright

from hydroprofile.schema import ID

BITMAP_SCHEMA = "word bigint, bits bigint"

# A hash table of this many words takes roughly 100 MB.
MAX_BROADCAST_WORDS = 2_000_000

# A set's id span is split into about 2**_RANGE_BITS ranges. Only non-empty ranges are scanned.
_RANGE_BITS = 6


def bitmap_of(df: DataFrame, column: str) -> DataFrame:
    """Build a bitmap from a column of ids."""
    bit_exprs = (
        f"shiftright({column}, 6) AS word",
        f"shiftleft(1L, int({column} & 63)) AS bits",
    )
    return merge_bitmaps(df.selectExpr(*bit_exprs))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge the rows of several bitmaps with a bitwise OR per word."""
    return bitmaps.groupBy("word").agg(bit_or("bits").alias("bits"))


class IdSet:
    """A bitmap of up to ``max_words`` words, for filtering tables by their id ``column``.

    It is broadcast if that bound allows, and sort-merge joined otherwise. Spark's own size estimate
    is not used: for one column of a wide, compressed table it is far too low.
    """

    def __init__(
        self,
        bitmap: DataFrame,
        max_words: int,
        column: str = ID,
        span: tuple[int, int] | None = None,
    ):
        self.at_most = max_words
        self.column = column
        self._span = span
        self._words = bitmap.toDF("_word", "_bits")
        self._bitmap = self._words.hint(
            "broadcast" if max_words <= MAX_BROADCAST_WORDS else "merge"
        )

    @classmethod
    def of(cls, df: DataFrame, column: str = ID) -> "IdSet":
        """Build a table's id set. Words are counted only if its rows exceed the broadcast limit."""
        bitmap = bitmap_of(df, column)
        n_rows, min_id, max_id = df.agg(
            count("*"), F.min(column), F.max(column)
        ).first()
        max_words = n_rows if n_rows <= MAX_BROADCAST_WORDS else bitmap.count()
        return cls(bitmap, max_words, column, (min_id or 0, max_id or 0))

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is in the set, pruning by id range where possible."""
        return self._filter(
            df.filter(self._in_ranges) if self._span else df, "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is not in the set."""
        return self._filter(df, "left_anti")

    def also_in(self, df: DataFrame) -> "IdSet":
        """Intersect this set with the ids in a table of any size."""
        return IdSet(
            bitmap_of(self.members(df), self.column), self.at_most, self.column
        )

    def also_in_bitmaps(self, bitmaps: DataFrame) -> "IdSet":
        """Intersect this set with the ids in bitmaps of any size."""
        matched = bitmaps.join(self._bitmap, col("word") == col("_word"))
        intersection = matched.selectExpr("word", "bits & _bits AS bits")
        return IdSet(merge_bitmaps(intersection), self.at_most, self.column)

    @cached_property
    def _in_ranges(self) -> str:
        min_word, max_word = (bound >> 6 for bound in self._span)
        bucket = shiftright(
            "_word", max((max_word - min_word).bit_length() - _RANGE_BITS, 0)
        )
        bucket_bounds = (
            self._words.groupBy(bucket).agg(F.min("_word"), F.max("_word")).collect()
        )
        ranges = [
            (first << 6, last << 6 | 63) for _, first, last in sorted(bucket_bounds)
        ]
        return _build_range_predicate(self.column, ranges) if ranges else "false"

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        word = f"shiftright({self.column}, 6)"
        bit = f"int({self.column} & 63)"
        return df.join(
            self._bitmap, expr(f"{word} = _word AND bit_get(_bits, {bit}) = 1"), how
        )


def _build_range_predicate(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a Parquet pushdown predicate for ascending ranges, nested as a binary search."""
    in_bounds = f"{column} >= {ranges[0][0]}L AND {column} <= {ranges[-1][1]}L"
    if all(low == high + 1 for (_, high), (low, _) in pairwise(ranges)):
        return f"({in_bounds})"
    mid = len(ranges) // 2
    return f"({in_bounds} AND ({_build_range_predicate(column, ranges[:mid])} OR {_build_range_predicate(column, ranges[mid:])}))"
