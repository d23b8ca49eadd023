"""Exact blockwise inner-product search and merging of top-k results.

Vector DataFrames have the columns ``vec_id`` and ``embedding``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from hydroprofile.llm import arrays

HIT_LIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

_MAX_SCORES_PER_BATCH = 2**18


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Cast embeddings to doubles and drop rows with a null id, zero vector or non-finite value."""
    vectors_df = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


class Vectors(NamedTuple):
    """A block of vectors stored as a matrix."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimension: int) -> "Vectors":
        """Build a block from Arrow data, zero-padding or truncating each vector to ``dimension``."""
        embeddings = pc.list_slice(
            batch["embedding"], 0, dimension, return_fixed_size_list=True
        )
        values = np.asarray(pc.list_flatten(embeddings).fill_null(0.0), dtype=float)
        return cls(
            np.asarray(batch["vec_id"], dtype=np.int64), values.reshape(-1, dimension)
        )

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.matrix[rows])


class Hits(NamedTuple):
    """Query-vector pairs with their inner-product scores."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best(cls, partial_hits: Iterable["Hits"], k: int) -> "Hits":
        """Return the top ``k`` distinct vectors per query in rank order, breaking ties by lowest id."""
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        hits = cls(*map(np.concatenate, zip(empty, *partial_hits)))
        hits = hits.take(np.lexsort((hits.vec_ids, -hits.scores, hits.query_ids)))
        pair_order = np.lexsort((hits.vec_ids, hits.query_ids))
        unique_rows = pair_order[
            arrays.run_starts(hits.query_ids[pair_order], hits.vec_ids[pair_order])
        ]
        hits = hits.take(np.sort(unique_rows))
        return hits.take(arrays.indices_within_runs(hits.query_ids) < k)

    def take(self, rows: np.ndarray) -> "Hits":
        return Hits(*(column[rows] for column in self))

    def as_lists(self) -> pa.RecordBatch:
        """Group the hits into one row per query. The hits must already be sorted."""
        starts = arrays.run_starts(self.query_ids)
        sizes = np.diff(starts, append=len(self.query_ids))
        list_columns = [
            arrays.list_array(sizes, values) for values in (self.vec_ids, self.scores)
        ]
        return pa.record_batch(
            [self.query_ids[starts], *list_columns], ["query_id", "vec_ids", "scores"]
        )


def scan(
    queries: Vectors, vectors: Vectors, k: int, lower_bounds: np.ndarray
) -> Iterator[Hits]:
    """Yield each query's top ``k`` hits, pruning self-matches and scores below its lower bound.

    Bounds that admit too many candidates are raised in place to this block's k-th best score.
    Rounding in a matrix product varies by position, so it only selects candidates within an error
    margin. These are rescored in a fixed summation order so that equal vectors get equal scores.
    """
    # Duplicate ids count only once, so allow an extra candidate for each duplicate row.
    limit = k + len(vectors.ids) - len(np.unique(vectors.ids))
    for chunk, approx, margin in _approximate_scores(queries, vectors):
        (ids, matrix), bounds = queries.take(chunk), lower_bounds[chunk]
        mask = (ids[:, None] != vectors.ids) & (approx >= (bounds - margin)[:, None])
        to_prune = np.flatnonzero(mask.sum(axis=1) > limit)
        if len(to_prune):
            cutoff = (
                _top_n_scores(
                    np.where(mask[to_prune], approx[to_prune], -np.inf), limit
                )[:, 0]
                - margin[to_prune]
            )
            bounds[to_prune] = np.maximum(bounds[to_prune], cutoff)
            mask[to_prune] &= approx[to_prune] >= (bounds - margin)[to_prune, None]
        rows, columns = np.divmod(np.flatnonzero(mask), len(vectors.ids))
        scores = np.zeros(len(rows))
        for left, right in zip(matrix.T, vectors.matrix.T):
            scores += left[rows] * right[columns]
        yield Hits.best([Hits(ids[rows], vectors.ids[columns], scores)], k)


def score_lower_bounds(
    queries: Vectors,
    vectors: Vectors,
    inverted_lists: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score in its lists, or -inf if there is none.

    Each inverted list is a pair of row indices: the queries that probe it and the vectors it holds.
    Self-matches are excluded, and each id counts in only one list so that duplicates are not
    treated as distinct neighbours.
    """
    top_scores = np.full((len(queries.ids), k), -np.inf)
    is_unseen = np.zeros(len(vectors.ids), dtype=bool)
    is_unseen[np.unique(vectors.ids, return_index=True)[1]] = True
    for query_rows, vector_rows in inverted_lists:
        candidates = vectors.take(vector_rows[is_unseen[vector_rows]])
        is_unseen[vector_rows] = False
        for chunk, approx, margin in _approximate_scores(
            queries.take(query_rows), candidates
        ):
            rows = query_rows[chunk]
            approx -= margin[:, None]
            approx[queries.ids[rows, None] == candidates.ids] = -np.inf
            top_scores[rows] = _top_n_scores(np.hstack([top_scores[rows], approx]), k)
    # Overflow can produce NaN, which is not a valid bound, so replace it with -inf.
    return np.fmax(top_scores.min(axis=1), -np.inf)


def merge_hits(hit_lists_df: DataFrame, k: int) -> DataFrame:
    """Merge hit lists into a ranked top ``k`` per query, keeping one batch in memory at a time."""

    def to_ranked_batch(hits: Hits) -> pa.RecordBatch:
        ranks = (arrays.indices_within_runs(hits.query_ids) + 1).astype(np.int32)
        columns = [hits.query_ids, ranks, hits.vec_ids, hits.scores]
        return pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_hits = Hits.best([], k)
        for batch in filter(len, batches):
            query_ids = np.repeat(
                batch["query_id"].to_numpy(), batch["vec_ids"].value_lengths()
            )
            flat_columns = (
                batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
            )
            hits = Hits.best([pending_hits, Hits(query_ids, *flat_columns)], k)
            pending_hits = hits.take(hits.query_ids == query_ids[-1])
            yield to_ranked_batch(hits.take(hits.query_ids != query_ids[-1]))
        yield to_ranked_batch(pending_hits)

    sorted_df = hit_lists_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(
        merge_partition, "query_id long, rank int, vec_id long, score double"
    )


def exact_neighbours(queries: Vectors, vectors_df: DataFrame, k: int) -> DataFrame:
    """Find the exact nearest neighbours of a small set of queries by brute-force search."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = Hits.best([], k)
        lower_bounds = np.full(len(queries.ids), -np.inf)
        for batch in batches:
            block = Vectors.of(batch, queries.matrix.shape[1])
            top_hits = Hits.best([top_hits, *scan(queries, block, k, lower_bounds)], k)
        yield top_hits.as_lists()

    return merge_hits(
        vectors_df.select("vec_id", "embedding").mapInArrow(
            search_partition, HIT_LIST_SCHEMA
        ),
        k,
    )


def _approximate_scores(
    queries: Vectors, vectors: Vectors
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, scores against all vectors and error margins for each chunk of queries."""
    if len(vectors.ids) == 0:
        return
    error_scale = (
        4 * np.finfo(float).eps * vectors.matrix.shape[1] * np.abs(vectors.matrix).max()
    )
    chunk_size = max(_MAX_SCORES_PER_BATCH // len(vectors.ids), 1)
    for start in range(0, len(queries.ids), chunk_size):
        chunk = slice(start, start + chunk_size)
        matrix = queries.matrix[chunk]
        yield chunk, matrix @ vectors.matrix.T, error_scale * np.abs(matrix).sum(axis=1)


def _top_n_scores(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the top ``n`` scores per row, with the smallest first. Reorders ``scores`` in place."""
    scores.partition(-n, axis=1)
    return scores[:, -n:]
