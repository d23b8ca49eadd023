"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows SPANN (Chen et al., 2021). Centroids of balanced clusters are fitted on a bounded
sample and stored in a graph that is broadcast to every task. Each vector is assigned to the posting
list of its nearest centroid, and replicated to other lists if it lies near a boundary. A query
probes the lists whose centroid distance is within a given ratio of the nearest centroid's distance.
The required ratio depends on the data, so it is calibrated against brute-force search. An extra
coordinate reduces inner product search to distance search (Bachrach et al., 2014); scores are
always computed from the original vectors, in double precision.

Vectors that are null or zero, contain a null or non-finite value, or have a null id are dropped.
Shorter vectors are zero-padded. Each id is returned at most once per query, with its best score,
and self-matches are excluded. Ties are broken by lowest id. Extra columns are ignored, and the
result is empty if there are no queries or no vectors.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    hypot,
    lit,
    pmod,
    transform,
    xxhash64,
)

from hydroprofile.llm import arrays
from hydroprofile.llm.centroid_graph import CentroidGraph, l2_normalise
from hydroprofile.llm.frames import bounded_sample
from hydroprofile.llm.sharing import BroadcastModel
from hydroprofile.llm.stored_models import (
    parameter_table,
    collect_parameters,
    read_model,
    write_model,
)
from hydroprofile.llm.vector_scan import (
    HIT_LIST_SCHEMA,
    Hits,
    Vectors,
    exact_neighbours,
    merge_hits,
    scan,
    score_lower_bounds,
    filter_valid_vectors,
)
from hydroprofile.operators.skew import explode_range, shuffle_partitions
from hydroprofile.runtime import checkpointed
from hydroprofile.schema import SEED

logger = logging.getLogger(__name__)

_SAMPLE_PER_CENTROID = 8


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the index.

    Centroids are fitted on at most ``sample_rows`` vectors, which caps their number at an eighth of
    that; increase it as the corpus grows to keep lists near ``list_size``. The ratio is calibrated
    by brute-force search on a sample of ``calibration_queries`` queries. A task compares about
    ``tile_rows`` vectors with as many queries, regardless of list length or query skew.
    """

    list_size: int = 128
    replicas: int = 4
    boundary_ratio: float = 1.1
    sample_rows: int = 50_000
    calibration_queries: int = 256
    tile_rows: int = 16_384
    seed: int = SEED


@dataclass(frozen=True)
class PostingIndex:
    """An index of valid vectors with their posting list ids (``lists``) and the centroid graph."""

    postings: DataFrame
    graph: BroadcastModel[CentroidGraph]
    dimension: int
    indexing: IndexConfig

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        target_recall: float = 0.96,
        ratio: float | None = None,
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. If ``ratio`` is
        omitted, it is calibrated to reach ``target_recall`` on a sample of the queries.
        """
        queries = filter_valid_vectors(queries)
        graph = self.graph
        dimension = self.dimension
        ratio = ratio or self.calibrate(queries, k, target_recall)
        min_probes = self._lists_that_hold(k + 1)

        def select_probes(matrix: np.ndarray) -> Iterator[np.ndarray]:
            return graph.value.probes(_project_queries(matrix), ratio, min_probes)

        def search_tile(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
            return pa.table(
                Hits.best(
                    _scan_posting_lists(query_table, posting_table, dimension, k), k
                ).as_lists()
            )

        tiled_queries, tiled_postings = self._tiles(
            _assign_posting_lists(queries, dimension, select_probes)
        )
        tile_keys = "group", "query_part", "vector_part"
        cogrouped = tiled_queries.groupBy(*tile_keys).cogroup(
            tiled_postings.groupBy(*tile_keys)
        )
        return merge_hits(cogrouped.applyInArrow(search_tile, HIT_LIST_SCHEMA), k)

    def calibrate(self, queries: DataFrame, k: int, target_recall: float) -> float:
        """Return the smallest distance ratio that reaches ``target_recall`` on a query sample."""
        sample_size = self.indexing.calibration_queries
        seed = self.indexing.seed
        sample = Vectors.of(
            bounded_sample(queries, sample_size, seed).toArrow(), self.dimension
        )
        ground_truth = checkpointed(exact_neighbours(sample, self.postings, k))
        neighbour_postings = self.postings.join(
            broadcast(ground_truth), "vec_id"
        ).groupBy("query_id", "vec_id")
        ratios_by_query = dict(
            zip(sample.ids, self.graph.value.ratios(_project_queries(sample.matrix)))
        )
        pairs = neighbour_postings.agg(F.min("lists")).collect()
        required_ratios = [
            ratios_by_query[query_id][list_ids].min() for query_id, _, list_ids in pairs
        ]
        if not required_ratios:
            return 1.0
        ratio = (
            float(np.quantile(required_ratios, target_recall, method="higher")) + 1e-9
        )
        logger.info(
            "Ratio %.3f gives a recall of %.3f",
            ratio,
            np.mean(np.less(required_ratios, ratio)),
        )
        return ratio

    def save(self, path: str) -> None:
        """Save the index to a new directory so that later jobs can search without rebuilding it."""
        graph = parameter_table(self.postings.sparkSession, **vars(self.graph.value))
        metadata = {"dimension": self.dimension, "indexing": asdict(self.indexing)}
        write_model(path, {"postings": self.postings, "graph": graph}, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by :meth:`save`. Postings are read lazily from ``path``."""
        tables, metadata = read_model(spark, path)
        graph = BroadcastModel(
            spark, CentroidGraph(**collect_parameters(tables["graph"]))
        )
        return cls(
            tables["postings"],
            graph,
            metadata["dimension"],
            IndexConfig(**metadata["indexing"]),
        )

    def _lists_that_hold(self, n_vectors: int) -> int:
        """Return a list count that guarantees ``n_vectors`` distinct vectors or covers all lists."""
        list_counts = (
            self.postings.select(explode("lists").alias("list")).groupBy("list").count()
        )
        sizes = np.zeros(len(self.graph.value.centroids), dtype=np.int64)
        for list_id, size in list_counts.collect():
            sizes[list_id] = size
        sizes.sort()
        min_distinct = np.maximum(sizes, sizes.cumsum() // self.indexing.replicas)
        return int((min_distinct < n_vectors).sum()) + 1

    def _tiles(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Partition queries and vectors into tiles so each pair occurs once per group of lists."""
        n_lists = len(self.graph.value.centroids)
        tile_rows = self.indexing.tile_rows
        lists_per_group = math.ceil(n_lists / shuffle_partitions(probes.sparkSession))

        def explode_groups(df: DataFrame) -> DataFrame:
            groups = array_distinct(
                transform("lists", lambda list_id: floor(list_id / lists_per_group))
            )
            group_lists = F.filter(
                "lists",
                lambda list_id: floor(list_id / lists_per_group) == col("group"),
            )
            return df.withColumn("group", explode(groups)).withColumn(
                "lists", group_lists
            )

        def count_partitions(df: DataFrame, side: str) -> DataFrame:
            return df.groupBy("group").agg(
                ceil(count("*") / tile_rows).alias(f"{side}_parts")
            )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.join(broadcast(partition_counts), "group").select(
                *df.columns,
                pmod(xxhash64("vec_id"), f"{side}_parts").alias(f"{side}_part"),
                explode_range(col(f"{other_side}_parts")).alias(f"{other_side}_part"),
            )

        queries = explode_groups(probes)
        postings = explode_groups(self.postings)
        # Small enough to broadcast: there are no more groups than centroids.
        partition_counts = checkpointed(
            count_partitions(queries, "query").join(
                count_partitions(postings, "vector"), "group"
            )
        )
        return assign_tiles(queries, "query", "vector"), assign_tiles(
            postings, "vector", "query"
        )


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> PostingIndex:
    """Index the valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns."""
    vectors = filter_valid_vectors(vectors)
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    n_vectors, dimension, max_norm = vectors.agg(
        count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    dimension, max_norm = dimension or 1, max_norm or 1.0

    sample_table = bounded_sample(vectors, config.sample_rows, config.seed).toArrow()
    sample = (
        Vectors.of(sample_table, dimension).matrix
        if n_vectors
        else np.ones((1, dimension))
    )
    # Deduplicate the sample so that a frequent vector does not produce many identical centroids.
    sample = _project_to_sphere(np.unique(sample, axis=0), max_norm)
    n_lists = max(
        min(n_vectors // config.list_size, len(sample) // _SAMPLE_PER_CENTROID), 1
    )
    graph = BroadcastModel(
        vectors.sparkSession, CentroidGraph.fit(sample, n_lists, config.seed)
    )

    def select_lists(matrix: np.ndarray) -> Iterator[np.ndarray]:
        points = _project_to_sphere(matrix, max_norm)
        return graph.value.closure(points, config.replicas, config.boundary_ratio)

    return PostingIndex(
        _assign_posting_lists(vectors, dimension, select_lists),
        graph,
        dimension,
        config,
    )


def _project_to_sphere(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _project_queries(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([l2_normalise(matrix), np.zeros(len(matrix))])


def _assign_posting_lists(
    vectors: DataFrame,
    dimension: int,
    select_lists: Callable[[np.ndarray], Iterator[np.ndarray]],
) -> DataFrame:
    """Add the ids of the lists that ``select_lists`` flags for each vector, and checkpoint."""

    def append_list_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            list_ids = [
                arrays.list_array(
                    mask.sum(axis=1), np.nonzero(mask)[1].astype(np.int32)
                )
                for mask in select_lists(Vectors.of(batch, dimension).matrix)
            ]
            yield batch.append_column("lists", pa.concat_arrays(list_ids))

    schema = "vec_id long, embedding array<double>, lists array<int>"
    return checkpointed(vectors.mapInArrow(append_list_ids, schema))


def _scan_posting_lists(
    query_table: pa.Table, posting_table: pa.Table, dimension: int, k: int
) -> Iterator[Hits]:
    """Scan each posting list in a tile for the queries that probe it."""
    queries = Vectors.of(query_table, dimension)
    vectors = Vectors.of(posting_table, dimension)
    probes = _rows_by_list(query_table)
    postings = _rows_by_list(posting_table)
    keep_mask = _flag_first_duplicates(vectors, k + 1)
    list_rows = [
        (probes[list_id], postings[list_id][keep_mask[postings[list_id]]])
        for list_id in probes.keys() & postings.keys()
    ]
    # Lower-bound the score across all of a query's lists, to avoid keeping k candidates per list.
    is_multi_probe = pc.list_value_length(query_table["lists"]).to_numpy() > 1
    multi_probe_rows = (
        (query_rows[is_multi_probe[query_rows]], vector_rows)
        for query_rows, vector_rows in list_rows
    )
    lower_bounds = score_lower_bounds(queries, vectors, multi_probe_rows, k)
    for query_rows, vector_rows in list_rows:
        query_bounds = lower_bounds[query_rows]
        yield from scan(
            queries.take(query_rows), vectors.take(vector_rows), k, query_bounds
        )
        lower_bounds[query_rows] = query_bounds


def _rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    rows = pc.list_parent_indices(lists).to_numpy()
    order = list_ids.argsort()
    starts = arrays.run_starts(list_ids[order])
    return dict(
        zip(list_ids[order][starts].tolist(), np.split(rows[order], starts[1:]))
    )


def _flag_first_duplicates(vectors: Vectors, n: int) -> np.ndarray:
    """Flag the ``n`` lowest ids in each set of identical vectors. The rest lose the tie-break."""
    row_bytes = np.ascontiguousarray(vectors.matrix).view(
        f"V{8 * vectors.matrix.shape[1]}"
    )
    group_ids = np.unique(row_bytes.ravel(), return_inverse=True)[1]
    order = np.lexsort((vectors.ids, group_ids))
    order = order[arrays.run_starts(group_ids[order], vectors.ids[order])]
    keep_mask = np.zeros(len(group_ids), dtype=bool)
    keep_mask[order] = arrays.indices_within_runs(group_ids[order]) < n
    return keep_mask
