"""Exact substring deduplication: remove every repeated passage from a corpus using suffix arrays.

A *window* is a substring of ``length`` bytes. A single suffix array over all windows would not fit
on one machine, so windows are partitioned such that identical ones are always co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its ``anchor_length``-byte substrings.
   Adjacent windows usually share an anchor and are grouped into a *segment*.
2. Anchors are counted. A segment with a unique anchor cannot repeat, so it is filtered out.
3. The remaining segments are shuffled by anchor. Each task sorts their suffixes block by block. A
   window is unique if it shares no ``length``-byte prefix with a neighbour in the suffix array.
4. For hot anchors with too much data for one block, such as that of a licence line, segments are
   deduplicated and then processed recursively as separate texts, with longer anchors.

Hashes only determine partitioning, so the result is exact. A unique window has exactly one
location, so results never need to be joined back to the many copies of a passage.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    flatten,
    inline,
    lit,
    struct,
    substring,
    transform,
    xxhash64,
)

from hydroprofile.llm import arrays, suffix_array
from hydroprofile.llm.workspace import Store, workspace
from hydroprofile.operators.skew import salted_lookup
from hydroprofile.runtime import checkpointed

_SEGMENT_FIELDS = ["anchor", "start", "windows", "weight"]
_WINDOWS_PER_SCAN = 2**14
_BLOCK_BYTES = 2**19

# Terminates each segment with an ascending byte pair, so suffix induction cannot cross segments.
_SEPARATOR = b"\x00\xff"


@dataclass(frozen=True)
class Matching:
    """Passage matching settings. Only ``length`` affects the result; the rest tune performance.

    An anchor is hot if its load exceeds the equivalent of ``crowd`` typically sized segments.
    """

    length: int = 200
    anchor_length: int = 48
    crowd: int = 512

    def __post_init__(self):
        if not 8 <= self.anchor_length <= self.length or self.crowd < 2:
            raise ValueError(
                "anchor_length must lie between 8 and length, and crowd above 1"
            )

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.length - self.anchor_length + 1

    def finer(self) -> "Matching":
        """Return a copy with longer anchors, cutting their gap to ``length`` to a fifth.

        Repeated calls converge to ``anchor_length == length``.
        """
        return replace(self, anchor_length=self.length - (self.choices - 1) // 5)


def remove_repeated_passages(
    docs: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Remove every byte covered by a window that occurs more than once in the input.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte ``start``, exclusive
    ``end``) and the ``kept`` bytes. Span boundaries may split a UTF-8 character. All occurrences
    are removed, including overlapping ones within a text; windows never cross documents.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Rows with the
    same id and text count as repeats and produce one output row, with their count in ``n_rows``.
    Null ids are treated like any other id, extra columns are ignored, and empty input produces an
    empty result.
    """
    data = coalesce(col("text").cast("binary"), lit(b""))
    # Cast the join key to its exact stored type; otherwise every join would reshuffle the texts.
    doc_key = struct("doc_id", xxhash64(data)).cast(
        "struct<doc_id: long, variant: long>"
    )
    texts = docs.select(doc_key.alias("doc"), data.alias("data"))
    distinct_texts = texts.groupBy("doc").agg(
        first("data").alias("data"), count("*").alias("n_rows")
    )

    with workspace(docs.sparkSession, "passages") as store:
        marks_df = reduce(
            DataFrame.union, _build_signed_runs(texts, distinct_texts, config, store)
        )
        marks_agg = flatten(collect_list("marks")).alias("marks")
        marks_by_doc = checkpointed(marks_df.groupBy("doc").agg(marks_agg))

    marked_df = distinct_texts.join(marks_by_doc, "doc", "left")
    return marked_df.select("doc.doc_id", "n_rows", "data", "marks").mapInArrow(
        partial(_remove_repeats_from_batches, config.length),
        "doc_id long, n_rows long, n_bytes long, "
        "removed array<struct<start: long, end: long>>, kept binary",
    )


def _build_signed_runs(
    texts: DataFrame, distinct_texts: DataFrame, config: Matching, store: Store
) -> Iterator[DataFrame]:
    """Yield DataFrames of signed window runs. A window repeats if its runs' signs sum to over 0.

    ``distinct_texts`` is ``texts`` deduplicated, with the occurrence count in ``n_rows``.
    """
    candidates = store(_candidate_segments(texts, config, store))
    yield candidates.select(
        "doc", transform("segments", lambda run: _signed_run(run, 1)).alias("marks")
    )

    segment_bytes = substring(
        "data", col("start") + 1, col("windows") + config.length - 1
    )
    segments = distinct_texts.join(candidates, "doc").select(
        "doc", "n_rows", "data", inline("segments")
    )
    segments = segments.withColumn("data", segment_bytes)
    is_hot = (col("load") > config.crowd) & lit(config.choices > 1)
    unique_runs = _search_suffix_arrays(segments.filter(~is_hot), config.length)
    # Materialise both branches together so that they reuse the same shuffle of the texts.
    combined_df = store(
        unique_runs.unionByName(
            _deduplicate_segments(segments.filter(is_hot)), allowMissingColumns=True
        )
    )
    # Hot segments with no duplicates are unmarked too, then re-evaluated by the recursive call.
    runs_to_unmark = combined_df.filter("n_rows IS NULL OR n_rows = 1")
    yield runs_to_unmark.select(
        "doc", array(_signed_run(struct("start", "windows"), -1)).alias("marks")
    )

    hot_segments = combined_df.filter("n_rows > 0").selectExpr(
        "struct(doc, start) AS doc", "data", "n_rows"
    )
    if hot_segments.count():
        for marks_df in _build_signed_runs(
            hot_segments, hot_segments, config.finer(), store
        ):
            shifted_marks = transform(
                "marks", lambda run: _signed_run(run, run.sign, col("doc.start"))
            )
            yield marks_df.withColumn("marks", shifted_marks).select("doc.doc", "marks")


def _signed_run(run: Column, sign: Column | int, offset: Column | int = 0) -> Column:
    start = (run.start + offset).alias("start")
    return struct(start, run.windows.alias("windows"), lit(sign).alias("sign"))


def _candidate_segments(texts: DataFrame, config: Matching, store: Store) -> DataFrame:
    """Return, for each text, the locations of segments whose anchor occurs more than once."""
    segments = store(texts.select("doc", _explode_segments(config)))
    repeated_anchors = store(
        segments.groupBy("anchor").agg(F.sum("weight").alias("load")).filter("load > 1")
    )
    location = struct("doc", "start")
    candidates = salted_lookup(
        segments.drop("weight"), repeated_anchors, "anchor", location, size="load"
    )
    segments_agg = collect_set(struct("anchor", "start", "windows", "load"))
    return candidates.groupBy("doc").agg(segments_agg.alias("segments"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments by content, keeping one location and summing ``n_rows``."""
    location = F.min(struct("doc", "start", "windows")).alias("place")
    deduplicated_df = segments.groupBy("data").agg(
        location, F.sum("n_rows").alias("n_rows")
    )
    return deduplicated_df.select("place.*", "n_rows", "data")


def _explode_segments(config: Matching) -> Column:
    """Explode the ``data`` column into one row per segment."""

    @arrow_udf("array<struct<anchor: long, start: int, windows: int, weight: int>>")
    def find_segments(texts: pa.Array) -> pa.Array:
        segments = [np.empty((4, 0), dtype=np.int64)]
        counts = np.zeros(len(texts), dtype=np.int64)
        for row, value in enumerate(texts):
            data = value.as_py()
            for offset in range(0, len(data) - config.length + 1, _WINDOWS_PER_SCAN):
                chunk = data[offset : offset + _WINDOWS_PER_SCAN + config.length - 1]
                segments.append(_compute_segments(chunk, offset, config))
                counts[row] += segments[-1].shape[1]
        anchors, *int_fields = np.hstack(segments)
        structs = pa.StructArray.from_arrays(
            [anchors, *np.int32(int_fields)], _SEGMENT_FIELDS
        )
        return arrays.list_array(counts, structs)

    return inline(find_segments("data"))


def _compute_segments(data: bytes, offset: int, config: Matching) -> np.ndarray:
    """Return the anchor, start offset, window count and weight of each segment in ``data``.

    The weight is 1 unless the anchor recurs within the segment, which may then repeat internally.
    """
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    for step in _doubling_steps(8, config.anchor_length):
        hashes = arrays.mix_bits(hashes[:-step]) + hashes[step:]
    anchors = hashes = arrays.mix_bits(hashes).view(np.int64)
    for step in _doubling_steps(1, config.choices):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    # Full-length anchors get one segment per window, so deduplication leaves one row per anchor.
    starts = (
        arrays.run_starts(anchors) if config.choices > 1 else np.arange(len(anchors))
    )
    n_windows = np.diff(starts, append=len(anchors))
    # An anchor recurs if it slides out of the window but the next window has the same anchor.
    anchor_recurs = hashes[: len(anchors)] == anchors
    anchor_recurs[starts + n_windows - 1] = False
    weights = -(-n_windows // config.choices) + np.logical_or.reduceat(
        anchor_recurs, starts
    )
    return np.array([anchors[starts], starts + offset, n_windows, weights])


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow spans from ``width`` to ``target`` by merging them pairwise."""
    while width < target:
        step = min(width, target - width)
        yield step
        width += step


def _search_suffix_arrays(segments: DataFrame, length: int) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_anchor(batches):
            yield _unique_window_runs(block, length)

    return (
        segments.select("anchor", "doc", "start", "n_rows", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("data", concat("data", lit(_SEPARATOR)))
        .mapInArrow(search_partition, segments.select("doc", "start", "windows").schema)
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        group_starts = arrays.run_starts(rows["anchor"].to_numpy())
        group_sizes = np.add.reduceat(
            pc.binary_length(rows["data"]).to_numpy(), group_starts
        )
        *complete_slices, last_slice = arrays.slice_by_weight(group_sizes, _BLOCK_BYTES)
        for group_slice in complete_slices:
            yield rows[group_starts[group_slice.start] : group_starts[group_slice.stop]]
        carryover = [rows[group_starts[last_slice.start] :]]
    yield from carryover


def _unique_window_runs(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once in the block."""
    data, bounds = arrays.string_bytes(block["data"])
    text = np.concatenate([data, np.zeros(length, dtype=np.uint8)])
    segment_starts = bounds[:-1]
    n_windows = np.diff(bounds) - len(_SEPARATOR) - length + 1
    is_unique = np.zeros(len(data), dtype=bool)
    is_unique[arrays.concat_ranges(segment_starts, n_windows)] = True

    order = suffix_array.sort_suffixes(text, is_unique, length)
    matches_next = suffix_array.adjacent_common_prefixes(text, order, length) == length
    is_unique[order[:-1][matches_next]] = is_unique[order[1:][matches_next]] = False
    has_duplicates = block["n_rows"].to_numpy() > 1
    is_unique[
        arrays.concat_ranges(segment_starts[has_duplicates], n_windows[has_duplicates])
    ] = False

    starts, ends = arrays.find_true_runs(is_unique)
    rows = np.searchsorted(segment_starts, starts, side="right") - 1
    doc_offsets = block["start"].to_numpy()[rows] + starts - segment_starts[rows]
    columns = [block["doc"].take(rows), *np.int32([doc_offsets, ends - starts])]
    return pa.record_batch(columns, ["doc", "start", "windows"])


def _remove_repeats_from_batches(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["data"]).to_numpy()
        for row_slice in arrays.slice_by_weight(sizes, _BLOCK_BYTES):
            yield _remove_repeats_from_batch(batch[row_slice], length)


def _remove_repeats_from_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, bounds = arrays.string_bytes(batch["data"])
    starts, n_windows, signs = (
        field.to_numpy() for field in batch["marks"].flatten().flatten()
    )
    starts = starts + np.repeat(
        bounds[:-1], batch["marks"].value_lengths().fill_null(0)
    )
    deltas = np.zeros(len(data), dtype=np.int32)
    np.add.at(deltas, np.append(starts, starts + n_windows), np.append(signs, -signs))

    starts, ends = arrays.find_true_runs(deltas.cumsum(dtype=np.int32) > 0)
    ends = ends + length - 1
    rows = np.searchsorted(bounds, starts, side="right") - 1
    merge_idx = np.flatnonzero((starts[1:] <= ends[:-1]) & (rows[1:] == rows[:-1]))
    (starts, rows), ends = np.delete([starts, rows], merge_idx + 1, axis=1), np.delete(
        ends, merge_idx
    )

    span_offsets = [starts - bounds[rows], ends - bounds[rows]]
    n_spans = np.bincount(rows, minlength=len(batch))
    output_bounds = bounds - arrays.offsets(ends - starts)[arrays.offsets(n_spans)]
    output_bytes = np.delete(data, arrays.concat_ranges(starts, ends - starts))
    buffers = [
        None,
        pa.py_buffer(output_bounds.astype(np.int32)),
        pa.py_buffer(output_bytes),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_rows": batch["n_rows"],
            "n_bytes": np.diff(bounds),
            "removed": arrays.list_array(
                n_spans, pa.StructArray.from_arrays(span_offsets, ["start", "end"])
            ),
            "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
        }
    )
