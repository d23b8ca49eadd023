"""Pack tokenized documents into training sequences with Sum-of-Squares bin packing.

The algorithm (Csirik et al., 2006) is online. An array counts the open windows (bins) at each fill
level, and each document goes to the level that minimises the sum of squared counts. This keeps gaps
of many sizes available, so most later documents find an exact fit.

Each input partition is packed independently, in row order. There is no shuffle or key skew, a task
holds only its open windows in memory, and a failed task can simply be retried.
"""

import zlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hydroprofile.llm import arrays
from hydroprofile.llm.frames import doc_id, sanitized_text
from hydroprofile.llm.tokenizing import END_ID, Encoder, broadcast_vocabulary

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.list_(pa.int32()),
    }
)
_IDS_PER_PARTITION = 2**36


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    document: Any
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        tail = Piece(self.document, self.start + length, self.ids[length:])
        return Piece(self.document, self.start, self.ids[:length]), tail


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that takes one document at a time and emits windows as they fill up."""

    def __init__(self, capacity: int, shortest_cut: int):
        self.capacity = capacity
        self.shortest_cut = shortest_cut
        self.n_open = 0
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self._at_level: list[list[Window]] = [[] for _ in range(capacity)]

    def add(self, document: Any, token_ids: np.ndarray) -> Iterator[Window]:
        """Split full windows off a long document, pack the rest, and yield completed windows."""
        piece = Piece(document, 0, token_ids)
        while len(piece.ids) > self.capacity:
            head, piece = piece.split(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        # Copy the slice so that it does not keep the whole batch in memory.
        window = [*self._take(level), piece._replace(ids=piece.ids.copy())]
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self.counts[level] += 1
            self.n_open += 1

    def best_level(self, size: int) -> int:
        """Return the best fill level for an item, or 0 for a new window. Ties go to the fullest."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        source_delta = 1 - 2 * source_counts
        target_delta = 2 * target_counts + 1
        source_delta[source_counts == 0] = np.iinfo(np.int32).max
        # Empty and full windows do not contribute to the sum of squares.
        source_delta[0] = target_delta[-1] = 0
        cost_delta = source_delta + target_delta
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def close(self) -> Iterator[Window]:
        """Flush all open windows, filling gaps in the fullest with pieces from the emptiest."""
        windows = [
            self._take(level)
            for level in range(self.capacity)
            for _ in range(self.counts[level])
        ]
        donor_index = 0
        while donor_index < len(windows):
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap >= self.shortest_cut and donor_index < len(windows):
                donor = windows[donor_index]
                head, tail = donor.pop().split(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(tail.ids):
                    donor.append(tail)
                donor_index += not donor
            yield window

    def _take(self, level: int) -> Window:
        if level == 0:
            return []
        self.counts[level] -= 1
        self.n_open -= 1
        return self._at_level[level].pop()


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    *,
    vocabulary: str | None = None,
    end_id: int = END_ID,
    shortest_cut: int = 16,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the tokens into sequences of ``capacity``.

    Returns one row per piece: its document (``doc_id``, ``row_id``, ``doc_tokens``), its position
    in the document (``start``, ``length``), its position in a sequence (``sequence_id``,
    ``offset``, contiguous from 0) and its token ``ids``. ``ids_crc32`` is the CRC-32 of the ids as
    little-endian 32-bit integers, for data loaders to verify. Every token is in exactly one piece.

    Normally only documents longer than a window are split. Open windows are flushed at the end of a
    partition or when their number reaches ``max_open``, and gaps of at least ``shortest_cut`` are
    then filled by splitting pieces. Set ``shortest_cut`` to ``capacity`` to use padding instead.

    A null or empty text produces only ``end_id``. Every row is packed regardless of ``doc_id``;
    ``row_id`` distinguishes duplicate and null ids. Other columns are ignored, and empty input
    gives an empty result. Sort shuffled input within partitions to get deterministic sequences.
    """
    if min(capacity, shortest_cut, max_open) < 1:
        raise ValueError("capacity, shortest_cut and max_open must be positive")
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def pack_batches(
        batches: Iterable[pa.RecordBatch], row_id: int
    ) -> Iterator[list[Window]]:
        encoder = None
        packer = SumOfSquaresPacker(capacity, shortest_cut)
        for batch in arrays.split_text_batches(batches):
            encoder = encoder or Encoder(vocab_broadcast.value, end_id)
            token_ids, lengths = encoder.encode(batch["text"])
            closed_windows = []
            for document_id, doc_token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, lengths.cumsum())
            ):
                closed_windows += packer.add(
                    (document_id, row_id, len(doc_token_ids)), doc_token_ids
                )
                if packer.n_open >= max_open:
                    closed_windows += packer.close()
                row_id += 1
            yield closed_windows
        yield list(packer.close())

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
        for windows in filter(None, pack_batches(batches, next_id)):
            yield _windows_to_batch(windows, next_id)
            next_id += len(windows)

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = END_ID
) -> DataFrame:
    """Return ``ids`` padded to ``capacity``, ``n_tokens`` and ``piece_offsets`` per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    padding = array_repeat(lit(pad_id), (capacity - col("n_tokens")).cast("int"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), padding).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("piece_offsets"),
        )
    )


def _windows_to_batch(windows: list[Window], first_sequence_id: int) -> pa.RecordBatch:
    rows, token_ids = [], []
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            position_fields = piece.start, len(piece.ids), sequence_id, offset
            rows.append(
                (*piece.document, *position_fields, zlib.crc32(piece.ids.astype("<u4")))
            )
            token_ids.append(piece.ids)
            offset += len(piece.ids)
    ids_column = arrays.list_array(
        np.fromiter(map(len, token_ids), np.int64), np.concatenate(token_ids)
    )
    return pa.record_batch([*map(list, zip(*rows)), ids_column], _PIECE_SCHEMA)
