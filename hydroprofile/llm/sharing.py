"""Utilities for broadcasting fixed-size models to executors."""

from collections.abc import Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from hydroprofile.llm import arrays

Model = TypeVar("Model")


class BroadcastModel(Generic[Model]):
    """A broadcast dataclass. The class is pickled with the task, so executors need not import it."""

    def __init__(self, spark: SparkSession, model: Model):
        self._kind = type(model)
        self._fields = spark.sparkContext.broadcast(vars(model))

    @property
    def value(self) -> Model:
        return self._kind(**self._fields.value)

    def destroy(self) -> None:
        self._fields.destroy()


class BroadcastBlocks:
    """Broadcast arrays that tasks stream a few megabytes at a time, without caching in workers."""

    def __init__(self, spark: SparkSession, blocks: Sequence[np.ndarray]):
        sizes = np.array([block.nbytes for block in blocks])
        # Compress the blocks, since every executor stores a broadcast as an uncompressed file.
        self._parts = [
            spark.sparkContext.broadcast(
                list(map(_serialize_block, blocks[block_slice]))
            )
            for block_slice in arrays.slice_by_weight(sizes, arrays.BATCH_BYTES)
        ]

    def __iter__(self) -> Iterator[np.ndarray]:
        for broadcast in self._parts:
            for compressed, size, dtype, shape in _uncached_value(broadcast):
                yield np.frombuffer(
                    pa.decompress(compressed, size, "zstd"), dtype
                ).reshape(shape)

    def destroy(self) -> None:
        for broadcast in self._parts:
            broadcast.destroy()


def _serialize_block(block: np.ndarray) -> tuple:
    compressed = pa.compress(block.tobytes(), "zstd", asbytes=True)
    return compressed, block.nbytes, block.dtype, block.shape


def _uncached_value(broadcast: Broadcast) -> list:
    """Read a broadcast without caching it. ``value`` would stay in worker memory after the task."""
    # With I/O encryption there is no file to read, and Spark has already loaded the value.
    path = getattr(broadcast, "_path", None)
    return broadcast.load_from_path(path) if path else broadcast.value
