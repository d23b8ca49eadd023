"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from hydroprofile import filesystem
from hydroprofile.llm import arrays
from hydroprofile.llm.frames import sanitized_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0

_CACHE_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**12

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Byte classes. Bytes in classes above ``_SPACE`` cannot start whitespace or an added token.
_UNSURE, _SPACE, _ALPHANUMERIC, _PUNCTUATION, _OTHER = range(5)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. The default file is in ``$TOKENIZER_DIR``.

    A path without a scheme is local to the machine that submits the job.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(json.dumps(filesystem.read_json(spark, uri)))


def token_count(spark: SparkSession, vocabulary: str | None = None) -> Column:
    """Count the tokens in the ``text`` column, including the end token. Null or empty text gives 1."""
    tokenizer_broadcast = broadcast_vocabulary(spark, vocabulary)

    @arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in arrays.split_text_batches(
            pa.record_batch([texts], ["text"]) for texts in columns
        ):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            yield pa.array(encoder.encode(batch["text"])[1])

    return count(sanitized_text())


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer always splits at the space or line break before a word and at the
    punctuation after it. Text can therefore be split there, and a word's tokens do not depend on
    what follows it. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._byte_kinds = _byte_kinds(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and the count per text."""
        data, text_offsets = arrays.string_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        buffers = pa.py_buffer(split_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, *buffers
        ).dictionary_encode()

        cache_indices = self._look_up(words.dictionary)
        ids_per_word = self._ids.take(cache_indices).take(words.indices)
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        ids = np.insert(
            ids_per_word.flatten().to_numpy(), token_offsets[1:], self._end_id
        )
        return ids, np.diff(token_offsets).astype(np.int64) + 1

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the cache indices of distinct words, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = arrays.lookup_indices(words, self._words)
        data, offsets = arrays.string_bytes(words)
        has_leading_space = _spaces_before_words(self._kinds(data), offsets)[
            offsets[:-1]
        ]
        for mask, tokenize in (
            (has_leading_space, self._in_bulk),
            (~has_leading_space, self._one_by_one),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, tokenize(words.take(misses))])
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return pa.array(cache_indices)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that are guaranteed to be token boundaries."""
        byte_classes = self._kinds(data)
        is_boundary = _spaces_before_words(byte_classes, text_offsets)
        is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
            byte_classes[1:] == _PUNCTUATION
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)

    def _in_bulk(self, words: pa.Array) -> pa.ListArray:
        """Tokenize whitespace-prefixed words as concatenated text, then split the ids by byte offset."""
        data, offsets = arrays.string_bytes(words)
        chunks = arrays.slice_by_weight(np.diff(offsets), _BYTES_PER_CALL)
        texts = (
            data[offsets[chunk.start] : offsets[chunk.stop]].tobytes().decode()
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(map(self._tokenize, texts)), np.int32)
        token_offsets = np.searchsorted(arrays.offsets(self._token_bytes[ids]), offsets)
        return arrays.list_array(np.diff(token_offsets), ids)

    def _one_by_one(self, words: pa.Array) -> pa.ListArray:
        return pa.array(map(self._tokenize, words.to_pylist()), pa.list_(pa.int32()))

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length by token id. Byte-level tokens use one character per byte, unlike added tokens."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _spaces_before_words(
    byte_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the offsets followed by one whitespace byte and a word in the same text."""
    mask = np.zeros(len(byte_classes) + 1, dtype=bool)
    mask[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] > _SPACE)
    mask[text_offsets - 1] = False
    return mask


def _byte_kinds(tokenizer: Tokenizer) -> bytes:
    """Classify all 256 byte values. Splits are never allowed before a byte used in an added token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_split = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not pre_tokenizer.add_prefix_space
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
    if not can_split:
        return bytes([_UNSURE] * 256)
    no_split_bytes = set("".join(token.content for token in added_tokens).encode())
    if any(token.single_word for token in added_tokens):
        # ``single_word`` tokens treat an underscore as a word character.
        no_split_bytes.add(ord("_"))
    byte_classes = np.full(256, _OTHER, np.uint8)
    byte_classes[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    byte_classes[list(set(string.punctuation.encode()) - no_split_bytes)] = _PUNCTUATION
    byte_classes[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
    ] = _UNSURE
    byte_classes[list(set(b" \t\n\r") - no_split_bytes)] = _SPACE
    return byte_classes.tobytes()
