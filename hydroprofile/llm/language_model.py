"""Score texts with a maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. A token's
probability factors into its class, its slot and the word within the slot, each conditioned on the
preceding words (see :mod:`maxent`). The most frequent words get dedicated slots, and the rest are
hashed into shared slots by suffix. Every training word is a distinct outcome and context; each
shared slot has one extra outcome for out-of-vocabulary (OOV) words. The model is initialised from
add-one smoothed counts.

Training runs one epoch, split into several steps. In each step, tasks run AdaGrad on their own
partitions from the same initial weights, and their updates are averaged through a shuffle. The
vocabulary stays distributed: a bounded number of short, frequent words is broadcast, and the rest
are looked up with a join.

A null or empty text yields only the end token. Every row is counted and scored, including
duplicates and null ids; other columns are ignored. Without training data, all slots are equally
likely. Empty input gives an empty result. Weights, unlike counts, depend slightly on partitioning.
"""

import math
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from hydroprofile.llm import arrays
from hydroprofile.llm.frames import doc_id, sanitized_text
from hydroprofile.llm.maxent import END_SLOT, MaxEnt, WordRuns, empty_weights
from hydroprofile.llm.sharing import BroadcastModel, BroadcastBlocks
from hydroprofile.llm.stored_models import (
    parameter_table,
    collect_parameters,
    read_model,
    write_model,
)
from hydroprofile.llm.workspace import Store, with_small_arrow_batches, workspace
from hydroprofile.operators.skew import salted_lookup
from hydroprofile.runtime import checkpointed, session_with, small_table, with_settings
from hydroprofile.schema import SEED

# Words are never empty, so the empty string is a safe sentinel for the end token.
END = ""

_MAX_BROADCAST_WORD_LENGTH = 64
_WEIGHT_BLOCKS = 256
_UPDATES_PER_MERGE = 256
_FETCH_BATCHES = 16
_UPDATE_SCHEMA = "block long, task long, tokens long, change binary"
# Staged files are similar in size, so partitions are balanced unless the scan packs files together.
_ONE_FILE_PER_PARTITION = {"spark.sql.files.openCostInBytes": "4g"}


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters. The model has ``classes`` squared slots."""

    classes: int = 32
    weight_rows: int = 2**19
    broadcast_words: int = 500_000
    averaging_steps: int = 3
    learning_rate: float = 0.5
    damping: float = 8.0
    seed: int = SEED

    def __post_init__(self):
        if self.classes < 2 or self.classes % 2 or self.weight_rows <= self.classes:
            raise ValueError("classes must be even, positive and less than weight_rows")

    @property
    def own_slots(self) -> int:
        """The number of slots dedicated to a single token, which is half of all slots."""
        return self.classes**2 // 2


class Tokens(NamedTuple):
    """Concatenated, dictionary-encoded texts. ``places`` indexes into the distinct ``words``."""

    words: pa.Array
    places: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Counts and codes of the end token, followed by the frequent words by descending count."""

    words: pa.Array
    counts: np.ndarray
    codes: np.ndarray
    own_slots: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's slot and its lexicon index, which is -1 if not found."""
        indices = arrays.lookup_indices(words, self.words)
        slots = self.codes[indices] % (2 * self.own_slots)
        return (
            np.where(indices < 0, _shared_slots(words, self.own_slots), slots),
            indices,
        )


class _BroadcastNetwork:
    """A network broadcast in blocks, so each task holds only its working copy of the weights."""

    def __init__(self, spark: SparkSession, network: MaxEnt):
        self._priors = BroadcastModel(
            spark, replace(network, weights=network.weights[:0])
        )
        self._shape = network.weights.shape
        self.blocks = BroadcastBlocks(spark, _split_weights(network))

    def load(self) -> MaxEnt:
        arrays.release_memory()
        network = replace(self._priors.value, weights=empty_weights(self._shape))
        for local_block, broadcast_block in zip(
            _split_weights(network), self.blocks, strict=True
        ):
            local_block[:] = broadcast_block
        return network

    def destroy(self) -> None:
        self._priors.destroy()
        self.blocks.destroy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has every training ``word``, its count ``n`` and ``code``.

    ``train_scores`` holds the :meth:`score` output for the training texts if the model was fitted
    with ``with_scores=True``. It is not saved with the model.
    """

    vocabulary: DataFrame
    lexicon: BroadcastModel[Lexicon]
    runs: WordRuns
    network: MaxEnt
    train_tokens: int
    train_types: int
    train_scores: DataFrame | None = None

    @property
    def slot_mass(self) -> np.ndarray:
        """The total add-one smoothed count per slot, plus one for OOV words in shared slots."""
        return _slot_mass(self.runs, self.network.weights.shape[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each text.

        ``score`` comes from the model, and ``base_score`` from an add-one unigram baseline.
        """
        with workspace(docs.sparkSession, "scoring") as store:
            texts = docs.select(doc_id(), sanitized_text())
            return self._score_encoded(
                _encode(texts, self.lexicon, self.vocabulary, store), store
            )

    def _score_encoded(self, encoded: DataFrame, store: Store) -> DataFrame:
        lexicon = self.lexicon
        network = _BroadcastNetwork(encoded.sparkSession, self.network)
        log_total = math.log10(self.train_tokens + self.train_types + 1)

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_network = network.load()
            for batch in arrays.split_text_batches(batches):
                scores = local_network.log10_probabilities(
                    _resolve_codes(batch, lexicon.value)
                )
                lengths = batch["n_tokens"].to_numpy()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": lengths,
                        "n_known": batch["n_known"],
                        "base_score": batch["log_counts"].to_numpy()
                        - lengths * log_total,
                        "score": np.add.reduceat(scores, arrays.offsets(lengths)[:-1]),
                    }
                )

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scored = store(encoded.mapInArrow(score_partition, schema))
        network.destroy()
        return checkpointed(scored)

    def save(self, folder: str) -> None:
        """Save the model to a new folder, so that later jobs can score without retraining."""
        spark = self.vocabulary.sparkSession
        lexicon = self.lexicon.value
        tables = {
            "vocabulary": self.vocabulary,
            "lexicon": parameter_table(
                spark, words=lexicon.words, counts=lexicon.counts, codes=lexicon.codes
            ),
            "runs": parameter_table(spark, **self.runs._asdict()),
            "weights": parameter_table(spark, weights=self.network.weights),
        }
        metadata = {
            "train_tokens": self.train_tokens,
            "train_types": self.train_types,
            "own_slots": lexicon.own_slots,
        }
        write_model(folder, tables, metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`. The vocabulary is read lazily from the folder."""
        tables, metadata = read_model(spark, folder)
        if "runs" not in tables:
            raise ValueError(f"{folder} holds a model without word codes; fit it again")
        lexicon = Lexicon(
            **collect_parameters(tables["lexicon"]), own_slots=metadata.pop("own_slots")
        )
        weights = collect_parameters(tables["weights"])["weights"]
        runs, (n_rows, classes) = (
            WordRuns(**collect_parameters(tables["runs"])),
            weights.shape,
        )
        unigram = MaxEnt.unigram(_slot_mass(runs, classes), classes, n_rows, runs)
        network = replace(unigram, weights=weights)
        return cls(
            tables["vocabulary"],
            BroadcastModel(spark, lexicon),
            runs,
            network,
            **metadata,
        )


def fit_language_model(
    train: DataFrame,
    settings: LanguageModelConfig = LanguageModelConfig(),
    *,
    with_scores: bool = False,
) -> LanguageModel:
    """Build the vocabulary from the ``text`` column, then train the weights on all its tokens.

    ``with_scores`` also scores the training texts with the final model, keyed by ``doc_id``. This
    is cheaper than scoring them later, since they are already encoded.
    """
    id_cols = [doc_id()] if with_scores else []
    spark = train.sparkSession
    texts = with_small_arrow_batches(train.select(*id_cols, sanitized_text()))
    with workspace(spark, "vocabulary") as store:
        word_counts = store(_count_words(texts.select("text"), settings.own_slots))
        word_codes = checkpointed(
            _assign_codes(
                _assign_dedicated_slots(word_counts, settings), settings, store
            )
        )
    histogram = (
        word_codes.groupBy("slot", "n", _log_count_bucket().alias("level"))
        .count()
        .toArrow()
    )
    slots, counts, buckets, n_types = (
        column.to_numpy() for column in histogram.columns
    )
    lexicon = BroadcastModel(
        spark, _build_lexicon(word_codes, np.bincount(buckets, n_types), settings)
    )
    arrays.release_memory()
    vocabulary = word_codes.select("word", "n", "code")

    runs = _smoothed_count_runs(slots, counts, n_types, settings)
    classes = settings.classes
    network = MaxEnt.unigram(
        _slot_mass(runs, classes), classes, settings.weight_rows, runs
    )
    model = LanguageModel(
        vocabulary, lexicon, runs, network, int(counts @ n_types), int(n_types.sum())
    )
    n_steps = settings.averaging_steps
    n_tasks = _num_training_tasks(texts, n_steps)
    with workspace(session_with(spark, _ONE_FILE_PER_PARTITION), "training") as store:
        by_step = texts.withColumn(
            "step", pmod(xxhash64(lit(settings.seed), "text"), n_steps)
        )
        with workspace(spark, "encoding") as temp_store:
            encoded = with_small_arrow_batches(
                store(_encode(by_step, lexicon, vocabulary, temp_store))
            )
        for step in range(n_steps):
            step_texts = encoded.filter(col("step") == step).drop("doc_id")
            _train_step(step_texts.coalesce(n_tasks), lexicon, network, settings)
        if not with_scores:
            return model
        with workspace(spark, "scoring") as temp_store:
            scores = model._score_encoded(
                encoded.coalesce(n_steps * n_tasks), temp_store
            )
    return replace(model, train_scores=scores)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words and append the end token to each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Prepend the end token so it gets index 0, as do empty strings at the start or end of a text.
    encoded = pa.concat_arrays(
        [pa.array([END]), word_lists.flatten()]
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()[1:]
    ends = arrays.offsets(word_lists.value_lengths())[1:]
    ends = ends - np.searchsorted(np.flatnonzero(word_ids == 0), ends)
    word_ids = np.insert(word_ids[word_ids != 0], ends, 0)
    return Tokens(encoded.dictionary, word_ids, np.diff(ends, prepend=0) + 1)


def _shared_slots(words: pa.Array, own_slots: int) -> np.ndarray:
    """Hash words to shared slots by their last three bytes, a good cue to language and grammar."""
    data, offsets = arrays.string_bytes(words)
    data = np.append(data, np.uint8(0))
    suffix_hash = np.zeros(len(words), dtype=np.uint64)
    for from_end in (3, 2, 1):
        positions = np.where(np.diff(offsets) >= from_end, offsets[1:] - from_end, -1)
        suffix_hash = arrays.mix_bits(suffix_hash + data[positions])
    return (own_slots + suffix_hash % np.uint64(own_slots)).astype(np.int32)


def _count_words(texts: DataFrame, own_slots: int) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            words, word_ids, _ = tokenize(batch["text"])
            columns = [words, _shared_slots(words, own_slots), np.bincount(word_ids)]
            yield pa.record_batch(columns, ["word", "slot", "n"])

    partial_counts = texts.mapInArrow(count_partition, "word string, slot int, n long")
    return partial_counts.groupBy("word", "slot").agg(F.sum("n").alias("n"))


def _assign_dedicated_slots(
    word_counts: DataFrame, settings: LanguageModelConfig
) -> DataFrame:
    """Assign dedicated slots to the end token and the most frequent short words."""
    short_words = word_counts.filter(
        octet_length("word").between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    top_words = (
        short_words.orderBy(desc("n"), "word").limit(settings.own_slots - 1).collect()
    )
    rows = list(enumerate([END, *(row.word for row in top_words)], start=END_SLOT))
    dedicated_slots = small_table(
        word_counts.sparkSession, rows, "own int, word string"
    )
    return word_counts.join(broadcast(dedicated_slots), "word", "left").select(
        "word", "n", coalesce("own", "slot").alias("slot")
    )


def _assign_codes(
    word_counts: DataFrame, settings: LanguageModelConfig, store: Store
) -> DataFrame:
    """Assign codes by frequency rank in each slot. Shared slots reserve rank 0 for OOV words."""
    # A range-partitioned sort spreads a skewed slot over many tasks; a window would use only one.
    id_cols = {"part": spark_partition_id(), "number": monotonically_increasing_id()}
    sorted_words = store(
        word_counts.orderBy("slot", desc("n"), "word").withColumns(id_cols)
    )
    partition_stats = sorted_words.groupBy("slot", "part").agg(
        count("*").alias("size"), F.min("number").alias("first")
    )
    n_preceding = F.sum("size").over(Window.partitionBy("slot").orderBy("part")) - col(
        "size"
    )
    offsets = partition_stats.select(
        "slot", "part", (n_preceding - col("first")).alias("shift")
    )
    rank = (
        col("number") + col("shift") + (col("slot") >= settings.own_slots).cast("long")
    )
    return sorted_words.join(broadcast(offsets), ["slot", "part"]).select(
        "word", "n", "slot", (rank * settings.classes**2 + col("slot")).alias("code")
    )


def _log_count_bucket() -> Column:
    """Map a word's count to one of a few hundred log-scale buckets."""
    return floor(8 * log2("n"))


def _build_lexicon(
    word_codes: DataFrame, bucket_sizes: np.ndarray, settings: LanguageModelConfig
) -> Lexicon:
    """Collect dedicated-slot words and short words of the top buckets within ``broadcast_words``."""
    min_bucket = int((bucket_sizes[::-1].cumsum() > settings.broadcast_words).sum())
    is_eligible = (_log_count_bucket() >= min_bucket) & (
        octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    entries = (
        word_codes.filter(is_eligible | (col("slot") < settings.own_slots))
        .drop("slot")
        .toArrow()
    )
    is_end = pc.equal(entries["word"], END)
    words = entries.filter(pc.invert(is_end)).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    return Lexicon(
        pa.concat_arrays(
            [pa.array([END]), words["word"].combine_chunks().cast(pa.string())]
        ),
        np.append(entries.filter(is_end)["n"].to_numpy().sum(), words["n"].to_numpy()),
        np.append(END_SLOT, words["code"].to_numpy()),
        settings.own_slots,
    )


def _smoothed_count_runs(
    slots: np.ndarray,
    counts: np.ndarray,
    n_types: np.ndarray,
    settings: LanguageModelConfig,
) -> WordRuns:
    """Build runs of add-one smoothed counts for all outcomes from the per-slot count histogram."""
    unseen_slots = np.arange(settings.own_slots, settings.classes**2)
    if END_SLOT not in slots:
        unseen_slots = np.append(END_SLOT, unseen_slots)
    slots = np.append(unseen_slots, slots)
    ones = np.ones_like(unseen_slots)
    run_lengths = np.append(ones, n_types)
    mass = np.append(ones, counts + 1)
    order = np.lexsort((-mass, mass > 1, slots))
    return WordRuns(slots[order], run_lengths[order], mass[order])


def _slot_mass(runs: WordRuns, classes: int) -> np.ndarray:
    return np.bincount(runs.slots, runs.sizes * runs.mass, classes**2)


def _rare_words(vocabulary: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Select words the lexicon may be missing: long ones, and any at or below its minimum count."""
    min_count = int(lexicon.counts[-1])
    return vocabulary.filter(
        (col("n") <= min_count) | (octet_length("word") > _MAX_BROADCAST_WORD_LENGTH)
    )


def _encode(
    texts: DataFrame, lexicon: BroadcastModel, vocabulary: DataFrame, store: Store
) -> DataFrame:
    """Encode the tokens of each ``text``, sum their log counts, and pass other columns through.

    ``text`` becomes packed int32 values: a word's lexicon index, or its negated slot if it is not
    in the lexicon. ``rare`` lists the position and code of lexicon misses found in the vocabulary.
    """
    passthrough = texts.drop("text").schema

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            words, word_ids, lengths = tokenize(batch["text"])
            arrays.release_memory()
            slots, indices = lexicon.value.look_up(words)
            counts = np.where(indices < 0, 0, lexicon.value.counts[indices])[word_ids]
            indices = np.where(indices < 0, -slots, indices).astype(np.int32)[word_ids]
            starts, misses = arrays.offsets(lengths)[:-1], np.flatnonzero(indices < 0)
            n_misses = np.add.reduceat(indices < 0, starts, dtype=np.int64)
            missing_words = pa.StructArray.from_arrays(
                [misses - starts.repeat(n_misses), words.take(word_ids[misses])],
                ["place", "word"],
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough.names},
                    "text": [text.tobytes() for text in np.split(indices, starts[1:])],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "log_counts": np.add.reduceat(np.log10(counts + 1), starts),
                    "missing": arrays.list_array(n_misses, missing_words),
                }
            )

    schema = (
        f"{passthrough.toDDL()}, text binary, n_tokens long, n_known long, log_counts double, "
        "missing array<struct<place long, word string>>"
    )
    # Row ids are materialised with the rows, so they stay stable if a downstream task is retried.
    row_id = monotonically_increasing_id()
    partly_encoded = store(
        texts.mapInArrow(encode_partition, schema).withColumn("row", row_id)
    )
    rare_words = _rare_words(vocabulary, lexicon.value)
    rare_matches = store(
        salted_lookup(
            partly_encoded.select("row", inline("missing")), rare_words, "word", "row"
        )
        # The join scatters a text's words, so map-side aggregation would build single-item lists.
        .repartition("row")
        .groupBy("row")
        .agg(
            collect_list(struct("place", "code")).alias("rare"),
            F.sum(log10(col("n") + 1)).alias("log_rare"),
        )
    )
    return partly_encoded.join(rare_matches, "row", "left").select(
        *passthrough.names,
        "text",
        "rare",
        "n_tokens",
        (col("n_known") + coalesce(array_size("rare"), lit(0))).alias("n_known"),
        (col("log_counts") + coalesce("log_rare", lit(0))).alias("log_counts"),
    )


def _resolve_codes(batch: pa.RecordBatch, lexicon: Lexicon) -> np.ndarray:
    """Convert :func:`_encode` output to a flat array of codes. An OOV word's code is its slot."""
    indices = arrays.string_bytes(batch["text"])[0].view(np.int32)
    codes = np.where(indices < 0, -indices, lexicon.codes.take(indices, mode="clip"))
    starts = arrays.offsets(batch["n_tokens"].to_numpy())[:-1]
    rare = batch["rare"]
    positions, rare_codes = (field.to_numpy() for field in rare.flatten().flatten())
    codes[starts.repeat(rare.value_lengths().fill_null(0).to_numpy()) + positions] = (
        rare_codes
    )
    return codes


def _num_training_tasks(texts: DataFrame, n_steps: int) -> int:
    """Return the task count per step. Tasks are long-running, so every wave must fill all cores."""
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    # A step reads 1 / n_steps of the texts, so a task covers n_steps partitions per update.
    return n_cores * max(texts.rdd.getNumPartitions() // (n_steps * n_cores), 1)


def _train_step(
    texts: DataFrame,
    lexicon: BroadcastModel,
    model: MaxEnt,
    settings: LanguageModelConfig,
) -> None:
    """Train on each partition independently, then add the averaged deltas to the weights."""
    initial_network = _BroadcastNetwork(texts.sparkSession, model)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n_tokens = initial_network.load(), 0
        grad_sq_sums = np.full(settings.weight_rows, settings.damping, dtype=np.float32)
        for batch in arrays.split_text_batches(batches):
            codes = _resolve_codes(batch, lexicon.value)
            network.learn(codes, grad_sq_sums, settings.learning_rate)
            n_tokens += len(codes)
        if n_tokens:
            task_info = {"task": TaskContext.get().partitionId(), "tokens": n_tokens}
            # Emit deltas block by block to avoid another full copy of the weights in the task.
            for block, (new, old) in enumerate(
                zip(_split_weights(network), initial_network.blocks)
            ):
                delta = _compress_delta(new - old)
                yield pa.RecordBatch.from_pylist(
                    [{"block": block, **task_info, "change": delta}]
                )

    updates = texts.mapInArrow(train_partition, _UPDATE_SCHEMA)
    n_tasks = texts.rdd.getNumPartitions()
    while n_tasks > 1:
        rekeyed = updates.withColumn("task", floor(col("task") / _UPDATES_PER_MERGE))
        updates = rekeyed.groupBy("block", "task").applyInArrow(
            _average_updates, _UPDATE_SCHEMA
        )
        n_tasks = math.ceil(n_tasks / _UPDATES_PER_MERGE)
    _apply_updates(model, updates)
    initial_network.destroy()


def _apply_updates(model: MaxEnt, updates: DataFrame) -> None:
    """Collect and apply merged deltas in batches, as collecting holds several copies in memory."""
    write_conf = {
        "spark.sql.files.maxRecordsPerFile": str(_WEIGHT_BLOCKS // _FETCH_BATCHES)
    }
    with workspace(
        session_with(updates.sparkSession, _ONE_FILE_PER_PARTITION), "step"
    ) as store:
        merged = store(with_settings(updates, write_conf))
        blocks = _split_weights(model)
        files = [posixpath.basename(path) for path in merged.inputFiles()]
        for offset in range(min(_FETCH_BATCHES, len(files))):
            # Arrow transfers binary data as is; pickled rows would add about 50% overhead.
            batch = merged.filter(
                col("_metadata.file_name").isin(files[offset::_FETCH_BATCHES])
            ).toArrow()
            for block, delta in zip(batch["block"].to_pylist(), batch["change"]):
                blocks[block] += _decompress_delta(delta.as_buffer()).reshape(
                    blocks[block].shape
                )


def _compress_delta(change: np.ndarray) -> bytes:
    """Compress a delta as float16, split into byte planes because the high bytes vary little."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for plane in change.astype(np.float16).view(np.uint8).reshape(-1, 2).T:
            stream.write(plane.tobytes())
            stream.flush()
    return sink.getvalue().to_pybytes()


def _decompress_delta(compressed: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(
        pa.input_stream(compressed, compression="zstd").read(), np.uint8
    )
    return np.column_stack(np.split(planes, 2)).view(np.float16).ravel()


def _split_weights(network: MaxEnt) -> list[np.ndarray]:
    return np.array_split(network.weights, _WEIGHT_BLOCKS)


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average a group of tasks' deltas for one weight block, weighted by token count."""
    weighted_sum = np.float64(0)
    n_tokens = updates["tokens"].to_numpy()
    for delta, weight in zip(updates["change"], n_tokens):
        weighted_sum += _decompress_delta(delta.as_buffer()).astype(np.float64) * weight
    mean = {
        "tokens": n_tokens.sum(),
        "change": _compress_delta(weighted_sum / n_tokens.sum()),
    }
    return pa.Table.from_pylist([updates[:1].to_pylist()[0] | mean])
