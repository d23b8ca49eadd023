"""A hashed maximum-entropy model with a class-factored softmax, for NumPy batches inside tasks.

It predicts a word's *slot* as a class and then a member of that class (Goodman, 2001), and then the
word itself with a hierarchical softmax whose depth grows with the number of words in the slot.
Features are n-grams and skip-grams of the preceding words, hashed into one table (Mikolov et al.,
2011). A feature selects one weight row per softmax decision, so a token reads only a few short rows.

A word is identified by its *code*: ``slot + rank_in_slot * n_slots``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hydroprofile.llm import arrays

# The token lags of each feature: bigram, trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# The slot and code of the end token, which also pads the context before the start of a text.
END_SLOT = 0

_TOKENS_PER_STEP = 1024
_TOKENS_PER_LOOKUP = 8 * _TOKENS_PER_STEP
_DECISIONS_PER_STEP = 4096
_DECISIONS_IN_CACHE = 640
_NODES_PER_STEP = 1024
_MAX_LOGIT = 60
_ALIGNMENT = 128


class WordRuns(NamedTuple):
    """Run-length encoded word ``mass``, ordered by slot and rank. ``sizes`` are the run lengths."""

    slots: np.ndarray
    sizes: np.ndarray
    mass: np.ndarray


class _Paths(NamedTuple):
    """Softmax tree paths, of length ``depths``. ``words`` maps each token to its word's path.

    ``cells`` stores each decision as a flat index into ``prior``, a node-by-outcome matrix.
    """

    words: np.ndarray
    depths: np.ndarray
    cells: np.ndarray
    prior: np.ndarray
    row_shifts: np.ndarray


class _Decisions(NamedTuple):
    """Flattened decisions, with per-token offsets in ``bounds``. ``rows`` is feature by decision."""

    bounds: np.ndarray
    rows: np.ndarray
    outcomes: np.ndarray
    prior_rows: np.ndarray


class _Step(NamedTuple):
    """A mini-batch of decisions. ``alone`` marks the weight rows that occur only once in it."""

    rows: np.ndarray
    outcomes: np.ndarray
    prior_rows: np.ndarray
    alone: np.ndarray


@dataclass
class MaxEnt:
    """Learned weights on top of fixed unigram log-probabilities.

    ``prior`` has one row for the members of each class and a final row for the classes. Priors
    within a slot are computed from the slot and run offsets into the sorted vocabulary and the
    cumulative mass before each run, so no task has to hold the vocabulary in memory.
    """

    prior: np.ndarray
    weights: np.ndarray
    slot_starts: np.ndarray
    run_starts: np.ndarray
    mass_before: np.ndarray

    @classmethod
    def unigram(
        cls,
        slot_mass: np.ndarray,
        classes: int,
        rows: int,
        runs: WordRuns | None = None,
    ) -> "MaxEnt":
        """Create a unigram model with zero weights. By default each slot holds one word."""
        if runs is None:
            runs = WordRuns(
                np.arange(classes**2), np.ones(classes**2, dtype=np.int64), slot_mass
            )
        member_mass = slot_mass.reshape(classes, classes)
        return cls(
            _log_probabilities(np.vstack([member_mass, member_mass.sum(axis=1)])),
            np.zeros((rows, classes), dtype=np.float32),
            arrays.offsets(np.bincount(runs.slots, runs.sizes, classes**2)),
            arrays.offsets(runs.sizes),
            np.append(0.0, np.cumsum(runs.sizes * runs.mass)),
        )

    def copy(self) -> "MaxEnt":
        """Return a copy with its own weight table, allocated by :func:`empty_weights`."""
        weights = empty_weights(self.weights.shape)
        weights[:] = self.weights
        return replace(self, weights=weights)

    def log10_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given its context, for concatenated texts."""
        result = np.empty(len(codes))
        paths = self._paths(codes)
        arrays.release_memory()
        buffer = np.empty(
            (_DECISIONS_PER_STEP, self.weights.shape[1]), dtype=np.float32
        )
        for chunk in _even_slices(len(codes), _TOKENS_PER_LOOKUP):
            positions = np.arange(chunk.start, chunk.stop)
            offsets, rows, outcomes, prior_rows = self._decisions(
                codes, paths, positions
            )
            target_probs = np.empty(len(outcomes), dtype=np.float32)
            for step in _even_slices(len(outcomes), _DECISIONS_PER_STEP):
                odds = paths.prior.take(prior_rows[step], axis=0)
                inv_sums = _compute_odds_in_place(
                    odds, (self._read(row, buffer) for row in rows[:, step])
                )
                target_probs[step] = (
                    odds.take(_flat_indices(odds, outcomes[step])) * inv_sums
                )
            log_probs = np.log10(np.maximum(target_probs, 1e-37), dtype=float)
            result[chunk] = np.add.reduceat(log_probs, offsets[:-1])
        return result

    def learn(self, codes: np.ndarray, grad_sq_sums: np.ndarray, rate: float) -> None:
        """Run AdaGrad over all tokens. ``grad_sq_sums`` accumulates squared gradients per row."""
        paths = self._paths(codes)
        width = self.weights.shape[1]
        arrays.release_memory()
        grads = empty_weights((_TOKENS_PER_STEP * paths.cells.shape[1], width))
        sq_norms = np.empty(len(grads), dtype=np.float32)
        scratch = empty_weights((_DECISIONS_IN_CACHE, width))
        buffers = [empty_weights(scratch.shape) for _ in FEATURES]
        weight_view = _row_view(self.weights)
        scratch_view = _row_view(scratch)
        for step in self._steps(codes, paths):
            # A step's rows do not fit in the CPU cache, so read and write them back in chunks.
            # Updates to repeated rows are deferred until every decision has read them.
            for chunk in _even_slices(len(step.outcomes), _DECISIONS_IN_CACHE):
                rows = np.int64(step.rows[:, chunk])
                is_unique = np.float32(step.alone[:, chunk])
                sums = grad_sq_sums.take(rows, mode="clip")
                grad = grads[chunk]
                paths.prior.take(step.prior_rows[chunk], axis=0, out=grad, mode="clip")
                _scale_rows(
                    grad,
                    _compute_odds_in_place(grad, map(self._read, rows, buffers)),
                    grad,
                )
                grad.ravel()[_flat_indices(grad, step.outcomes[chunk])] -= 1
                sums += (
                    np.einsum("ij,ij->i", grad, grad, out=sq_norms[chunk]) * is_unique
                )
                grad_sq_sums[rows], update = sums, scratch[: len(grad)]
                for row, old_weights, scale in zip(
                    rows, buffers, -rate * is_unique / np.sqrt(sums)
                ):
                    _scale_rows(grad, scale, update)
                    update += old_weights[: len(row)]
                    weight_view.put(row, scratch_view[: len(row)])
            _scatter_add_rows(
                self.weights,
                *_repeated_row_updates(step, grads, sq_norms, grad_sq_sums, rate)
            )

    def _read(self, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Gather weight rows into the start of ``buffer``."""
        return self.weights.take(rows, axis=0, out=buffer[: len(rows)], mode="clip")

    def _steps(self, codes: np.ndarray, paths: _Paths) -> Iterator[_Step]:
        """Yield the mini-batch of decisions for each training step."""
        n_steps = -(-len(codes) // _TOKENS_PER_STEP)
        max_rows = len(FEATURES) * _TOKENS_PER_STEP * paths.cells.shape[1]
        scratch = np.empty(len(self.weights), dtype=np.min_scalar_type(max_rows))
        for chunk in _even_slices(n_steps, _TOKENS_PER_LOOKUP // _TOKENS_PER_STEP):
            # Strided batches mix many texts; consecutive tokens would give correlated gradients.
            positions = [
                np.arange(step, len(codes), n_steps) for step in range(n_steps)[chunk]
            ]
            offsets, rows, outcomes, priors = self._decisions(
                codes, paths, np.concatenate(positions)
            )
            step_offsets = offsets[arrays.offsets(list(map(len, positions)))].tolist()
            yield from [
                _Step(
                    rows[:, span],
                    outcomes[span],
                    priors[span],
                    _occurs_once(rows[:, span], scratch),
                )
                for span in map(slice, step_offsets, step_offsets[1:])
            ]

    def _decisions(
        self, codes: np.ndarray, paths: _Paths, positions: np.ndarray
    ) -> _Decisions:
        """Return all decisions for the tokens at ``positions``, grouped by token."""
        (n_rows, classes), word_ids = self.weights.shape, paths.words.take(
            positions
        ).astype(np.int64)
        depths = paths.depths.take(word_ids)
        max_depth = paths.cells.shape[1]
        offsets = arrays.offsets(depths)
        tokens = np.arange(len(positions)).repeat(depths)
        decisions = (word_ids * max_depth - offsets[:-1]).take(tokens) + np.arange(
            len(tokens)
        )
        prior_rows, outcomes = _fast_divmod(paths.cells.take(decisions), classes)
        shifts = paths.row_shifts.take(prior_rows)
        rows = np.empty((len(FEATURES), len(tokens)), dtype=shifts.dtype)
        for row, context in zip(rows, _context_hashes(codes, positions)):
            shifted = (
                _fast_divmod(context, n_rows)[1].astype(shifts.dtype).take(tokens)
                + shifts
            )
            # Unsigned subtraction wraps on underflow, so the minimum equals shifted % n_rows.
            np.minimum(shifted, shifted - n_rows, out=row)
        return _Decisions(offsets, rows, outcomes, prior_rows)

    def _paths(self, codes: np.ndarray) -> _Paths:
        """Compute the path (class, member and within-slot branches) once per distinct word."""
        n_rows, classes = self.weights.shape
        unique_codes, token_word_ids = _factorize(codes)
        ranks, slots = _fast_divmod(unique_codes, classes**2)
        word_ids = np.arange(len(slots))
        nodes = self._inner_nodes(slots) + ranks
        levels = [(word_ids, classes**2 + slots // classes), (word_ids, slots)]
        node_codes = np.empty(0, dtype=np.int64)
        while nodes.any():
            word_ids = word_ids[nodes > 0]
            nodes, branches = _fast_divmod(nodes[nodes > 0] - 1, classes)
            parent_codes, inverse = _factorize(nodes * classes**2 + slots[word_ids])
            levels.append(
                (
                    word_ids,
                    (len(self.prior) + len(node_codes) + inverse) * classes + branches,
                )
            )
            node_codes = np.append(node_codes, parent_codes)

        chunks = np.array_split(node_codes, len(node_codes) // _NODES_PER_STEP + 1)
        prior = np.vstack([self.prior, *map(self._prior_within, chunks)])
        cells = np.zeros(
            (len(slots), len(levels)), dtype=np.min_scalar_type(prior.size)
        )
        depths = np.zeros(len(slots), dtype=np.uint8)
        for level, (word_ids, level_cells) in enumerate(levels):
            cells[word_ids, level], depths[word_ids] = level_cells, level + 1
        node_keys = np.append(
            np.arange(len(self.prior)), len(self.prior) + node_codes
        ).astype(np.uint64)
        shifts = _fast_divmod(arrays.mix_bits(node_keys), n_rows)[1].astype(
            np.min_scalar_type(2 * n_rows)
        )
        return _Paths(token_word_ids, depths, cells, prior, shifts)

    def _inner_nodes(self, slots: np.ndarray) -> np.ndarray:
        """Return the number of internal nodes in each slot's tree.

        Nodes are indexed as in a ``classes``-ary heap. The leaves (words) come last, in rank order.
        """
        n_words = np.diff(self.slot_starts)[slots]
        return -(-(n_words - 1) // (self.weights.shape[1] - 1))

    def _prior_within(self, node_codes: np.ndarray) -> np.ndarray:
        """Compute branch log-probabilities for internal nodes from the mass of each subtree."""
        classes = self.weights.shape[1]
        nodes, slots = np.divmod(node_codes[:, None], classes**2)
        mass = np.zeros((len(nodes), classes))
        rows = np.arange(len(nodes))
        bounds = nodes * classes + 1 + np.arange(classes + 1)
        # At every depth, the nodes of a subtree form a contiguous index range.
        while len(rows):
            starts = self.slot_starts[slots]
            n_inner = self._inner_nodes(slots)
            word_bounds = np.clip(
                bounds + (starts - n_inner), starts, self.slot_starts[slots + 1]
            )
            mass[rows] += np.diff(
                np.interp(word_bounds, self.run_starts, self.mass_before)
            )
            has_children = bounds[:, 0] < n_inner[:, 0]
            rows = rows[has_children]
            slots = slots[has_children]
            bounds = (
                np.minimum(bounds[has_children], n_inner[has_children]) * classes + 1
            )
        return _log_probabilities(mass)


def empty_weights(shape: tuple[int, int]) -> np.ndarray:
    """Allocate an uninitialised table, aligned so that rows span as few cache lines as possible."""
    n_bytes = shape[0] * shape[1] * np.float32().itemsize
    buffer = np.empty(n_bytes + _ALIGNMENT, dtype=np.uint8)
    return (
        buffer[-buffer.ctypes.data % _ALIGNMENT :][:n_bytes]
        .view(np.float32)
        .reshape(shape)
    )


def _even_slices(length: int, max_size: int) -> list[slice]:
    """Split a sequence into roughly equal slices of at most ``max_size`` items."""
    n_slices = -(-length // max_size)
    return [
        slice(length * i // n_slices, length * (i + 1) // n_slices)
        for i in range(n_slices)
    ]


def _fast_divmod(values: np.ndarray, by: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders. NumPy vectorises ``//``, but not ``%`` or ``divmod``."""
    quotients = values // by
    return quotients, values - quotients * by


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pa.array(values, pa.int64()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _flat_indices(table: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row."""
    return np.arange(0, table.size, table.shape[1]) + columns


def _compute_odds_in_place(
    logits: np.ndarray, weights: Iterable[np.ndarray]
) -> np.ndarray:
    """Add feature weights to prior logits and exponentiate in place. Return reciprocal row sums."""
    for feature_weights in weights:
        logits += feature_weights
    if logits.max() > _MAX_LOGIT:
        np.minimum(logits, _MAX_LOGIT, out=logits)
    return 1 / np.einsum("ij->i", np.exp(logits, out=logits))


def _scale_rows(table: np.ndarray, factors: np.ndarray, out: np.ndarray) -> None:
    """Multiply each row by its factor. Broadcasting is slower than repeating on such short rows."""
    np.multiply(table, factors.repeat(table.shape[1]).reshape(table.shape), out=out)


def _occurs_once(rows: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Return a mask of row indices that occur once. ``scratch`` needs one entry per weight row."""
    flat_rows = np.int64(rows).ravel()
    positions = np.arange(rows.size, dtype=scratch.dtype)
    scratch[flat_rows] = positions
    last_positions = scratch.take(flat_rows, mode="clip")
    is_unique = last_positions == positions
    is_unique[last_positions.compress(~is_unique)] = False
    return is_unique.reshape(rows.shape)


def _repeated_row_updates(
    step: _Step,
    grads: np.ndarray,
    sq_norms: np.ndarray,
    grad_sq_sums: np.ndarray,
    rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a step's repeated rows and deltas, adding their ``sq_norms`` to ``grad_sq_sums``."""
    decisions_by_feature = [np.flatnonzero(mask) for mask in ~step.alone]
    rows = []
    sums = []
    for feature_rows, decisions in zip(step.rows, decisions_by_feature):
        rows.append(np.int64(feature_rows.take(decisions)))
        np.add.at(grad_sq_sums, rows[-1], sq_norms.take(decisions))
        sums.append(grad_sq_sums.take(rows[-1]))
    deltas = grads.take(np.concatenate(decisions_by_feature), axis=0)
    _scale_rows(deltas, -rate / np.sqrt(np.concatenate(sums)), deltas)
    return np.concatenate(rows), deltas


def _row_view(table: np.ndarray) -> np.ndarray:
    """Return a 1-D view in which each row is a single element."""
    return table.view(np.dtype((np.void, table.strides[0]))).ravel()


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, deltas: np.ndarray) -> None:
    """Add deltas to rows in place, accumulating over duplicate row indices."""
    # Treat each pair of weights as one complex number to halve the number of scatter operations.
    pairs = table.view(np.complex64)
    indices = (rows * pairs.shape[1])[:, None] + np.arange(pairs.shape[1])
    np.add.at(pairs.ravel(), indices.ravel(), deltas.view(np.complex64).ravel())


def _log_probabilities(mass: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )


def _context_hashes(codes: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    """Hash each feature's context at ``positions``. Contexts never cross a text boundary."""
    history = {}
    in_text = np.ones(len(positions), dtype=bool)
    for lag in range(1, max(map(max, FEATURES)) + 1):
        lagged_codes = codes.take(positions - lag, mode="clip")
        in_text &= (positions >= lag) & (lagged_codes != END_SLOT)
        history[lag] = np.where(in_text, lagged_codes, END_SLOT).astype(np.uint64)

    hashes = []
    for feature_id, lags in enumerate(FEATURES, start=1):
        context = np.uint64(feature_id << 32)
        for lag in lags:
            context = arrays.mix_bits(context + history[lag])
        hashes.append(context)
    return hashes
