"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of a block of bytes within a single task.

Only S-type suffixes (those smaller than their successor) are sorted by comparison. Every other
(L-type) suffix is a byte followed by a smaller suffix, so their order can be induced in one scan of
the first-byte buckets.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hydroprofile.llm import arrays

_ROWS_PER_COMPARISON = 1024


def sort_suffixes(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions selected by ``mask``, sorted by their first ``depth`` bytes.

    The last ``depth`` bytes of ``text`` are read only as padding, and the two bytes before them
    must be strictly increasing.
    """
    is_s_type = _s_type_flags(text[: len(text) - depth])
    # Inducing a selected suffix requires every suffix up to the next S-type position.
    is_required = mask[: len(is_s_type)].copy()
    run_ends = arrays.find_true_runs(is_required)[1] - 1
    s_positions = np.flatnonzero(is_s_type)
    is_required[
        arrays.concat_ranges(
            run_ends, s_positions[np.searchsorted(s_positions, run_ends)] - run_ends + 1
        )
    ] = True

    s_suffixes = np.flatnonzero(is_required & is_s_type)
    prefixes = sliding_window_view(text, depth)[s_suffixes].view(f"V{depth}").ravel()
    order = _induced_sort(
        text, s_suffixes[prefixes.argsort(kind="stable")], is_required & ~is_s_type
    )
    return order[mask[order]]


def adjacent_common_prefixes(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``depth``."""
    prefixes = sliding_window_view(text, depth)
    lcp = np.empty(max(len(order) - 1, 0), dtype=np.int64)
    for start in range(0, len(lcp), _ROWS_PER_COMPARISON):
        rows = prefixes[order[start : start + _ROWS_PER_COMPARISON + 1]]
        mismatches = rows[1:] != rows[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        first_mismatch[(first_mismatch == 0) & ~mismatches[:, 0]] = depth
        lcp[start : start + len(first_mismatch)] = first_mismatch
    return lcp


def _s_type_flags(text: np.ndarray) -> np.ndarray:
    """Flag each position except the last as S-type if the next differing byte is larger."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    return np.repeat((text[:-1] < text[1:])[changes], np.diff(changes, prepend=-1))


def _induced_sort(
    text: np.ndarray, sorted_s_suffixes: np.ndarray, l_type_mask: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, inserting each masked L-type predecessor into its bucket.

    A bucket holds its induced L-type suffixes in insertion order, then its sorted S-type suffixes.
    """
    has_l_predecessor = np.concatenate([[False], l_type_mask])
    s_bounds = np.searchsorted(text[sorted_s_suffixes], np.arange(257))
    bucket_sizes = np.bincount(
        text[: len(l_type_mask)][l_type_mask], minlength=256
    ) + np.diff(s_bounds)
    bucket_bounds = arrays.offsets(bucket_sizes)
    order = np.empty(bucket_bounds[-1], dtype=np.int64)
    heads = bucket_bounds[:-1].copy()

    def insert_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[has_l_predecessor[suffixes]] - 1
        first_bytes = text[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        order[arrays.concat_ranges(heads, counts)] = predecessors[
            first_bytes.argsort(kind="stable")
        ]
        heads[:] += counts

    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_bounds[byte]
        # A run of this byte inserts more suffixes into the bucket currently being scanned.
        while cursor < heads[byte]:
            start, cursor = cursor, heads[byte]
            insert_predecessors(order[start:cursor])
        order[cursor : bucket_bounds[byte + 1]] = sorted_s_suffixes[
            s_bounds[byte] : s_bounds[byte + 1]
        ]
        insert_predecessors(order[cursor : bucket_bounds[byte + 1]])
    return order
