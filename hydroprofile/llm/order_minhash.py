"""Order MinHash sketches (Marçais et al., 2019) and alignment of word sequences.

A text is represented as a sequence of k-mers of lowercased words. The similarity of two texts is
the fraction of matching columns in their optimal alignment. This equals the Jaccard similarity of
their k-mers when these appear in the same order, and is lower when passages have been reordered.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh32_intdigest

from hydroprofile.llm import arrays
from hydroprofile.schema import SEED

_MAX_HASHES_PER_BATCH = 2**20
_ROWS_PER_STRIP = 2048


def hash_words(text: str) -> np.ndarray:
    """Return a 32-bit hash of each word in the lowercased text."""
    words = text.lower().encode().split()
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Each of the ``vectors`` hash functions selects the ``minima`` k-mers with the lowest hashes and
    lists them in text order, so two texts collide with a probability of about their similarity to
    the power ``minima``. A pair is aligned if enough vectors agree, with the cutoff chosen so that
    a pair exactly at the threshold is missed with a probability of at most ``miss_rate``.
    """

    kmer_words: int = 5
    similarity: float = 0.8
    minima: int = 3
    vectors: int = 40
    miss_rate: float = 1e-4
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.vectors < 64):
            raise ValueError(
                "similarity must lie in (0, 1] and vectors between 1 and 63"
            )

    @cached_property
    def agreements(self) -> int:
        """The minimum number of vectors on which two sketches must agree."""
        n, p = self.vectors, self.similarity**self.minima
        binomial_cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return max(int((binomial_cdf <= self.miss_rate).sum()), 1)

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each k-mer. A shorter or empty text counts as a single k-mer."""
        width = min(self.kmer_words, len(words))
        hashes = np.ones(len(words) - width + 1, dtype=np.uint64)
        for offset in range(width):
            hashes = arrays.mix_bits(hashes + words[offset : offset + len(hashes)])
        return hashes

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per vector: the hash of its selected k-mers in text order."""
        hashes = (labelled(kmers) >> np.uint64(32)).astype(np.uint32)
        positions = np.empty(
            (self.vectors, min(self.minima, len(hashes))), dtype=np.int64
        )
        batch_size = max(_MAX_HASHES_PER_BATCH // len(hashes), 1)
        for start in range(0, self.vectors, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * hashes
            for selected in positions[start : start + batch_size].T:
                selected[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), selected] = 2**32 - 1
        keys = np.arange(self.vectors, dtype=np.uint64)
        for selected in np.sort(positions).T:
            keys = arrays.mix_bits(keys + kmers[selected])
        return keys

    def matches_needed(self, total_length: int) -> int:
        """Return the minimum matches for a pair of this combined length to reach the threshold."""
        return math.ceil(total_length * self.similarity / (1 + self.similarity) - 1e-9)

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two k-mer sequences meet the similarity threshold. The check is exact."""
        min_matches = self.matches_needed(len(a) + len(b))
        # K-mers unique to one side never match, and a common prefix or suffix always matches.
        a, b = a[_is_in(a, b)], b[_is_in(b, a)]
        if min(len(a), len(b)) < min_matches:
            return False
        for _ in range(2):
            min_length = min(len(a), len(b))
            prefix_length = int(
                np.append(a[:min_length] != b[:min_length], True).argmax()
            )
            a = a[prefix_length:][::-1]
            b = b[prefix_length:][::-1]
            min_matches = min_matches - prefix_length
        return (
            min_matches <= 0
            or banded_matches(a.tolist(), b.tolist(), min_matches) >= min_matches
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.vectors, dtype="u4"
            )
            | 1
        )


def labelled(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeated k-mers become distinct."""
    order = kmers.argsort(kind="stable")
    occurrence = np.empty(len(kmers), dtype=np.uint64)
    occurrence[order] = arrays.indices_within_runs(kmers[order])
    return arrays.mix_bits(arrays.mix_bits(kmers + occurrence))


def banded_matches(a: list[int], b: list[int], min_matches: int) -> int:
    """Return the length of the longest common subsequence (LCS) within a diagonal band.

    The band contains every alignment with at least ``min_matches`` matches. The algorithm is
    bit-parallel (Hyyrö, 2004): each row of the DP table is one integer whose zero bits mark the
    columns where the match count increases. Each strip of rows covers only the band's columns.
    """
    prefix_matches = band_start = width = row_bits = 0
    for strip_start in range(0, len(a), _ROWS_PER_STRIP):
        strip = a[strip_start : strip_start + _ROWS_PER_STRIP]
        shift = max(strip_start - (len(a) - min_matches), 0) - band_start
        prefix_matches += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        band_start = band_start + shift
        overlap = width - shift
        width = (
            min(strip_start + len(strip) + len(b) - min_matches, len(b)) - band_start
        )
        band_mask = (1 << width) - 1
        row_bits = (row_bits >> shift) | (band_mask >> overlap << overlap)

        match_masks = dict.fromkeys(strip, 0)
        for column, kmer in enumerate(b[band_start : band_start + width]):
            if kmer in match_masks:
                match_masks[kmer] |= 1 << column
        for kmer in strip:
            match_bits = row_bits & match_masks[kmer]
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & band_mask
    return prefix_matches + width - row_bits.bit_count()


def _is_in(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    sorted_reference = np.sort(reference)
    return (
        sorted_reference.take(np.searchsorted(sorted_reference, values), mode="clip")
        == values
    )
