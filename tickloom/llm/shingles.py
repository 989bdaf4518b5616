"""Word shingle sets and their min-max hash signatures, computed per batch of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.batches import expand_ranges, lengths_to_offsets, run_starts

# Odd multipliers that mix low bits into the high bits.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)
SIGNATURE_DTYPE = np.uint16


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets after lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than `shingle_words` words produces a single shingle of all its words.
        """
        words, n_words = word_hashes(texts)
        padded_offsets = lengths_to_offsets(n_words + shingle_words - 1)
        padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
        padded[expand_ranges(padded_offsets[:-1], n_words)] = words
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(shingle_words):
            window_hashes += padded[step : step + len(window_hashes)]
            window_hashes *= _MIX_64
            window_hashes ^= window_hashes >> 29

        counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
        hashes = window_hashes[expand_ranges(padded_offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = run_starts(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return each set's 128-bit digest as two 64-bit integers, to identify identical sets."""
        sets = (
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
        ).reshape(-1, 2)

    def signatures(self, permutations: np.ndarray) -> np.ndarray:
        """Return each set's minima, then its maxima, under the permutations `a * x + b` mod 2**32.

        Each value matches between two sets with probability equal to their Jaccard similarity, at
        half the hashing cost of standard MinHash. A permutation's minimum and maximum are sampled
        without replacement, which lowers the variance (Ji et al., "Min-Max Hash for Jaccard
        Similarity", 2013). Values are only compared for equality, so each is reduced to 16 bits.
        """
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        elements = self.hashes.astype(np.uint32)
        extrema = np.zeros((2, len(permutations), len(non_empty)), np.uint32)
        permuted = np.empty_like(elements)
        for perm_idx, (a, b) in enumerate(permutations):
            np.add(np.multiply(elements, a | 1, out=permuted), b, out=permuted)
            extrema[0, perm_idx, non_empty] = np.minimum.reduceat(permuted, starts)
            extrema[1, perm_idx, non_empty] = np.maximum.reduceat(permuted, starts)
        return ((extrema.reshape(-1, len(non_empty)).T * _MIX_32) >> 16).astype(
            SIGNATURE_DTYPE
        )

    def reach(
        self, min_percent: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard similarity is at least `min_percent` percent.

        Sets must be non-empty and pairs must be sorted by `left`.
        """
        sizes = self.sizes
        n_shared = np.zeros(len(left), np.int64)
        for start, stop in pairwise([*np.flatnonzero(run_starts(left)), len(left)]):
            left_hashes = self.hashes[
                self.offsets[left[start]] : self.offsets[left[start] + 1]
            ]
            right_idx = right[start:stop]
            right_hashes = self.hashes[
                expand_ranges(self.offsets[right_idx], sizes[right_idx])
            ]
            matches = (
                left_hashes.take(
                    np.searchsorted(left_hashes, right_hashes), mode="clip"
                )
                == right_hashes
            )
            n_shared[start:stop] = np.diff(
                lengths_to_offsets(matches)[lengths_to_offsets(sizes[right_idx])]
            )
        return 100 * n_shared >= min_percent * (sizes[left] + sizes[right] - n_shared)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    word_ids = words.indices.to_numpy()
    is_word = word_ids != words.dictionary.index(b"").as_py()
    return hashes[word_ids[is_word]], np.diff(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )
