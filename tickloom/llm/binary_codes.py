"""Binary vector codes from iterative quantisation (ITQ), for multi-index Hamming search.

ITQ (Gong and Lazebnik, 2011) centres the vectors, projects them onto their principal components
and learns the rotation that minimises the binary quantisation error, so that each sign gives a
balanced bit. One rotation yields at most one bit per dimension, so a code concatenates the output
of several, each learned from a different random initialisation.

A code is split into substrings, each the key of one hash table (Norouzi et al., 2012). Key length
grows with the logarithm of the row count to keep buckets small. Tables are added until synthetic
pairs at exactly the similarity threshold are retrieved with the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.vectors import normalize_rows

_MAX_COMPONENTS = 128
_ITERATIONS = 20
_ROWS_PER_BUCKET = 48
_PROBES = 2048
# Fully centring a single tight cluster would make near-duplicates point in opposite directions.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class HammingIndex:
    """Encoding parameters, hash table layout and maximum Hamming distance for candidate pairs."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one 32-bit key per table."""
        bits = (unit_vectors - self.centre) @ self.projection > 0
        place_values = 1 << np.arange(self.key_bits, dtype=np.uint32)
        return (
            bits.reshape(len(unit_vectors), self.tables, self.key_bits) @ place_values
        )

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_rows: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "HammingIndex":
        """Train on half of a sample of unit vectors and size the tables on the held-out half."""
        rng = np.random.default_rng(seed)
        training, holdout = sample[::2], sample[1::2]
        centre = training.mean(axis=0)
        centre *= _MAX_CENTRE_NORM / max(_MAX_CENTRE_NORM, np.linalg.norm(centre))
        centred = training - centre
        components = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]

        max_key_bits = min(32, max(4, round(math.log2(n_rows / _ROWS_PER_BUCKET))))
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** max_key_bits
        bit_budget = (
            2 * max_key_bits * math.ceil(-math.log(1 - recall) / collision_prob)
        )
        rotations = [
            learn_rotation(centred @ components, rng)
            for _ in range(math.ceil(bit_budget / components.shape[1]))
        ]
        projection = components @ np.hstack(rotations)

        bit_flips = np.array(
            [
                ((probes - centre) @ projection > 0)
                != ((neighbours - centre) @ projection > 0)
                for probes, neighbours in _sample_pairs_at_cosine(
                    min_cosine, holdout, rng
                )
            ]
        )
        for key_bits in range(max_key_bits, 0, -1):
            usable_flips = bit_flips[..., : bit_flips.shape[-1] // key_bits * key_bits]
            hits = ~usable_flips.reshape(len(bit_flips), _PROBES, -1, key_bits).any(
                axis=-1
            )
            cumulative_recall = (
                np.logical_or.accumulate(hits, axis=-1).mean(axis=1).min(axis=0)
            )
            if cumulative_recall[-1] >= recall:
                n_tables = int(np.argmax(cumulative_recall >= recall)) + 1
                radius = (
                    int(bit_flips[..., : n_tables * key_bits].sum(axis=-1).max()) + 2
                )
                return cls(
                    centre,
                    projection[:, : n_tables * key_bits],
                    n_tables,
                    key_bits,
                    radius,
                )
        # With very few dimensions no key length reaches the target recall, so use a single bucket.
        return cls(centre, projection[:, :0], tables=1, key_bits=0, radius=0)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        signs = np.copysign(1.0, points @ rotation)
        # The regularisation term preserves the rotation in directions the points do not span.
        u, _, vt = np.linalg.svd(points.T @ signs + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sets of vector pairs with the given cosine. The recall target applies to each set.

    Sampled vectors are rotated in random directions and towards each other. Random vectors cover
    regions that the sample missed.
    """
    random_vectors, noise = (
        normalize_rows(rng.normal(size=(_PROBES, unit_vectors.shape[1])))
        for _ in range(2)
    )
    sampled = rng.choice(unit_vectors, _PROBES) if len(unit_vectors) else random_vectors
    shuffled = rng.permutation(sampled) + 0.1 * noise
    for probes, targets in (
        (random_vectors, noise),
        (sampled, noise),
        (sampled, shuffled),
    ):
        orthogonal = normalize_rows(
            targets - probes * (targets * probes).sum(axis=1, keepdims=True)
        )
        yield probes, cosine * probes + math.sqrt(1 - cosine**2) * orthogonal
