import numpy as np
import pytest

from tests.llm.support import embeddings, read_sample_rows, reference_components
from tests.support import INF, NAN, sample_dir, to_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.binary_codes import HammingIndex, learn_rotation
from tickloom.llm.embedding_dedup import audit_recall, find_near_duplicate_vectors
from tickloom.llm.vectors import normalize_rows


def rotate_to_cosine(unit_vecs, cosine, rng):
    direction = rng.normal(size=unit_vecs.shape)
    direction = normalize_rows(
        direction - unit_vecs * (direction * unit_vecs).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vecs + np.sqrt(1 - cosine**2) * direction


def brute_force(vectors):
    unit_vecs = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {
        n: np.flatnonzero(row >= 0.95).tolist()
        for n, row in enumerate(unit_vecs @ unit_vecs.T)
    }
    component = reference_components(neighbours)
    return [
        (n, len(neighbours[n]) - 1, component[n], component[n] == n) for n in neighbours
    ]


def test_near_duplicates_match_brute_force_with_skewed_cluster(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(300, 48)))
    cluster = rotate_to_cosine(np.repeat(base[:1], 220, axis=0), 0.985, rng)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.965, rng))
    matches = rotate_to_cosine(base[2:60], 0.97, rng)
    non_matches = rotate_to_cosine(base[60:120], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack([base, cluster, cluster[:20], *chain, 3 * matches, non_matches])
    )
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), block_rows=40
    )
    assert to_sorted_tuples(result) == brute_force(vectors)


@pytest.mark.parametrize(
    "dimensions, n_rows, shift",
    [(64, 10**4, 0), (64, 10**8, 0), (200, 10**5, 0.1), (3, 10**5, 0)],
)
def test_index_retrieves_pairs_at_similarity_threshold(dimensions, n_rows, shift):
    rng = np.random.default_rng(1)
    unit_vecs = normalize_rows(
        normalize_rows(rng.normal(size=(3000, dimensions))) + shift
    )
    index = HammingIndex.fit(unit_vecs[:1000], n_rows, 0.95, recall=0.998, seed=0)
    diff_bits = index.keys(unit_vecs[1000:]) ^ index.keys(
        rotate_to_cosine(unit_vecs[1000:], 0.95, rng)
    )
    within_radius = np.bitwise_count(diff_bits).sum(axis=1) <= index.radius
    assert ((diff_bits == 0).any(axis=1) & within_radius).mean() > 0.98


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotated = points @ learn_rotation(points, rng)
    assert np.allclose(np.linalg.norm(rotated, axis=1), np.linalg.norm(points, axis=1))
    error_before, error_after = (
        np.square(np.sign(x) - x).sum() for x in (points, rotated)
    )
    assert error_after < 0.7 * error_before
    assert np.abs((rotated > 0).mean(axis=0) - 0.5).max() < 0.05


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    valid = [
        (20, [1e300, 1e299]),
        (21, [1e-300]),
        *[(22, [-1.0, 0.0])] * 2,
        (None, [1.0]),
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(embeddings(spark, [*enumerate(invalid), *valid]))
    ) == [
        *((n, 0, n, True) for n in range(len(invalid))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    vectors = np.array([row["embedding"] for row in read_sample_rows("embeddings")])
    assert to_sorted_tuples(
        queries.vector_components(spark, sample_dir("sf0.001"))
    ) == brute_force(vectors)


def test_recall_audit_counts_true_pairs_and_detects_missed_ones(spark):
    cluster = [(n, [1.0, n / 1000]) for n in range(21)]
    unmatched = [(30, [0.0, 0.0, 1.0]), (40, None), (50, [0.0]), (None, [1.0, 0.0])]
    vectors = embeddings(spark, [*cluster, cluster[0], *unmatched])
    result = find_near_duplicate_vectors(vectors)

    def run_audit(vectors, result):
        return tuple(audit_recall(vectors, result, every=10, values_per_task=6).first())

    assert run_audit(vectors, result) == (4, 60, 60, 1.0)
    assert run_audit(vectors, result.filter("vec_id != 10")) == (4, 60, 40, 2 / 3)
    assert run_audit(embeddings(spark, []), result) == (0, 0, 0, 1.0)
