import math

import numpy as np
import pytest

from tests.llm.support import embeddings, run_expected_sql
from tests.support import INF, NAN, assert_same_rows, sample_dir, to_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.search import max_score, quantise, top_k


def brute_force(vectors, query_ids, k):
    quantised = {
        n: [math.floor(256 * x) for x in vector] for n, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(quantised[query_id], quantised[n]))
            for n in quantised
        }
        del scores[query_id]
        for rank, n in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], start=1
        ):
            yield query_id, rank, n, scores[n]


def test_pruning_keeps_all_scores_above_threshold():
    rng = np.random.default_rng(0)
    weights = rng.integers(-9, 10, (40, 12))
    postings = rng.integers(-9, 10, (12, 500))
    thresholds = rng.integers(-200, 700, 40)
    query_idx, candidate_idx, scores = max_score(weights, postings, thresholds)
    assert np.array_equal(
        [query_idx, candidate_idx], np.nonzero(weights @ postings > thresholds[:, None])
    )
    assert np.array_equal(scores, (weights @ postings)[query_idx, candidate_idx])


@pytest.mark.parametrize("spread", [0.004, 0.3, 10**6])
def test_sharded_top_k_matches_brute_force_with_ties_and_duplicates(spark, spread):
    matrix = np.random.default_rng(1).normal(0, spread, (600, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    candidates = quantise(embeddings(spark, vectors.items()))
    actual = top_k(
        candidates.filter("vec_id % 4 = 0"), candidates, 5, values_per_task=500
    )
    assert to_sorted_tuples(actual) == list(brute_force(vectors, range(0, 600, 4), 5))


def test_top_k_ignores_invalid_and_duplicate_rows(spark):
    valid = {1: [1.0, -0.001], 2: [-1.0], 3: [0.0, 0.0, 0.0], 4: []}
    invalid = enumerate([None, [1.0, None], [NAN, 1.0], [-INF], [1e30]], start=10)
    rows = [*valid.items(), *valid.items(), *invalid, (None, [1.0])]
    vectors = quantise(embeddings(spark, rows))
    assert to_sorted_tuples(top_k(vectors, vectors, 5)) == list(
        brute_force(valid, valid, 5)
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = quantise(embeddings(spark, []))
    single_row_df = quantise(embeddings(spark, [(1, [1.0])]))
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(*inputs, 3).collect() == []


def test_query_matches_reference_sql(spark):
    actual = queries.nearest_vectors(spark, sample_dir("sf0.01"))
    assert_same_rows(actual, run_expected_sql("nearest_vectors", "embeddings"))
