import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    random_text,
    read_sample_rows,
    reference_components,
)
from tests.support import sample_dir, settings, to_sorted_tuples
from tickloom.llm import minhash, queries
from tickloom.llm.batches import bytes_as_rows
from tickloom.llm.components import connected_components
from tickloom.llm.minhash import MinMaxHash, drop_near_duplicates, find_near_duplicates
from tickloom.session import HOT_KEY_ROWS_CONF


def brute_force(rows, n):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    neighbours = {
        doc_id: [
            other
            for other, b in shingles.items()
            if a and 100 * len(a & b) >= 80 * len(a | b)
        ]
        for doc_id, a in shingles.items()
    }
    component = reference_components(neighbours)
    return [
        (i, len(shingles[i]), component[i], component[i] == i) for i in sorted(shingles)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_clusters_near_similarity_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_BLOCK_ROWS", 16)
    rng, base = random.Random(0), random_text(0, 120)
    chain = [random_text(1, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    borderline = [apply_random_edits(random_text(2, 85), 1, rng) for _ in range(60)]
    cluster = [apply_random_edits(base, rng.randint(0, 3), rng) for _ in range(150)]
    overlapping = [
        f"{random_text(3, 60)} {random_text(100 + n, rng.randint(4, 30))}"
        for n in range(80)
    ]
    texts = [*chain, *borderline, *cluster, *overlapping]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert to_sorted_tuples(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force(rows, 5)


def test_edge_case_texts_match_brute_force_without_broadcast_joins(spark):
    nine_words = "a b c d e f g h i"
    long = random_text(5, 150_000)
    short = ["One", "one\r\n", "one two", "two one", "É", "é", "one\xa0two"]
    longer = [
        nine_words,
        nine_words[:-2],
        nine_words[:-4],
        "x " * 5,
        "x " * 50,
        long,
        f"{long} z",
    ]
    rows = list(enumerate([None, None, "", " \t\n", *short, *longer]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_sorted_tuples(
            find_near_duplicates(documents(spark, rows))
        ) == brute_force(rows, 5)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "same"),
        (1, "Same"),
        (1, "Same"),
        (None, "x"),
        (3, None),
        (4, "p"),
        (4, "q"),
    ]
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_sorted_tuples(deduped, "doc_id", "kept") == [
        (n, "mine") for n in (None, 1, 3, 4, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    texts = pa.array(["a b c", "b c d"])
    estimates = []
    for seed in range(300):
        codes = bytes_as_rows(
            MinMaxHash(1, seed=seed).sketch(texts).field("code"), np.uint16
        )
        estimates.append((codes[0] == codes[1]).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.var(estimates) < 0.85 * 0.25 / codes.shape[1]


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 30)
    star = [(300, leaf) for leaf in range(200, 260)]
    edges = [*zip(path, path[1:]), *star, (400, 401), (401, 400)]
    neighbours = {node: [] for edge in edges for node in edge}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    with settings(spark, {HOT_KEY_ROWS_CONF: "10"}):
        result = connected_components(
            spark.createDataFrame(edges, "id long, other long")
        )
    assert dict(to_sorted_tuples(result)) == reference_components(neighbours)


def test_query_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents")]
    assert to_sorted_tuples(
        queries.text_components(spark, sample_dir("sf0.001"))
    ) == brute_force(rows, 4)
