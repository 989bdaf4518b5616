import zlib
from collections import defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    load_reference_tokenizer,
    random_text,
    read_sample_rows,
)
from tests.support import to_dicts, sample_dir, to_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.packing import assemble_sequences, find_best_fill, pack_documents


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_best_fill_matches_brute_force_optimum(available, capacity):
    counts = find_best_fill(available, sorted(available), capacity)
    choices = product(*(range(n + 1) for n in available.values()))
    sums = {
        sum(n * length for n, length in zip(choice, available)) for choice in choices
    }
    assert all(n <= available[length] for length, n in counts.items())
    assert sum(counts.elements()) == max(total for total in sums if total <= capacity)


def test_fills_windows_where_first_fit_decreasing_leaves_gaps(spark, vocabulary):
    texts = [" a" * (n - 1) for n in (5, 4, 4, 3, 2, 2)]
    pieces = pack_documents(documents(spark, enumerate(texts)), vocabulary, window=10)
    assert sequence_lengths(to_dicts(pieces)) == [10, 10]


def test_splits_equal_length_tails_only_when_padding_exceeds_max_slack(
    spark, vocabulary
):
    docs = documents(spark, [(n, " a" * 5) for n in range(5)])
    for max_slack, lengths in [(4, [6] * 5), (0, [10] * 3)]:
        pieces = pack_documents(docs, vocabulary, window=10, max_slack=max_slack)
        assert sequence_lengths(to_dicts(pieces)) == lengths


def test_packs_each_token_exactly_once_with_little_padding(spark):
    pieces = to_dicts(queries.packed_pieces(spark, sample_dir("sf0.01")))
    docs = read_sample_rows("documents", "sf0.01")
    reference = load_reference_tokenizer()
    encoded = reference.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    ids_by_doc = {
        doc["doc_id"]: np.array([*enc.ids, 0], "<u4") for doc, enc in zip(docs, encoded)
    }
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids, start = ids_by_doc[piece["doc_id"]], packed_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
        assert piece["ids_crc32"] == zlib.crc32(ids[start : start + piece["length"]])
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.995 * 1024


def test_packs_edge_case_rows_with_small_pool_size(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "Hello")] * 9,
        (None, "Hello"),
        (4, random_text(0, 20_000)),
    ]
    pieces = pack_documents(
        documents(spark, rows), vocabulary, window=64, separator_id=7, pool_size=4
    )
    short_pieces = pieces.filter("doc_id IS DISTINCT FROM 4")
    assert to_sorted_tuples(short_pieces, "doc_id", "length") == [
        (None, 2),
        (1, 1),
        (2, 1),
        *[(3, 2)] * 9,
    ]

    ids_by_sequence = defaultdict(list)
    for piece in sorted(to_dicts(pieces), key=lambda piece: piece["offset"]):
        ids_by_sequence[piece["sequence_id"]] += np.frombuffer(
            piece["tokens"], "<i4"
        ).tolist()
    sequences = to_dicts(assemble_sequences(pieces, window=64, pad_id=9))
    assert {
        s["sequence_id"]: np.frombuffer(s["tokens"], "<i4").tolist() for s in sequences
    } == {
        sequence_id: ids + [9] * (64 - len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
