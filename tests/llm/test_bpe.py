import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    index_by_id,
    documents,
    load_reference_tokenizer,
    random_text,
    read_sample_rows,
    table,
)
from tests.support import to_dicts, sample_dir, to_sorted_tuples
from tickloom.llm import bpe, queries

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u3000\x85\x1c'stdmaé1٣.!<|😀中\0",
    "'re",
    "'ll",
    "'ve",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def both(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    reference = load_reference_tokenizer()

    def encode_with_both(texts):
        expected = [
            enc.ids for enc in reference.encode_batch(texts, add_special_tokens=False)
        ]
        return encoder.encode(pa.array(texts)).to_pylist(), expected

    return encode_with_both


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(both, texts):
    actual, expected = both(texts)
    assert actual == expected


def test_tokenization_matches_reference_across_unicode_scripts(both):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 23)]
    actual, expected = both([f"a{chr(n)}'s 1{chr(n)}!{chr(n)} x" for n in code_points])
    assert actual == expected


def test_merge_ties_resolve_leftmost_first_for_any_word_length(both):
    long_words = [
        "a" * 20_001,
        "=" * 5000,
        " " * 3000,
        random_text(1, 900).replace(" ", ""),
    ]
    actual, expected = both(
        [*("a" * n for n in range(140)), *long_words, "<|endof", "text|>"]
    )
    assert actual == expected


def test_round_trip_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (None, "é😀"),
        (4, "long one " * 300_000),
    ]
    decoded = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert [(r["doc_id"], r["decoded"], r["id"]) for r in to_dicts(decoded)] == [
        (doc_id, text or "", "mine") for doc_id, text in rows
    ]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary):
    token_ids = [None, [], [15496, None, -1, 10**6, 50256], [8582, 15496]]
    df = table(
        spark, enumerate(token_ids), n=pa.int64(), token_ids=pa.list_(pa.int32())
    )
    malformed_text = load_reference_tokenizer().decode(token_ids[3])
    assert "\ufffd" in malformed_text
    assert to_sorted_tuples(bpe.decode(df, vocabulary), "n", "decoded") == list(
        enumerate(["", "", "Hello<|endoftext|>", malformed_text])
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_hashes_token_ids_and_decoded_text(spark):
    result = index_by_id(queries.token_round_trip(spark, sample_dir("sf0.001")))
    reference = load_reference_tokenizer()
    for doc in read_sample_rows("documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        assert result[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
