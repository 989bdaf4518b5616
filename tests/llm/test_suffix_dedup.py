import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, random_text, read_sample_rows
from tests.support import physical_plan, to_dicts, sample_dir, to_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.anchors import find_segments
from tickloom.llm.deep_shallow import sort_suffixes
from tickloom.llm.suffix_dedup import remove_repeats


def brute_force(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + length] for data in encoded_texts for i in range(len(data))
    )
    for data in encoded_texts:
        keep_mask = bytearray([1]) * len(data)
        for i in range(len(data) - length + 1):
            if ngram_counts[data[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        yield tuple(match.span() for match in re.finditer(b"\0+", keep_mask)), bytes(
            compress(data, keep_mask)
        )


def brute_force_passages(texts, length):
    """For each text, yield the byte spans covered by duplicate n-grams of `length` words."""
    encoded_texts = [(text or "").encode().lower() for text in texts]
    tokenized = [tuple(data.split()) for data in encoded_texts]
    ngram_counts = Counter(
        words[i : i + length] for words in tokenized for i in range(len(words))
    )
    for data, words in zip(encoded_texts, tokenized):
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if ngram_counts[words[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        word_matches = list(re.finditer(rb"\S+", data))
        word_spans = (match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield tuple(
            (word_matches[start].start(), word_matches[stop - 1].end())
            for start, stop in word_spans
        )


def assert_passages_match_brute_force(spark, rows, length, **options):
    actual = to_dicts(
        remove_repeats(documents(spark, rows), passage_words=length, **options)
    )
    expected = brute_force_passages([text for _, text in rows], length)
    assert Counter(
        (row["doc_id"], tuple((span["start"], span["end"]) for span in row["passages"]))
        for row in actual
    ) == Counter((doc_id, spans) for (doc_id, _), spans in zip(rows, expected))


def assert_matches_brute_force(spark, rows, length, **options):
    actual = to_dicts(remove_repeats(documents(spark, rows), length, **options))
    expected = brute_force([text for _, text in rows], length)
    assert Counter(
        (
            row["doc_id"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
            row["kept"],
        )
        for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))
    assert all(row["spans"] == row["data"] == "mine" for row in actual)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=20).map(str.encode), min_size=1),
    st.integers(0, 32),
)
def test_deep_shallow_sort_returns_suffix_order_and_lcp_array(texts, depth):
    suffixes = [
        (b"ab" * 6 + text)[offset:] for text in texts for offset in range(0, 14, 2)
    ]
    order, lcp = sort_suffixes(suffixes, depth)
    assert order.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(p)) for p in pairwise(sorted(suffixes))
    ]


def test_removes_duplicates_at_min_length_and_keeps_shorter_ones(spark):
    passage = random_text(0, 200)
    other = random_text(1, 200)
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{other[:399]}>",
        f"({other[:399]})",
    ]
    across_documents = [other[400:650], other[650:900], f"={other[400:900]}"]
    repeated = f"{random_text(2, 90)}|{random_text(3, 20)}|{random_text(2, 90)}"
    within_document = [repeated, "z" * 401, "y" * 400, "añb " * 300]
    long_text = random_text(4, 60_000)
    texts += [
        *across_documents,
        *within_document,
        None,
        "",
        "short",
        long_text,
        long_text[150_000:151_000],
    ]
    id_edge_cases = [
        (None, random_text(5, 90)),
        (7, random_text(6, 99)),
        *[(50, random_text(7, 90))] * 2,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *id_edge_cases], 400)


@pytest.mark.parametrize(
    "length, max_group", [(1, 20_000), (14, 20_000), (14, 3), (90, 4)]
)
def test_dense_duplicates_match_brute_force_across_anchor_group_sizes(
    spark, length, max_group
):
    rng = random.Random(length)
    passage = random_text(0, 14)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    texts = [
        make_noise() + passage + make_noise() + rng.choice(["", "abc" * 50])
        for _ in range(120)
    ]
    rows = list(enumerate([*texts, *[texts[0]] * 60, "Q"]))
    assert_matches_brute_force(spark, rows, length, max_group=max_group)


def test_whole_characters_option_respects_utf8_boundaries(spark):
    docs = documents(spark, [(1, "1é-shared-ä1"), (2, "2ũ-shared-ö2")])
    assert to_sorted_tuples(remove_repeats(docs, 8, whole_characters=True), "kept") == [
        (b"11",),
        (b"22",),
    ]


def test_filtering_result_does_not_evaluate_udf_twice(spark):
    filtered_df = remove_repeats(documents(spark, [(1, "ab" * 9)]), 4).filter(
        "length(kept) > 0"
    )
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_periodic_text_produces_few_segments():
    (segments,) = find_segments(pa.array([b"ab" * 100_000]), 400, 128).to_pylist()
    assert len(segments) <= 3
    assert (
        sum(segment["n_windows"] * segment["copies"] for segment in segments)
        == 200_000 - 399
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)


def test_query_matches_brute_force(spark):
    docs = read_sample_rows("documents")
    texts = [doc["text"] for doc in docs]
    reference_results = zip(
        docs, brute_force(texts, 400), brute_force_passages(texts, 51)
    )
    expected = []
    for doc, (removed_spans, kept_bytes), passages in reference_results:
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        n_passage_bytes = sum(end - start for start, end in passages)
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(kept_bytes),
                len(removed_spans),
                digest,
                n_passage_bytes,
            )
        )
    assert to_sorted_tuples(
        queries.repeated_passages(spark, sample_dir("sf0.001"))
    ) == sorted(expected)


def test_distinguishes_texts_with_same_id_and_colliding_hash(spark):
    duplicate_text, unique_text = spark.sql("""SELECT min(text), max(text)
        FROM (SELECT sha2(string(id), 256) AS text FROM range(300000))
        GROUP BY hash(binary(text)) HAVING count(*) > 1 ORDER BY 1""").first()
    rows = [
        (doc_id, text) for doc_id in (None, 1) for text in (duplicate_text, unique_text)
    ]
    assert_matches_brute_force(spark, rows[:3], 32)
    assert_matches_brute_force(spark, rows[1:], 32)


def test_query_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    over_limit = random_text(0, 51)
    at_limit = random_text(1, 50)
    texts = [
        f"{n} {text} {n}"
        for n, text in enumerate(
            [over_limit, over_limit, at_limit, at_limit, random_text(2, 500)]
        )
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.repeated_passages(spark, str(tmp_path))
    assert to_sorted_tuples(actual, "doc_id", "n_removed", "n_passage_bytes") == [
        (doc_id, 0, size)
        for doc_id, size in enumerate([len(over_limit), len(over_limit), 0, 0, 0])
    ]


def test_passage_detection_ignores_whitespace_case_and_ids(spark):
    passage = random_text(0, 51, "añb語")
    other = random_text(1, 60).split()
    repeated = random_text(2, 51)
    variants = [
        passage,
        f"\n é {passage.replace(' ', '\t\r\n')}\f",
        passage.replace("a", "A"),
    ]
    across_documents = [" ".join(words) for words in (other[:30], other[30:], other)]
    within_document = [f"{repeated} {repeated} | {repeated}", "z " * 52, "y " * 51]
    texts = [*variants, *across_documents, *within_document, None, "", " \n", "x" * 900]
    id_edge_cases = [
        (None, passage),
        (None, random_text(3, 60)),
        (0, "short"),
        *[(50, random_text(4, 60))] * 2,
    ]
    assert_passages_match_brute_force(spark, [*enumerate(texts), *id_edge_cases], 51)


@pytest.mark.parametrize("length, max_group", [(1, 20_000), (12, 20_000), (12, 3)])
def test_frequent_passage_spans_exclude_adjacent_words(spark, length, max_group):
    passages = [random_text(0, 12), random_text(1, 11)]
    texts = [f"<{n} {passages[n % 2]} |{n} {passages[0]} >{n}" for n in range(600)]
    assert_passages_match_brute_force(
        spark, list(enumerate(texts)), length, max_group=max_group
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_returns_no_passages(spark, rows):
    assert_passages_match_brute_force(spark, rows, 51)
