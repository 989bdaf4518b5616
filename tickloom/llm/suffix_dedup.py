"""Exact substring deduplication: remove every long passage that is repeated in a corpus.

A full suffix array would be many times the size of the corpus, so this builds a sparse one over
the anchors selected by the `anchors` module:

1. Count the anchors. An anchor that occurs only once cannot be part of a repeat.
2. Join the remaining segments to their bytes and repartition by anchor.
3. In each task, deep-shallow sort the suffixes at the anchors and the reversed text before them. A
   window starting `d` bytes before its anchor is repeated if and only if another segment shares
   `d` bytes in the backward order and the rest of the window in the forward order.

Skewed anchors, with too many segments for one task, are split without losing matches: identical
segments are deduplicated, then re-segmented with longer anchors that distinguish their contexts.

Word-level repeats are found the same way, with each word encoded as a 48-bit hash. A hash collision
can only cause a false match if all other words in the window also match.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.anchors import SEGMENTS_TYPE, find_segments
from tickloom.llm.batches import (
    from_byte_view,
    bytes_or_empty,
    map_slices,
    lengths_to_offsets,
    rebatch_by_group,
)
from tickloom.llm.deep_shallow import SuffixArray, sort_suffixes
from tickloom.llm.shingles import word_hashes
from tickloom.llm.staging import run_staged
from tickloom.operators.skew import lookup_join
from tickloom.session import shuffle_partitions
from tickloom.storage import materialize

_DOC_KEYS = ["row_hash", "text_hash"]
_SPANS_SCHEMA = "row_hash long, text_hash int, start int, end int"
_RUNS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_RUNS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_TYPE = f"struct<spans: {_RUNS_TYPE}, kept: binary>"
# Roughly the length of a word, so the hashes take no more space than the text.
_HASH_BYTES = 6
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_ANCHOR_WINDOW_RATIO = 0.32
# Each split of a skewed anchor divides the number of candidate anchors per window by this factor.
_NARROWING = 20
_SMALLEST_GROUP_LIMIT = 256
_LARGEST_GROUP_LIMIT = 2**20


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    whole_characters: bool = False,
    passage_words: int | None = None,
    max_group: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Adds `removed`, the maximal removed spans as `start` and `end` byte offsets, and `kept`, the
    remaining bytes, replacing any columns with those names. All occurrences are removed, including
    overlapping ones and those within a single document. Matches never cross document boundaries.
    With `whole_characters`, spans are expanded so that `kept` is valid UTF-8. No task sorts more
    than `max_group` segments per anchor.

    Many short words can repeat without reaching `min_bytes`. With `passage_words`, a `passages`
    column lists the byte offsets of the maximal spans covered by repeats of that many words. Words
    are split on ASCII whitespace, with A-Z lowercased. This option removes no additional text.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other like any other copies. Empty input gives empty output.
    """
    if min_bytes < 1 or not 1 <= max_group <= _LARGEST_GROUP_LIMIT:
        raise ValueError(
            f"min_bytes must be positive, and max_group up to {_LARGEST_GROUP_LIMIT}"
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    data = bytes_or_empty(text_col)
    # Ids can be duplicated or null, so both parts of the join key depend on the text.
    join_key = xxhash64(id_col, data), F.hash(data)
    texts = docs.select(*join_key, data).toDF(*_DOC_KEYS, "data")

    @arrow_udf(_RESULT_TYPE)
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(contents.to_pylist(), spans.to_pylist())
        results = (
            doc_spans and _remove_spans(content, doc_spans, whole_characters)
            for content, doc_spans in rows
        )
        return pa.array(
            results, pa.struct({"spans": _ARROW_RUNS_TYPE, "kept": pa.binary()})
        )

    @arrow_udf(_RUNS_TYPE)
    def locate_passages_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(contents.to_pylist(), spans.to_pylist())
        results = (
            doc_spans and _locate_word_spans(content, doc_spans, passage_words)
            for content, doc_spans in rows
        )
        return pa.array(results, _ARROW_RUNS_TYPE)

    row_bytes = bytes_or_empty(f"row.{text_col}")

    def apply_to_matched(udf: Callable, spans_col: str) -> Column:
        # A deterministic UDF would be inlined into any later filter and rerun by a second worker.
        return udf.asNondeterministic()(
            when(col(spans_col).isNotNull(), row_bytes), spans_col
        )

    df = docs.select(*join_key, struct("*")).toDF(*_DOC_KEYS, "row")
    df = df.join(_spans_by_document(texts, min_bytes, max_group), _DOC_KEYS, "left")
    udf_cols = {"cut": apply_to_matched(remove_spans_udf, "spans")}
    output_cols = {
        "removed": coalesce("cut.spans", array()),
        "kept": coalesce("cut.kept", row_bytes),
    }
    if passage_words:
        hashed = texts.withColumn(
            "data", map_slices(col("data"), lambda: _hash_words, "binary")
        )
        hash_spans = _spans_by_document(hashed, passage_words * _HASH_BYTES, max_group)
        df = df.join(hash_spans.toDF(*_DOC_KEYS, "hash_spans"), _DOC_KEYS, "left")
        udf_cols["located"] = apply_to_matched(locate_passages_udf, "hash_spans")
        output_cols["passages"] = coalesce("located", array())
    return df.withColumns(udf_cols).select(
        *(col("row")[name].alias(name) for name in docs.drop(*output_cols).columns),
        *(column.alias(name) for name, column in output_cols.items()),
    )


def _spans_by_document(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Collect the `spans` of each document that contains a repeated window."""

    def collect_spans() -> DataFrame:
        spans = reduce(
            DataFrame.unionByName, _find_repeated_spans(texts, window, max_group)
        )
        return spans.groupBy(*_DOC_KEYS).agg(
            collect_set(array("start", "end")).alias("spans")
        )

    return run_staged(texts.sparkSession, collect_spans)


def _find_repeated_spans(
    texts: DataFrame, window: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping spans that together cover all repeated windows."""
    n_candidates = window - max(1, round(window * _ANCHOR_WINDOW_RATIO)) + 1
    locations = materialize(
        texts.select(*_DOC_KEYS, inline(_split_into_segments(window, n_candidates)))
    )
    yield _segments_to_spans(locations.filter("copies > 1"), window)
    sizes, total_size, max_size = _find_shared_anchors(locations)
    segments = _attach_segment_bytes(
        lookup_join(locations.drop("copies"), sizes, ["anchor"], "inner"), texts, window
    )

    avg_partition_size = total_size // shuffle_partitions(texts.sparkSession)
    skew_threshold = min(max_group, max(_SMALLEST_GROUP_LIMIT, avg_partition_size))
    segment_dfs = []
    while max_size > skew_threshold:
        segments = materialize(segments)
        skewed = segments.filter(col("size") > skew_threshold)
        distinct, duplicates = _deduplicate_segments(skewed)
        yield _segments_to_spans(duplicates, window)
        if n_candidates == 1:
            break
        segment_dfs.append(segments)
        n_candidates = max(1, n_candidates // _NARROWING)
        subsegments = materialize(_resplit_segments(distinct, window, n_candidates))
        yield _segments_to_spans(subsegments.filter("copies > 1"), window)
        sizes, _, max_size = _find_shared_anchors(subsegments)
        segments = lookup_join(subsegments.drop("copies"), sizes, ["anchor"], "inner")

    yield (
        reduce(DataFrame.unionByName, [*segment_dfs, segments])
        .filter(col("size") <= skew_threshold)
        .select(*_DOC_KEYS, "anchor", "start", "lead", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_match_segments, window=window), _SPANS_SCHEMA)
    )


def _split_into_segments(window: int, n_candidates: int) -> Column:
    segmenter = partial(
        find_segments, window=window, anchor_bytes=window - n_candidates + 1
    )
    return map_slices(col("data"), lambda: segmenter, SEGMENTS_TYPE)


def _segment_bytes(segment: Column, window: int) -> Column:
    return substring("data", segment.start + 1, segment.n_windows + (window - 1))


def _segments_to_spans(segments: DataFrame, window: int) -> DataFrame:
    end = col("start") + col("copies") * col("n_windows") + (window - 1)
    return segments.select(*_DOC_KEYS, "start", end.alias("end"))


def _find_shared_anchors(segments: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the `size` of each anchor with multiple segments, plus the total and maximum size."""
    sizes = materialize(
        segments.groupBy("anchor").count().toDF("anchor", "size").filter("size > 1")
    )
    total_size, max_size = sizes.agg(F.sum("size"), F.max("size")).first()
    return sizes, total_size or 0, max_size or 0


def _attach_segment_bytes(
    locations: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Add each segment's bytes, grouping by document first so each text is shuffled only once."""
    location = struct(*locations.drop(*_DOC_KEYS).columns)
    locations_by_doc = locations.groupBy(*_DOC_KEYS).agg(
        collect_set(location).alias("places")
    )
    with_bytes = transform(
        "places", lambda loc: loc.withField("data", _segment_bytes(loc, window))
    )
    return texts.join(locations_by_doc, _DOC_KEYS).select(
        *_DOC_KEYS, inline(with_bytes)
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the segments deduplicated by content, and all segments that have a duplicate."""
    segments = segments.withColumn("digest", unhex(sha2("data", 256)))
    contents = materialize(
        segments.groupBy("digest", "data")
        .agg(count("*").alias("n"), F.min(struct(*_DOC_KEYS, "start")).alias("first"))
        .select("digest", "data", "n", "first.*")
    )
    locations = segments.select(
        *_DOC_KEYS, "digest", "start", "n_windows", lit(1).alias("copies")
    )
    return contents, lookup_join(
        locations, contents.filter("n > 1").select("digest"), ["digest"], "semi"
    )


def _resplit_segments(segments: DataFrame, window: int, n_candidates: int) -> DataFrame:
    subsegment = col("piece")
    return segments.withColumn(
        "piece", explode(_split_into_segments(window, n_candidates))
    ).select(
        *_DOC_KEYS,
        *(f"piece.{name}" for name in ("anchor", "n_windows", "lead", "copies")),
        (col("start") + subsegment.start).alias("start"),
        _segment_bytes(subsegment, window).alias("data"),
    )


def _match_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span covering each segment's repeated windows, which all overlap at the anchor."""
    for batch in rebatch_by_group(batches, ["anchor"], "data"):
        segments = list(zip(batch["data"].to_pylist(), batch["lead"].to_pylist()))
        forward = sort_suffixes([data[lead:] for data, lead in segments])
        backward = sort_suffixes([data[:lead][::-1] for data, lead in segments])
        min_leads, max_leads = _repeated_leads(backward, forward, window)
        anchor_offsets = batch["start"].to_numpy() + batch["lead"].to_numpy()
        span = {
            "start": anchor_offsets - max_leads,
            "end": anchor_offsets - min_leads + window,
        }
        yield pa.record_batch({name: batch[name] for name in _DOC_KEYS} | span).filter(
            max_leads >= 0
        )


def _repeated_leads(
    backward: SuffixArray, forward: SuffixArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max bytes by which a repeated window precedes each anchor; -1 if none."""
    bits = len(forward.order).bit_length()
    min_leads, max_leads = np.full((2, len(forward.order)), -1, np.int32)
    backward_ranks = np.argsort(backward.order)[forward.order]
    for lead in range(max(0, window - forward.shared.max()), backward.shared.max() + 1):
        prefix_ids = np.cumsum(backward.shared < lead)[backward_ranks]
        suffix_ids = np.cumsum(forward.shared < window - lead)
        packed_keys = np.sort((suffix_ids << bits | prefix_ids) << bits | forward.order)
        window_ids = packed_keys >> bits
        segment_ids = packed_keys & ((1 << bits) - 1)
        duplicates = np.flatnonzero(window_ids[1:] == window_ids[:-1])
        repeated = np.concatenate(
            [segment_ids[duplicates], segment_ids[duplicates + 1]]
        )
        min_leads[repeated[max_leads[repeated] < 0]] = lead
        max_leads[repeated] = lead
    return min_leads, max_leads


def _remove_spans(
    data: bytes, spans: list[list[int]], whole_characters: bool
) -> tuple[list, bytes]:
    def splits_character(offset: int) -> bool:
        return whole_characters and 0 < offset < len(data) and data[offset] >> 6 == 0b10

    def expand_span(start: int, end: int) -> tuple[int, int]:
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        return start, end

    merged_spans = _merged(expand_span(*span) for span in spans)
    boundaries = [0, *(offset for span in merged_spans for offset in span), len(data)]
    return merged_spans, b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _hash_words(contents: pa.Array) -> pa.Array:
    """Encode each text as its concatenated word hashes. Invalid UTF-8 is hashed as is."""
    hashes, n_words = word_hashes(contents.cast(pa.string(), safe=False))
    truncated = hashes.view(np.uint8).reshape(-1, hashes.itemsize)[:, :_HASH_BYTES]
    return from_byte_view(truncated.ravel(), lengths_to_offsets(n_words) * _HASH_BYTES)


def _locate_word_spans(
    data: bytes, hash_spans: list[list[int]], min_words: int
) -> list[tuple[int, int]]:
    """Map hash spans to byte offsets in the text, ignoring chance matches of partial hashes."""
    word_spans = _merged(
        (-(-start // _HASH_BYTES), end // _HASH_BYTES) for start, end in hash_spans
    )
    is_space = _IS_SPACE[np.frombuffer(data, np.uint8)]
    starts, ends = (
        np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(-1, 2).T
    )
    return [
        (starts[first], ends[stop - 1])
        for first, stop in word_spans
        if stop - first >= min_words
    ]


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged_spans: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(end, merged_spans[-1][1])
        else:
            merged_spans.append((start, end))
    return merged_spans
