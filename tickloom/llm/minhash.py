"""Near-duplicate detection by LSH banding of min-max signatures, verified on full shingle sets.

1. Compute each document's signature and shingle set digest in one pass. Documents with identical
   sets form an equivalence class, represented in later steps by its smallest id.
2. Split the signatures into bands. Classes that match on a band share a bucket.
3. Compare each class with one hub: the class that most often has the smallest id in its buckets.
   This links even a very large cluster of near duplicates with one comparison per member.
4. Run a blockwise all-pairs comparison in buckets that still contain multiple components, so the
   hub step saves work without reducing recall.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    max_by,
    min_by,
    mode,
    struct,
    substring,
    xxhash64,
)

from tickloom.llm.batches import (
    SLICE_BYTES,
    bytes_as_rows,
    map_slices,
    split_by_weight,
    rows_as_bytes,
    text_or_empty,
    value_byte_sizes,
)
from tickloom.llm.buckets import link_within_buckets
from tickloom.llm.components import connected_components
from tickloom.llm.shingles import SIGNATURE_DTYPE, ShingleSets
from tickloom.llm.staging import run_staged
from tickloom.operators.skew import lookup_join
from tickloom.storage import materialize

_SET_HASH_COLUMNS = ["set_high", "set_low"]
_SKETCH_TYPE = "struct<n_shingles: long, set_high: long, set_low: long, code: binary>"
_BLOCK_ROWS, _BLOCK_SHINGLES = 256, 2**19
# Prune a pair on signatures alone only if it is this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 5.5


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate exactly at the threshold is three in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_values: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100 or self.bands % 2:
            raise ValueError(
                "need words in a shingle, a percentage, and an even number of bands"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the size, digest and signature of each text's shingle set."""
        shape = (self.bands * self.band_values // 2, 2)
        permutations = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        sets = ShingleSets.of(texts, self.shingle_words)
        columns = [
            sets.sizes,
            *sets.digests().T,
            rows_as_bytes(sets.signatures(permutations)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", *_SET_HASH_COLUMNS, "code"]
        )

    def screen(self, rows: pa.RecordBatch):
        """Return a predicate that prefilters cross-component pairs by set size and signature.

        A pair passes only in its first matching band.
        """
        signatures = bytes_as_rows(rows["code"], SIGNATURE_DTYPE)
        band, component, set_size = (
            rows[c].to_numpy() for c in ("band", "component", "n_shingles")
        )
        threshold = self.min_percent / 100
        n = signatures.shape[1]
        min_matches = n * threshold - _SCREEN_DEVIATIONS * math.sqrt(
            n * threshold * (1 - threshold)
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            sizes = set_size[left], set_size[right]
            mask = 100 * np.minimum(*sizes) >= self.min_percent * np.maximum(*sizes)
            mask &= component[left] != component[right]
            indices = np.flatnonzero(mask)
            matches = signatures[left[indices]] == signatures[right[indices]]
            mask[indices] = is_similar = (
                np.count_nonzero(matches, axis=1) >= min_matches
            )
            band_matches = (
                matches[is_similar]
                .reshape(-1, self.bands, self.band_values)
                .all(axis=2)
            )
            mask[indices[is_similar]] = (
                band_matches.argmax(axis=1) == band[left[indices[is_similar]]]
            )
            return mask

        return is_candidate

    def confirm(self, rows: pa.RecordBatch):
        """Return a predicate that checks the similarity threshold on a pair's full shingle sets."""
        sets = ShingleSets.of(rows["payload"], self.shingle_words)
        return lambda left, right: sets.reach(self.min_percent, left, right)


def find_near_duplicates(
    docs: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and a `kept` flag.

    Near duplicates are grouped into connected components, each identified by its smallest id, which
    is the document kept. Null and blank texts have no shingles and never match. Ids are integers:
    rows with a null id are excluded, and for duplicate ids the text with the lowest hash is used.
    Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, method, id_col, text_col).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents that `find_near_duplicates` does not keep, preserving all columns.

    Rows are also deduplicated on id and text. Otherwise, rows excluded from comparison are kept.
    """
    join_keys = ["doc_id", "text_hash"]
    duplicates = (
        _assign_components(docs, method, id_col, text_col)
        .filter("NOT kept")
        .select(*join_keys)
    )
    keyed_docs = docs.select(
        col(id_col).cast("long"), xxhash64(text_or_empty(text_col)), struct("*")
    ).toDF(*join_keys, "row")
    return (
        keyed_docs.join(duplicates, join_keys, "left_anti")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, method: MinMaxHash, id_col: str, text_col: str
) -> DataFrame:
    texts = (
        docs.select(col(id_col).cast("long"), text_or_empty(text_col))
        .toDF("id", "payload")
        .filter(col("id").isNotNull())
        .withColumn("text_hash", xxhash64("payload"))
    )

    def compute_assignments() -> DataFrame:
        sketch = map_slices(col("payload"), lambda: method.sketch, _SKETCH_TYPE)
        sketches = materialize(
            texts.select("id", "text_hash", sketch.alias("sketch"))
            .groupBy("id")
            .agg(F.min("text_hash"), min_by("sketch", "text_hash"))
            .toDF("id", "text_hash", "sketch")
            .select("id", "text_hash", "sketch.*")
        )
        classes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy(*_SET_HASH_COLUMNS, "n_shingles", "code")
            .agg(F.min("id").alias("id"))
        )
        components = classes.join(
            _link_classes(classes, texts, method), "id", "left"
        ).select(*_SET_HASH_COLUMNS, coalesce("component", "id").alias("component"))
        component = coalesce("component", "id")
        return lookup_join(sketches.drop("code"), components, _SET_HASH_COLUMNS).select(
            col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            (col("id") == component).alias("kept"),
            "text_hash",
        )

    return run_staged(docs.sparkSession, compute_assignments)


def _link_classes(
    classes: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Return the `id` and `component` of every equivalence class that has a near duplicate."""
    postings = materialize(_find_shared_buckets(classes, method))
    payloads = materialize(
        texts.join(postings.select("id").distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(min_by("payload", "text_hash").alias("payload"))
    )
    hub_components = connected_components(_link_to_hubs(postings, payloads, method))

    members = _find_unresolved_members(postings, hub_components).join(
        classes.drop(*_SET_HASH_COLUMNS), "id"
    )
    load = (col("n_shingles") + length("code") / 8) / _BLOCK_SHINGLES
    members = materialize(members.withColumns({"load": load, "weight": lit(1)}))
    bucket_edges = link_within_buckets(
        members, payloads, method.screen, method.confirm, _BLOCK_ROWS
    )
    return connected_components(
        bucket_edges.select("id", "other").union(hub_components)
    )


def _find_shared_buckets(classes: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return `bucket`, `id`, `band` and `hub` (smallest id) for buckets with multiple classes."""
    band_bytes = method.band_values * np.dtype(SIGNATURE_DTYPE).itemsize
    band_slice = substring("code", col("band") * band_bytes + 1, band_bytes)
    postings = classes.withColumn(
        "band", explode(lit(list(range(method.bands))))
    ).select(xxhash64("band", band_slice).alias("bucket"), "id", "band")
    buckets = postings.groupBy("bucket").agg(
        F.min("id").alias("hub"), count("*").alias("n")
    )
    return lookup_join(
        postings, materialize(buckets.filter("n > 1").drop("n")), ["bucket"], "inner"
    )


def _link_to_hubs(
    postings: DataFrame, payloads: DataFrame, method: MinMaxHash
) -> DataFrame:
    @arrow_udf("boolean")
    def are_similar(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        is_similar = np.zeros(len(texts), bool)
        for start, stop in split_by_weight(
            value_byte_sizes(texts) + value_byte_sizes(hub_texts), SLICE_BYTES
        ):
            combined = pa.concat_arrays([texts[start:stop], hub_texts[start:stop]])
            sets = ShingleSets.of(combined, method.shingle_words)
            left = np.arange(stop - start)
            is_similar[start:stop] = sets.reach(
                method.min_percent, left, left + len(left)
            )
        return pa.array(is_similar)

    candidate_pairs = materialize(
        postings.filter("id != hub").groupBy("id").agg(mode("hub", True).alias("other"))
    )
    return (
        lookup_join(
            candidate_pairs, payloads.toDF("other", "other_payload"), ["other"], "inner"
        )
        .join(payloads, "id")
        .filter(are_similar("payload", "other_payload"))
        .select("id", "other")
    )


def _find_unresolved_members(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple components.

    Members of each bucket's largest component are flagged as `settled`.
    """
    labelled_postings = materialize(
        postings.join(components, "id", "left").select(
            "bucket", "band", "id", coalesce("component", "id").alias("component")
        )
    )
    unresolved_buckets = (
        labelled_postings.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(count("*").alias("n"), max_by("component", "count").alias("largest"))
        .filter("n > 1")
        .drop("n")
    )
    return (
        lookup_join(
            labelled_postings, materialize(unresolved_buckets), ["bucket"], "inner"
        )
        .withColumn("settled", col("component") == col("largest"))
        .drop("largest")
    )
