"""Named queries that each apply one operator to a full table in a data directory.

Operators return texts, spans and tokens. These queries reduce them to counts and digests, so that
two runs, or two implementations, can be compared without moving the corpus.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tickloom.llm import bpe, pii, search, sharding
from tickloom.llm.batches import bytes_or_empty
from tickloom.llm.embedding_dedup import find_near_duplicate_vectors
from tickloom.llm.language_id import identify_language, train_language_model
from tickloom.llm.minhash import MinMaxHash, find_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii_candidates import CERTAIN_KINDS
from tickloom.llm.suffix_dedup import remove_repeats
from tickloom.llm.url_filter import apply_url_rules
from tickloom.operators.skew import repartition_small_scan
from tickloom.storage import scratch_folder

# The crawl policy: host, path prefix and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
N_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def expected_sql(name: str) -> str:
    """Load the DuckDB reference SQL that defines the named query's expected result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each chunk's position and token id CRC."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load(), window=1024
    )
    crc = crc32("tokens").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Unmatched pages are allowed."""
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = spark.range(1, numPartitions=1).select(inline(array(*rule_structs)))
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out a third for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine >= 0.95), connected component and keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a `shard` (one of 40, balanced by bytes) and a `slot` (position in it).

    Shards come from the stored slot map rather than directly from the id, so `grown_shard` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    slot_map = sharding.update_slot_map(
        docs, scratch_folder(spark, "slot-map"), N_SHARDS
    )
    metrics = {
        "size": sharding.record_size(),
        "text_crc32": crc32(bytes_or_empty("text")),
    }
    return sharding.assign_shards(docs.withColumns(metrics), slot_map).select(
        "doc_id",
        *metrics,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (4-word shingle Jaccard >= 0.8)."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinMaxHash(shingle_words=4, min_percent=80)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text.

    `n_passage_bytes` counts the bytes in repeated passages of over 50 words, removed or not.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = length(bytes_or_empty("text")).cast("long")
    passage_bytes = aggregate(
        "passages", lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return remove_repeats(docs, 400, passage_words=51).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""

    def serialize_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span.certain)
    return pii.find_pii(docs, pii.train_span_classifier(docs)).select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by integer inner product for every 50th embedding id."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
