"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Results are materialized as Parquet, so
losing an executor recomputes at most the current stage. Every stage except the last preserves the
schema of the documents table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from tickloom.llm import pii
from tickloom.llm.bpe import Vocabulary
from tickloom.llm.language_id import identify_language, train_language_model
from tickloom.llm.minhash import drop_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.queries import read_table
from tickloom.llm.staging import run_staged
from tickloom.llm.suffix_dedup import remove_repeats
from tickloom.operators.skew import repartition_small_scan
from tickloom.session import build_session
from tickloom.storage import materialize

# Approximate size of a 50-word passage, even if the words are short.
PASSAGE_BYTES = 200


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop the documents it rejects.

    Null texts and texts without letters are also dropped. Existing labels are not modified.
    """
    docs = repartition_small_scan(docs, "doc_id")
    classified = identify_language(
        _pack_other_columns(docs), train_language_model(docs)
    )
    return _restore_columns(classified.filter(~col("language.rejected")), docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows collapse to one. Texts without words and rows with a null id never match as
    near duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once and drop any documents left empty.

    Texts that were already null or empty pass through unchanged.
    """
    deduped = remove_repeats(
        _pack_other_columns(docs), PASSAGE_BYTES, whole_characters=True
    )
    remaining = deduped.filter((size("removed") == 0) | (length("kept") > 0))
    text = when(col("text").isNotNull(), col("kept").cast("string"))
    return _update_char_count(
        _restore_columns(remaining.withColumn("text", text), docs.columns)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped."""
    masked = pii.redact(_pack_other_columns(docs), pii.train_span_classifier(docs))
    return _update_char_count(_restore_columns(masked, docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per piece (see `pack_documents`)."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final stage's output is retained."""

    def run_all_stages() -> DataFrame:
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        docs = read_table(spark, sf_dir, "documents")
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return run_staged(spark, run_all_stages)


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting non-text columns in a struct to avoid operator name clashes."""
    others = struct(*(docs[i] for i, name in enumerate(docs.columns) if name != "text"))
    return docs.select("doc_id", "text", others.alias("others"))


def _restore_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select([c if c == "text" else col("others")[c].alias(c) for c in columns])


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
