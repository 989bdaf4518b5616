import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    index_by_id,
    documents,
    load_reference_tokenizer,
    random_text,
)
from tests.support import to_dicts
from tickloom.storage import materialize


def test_each_stage_cleans_dirty_documents_and_preserves_clean_ones(spark):
    clean = {n: random_text(n, 60) for n in range(30)} | {30: random_text(30, 30_000)}
    passage = random_text(99, 55)
    # The email address is synthetic.
    dirty = {
        40: "12 34 !!",
        41: None,
        42: clean[0],
        43: f"{clean[1]} more",
        44: f"{random_text(44, 40)}<{passage}",
        45: f"{passage}>{random_text(45, 40)}",
        46: f"{random_text(46, 20)} jo@example.org",
        47: "ab cd " * 200,
    }
    rows = [(n, text, "xx" if n != 5 else None) for n, text in (clean | dirty).items()]
    docs = documents(spark, [*rows, rows[2]]).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, expected = docs.dtypes, clean | dirty
    stage_changes = [
        ({40, 41}, {}),
        ({42, 43}, {}),
        ({47}, {44: f"{random_text(44, 40)}<", 45: f">{random_text(45, 40)}"}),
        (set(), {46: f"{random_text(46, 20)} [EMAIL]"}),
    ]
    for (_, stage), (dropped, changed) in zip(corpus_pipeline.STAGES, stage_changes):
        docs = materialize(stage(spark, docs, ""))
        expected = {
            n: text for n, text in expected.items() if n not in dropped
        } | changed
        actual = index_by_id(docs.distinct())
        assert docs.dtypes == input_dtypes
        assert {
            n: (row["text"], row["n_chars"], row["kept"]) for n, row in actual.items()
        } == {n: (text, len(text), "mine") for n, text in expected.items()}

    ids_by_doc = {n: [] for n in expected}
    reference = load_reference_tokenizer()
    for piece in to_dicts(
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("start")
    ):
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["tokens"], "<i4").tolist()
    assert {n: reference.decode(ids[:-1]) for n, ids in ids_by_doc.items()} == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
