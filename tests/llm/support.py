"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import to_dicts, sample_dir
from tickloom.llm.queries import expected_sql

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row data payload text_hash spans kept removed start anchor language label token_ids decoded"
    " tokens length offset shard position virtual_slot first_position host path digest prefix rule"
    " verdict code component bucket weight terms scaled score draw others"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given schema, plus extra columns to expose name collisions."""
    records = [dict(zip(columns, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(2)
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    words = (rng.choices(alphabet, k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = to_dicts(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(table_name: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale_factor)}/{table_name}.parquet").to_pylist()


def run_expected_sql(statement: str, table_name: str) -> duckdb.DuckDBPyRelation:
    duckdb.read_parquet(f"{sample_dir('sf0.01')}/{table_name}.parquet").create_view(
        table_name
    )
    return duckdb.sql(expected_sql(statement))


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def reference_components(neighbours: Mapping[int, Iterable[int]]) -> dict[int, int]:
    component: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = root
                stack += neighbours[node]
    return component
