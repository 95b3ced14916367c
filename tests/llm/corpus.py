"""Helpers for building small test corpora. All texts are synthetic."""

import os
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from slateworks.llm.tokenizer import DEFAULT_FILE
from slateworks.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def words(seed: object, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def generate_text(
    seed: object, count: int = 80, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(words(seed, count, syllables))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run reference SQL in DuckDB against the tables in ``data_dir``."""
    conn = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        conn.register(name, pq.read_table(table_path(data_dir, name)))
    return conn.sql(sql).to_arrow_table()


def tokenizer_path(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def reference_token_ids(text: str, file: str = DEFAULT_FILE) -> list[int]:
    """Return the token IDs of the full text, calling the underlying tokenizer library directly."""
    if file.endswith(".model"):
        return _load_reference_tokenizer(file).encode(text)
    return _load_reference_tokenizer(file).encode(text, add_special_tokens=False).ids


@cache
def _load_reference_tokenizer(
    file: str,
) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
    load = (
        sentencepiece.SentencePieceProcessor
        if file.endswith(".model")
        else tokenizers.Tokenizer.from_file
    )
    return load(tokenizer_path(file))
