"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import string
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from candlewick.llm.tokens import get_tokenizer_path

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names and aliases that the operators use internally.
CONFLICTING_COLUMNS = "count words label score digest keep_id component_id given listed whole ids length start spans a.b".split()


def prose(
    seed: int, words: int, syllables: str = "ka ro mi tu sel van dor pe li nu sha gren"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )


def make_documents_df(
    spark: SparkSession, rows, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Create a DataFrame of (id, text) rows; texts passed without an id get their zero-based index."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, text_column: texts}))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


LONG_TEXT = prose(1, 60_000)

# Null, empty, blank and very long texts, a very long word, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "x" * 20_000),
    (6, "Twice the same row"),
    (6, "Twice the same row"),
    (7, "a lesser text"),
    (7, "the greater text"),
    (None, "no id at all"),
    (-8, "Ünïcödé 🙂 文字\x00 and\r\nmore"),
]

# The same rows after normalization by an operator that treats the id as a unique key.
EDGE_CASE_DOCUMENTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(
    texts: dict[int, str], vocabulary: str, eos_id: int
) -> dict[int, list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token id."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: [*encoding.ids, eos_id] for doc_id, encoding in zip(texts, encodings)
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_by_id(df: DataFrame) -> dict:
    """Return a dict mapping the first column, which must be unique, to a tuple of the remaining columns."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        actual.sort_by(actual.column_names[0]).to_pylist()
        == expected.sort_by(actual.column_names[0]).to_pylist()
    )
