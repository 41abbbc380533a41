"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ti ro mu sa ne pi lo ha yu".split(),
    "bb": "str ung sch ein ber tz öl ach pf eit".split(),
    "cc": "до ма ни ст ко ра ве ль то пр".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "\x00 a\x00b",
    "ünï cødé 😀 漢字 end",
    "w" * 70_000,
]


def random_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(random_words(rng, num_words, lang))


def to_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the documents schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], conflicting_cols: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each space-separated name in `conflicting_cols`."""
    docs_df = spark.createDataFrame(to_documents_table(rows)).repartition(3)
    return docs_df.withColumns(
        {name: lit("clash") for name in conflicting_cols.split()}
    )


def write_corpus(output_dir: Path, rows: Iterable[Sequence]) -> str:
    pq.write_table(to_documents_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def index_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
