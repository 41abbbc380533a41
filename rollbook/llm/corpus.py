"""Corpus table schemas, readers and shared document helpers.

A document is a row with an integer `doc_id` and a `text`. Every operator first selects the columns
it needs, so extra input columns cannot collide with its internal column names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)

from rollbook.workspace import with_row_bound

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = [field.split()[0] for field in DOCUMENT_SCHEMA.split(",")]
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def readable(column: str = "text") -> Column:
    """Sanitize text for decoding in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def deduplicate_by_doc_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return `doc_id`, `text` and `columns` with one row per id, for operators that use the id as a key.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row whose text
    sorts last is kept. Texts are shuffled only if duplicate ids exist.
    """
    docs = docs.select(doc_id(), "text", *columns).filter("doc_id IS NOT NULL")
    num_rows, num_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if num_rows > num_ids:
        docs = (
            docs.groupBy("doc_id")
            .agg(F.max(struct("text", *columns)).alias("row"))
            .select("doc_id", "row.*")
        )
    return with_row_bound(docs, num_ids)


def join_on_doc_id(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to a much narrower table on `doc_id`, using a shuffle hash join to avoid sorting the texts."""
    return docs.join(lookup.hint("shuffle_hash"), "doc_id", how)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
