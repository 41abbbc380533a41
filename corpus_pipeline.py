"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output. All but the last return the documents table schema.
`run` materializes each result as Parquet on shared storage, so losing an executor reruns only a few tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, when

from rollbook.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    deduplicate_by_doc_id,
    read_documents,
    join_on_doc_id,
)
from rollbook.llm.jaccard_join import JaccardJoin
from rollbook.llm.jobs import sequence_layout
from rollbook.llm.language_id import fit_identifier
from rollbook.llm.line_dedup import drop_recurring_lines
from rollbook.llm.mixing import mix_sources
from rollbook.workspace import stage

_METADATA_COLUMNS = ("lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and keep documents mostly in one known language.

    Texts that are null, empty or contain no letters are dropped. If no row has a label, the result is empty.
    Remaining rows are unchanged, including duplicates and rows with other nulls. Every stage drops extra columns.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return fit_identifier(docs).keep_confident(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines with a recurring template, and drop documents that have no words left as a result.

    Each template is kept in the first document that contains it: near-duplicates are still present, so a widely
    copied article would otherwise be removed entirely. `n_chars` is recomputed for modified texts. Null and empty
    texts pass through. As in the next two stages, null ids are dropped and rows are deduplicated by id.
    """
    cleaned = drop_recurring_lines(docs, keep_first=True, carry=_METADATA_COLUMNS)
    is_unchanged = col("n_removed") == 0
    cleaned = cleaned.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return cleaned.filter(is_unchanged | col("text").rlike(WORD_PATTERN)).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the lowest id in each group. Texts with no words are always kept."""
    return join_on_doc_id(
        deduplicate_by_doc_id(docs, *_METADATA_COLUMNS),
        JaccardJoin(docs).redundant(),
        "left_anti",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mixture weights, emitting 0 to 3 copies of each document. Texts with no words are dropped."""
    copy_counts = mix_sources(docs).filter("copies > 0").select("doc_id", "copies")
    sampled = join_on_doc_id(
        deduplicate_by_doc_id(docs, *_METADATA_COLUMNS), copy_counts
    )
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. A null or empty text yields one end token."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. An empty table produces an empty layout."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
