"""Jobs that run each corpus operator on a full table in a data directory, with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    sha2,
    size,
    to_json,
)

from rollbook.llm.corpus import read_documents, read_pages
from rollbook.llm.exact_dedup import build_index
from rollbook.llm.html_extraction import extract_main_text
from rollbook.llm.jaccard_join import JaccardJoin
from rollbook.llm.language_id import fit_identifier
from rollbook.llm.license_scan import scan_licenses
from rollbook.llm.line_dedup import drop_recurring_lines
from rollbook.llm.mixing import mix_sources
from rollbook.llm.packing import tokenize_and_split, pack_pieces
from rollbook.llm.quality import METRIC_COLUMNS, evaluate_quality
from rollbook.llm.substring_dedup import remove_repeated_passages

TOKENIZER_NAME = "byte_bpe_50k.json"

# License names whose exact matches (zero edits) are also reported separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are `held_out` from training to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    return (
        fit_identifier(docs.filter("NOT held_out"))
        .identify(docs)
        .select("doc_id", "held_out", "lang_pred", "score")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents similar to it."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text hash and which document is kept among those with identical text."""
    docs = read_documents(spark, data_dir)
    digests = docs.fillna({"text": ""}).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return build_index(docs).verdicts().join(digests, "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_pages(spark, data_dir))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with the positions of exact matches for the three most common."""
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        to_json("matches").alias("matches"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, and whether it passes the base rules and its language's perplexity range."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    perplexity_columns = "perplexity", "min_perplexity", "max_perplexity"
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "lang", *perplexity_columns
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the training sequence and offset of each piece of `docs`, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    return sequence_layout(read_documents(spark, data_dir), tokenizer_dir)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document, and report the removed line numbers."""
    cleaned = drop_recurring_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        to_json("removed.line_no").alias("removed_lines"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document is sampled for a corpus-sized mix with source weights of 1, 2 and 3."""
    return mix_sources(read_documents(spark, data_dir))
