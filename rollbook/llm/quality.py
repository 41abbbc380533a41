"""Quality filters for documents that are too short, repetitive, or perplexity outliers for their language.

Gibberish and symbol-heavy text have high perplexity, while templated text has low perplexity, so each language has
an upper and a lower bound. The bounds are interquartile range (IQR) fences computed per language. They adapt to
the corpus and, unlike fixed percentile cutoffs, reject almost nothing when the corpus is clean.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)

from rollbook.llm.corpus import doc_id
from rollbook.llm.kneser_ney import LanguageModels
from rollbook.llm.tasks import run_bounds
from rollbook.llm.words import GOLDEN, Words, rolling_hashes
from rollbook.operators.skew import salted_join
from rollbook.workspace import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Log-perplexity quartiles are exact up to this bin width.
_HISTOGRAM_BIN_WIDTH = 0.001


def evaluate_quality(
    docs: DataFrame,
    order: int = 5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.15,
    max_broadcast_entries: int = 4_000_000,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the filters.

    Returns one row per input row with `doc_id`, `lang`, the `METRIC_COLUMNS`, `base_failed`, `kept`, `perplexity`,
    `min_perplexity` and `max_perplexity`.

    `word_chars` counts code points in words, `n_symbols` counts characters in `SYMBOLS`, `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered by a repeated trigram.
    `base_failed` is true for fewer than `min_words` words or more than `max_repeat_percent` percent repeated words.
    Other documents are `kept` if their log perplexity is at most `iqr_multiplier` IQRs (or `min_margin`, if larger)
    outside the quartiles of such documents in their `lang`. Perplexity is noisier for short texts, so both bounds
    are widened by 1 / sqrt(n_words). The byte n-gram models of the given `order` are trained on all of `docs`.

    Null text is treated as empty. A text without letters has null perplexity and is not kept. A null `lang` is its
    own group, and a language whose documents all fail has null bounds. Long texts are not truncated. The bounds are
    inclusive. Duplicate rows and null ids are processed like any other row. Other columns are ignored.
    """
    docs = docs.select(doc_id(), "lang", xxhash64("lang").alias("language"), "text")
    schema = f"doc_id long, lang string, language long, {' long, '.join(METRIC_COLUMNS)} long, perplexity double"
    metrics = LanguageModels(docs, order).score(
        docs, _compute_metrics, schema, max_broadcast_entries
    )
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    metrics = stage(metrics.withColumn("base_failed", base_failed))

    log_bounds = _compute_perplexity_bounds(
        metrics.filter("NOT base_failed AND perplexity IS NOT NULL"),
        iqr_multiplier,
        min_margin,
    )
    tolerance = 1 / sqrt(greatest("n_words", lit(1)))
    bounds = {
        "min_perplexity": exp(col("low") - tolerance),
        "max_perplexity": exp(col("high") + tolerance),
    }
    metrics_with_bounds = salted_join(
        metrics, stage(log_bounds), "language", "left"
    ).withColumns(bounds)
    return metrics_with_bounds.selectExpr(
        "doc_id",
        "lang",
        *METRIC_COLUMNS,
        "base_failed",
        "NOT base_failed AND coalesce(perplexity BETWEEN min_perplexity AND max_perplexity, false) AS kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def _compute_perplexity_bounds(
    metrics: DataFrame, iqr_multiplier: float, min_margin: float
) -> DataFrame:
    """Compute log-perplexity bounds per language, using a histogram whose size is independent of the row count."""
    histogram = metrics.groupBy(
        "language", F.round(log("perplexity") / _HISTOGRAM_BIN_WIDTH).alias("step")
    ).count()
    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)
    q1, q3 = (
        _HISTOGRAM_BIN_WIDTH * F.min(when(col("share") >= quartile, col("step")))
        for quartile in (0.25, 0.75)
    )
    margin = greatest(iqr_multiplier * (q3 - q1), lit(min_margin))
    bounds = (q1 - margin).alias("low"), (q3 + margin).alias("high")
    return (
        histogram.withColumn("share", cumulative_share).groupBy("language").agg(*bounds)
    )


def _compute_metrics(chunk: pa.RecordBatch, perplexities: pa.Array) -> pa.RecordBatch:
    words = Words(chunk["text"])

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    word_bytes = np.diff(
        np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.first]
    )
    texts = chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    metrics = (
        words.counts,
        word_bytes - count_per_text(words.data & 0xC0 == 0x80, words.offsets),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        list(map(_count_duplicate_lines, texts)),
        count_per_text(_repeated_ngram_mask(words), words.first),
    )
    passthrough_columns = {name: chunk[name] for name in ("doc_id", "lang", "language")}
    return pa.record_batch(
        passthrough_columns
        | dict(zip(METRIC_COLUMNS, metrics))
        | {"perplexity": perplexities}
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    rows, starts = words.windows(REPEAT_WORDS)
    keys = (
        rolling_hashes(words.hashes, starts, starts + REPEAT_WORDS)
        + rows.astype(np.uint64) * GOLDEN
    )
    order = np.argsort(keys)
    counts = np.diff(run_bounds(keys[order]))
    mask = np.zeros(len(words.starts), bool)
    mask[
        starts[order[np.repeat(counts > 1, counts)], None] + np.arange(REPEAT_WORDS)
    ] = True
    return mask
