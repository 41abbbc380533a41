"""Substring deduplication: remove repeated passages using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. For any
two copies of a window, some shift smaller than the period therefore aligns both with the cover. It is enough to
hash short *anchors* at cover positions (under a third of all positions), because every duplicate window contains
a duplicate anchor. Only those anchors are then extended, in both directions, to the candidate windows that contain
them. Candidates are matched by grouping rather than pairwise, so the cost stays linear even for a passage that
appears in a million documents.

See Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking" (2003).
"""

from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.corpus import deduplicate_by_doc_id, total_text_bytes, join_on_doc_id
from rollbook.llm.repeats import (
    BUCKET_TEXT_BYTES,
    OCCURRENCE_DTYPE,
    find_repeated_spans,
)
from rollbook.llm.tasks import (
    binary_array,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from rollbook.llm.words import MIX_2, Words, rolling_hashes

MAX_PERIOD = 32

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover all residues modulo `period`."""
    for size in count():
        for nonzero_residues in combinations(range(1, period), size):
            cover = (0, *nonzero_residues)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every n-gram of `window` words that also starts earlier in the same document or in a lower `doc_id`.

    Returns one row per document with `doc_id`, `text` (the remaining words joined by single spaces), `n_words`,
    `n_removed` and `removed` (half-open spans of removed word indices). N-grams are matched on the original input
    by hash, with a false positive rate below 1 in 10**12. `period` only affects performance: a longer period gives
    fewer but shorter anchors.

    Null text is treated as empty, texts shorter than the window keep all their words, and long texts are not
    truncated. For null and duplicate ids, see `deduplicate_by_doc_id`. Other columns are ignored. Empty input
    produces empty output.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"The period must be from 1 to the window's length, and at most {MAX_PERIOD}"
        )
    docs = deduplicate_by_doc_id(docs)
    buckets = max(
        total_text_bytes(docs) // BUCKET_TEXT_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    in_cover = np.isin(np.arange(period), difference_cover(period))

    def extract_anchors(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words(chunk["text"])
        width = window - period + 1
        rows, starts = words.windows(width)
        is_anchor = in_cover[(starts - words.first[rows]) % period]
        rows, starts = rows[is_anchor], starts[is_anchor]
        # Anchors only generate candidate windows, so a shorter, cheaper key does not affect correctness.
        hashes = rolling_hashes(words.hashes, starts, starts + width)
        return _build_occurrences(
            chunk, words, rows, starts, hashes >> 32, hashes & 0xFFFFFFFF
        )

    def extract_windows(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words(chunk["text"])
        rows, span_starts, span_ends = _flatten_spans(chunk["spans"])
        span_starts = np.maximum(span_starts, 0)
        lengths = np.maximum(
            np.minimum(span_ends, words.counts[rows] - window + 1) - span_starts, 0
        )
        starts = concat_ranges(words.first[rows] + span_starts, lengths)
        key = rolling_hashes(words.hashes, starts, starts + window)
        route = rolling_hashes(words.hashes, starts, starts + window, base=MIX_2) >> 32
        return _build_occurrences(
            chunk, words, np.repeat(rows, lengths), starts, key, route
        )

    candidate_spans = find_repeated_spans(
        docs, extract_anchors, buckets, spare_earliest=False, before=period - 1, after=1
    )
    # Both joins are in the same query plan, so they reuse a single shuffle of the texts.
    candidate_docs = join_on_doc_id(docs, candidate_spans)
    duplicate_spans = find_repeated_spans(
        candidate_docs,
        extract_windows,
        buckets,
        spare_earliest=True,
        before=0,
        after=window,
    )
    return map_chunks(
        join_on_doc_id(docs, duplicate_spans, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _build_occurrences(
    chunk: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    key: np.ndarray,
    route: np.ndarray,
) -> np.ndarray:
    occurrences = np.empty(len(starts), OCCURRENCE_DTYPE)
    occurrences["key"], occurrences["route"] = key, route
    occurrences["doc_id"], occurrences["position"] = (
        chunk["doc_id"].to_numpy()[rows],
        starts - words.first[rows],
    )
    return occurrences


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span as flat arrays."""
    starts, ends = spans.flatten().flatten()
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return rows, starts.to_numpy(), ends.to_numpy()


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(chunk["text"])
    rows, starts, ends = _flatten_spans(chunk["spans"])
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[concat_ranges(words.first[rows] + starts, ends - starts)] = False
    kept_indices = np.flatnonzero(keep_mask)
    doc_bounds = np.searchsorted(kept_indices, words.first)

    # Copy each word with one trailing whitespace byte, except the last word of each text.
    has_separator = np.ones(len(kept_indices), bool)
    has_separator[doc_bounds[doc_bounds > 0] - 1] = False
    lengths = words.ends[kept_indices] - words.starts[kept_indices] + has_separator
    data = words.data[concat_ranges(words.starts[kept_indices], lengths)]
    offsets = lengths_to_offsets(lengths)
    data[offsets[1:][has_separator] - 1] = ord(" ")
    columns = {
        "doc_id": chunk["doc_id"],
        "text": binary_array(data, offsets[doc_bounds]).view(pa.string()),
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(doc_bounds),
        "removed": chunk["spans"].fill_null(pa.scalar([], chunk["spans"].type)),
    }
    return pa.record_batch(columns)
