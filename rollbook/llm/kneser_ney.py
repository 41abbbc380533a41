"""Byte n-gram language models, one per language, with interpolated modified Kneser-Ney smoothing.

Spark counts every n-gram of the corpus and derives the model from those counts. Tasks look probabilities up in
sorted arrays of hashes. Byte-level models work for any script and need no vocabulary. Singleton n-grams are fully
discounted in favour of lower orders, since otherwise the model would memorise gibberish and score it as likely.

An n-gram is encoded as an integer, `gram`: a 1 followed by its bytes as base-256 digits. Texts are left-padded with
zero bytes. A model is a table of `language`, `gram` and `weight`. A positive gram stores the discounted probability
of its last byte given the preceding bytes; a negated gram stores the backoff weight of that context.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from rollbook.llm.tasks import (
    iter_chunk_slices,
    flat_bytes,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    run_bounds,
)
from rollbook.llm.words import GOLDEN, is_letter
from rollbook.operators.skew import salted_join
from rollbook.workspace import row_bound, stage

MAX_ORDER = 7

# Cap the exponent so that perplexity does not overflow.
_MAX_EXPONENT = 700

# Batch lookups to fit the CPU cache, regardless of text length.
_NGRAM_BATCH_SIZE = 1 << 16

# A task flushes its partial counts to the shuffle once its buffer exceeds this size.
_MAX_BUFFERED_NGRAMS = 2_000_000

# When the model is too large to broadcast, texts are scored in groups of this size, cogrouped with their entries.
_GROUP_TEXT_BYTES = 32 << 20
_ROW_BYTES = 64


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram ending at each byte, and each text's offset into that array."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    data, offsets = flat_bytes(pc.binary_join_element_wise(bytes(8), texts, b""))
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(8)] = False
    ngrams = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)[
        is_text[7:]
    ]
    return _ngram_suffixes(ngrams, order), offsets - 8 * np.arange(len(offsets))


def _ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(256**order - 1) | np.uint64(256**order)


def _split_by_language(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[np.int64, np.ndarray, pa.Array]]:
    languages = chunk["language"].to_numpy()
    for language in np.unique(languages):
        rows = np.flatnonzero(languages == language)
        yield language, rows, chunk["text"].take(rows)


class SortedWeights:
    """A lookup table of model weights, sorted by hash and indexed by hash prefix."""

    def __init__(self, entries: pa.Table, order: int):
        languages, ngrams = (
            entries[name].to_numpy().view(np.uint64) for name in ("language", "gram")
        )
        hashes = self._hash(languages, ngrams)
        sort_idx = np.argsort(hashes)
        bits = len(hashes).bit_length() + 1
        self._order = order
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes[sort_idx], np.uint64(2**64 - 1))
        self._weights = np.append(
            entries["weight"].to_numpy()[sort_idx], np.float32("nan")
        )
        self._begins = lengths_to_offsets(
            np.bincount((hashes >> self._shift).view(np.int64), minlength=1 << bits)
        )
        self._begins = self._begins.astype(np.int32)
        # Precompute interpolation for the highest order, so a known n-gram needs only one lookup.
        top_order = np.flatnonzero(ngrams[sort_idx] >> np.uint64(8 * order) == 1)
        self._weights[top_order] = self._interpolate(
            languages[sort_idx[top_order]], ngrams[sort_idx[top_order]]
        )

    @staticmethod
    def _hash(language: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams ^ language) * GOLDEN

    def _find(
        self, language: np.ndarray, ngrams: np.ndarray, default: float
    ) -> np.ndarray:
        hashes = self._hash(language, ngrams)
        positions = self._begins.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes.take(positions[pending]) < hashes[pending]]
        return np.where(
            self._hashes.take(positions) == hashes,
            self._weights.take(positions),
            np.float32(default),
        )

    def _interpolate(self, language: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        probabilities = np.full(len(ngrams), 1 / 256)
        for order in range(1, self._order + 1):
            suffixes = _ngram_suffixes(ngrams, order)
            probabilities *= self._find(
                language, -(suffixes >> np.uint64(8)), default=1
            )
            probabilities += self._find(language, suffixes, default=0)
        return probabilities

    def probabilities(self, language: np.int64, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context, including for unseen n-grams."""
        language = np.array([language]).view(np.uint64)
        probabilities = self._find(language, ngrams, default=0)
        unseen = np.flatnonzero(probabilities == 0)
        probabilities[unseen] = self._interpolate(language, ngrams[unseen]).clip(
            np.finfo(np.float32).tiny
        )
        return probabilities

    def perplexities(self, chunk: pa.RecordBatch) -> pa.Array:
        """Return each text's perplexity under its `language` model, or null if it has no letters.

        The loss over all bytes is divided by the letter byte count, so even learned markup and symbols are penalised.
        """
        result = np.full(len(chunk), np.nan)
        for language, rows, texts in _split_by_language(chunk):
            ngrams, offsets = _extract_ngrams(texts, self._order)
            non_empty = np.flatnonzero(np.diff(offsets))
            batches = np.array_split(ngrams, len(ngrams) // _NGRAM_BATCH_SIZE + 1)
            log_probs = np.concatenate(
                [np.log(self.probabilities(language, batch)) for batch in batches]
            )
            log_probs = np.add.reduceat(log_probs, offsets[non_empty], dtype=np.float64)
            letter_counts = np.add.reduceat(
                is_letter(ngrams.astype(np.uint8)), offsets[non_empty], dtype=np.int32
            )
            cross_entropy = (
                -log_probs[letter_counts > 0] / letter_counts[letter_counts > 0]
            )
            result[rows[non_empty[letter_counts > 0]]] = np.exp(
                cross_entropy.clip(max=_MAX_EXPONENT)
            )
        return pa.array(result, from_pandas=True)


class LanguageModels:
    """Per-language models fitted to a corpus with the columns `text` and `language` (a non-null 64-bit hash)."""

    def __init__(self, corpus: DataFrame, order: int = 5):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
        self.order = order
        self.entries = stage(
            _estimate_weights(
                stage(_adjusted_counts(corpus.select("language", "text"), order))
            )
        )

    def score(
        self,
        docs: DataFrame,
        build_output: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch],
        schema: str,
        max_broadcast_entries: int,
    ) -> DataFrame:
        """Apply `build_output` to each chunk of `docs` and its perplexities.

        A model of up to `max_broadcast_entries` entries (under 30 bytes each) is broadcast. For a larger model,
        each group of texts is joined with only the entries it needs. Both strategies give the same results.
        """
        order = self.order
        if row_bound(self.entries) <= max_broadcast_entries:
            weights_bc = docs.sparkSession.sparkContext.broadcast(
                SortedWeights(self.entries.toArrow(), order)
            )
            return map_chunks(
                docs,
                lambda chunk: build_output(chunk, weights_bc.value.perplexities(chunk)),
                schema,
            )

        def score_group(group: pa.Table, entries: pa.Table) -> pa.Table:
            weights = SortedWeights(entries, order)
            batch = pa.concat_batches(group.to_batches())
            chunks = (batch[rows] for rows in iter_chunk_slices(batch["text"]))
            return pa.Table.from_batches(
                build_output(chunk, weights.perplexities(chunk)) for chunk in chunks
            )

        # Stage so both uses see the same group ids. Each group requests an entry only once, which avoids hot keys.
        grouped = stage(_with_group_ids(docs))
        entries = _collect_required_ngrams(grouped, order).join(
            self.entries, ["language", "gram"]
        )
        return (
            grouped.groupBy("group")
            .cogroup(entries.groupBy("group"))
            .applyInArrow(score_group, schema)
        )


def _with_group_ids(docs: DataFrame) -> DataFrame:
    """Assign group ids to consecutive rows by size. This avoids a shuffle and spreads duplicates across groups."""

    def assign_group_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        n_bytes = 0
        for batch in batches:
            offsets = n_bytes + lengths_to_offsets(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
            )
            n_bytes = offsets[-1]
            yield batch.append_column(
                "group", pa.array(base_id + offsets[:-1] // _GROUP_TEXT_BYTES)
            )

    return map_batches(
        docs, assign_group_ids, f"{docs.schema.toNullable().toDDL()}, group long"
    )


def _collect_required_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the distinct n-grams and contexts of every order in each group."""

    def expand_orders(
        group: int, ngrams_by_language: dict[np.int64, list]
    ) -> Iterator[pa.RecordBatch]:
        for language, arrays in ngrams_by_language.items():
            ngrams = _count_ngrams(np.concatenate(arrays))[0]
            ngrams = np.concatenate(
                [_count_ngrams(_ngram_suffixes(ngrams, n + 1))[0] for n in range(order)]
            ).view(np.int64)
            ngrams = np.concatenate([ngrams, -_count_ngrams(ngrams >> 8)[0]])
            key_columns = {
                "group": np.full_like(ngrams, group),
                "language": np.full_like(ngrams, language),
            }
            yield pa.record_batch(key_columns | {"gram": ngrams})

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(run_bounds(batch["group"].to_numpy()))
        )
        for group, group_runs in groupby(runs, lambda run: run["group"][0].as_py()):
            ngrams_by_language = defaultdict(list)
            for chunk in (
                run[rows]
                for run in group_runs
                for rows in iter_chunk_slices(run["text"])
            ):
                for language, _, texts in _split_by_language(chunk):
                    ngrams_by_language[language].append(
                        _count_ngrams(_extract_ngrams(texts, order)[0])[0]
                    )
            yield from expand_orders(group, ngrams_by_language)

    return map_batches(
        docs.select("group", "language", "text"),
        extract_keys,
        "group long, language long, gram long",
    )


def _count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams = np.sort(ngrams)
    bounds = run_bounds(ngrams)
    return ngrams[bounds[:-1]], np.diff(bounds)


def _adjusted_counts(corpus: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's raw `occurrences` and adjusted `count` (distinct preceding bytes, for lower orders)."""

    def flush_counts(buffer: dict[np.int64, list]) -> Iterator[pa.RecordBatch]:
        while buffer:
            language, chunk_counts = buffer.popitem()
            ngrams, counts = map(np.concatenate, zip(*chunk_counts))
            sort_idx = np.argsort(ngrams, kind="stable")
            starts = run_bounds(ngrams[sort_idx])[:-1]
            ngrams = ngrams[sort_idx[starts]].view(np.int64)
            counts = np.add.reduceat(counts[sort_idx], starts)
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "count": counts,
                }
            )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = defaultdict(list), 0
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            for language, _, texts in _split_by_language(chunk):
                buffer[language].append(_count_ngrams(_extract_ngrams(texts, order)[0]))
                buffer_size += len(buffer[language][-1][0])
            if buffer_size > _MAX_BUFFERED_NGRAMS:
                yield from flush_counts(buffer)
                buffer_size = 0
        yield from flush_counts(buffer)

    partial_counts = map_batches(
        corpus, count_partition_ngrams, "language long, gram long, count long"
    )
    top_order_counts = stage(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    by_order = {order: top_order_counts.withColumn("occurrences", col("count"))}
    for n in range(order - 1, 0, -1):
        suffixes = by_order[n + 1].groupBy(
            "language", (col("gram") % 256**n + 256**n).alias("gram")
        )
        by_order[n] = suffixes.agg(
            count("*").alias("count"), F.sum("occurrences").alias("occurrences")
        )
    return reduce(
        DataFrame.unionByName,
        (counts.withColumn("n", lit(n)) for n, counts in by_order.items()),
    )


def _discounts() -> Column:
    """Estimate discounts for counts of 1, 2 and 3+, falling back to 0.5, 1 and 1.5 if the corpus is too small."""
    count_freqs = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    scale = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    estimates = {
        k: k - (k + 1) * scale * try_divide(count_freqs[k + 1], count_freqs[k])
        for k in (1, 2, 3)
    }
    return array(
        *(when((x > 0) & (x < k), x).otherwise(k / 2) for k, x in estimates.items())
    )


def _estimate_weights(counts: DataFrame) -> DataFrame:
    discounts = counts.groupBy("language", "n").agg(_discounts().alias("discounts"))
    counts = salted_join(counts, stage(discounts), ["language", "n"])
    counts = counts.withColumn(
        "discount", expr("IF(occurrences = 1, 1D, discounts[int(least(count, 3)) - 1])")
    )
    # collect_list is bounded: a context has at most 256 successors.
    contexts = counts.groupBy("language", shiftright("gram", 8).alias("context")).agg(
        collect_list(
            struct("gram", (col("count") - col("discount")).alias("mass"))
        ).alias("successors"),
        F.sum("discount").alias("left"),
        F.sum("count").alias("total"),
    )
    backoff_entry = struct((-col("context")).alias("gram"), col("left").alias("mass"))
    masses = contexts.select(
        "language", "total", inline(array_append("successors", backoff_entry))
    )
    # Omit entries equal to the lookup defaults: probability 0 for an n-gram, backoff weight 1 for a context.
    return masses.where("IF(gram > 0, mass > 0, mass < total)").selectExpr(
        "language", "gram", "CAST(mass / total AS FLOAT) AS weight"
    )
