"""Language identification with a byte-level convolutional network.

Spark draws a bounded, class-balanced sample of labelled text and the network is trained on it in NumPy.
Its weights (tens of kilobytes) are then serialised with the tasks, which classify every window of every
text in one pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from rollbook.llm.byte_cnn import ByteCnn
from rollbook.llm.corpus import readable
from rollbook.llm.tasks import (
    iter_chunk_slices,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    ship_package,
)
from rollbook.llm.words import is_letter
from rollbook.operators.skew import KeyFilter, salted_join
from rollbook.workspace import stage

UNDETERMINED = "und"
WINDOW_BYTES = 128
EXCERPT_BYTES = 1024

_BATCH_WINDOWS = 64
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, receptive_field: int
) -> np.ndarray:
    """Return one byte window per start, space-padded past its end and wide enough for a filter at the last position."""
    width = WINDOW_BYTES + receptive_field - 1
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    short_rows = np.flatnonzero(ends - starts < width)
    windows[short_rows] = np.where(
        np.arange(width) < (ends - starts)[short_rows, None],
        windows[short_rows],
        ord(" "),
    )
    return windows


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each class. See `fit_identifier`."""

    languages: list[str]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its mean probability over windows, weighted by letter count."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        )
        if self.network and len(valid_rows):
            data, offsets = flat_bytes(texts.take(valid_rows))
            counts = -(-np.diff(offsets) // WINDOW_BYTES)
            starts = np.repeat(offsets[:-1], counts) + WINDOW_BYTES * concat_ranges(
                np.zeros_like(counts), counts
            )
            windows = _extract_windows(
                data, starts, np.repeat(offsets[1:], counts), self.network.reach
            )
            weights = np.count_nonzero(is_letter(windows[:, :WINDOW_BYTES]), axis=1)
            votes = np.add.reduceat(
                self.network.probabilities(windows) * weights[:, None],
                lengths_to_offsets(counts)[:-1],
            )
            class_ids[valid_rows], scores[valid_rows] = votes.argmax(1), votes.max(
                1
            ) / votes.sum(1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], fields=list(_PREDICTION_TYPE)
        )

    def _prediction(self, docs: DataFrame) -> Column:
        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.predict(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )

        ship_package(docs.sparkSession)
        # Mark the UDF nondeterministic so the optimiser cannot copy it into a later filter and run inference twice.
        return predict_language.asNondeterministic()(readable())

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` (0 to 1) to `docs`, replacing any existing columns with those names.

        Only `text` is used, and it is never truncated. Null texts and texts without letters get `und` with
        score 0, as do all texts if there was no training data. Ties go to the language that sorts first.
        Duplicate rows and rows with a null id are treated like any other.
        """
        base_df = docs.drop(*_PREDICTION_TYPE.names)
        return base_df.select("*", inline(array(self._prediction(docs))))

    def keep_confident(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows, unchanged, whose predicted language scores at least `min_score` (expected to be above 0)."""
        return docs.filter(self._prediction(docs)["score"] >= min_score)


def _sample_training_excerpts(
    labelled: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Sample up to `max_rows` texts and return an excerpt at a pseudorandom offset in each, sorted by language."""
    labelled = labelled.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    ids = labelled.select("doc_id", "lang")
    # A uniform draw times the language's row count approximates a per-language rank, so the lowest ranks are balanced.
    rank = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2**53 * col("count")
    candidates = salted_join(ids, ids.groupBy("lang").count(), "lang").filter(
        rank < 2 * max_rows
    )
    sampled_ids = stage(candidates.orderBy(rank, "doc_id").limit(max_rows))

    texts = (
        KeyFilter(sampled_ids, "doc_id")
        .matching(labelled, "doc_id")
        .filter(col("text").rlike(r"\p{L}"))
    )
    start = (
        pmod(F.hash("text"), greatest(octet_length("text") - EXCERPT_BYTES + 1, lit(1)))
        + 1
    )
    excerpts = texts.select(
        "lang",
        substring(col("text").cast("binary"), start, EXCERPT_BYTES).alias("excerpt"),
    )
    sample = (
        stage(excerpts.distinct())
        .orderBy(xxhash64("lang", "excerpt"))
        .limit(max_rows)
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])


def _generate_training_batches(
    excerpts: pa.Array,
    class_bounds: np.ndarray,
    receptive_field: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, sampling classes uniformly. Some are truncated to mimic a text's last window."""
    data, offsets = flat_bytes(excerpts)
    width = WINDOW_BYTES + receptive_field - 1
    while True:
        labels = rng.integers(len(class_bounds) - 1, size=_BATCH_WINDOWS)
        rows = rng.integers(class_bounds[labels], class_bounds[labels + 1])
        excerpt_lengths = offsets[rows + 1] - offsets[rows]
        lengths = np.minimum(
            np.minimum(rng.integers(8, 3 * width, _BATCH_WINDOWS), width),
            excerpt_lengths,
        )
        starts = offsets[rows] + rng.integers(excerpt_lengths - lengths + 1)
        bounds = lengths_to_offsets(lengths)
        yield _extract_windows(
            data[concat_ranges(starts, lengths)],
            bounds[:-1],
            bounds[1:],
            receptive_field,
        ), labels


def fit_identifier(
    labelled: DataFrame,
    max_training_rows: int = 16_000,
    widths: Sequence[int] = (1, 2, 3, 5),
    filters_per_width: int = 12,
    steps_per_language: int = 125,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a classifier to predict `lang` from `text`. Rows with a null label or no letters are ignored.

    To bound the data collected to the driver, at most `max_training_rows` rows are sampled by `doc_id` hash,
    and each contributes at most `EXCERPT_BYTES`. The model does not depend on input row order.
    """
    sample = _sample_training_excerpts(labelled, max_training_rows, seed)
    if not len(sample):
        return LanguageIdentifier([], None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    rng = np.random.default_rng(seed)
    network = ByteCnn(len(languages), widths, filters_per_width, rng)
    class_bounds = run_bounds(labels.indices.to_numpy())
    batches = _generate_training_batches(
        sample["excerpt"].combine_chunks(), class_bounds, network.reach, rng
    )
    network.train(batches, steps_per_language * len(languages))
    return LanguageIdentifier(languages, network)
