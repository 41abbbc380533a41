import random

import numpy as np
import pytest

from rollbook.llm.repeats import (
    OCCURRENCE_DTYPE,
    find_repeated_spans,
    build_shuffle_blocks,
)
from rollbook.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    random_words,
)
from tests.support import records


def brute_force_dedup(texts: dict[int, str | None], window: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id] = (
            deduplicated_text.decode(),
            len(words),
            len(removed_positions),
            sorted(removed_positions),
        )
    return results


def corpus() -> dict[int, str | None]:
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, "again " * 5000, 2 * f"{random_text(rng, 30_000)}\n"]
    # Cover passage lengths just below, at and above the window size, at every pair of offsets.
    for length in (19, 20, 21):
        for offsets in np.ndindex(13, 13):
            passage = random_words(rng, length)
            for offset in offsets:
                texts.append(
                    "\t ".join(
                        random_words(rng, offset)
                        + passage
                        + random_words(rng, offset % 3)
                    )
                )
    # A two-word vocabulary produces every kind of window overlap, and the first occurrence is rarely the longest match.
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(30)]
    return dict(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


@pytest.mark.parametrize(("window", "period"), [(20, 13), (7, 7)])
def test_matches_brute_force(spark, window, period):
    texts = corpus()
    docs = documents(
        spark,
        [*texts.items(), list(texts.items())[-1], (None, "again " * 30)],
        "spans bucket n_words",
    )
    actual = {
        doc_id: (
            row["text"],
            row["n_words"],
            row["n_removed"],
            [
                pos
                for span in row["removed"]
                for pos in range(span["start"], span["end"])
            ],
        )
        for doc_id, row in index_by_id(
            remove_repeated_passages(docs, window, period)
        ).items()
    }
    assert actual == brute_force_dedup(texts, window)


@pytest.mark.parametrize(("period", "size"), [(1, 1), (7, 3), (13, 4), (16, 5)])
def test_difference_cover_aligns_any_two_positions_within_one_period(period, size):
    cover = set(difference_cover(period))
    assert len(cover) == size
    for a, b in np.ndindex(period, period):
        assert any(
            {(a + shift) % period, (b + shift) % period} <= cover
            for shift in range(period)
        )


def test_bucket_spanning_multiple_batches_keeps_only_earliest_occurrence(spark):
    def emit_identical_keys(chunk):
        occurrences = np.zeros((len(chunk), 200_000), OCCURRENCE_DTYPE)
        occurrences["key"] = occurrences["position"] = np.arange(200_000)
        occurrences["doc_id"] = chunk["doc_id"].to_numpy()[:, None]
        return occurrences.ravel()

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    docs = session.range(7, numPartitions=7).selectExpr(
        "(id + 3) % 7 AS doc_id", "'' AS text"
    )
    actual = index_by_id(
        find_repeated_spans(
            docs, emit_identical_keys, buckets=1, spare_earliest=True, before=0, after=1
        )
    )
    assert actual == {
        doc_id: {"doc_id": doc_id, "spans": [{"start": 0, "end": 200_000}]}
        for doc_id in range(1, 7)
    }


def test_shuffle_blocks_are_independent_of_input_row_order(spark):
    def emit_key_per_doc_pair(chunk):
        occurrences = np.zeros(len(chunk), OCCURRENCE_DTYPE)
        occurrences["doc_id"] = chunk["doc_id"].to_numpy()
        occurrences["key"] = occurrences["route"] = occurrences["doc_id"] // 2
        return occurrences

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    permuted_inputs = (
        session.range(8, numPartitions=1).selectExpr(
            f"id * {n} % 8 AS doc_id", "'' AS text"
        )
        for n in (1, 3)
    )
    first, second = (
        records(
            build_shuffle_blocks(docs, emit_key_per_doc_pair, 16, spare_earliest=True)
        )
        for docs in permuted_inputs
    )
    assert first == second


def test_rejects_period_longer_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=5, period=7)
