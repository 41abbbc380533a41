import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollbook.llm.jobs import quality_report
from rollbook.llm.kneser_ney import LanguageModels, SortedWeights
from rollbook.llm.quality import evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    read_rows,
    random_words,
)
from tests.support import records


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based implementation of interpolated modified Kneser-Ney with singleton pruning."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.successors = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.occurrences = Counter(
            ngram[start:] for ngram in counts.elements() for start in range(order)
        )
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            scale = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2] or 1
            )
            for k in (1, 2, 3):
                estimate = (
                    k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                    if count_of_counts[k]
                    else 0
                )
                self.discounts[n, k] = estimate if 0 < estimate < k else k / 2
            for ngram, count in counts.items():
                self.successors[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[bytes]:
        padded = bytes(self.order - 1) + text.encode()
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.successors.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            successor: self.discounts[len(ngram), min(count, 3)]
            for successor, count in counts.items()
        }
        discounts |= {
            successor: 1 for successor in counts if self.occurrences[successor] == 1
        }
        return (
            counts.get(ngram, 0)
            - discounts.get(ngram, 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str) -> float | None:
        n_letter_bytes = sum(
            byte >= 0x80 or chr(byte).isalpha() for byte in text.encode()
        )
        neg_log_likelihood = -sum(
            count * math.log(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )
        return math.exp(neg_log_likelihood / n_letter_bytes) if n_letter_bytes else None


@pytest.mark.parametrize("max_broadcast_entries", [10**6, 0])
def test_perplexity_matches_reference_with_and_without_broadcast(
    large_spark, max_broadcast_entries
):
    rng = random.Random(10)
    rows = [
        (doc_id, random_text(rng, 70, lang or "cc"), lang)
        for doc_id, lang in enumerate(["aa", "bb", None] * 6)
    ]
    rows += [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        rows[0],
        (99, "too short", "zz"),
    ]
    languages = {lang for _, _, lang in rows}
    models = {
        lang: ReferenceKneserNeyModel(
            [text or "" for _, text, doc_lang in rows if doc_lang == lang], 4
        )
        for lang in languages
    }
    docs = documents(large_spark, rows, "language group perplexity kept")
    result = records(
        evaluate_quality(docs, order=4, max_broadcast_entries=max_broadcast_entries)
    )

    actual = sorted((row["doc_id"] or -1, row["perplexity"] or 0) for row in result)
    expected = sorted(
        (doc_id or -1, models[lang].perplexity(text or "") or 0)
        for doc_id, text, lang in rows
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-4)
    assert all(row["kept"] == (row["n_words"] == 70) for row in result)
    assert all(
        (row["max_perplexity"] is None) == (row["lang"] == "zz") for row in result
    )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    texts = [random_text(random.Random(11), 500)]
    model = LanguageModels(
        spark.createDataFrame([(7, texts[0])], "language long, text string"), order=3
    )
    weights = SortedWeights(model.entries.toArrow(), 3)
    reference_model = ReferenceKneserNeyModel(texts, 3)
    for context in (b"ka", b"?a", b"??", bytes(2)):
        ngrams = [context + bytes([byte]) for byte in range(256)]
        actual = weights.probabilities(
            np.int64(7),
            np.array([int.from_bytes(b"\1" + x) for x in ngrams], np.uint64),
        )
        assert actual.sum() == pytest.approx(1, rel=1e-5)
        assert actual == pytest.approx(
            list(map(reference_model.probability, ngrams)), rel=1e-5
        )


def test_applies_perplexity_bounds_per_language(spark):
    rng = random.Random(12)
    clean_rows = [
        (doc_id, random_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(["aa", "cc"] * 100)
    ]
    # Synthetic low-quality text: random letters, words with trailing symbols, and heavily duplicated boilerplate.
    high_perplexity_texts = [
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(150)
        ),
        " ".join(
            word + rng.choice(["###", "%%", "&*"]) for word in random_words(rng, 150)
        ),
    ]
    boilerplate = " ".join("".join(rng.choices("bcdfgjqvwxz", k=9)) for _ in range(60))
    low_quality_rows = [
        (1000 + i, text, "aa")
        for i, text in enumerate(high_perplexity_texts + [boilerplate] * 15)
    ]
    result = index_by_id(
        evaluate_quality(documents(spark, clean_rows + low_quality_rows))
    )
    assert all(result[doc_id]["kept"] for doc_id, _, _ in clean_rows)
    assert not any(
        result[doc_id]["kept"] or result[doc_id]["base_failed"]
        for doc_id, _, _ in low_quality_rows
    )
    assert result[1000]["perplexity"] > result[0]["max_perplexity"]
    assert (
        max(result[1002]["perplexity"], result[1]["perplexity"])
        < result[0]["min_perplexity"]
    )


def test_perplexity_filter_agrees_with_supplied_labels(spark, supplied_dir):
    result = index_by_id(quality_report(spark, supplied_dir))
    kept_flags_by_label = defaultdict(list)
    for label in read_rows(supplied_dir, "labels"):
        if not result[label["doc_id"]]["base_failed"]:
            kept_flags_by_label[label["quality"]].append(
                result[label["doc_id"]]["kept"]
            )
    assert (
        np.mean(kept_flags_by_label[1]) > 0.98 and np.mean(kept_flags_by_label[0]) < 0.5
    )
