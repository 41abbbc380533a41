import random
from itertools import accumulate, combinations, compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.jaccard_join import JaccardJoin
from rollbook.llm.minhash import Banding, find_core_clique, ngram_sets, overlaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    random_words,
)
from tests.support import to_multiset


def ngrams(text: str | None) -> frozenset:
    tokens = (text or "").lower().encode().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def corpus() -> dict[int, str | None]:
    rng = random.Random(5)
    texts = (
        [random_text(rng, 80) for _ in range(30)]
        + 2 * EDGE_CASE_TEXTS
        + ["Two words", "two  WORDS"]
    )
    # A cluster much larger than a block, in which only some pairs meet the similarity threshold.
    original = random_words(rng, 150)
    for _ in range(60):
        edit_positions = rng.sample(range(150), rng.randint(0, 3))
        texts.append(
            " ".join(
                f"new{len(texts)}" if i in edit_positions else word
                for i, word in enumerate(original)
            )
        )
    # A chain with dissimilar endpoints, a pair exactly at the threshold, one just below it, and a pair of long texts.
    chain, at_threshold, below_threshold, long_doc = (
        random_words(rng, count) for count in (200, 104, 104, 60_000)
    )
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 80, 8)]
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
            long_doc,
            long_doc[5000:],
        )
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_pairs_and_clusters_match_brute_force(large_spark):
    texts = corpus()
    shingles = {doc_id: ngrams(text) for doc_id, text in texts.items()}
    similarity = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if not shingles[a].isdisjoint(shingles[b])
    }
    similar_pairs = [pair for pair, score in similarity.items() if score >= 0.8]
    assert 0.8 in similarity.values() and 0.79 in similarity.values()
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in similar_pairs:
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    set_ids = {
        a: min(b for b in shingles if shingles[b] == shingles[a]) if shingles[a] else a
        for a in shingles
    }

    rows = [*texts.items(), next(iter(texts.items())), (None, "two words")]
    join = JaccardJoin(
        documents(large_spark, rows, "set_id bucket digest class_id"), block_documents=8
    )
    assert index_by_id(join.classes()) == {
        doc_id: {
            "doc_id": doc_id,
            "class_id": min(clusters[doc_id]),
            "n_links": sum(doc_id in pair for pair in similar_pairs),
            "set_id": set_ids[doc_id],
            "kept": doc_id == min(clusters[doc_id]),
        }
        for doc_id in texts
    }
    canonical_pairs = [
        (a, b) for a, b in similar_pairs if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert to_multiset(join.pairs()) == {
        (*pair, similarity[pair]): 1 for pair in canonical_pairs
    }


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="at least 88 hashes"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    rng, banding = random.Random(6), Banding(24, 5)
    originals = [random_words(rng, 104) for _ in range(1000)]
    full, truncated = (
        ngram_sets(pa.array([" ".join(words[:end]) for words in originals]), 5)
        for end in (104, 84)
    )
    collisions = banding.buckets(full) == banding.buckets(truncated)
    assert (
        collisions.mean() == pytest.approx(0.8**5, abs=0.01)
        and collisions.any(1).mean() > 0.998
    )


def test_overlaps_counts_both_rare_and_frequent_elements():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.2, 3000).astype(np.uint64)) for _ in range(25)]
    expected = [[len(np.intersect1d(a, b)) * (a is not b) for b in sets] for a in sets]
    assert overlaps(sets).tolist() == expected


def test_deduplicates_large_near_duplicate_cluster_without_losing_links(spark):
    rng = random.Random(18)

    def replace_words(words: list[str], *positions: int) -> list[str]:
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    original = random_words(rng, 100)
    texts = [original] + [
        replace_words(original, rng.randrange(100)) for _ in range(60)
    ]
    # Each text in the chain is similar only to its neighbours. The four-edit variants are false-positive candidates.
    texts += accumulate([10, 30, 50, 70, 90], replace_words, initial=original)
    texts += (
        [replace_words(original, 15, 35, 55, 75) for _ in range(6)]
        + [random_words(rng, 50)] * 2
        + [[], []]
    )
    join = JaccardJoin(
        documents(spark, enumerate(map(" ".join, texts))), block_documents=8
    )
    assert sorted(row.doc_id for row in join.redundant().collect()) == [
        *range(1, 67),
        74,
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 49), max_size=7), min_size=1, max_size=12),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_core_clique_members_are_pairwise_similar(diffs, threshold):
    sets = [set(range(40)) ^ diff for diff in diffs]
    _, in_clique = find_core_clique(
        [np.array(sorted(elements), np.uint64) for elements in sets], threshold
    )
    assert all(
        len(a & b) / len(a | b) >= threshold
        for a, b in combinations(compress(sets, in_clique), 2)
    )


def test_disjoint_sets_have_no_core_clique():
    core, in_clique = find_core_clique(
        list(np.arange(30, dtype=np.uint64).reshape(3, 10)), 0.8
    )
    assert not len(core) and not in_clique.any()


def test_link_counts_are_exact_for_cluster_spanning_hundreds_of_blocks(spark):
    page = random_words(random.Random(19), 104)
    texts = [[*page, f"visit{i}"] for i in range(4000)]
    # An exact duplicate, a text similar to the whole cluster but far from its core, and one similar only to that text.
    texts += [texts[7], page[:88], page[:74]]
    join = JaccardJoin(
        documents(spark, enumerate(map(" ".join, texts))), block_documents=16
    )
    actual = index_by_id(join.classes())
    assert [actual[doc_id]["n_links"] for doc_id in range(len(texts))] == [
        4001
    ] * 4001 + [4002, 1]
    assert {row["class_id"] for row in actual.values()} == {0}
