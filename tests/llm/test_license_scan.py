"""Tests for license scanning. The misspelled notices are synthetic."""

import random

import pytest

from rollbook.llm.license_scan import NOTICES, Notice, NoticeFinder, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import records


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_seed_search_matches_brute_force():
    rng = random.Random(9)
    notice = Notice("gpl", "general public license", 3)
    finder = NoticeFinder([notice])
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é", " ", "e"])
        prefix, suffix = (random_text(rng, rng.randint(0, 2)) for _ in range(2))
        words = f"{prefix} {''.join(chars)} {suffix}".split()
        ngrams = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        actual = [match["edits"] for match in finder.scan(" ".join(words))["matches"]]
        assert actual == ([min_distance] if min_distance <= 3 else []), words


def test_match_offsets_refer_to_original_text():
    text = "Größe 😀 —  see the APACHE\n Licence, and (MIT-License)."
    matches = NoticeFinder(NOTICES).scan(text)["matches"]
    assert [
        (x["label"], x["edits"], x["word"], text[x["start"] : x["end"]])
        for x in matches
    ] == [
        ("apache", 1, 5, "APACHE\n Licence"),
        ("mit", 0, 8, "MIT-License"),
    ]


@pytest.mark.parametrize(
    "text",
    ["submit license", "omit license", "released under the MPL license", "mit lichen"],
)
def test_similar_phrases_produce_no_false_positives(text):
    assert NoticeFinder(NOTICES).scan(text)["matches"] == []


def test_rejects_unnormalized_phrase():
    with pytest.raises(ValueError, match="lower-case"):
        NoticeFinder([Notice("mit", "MIT License", 1)])


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = (
        f"{random_text(random.Random(1), 100_000)} all rigths reserved"
        + " mit license" * 1000
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, "Apachi license"),
        (20, "Apachi license"),
    ]
    result = records(
        scan_licenses(documents(spark, rows, "matches labels n_words other"))
    )
    actual = sorted(
        (row["labels"], len(row["matches"]), row["score"]) for row in result
    )
    assert actual[:-3] == [([], 0, 0)] * len(EDGE_CASE_TEXTS)
    assert actual[-3:] == [(["apache"], 1, 1 - 1 / 14)] * 2 + [
        (["mit", "proprietary"], 1001, 1)
    ]
    assert {row["other"] for row in result} == {"clash"}
