"""Tests for line deduplication. The boilerplate is synthetic."""

import random
from itertools import count

import numpy as np
import pytest

from rollbook.llm.line_dedup import drop_recurring_lines
from rollbook.llm.line_templates import WILDCARD, generalise
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, random_text


def name(number: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in str(number)).title()


def test_variable_positions_become_wildcards():
    lines = np.array(
        [
            [1, 2, 3, 4, 5],
            [1, 2, 9, 9, 9],
            [1, 2, 3, 8, 5],
            [1, 2, 3, 7, 6],
            [1, 2, 4, 4, 5],
        ],
        np.uint16,
    )
    templates, assignments = generalise(lines, min_agreeing=3)
    assert templates.tolist() == [
        [1, 2, 3, WILDCARD, WILDCARD],
        [1, 2, 9, 9, 9],
        [1, 2, 4, 4, 5],
    ]
    assert assignments.tolist() == [0, 1, 0, 0, 2]


def test_wildcards_do_not_count_as_matching_tokens():
    lines = np.array(
        [[1, 2, WILDCARD, WILDCARD, 5], [1, 2, WILDCARD, WILDCARD, 6]], np.uint16
    )
    assert generalise(lines, min_agreeing=3)[1].tolist() == [0, 1]


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_only_lines_matching_recurring_templates(spark, keep_first):
    rng, texts, expected = random.Random(15), {}, {}
    for doc_id in range(12):
        content_lines = [
            random_text(rng, 25),
            "",
            f"{doc_id} {doc_id * 7} {doc_id % 5}",
            f"So it {name(doc_id)}",
            " ",
        ]
        content_lines += ["in just four texts"] * 3 * (doc_id < 4)
        boilerplate = [
            f"Posted by {name(doc_id)} on {name(doc_id + 50)} in the news",
            f"Page  {doc_id} of 90",
        ]
        boilerplate += ["in just five texts"] * (doc_id < 5)
        texts[doc_id] = "\n".join(boilerplate[:1] + content_lines + boilerplate[1:])
        expected[doc_id] = (
            texts[doc_id] if keep_first and doc_id == 0 else "\n".join(content_lines)
        )
    long_text = "\n".join(random_text(rng, 12) for _ in range(5000))
    texts[20], expected[20] = (
        f"{long_text}\nPage 1 of 2\n{long_text}",
        f"{long_text}\n{long_text}",
    )
    texts[21], expected[21] = "Page 3 of 4", ""
    unchanged_texts = dict(
        enumerate(EDGE_CASE_TEXTS + [random_text(rng, 30)] * 8, start=30)
    )

    rows = [
        (*row, None, "web")
        for row in [
            *(texts | unchanged_texts).items(),
            (3, texts[3]),
            (None, "Page 5 of 6"),
        ]
    ]
    docs = documents(spark, rows, "lines gone leaf removed")
    result = index_by_id(
        drop_recurring_lines(docs, keep_first=keep_first, carry=("source", "lines"))
    )
    assert {
        doc_id: row["text"] for doc_id, row in result.items()
    } == expected | unchanged_texts
    assert [line["line_no"] for line in result[7]["removed"]] == [0, 6]
    assert (
        result[7]["n_lines"],
        result[7]["n_removed"],
        result[30]["n_lines"],
        result[30]["removed"],
    ) == (7, 2, 0, [])
    assert (
        len({line["template"] for row in result.values() for line in row["removed"]})
        == 3
    )
    assert {(row["source"], row["lines"]) for row in result.values()} == {
        ("web", "clash")
    }


@pytest.mark.parametrize("leaf_lines", [4096, 20])
def test_detects_common_and_rare_templates_in_large_leaf(large_spark, leaf_lines):
    common = [f"Read more about {name(i)} on our own site" for i in range(300)]
    rare = [
        f"Read more {name(i)} stories in print {name(i + 9)} today" for i in range(5)
    ]
    unrelated = [
        "Read more " + " ".join(name(1000 + 6 * i + pos) for pos in range(6))
        for i in range(300)
    ]
    docs = documents(large_spark, enumerate(common + rare + unrelated))
    result = index_by_id(drop_recurring_lines(docs, leaf_lines=leaf_lines))
    assert [result[doc_id]["text"] for doc_id in range(605)] == [""] * 305 + unrelated


def test_detects_rare_template_when_variable_tokens_are_rarer_than_constants(spark):
    unique_tokens = map(name, count(1000))

    def make_line(**fixed_tokens: str) -> str:
        return "Read more " + " ".join(
            fixed_tokens.get(field) or next(unique_tokens) for field in "abcdefgh"
        )

    constants = {"e": "in", "f": "our", "g": "print", "h": "edition"}
    line_variables = [
        {field: next(unique_tokens) for field in "abcd"} for _ in range(5)
    ]
    boilerplate = [make_line(**variables, **constants) for variables in line_variables]
    # Each variable token also recurs in unrelated lines, and each constant in more of them than the per-task limit.
    unrelated = [
        make_line(**{field: token})
        for variables in line_variables
        for field, token in variables.items()
        for _ in range(4)
    ]
    unrelated += [
        make_line(**{field: token})
        for field, token in constants.items()
        for _ in range(40)
    ]
    result = index_by_id(
        drop_recurring_lines(
            documents(spark, enumerate(boilerplate + unrelated)), leaf_lines=20
        )
    )
    assert [row["text"] for _, row in sorted(result.items())] == [""] * 5 + unrelated


@pytest.mark.parametrize(
    ("own_lines", "leaf_lines", "keep_first"), [(300, 20, True), (9000, 4096, False)]
)
def test_removes_template_skewed_to_one_document_regardless_of_leaf_splits(
    spark, own_lines, leaf_lines, keep_first
):
    long_text = "\n".join(
        f"Sent by host alpha to user {name(i)} today" for i in range(own_lines)
    )
    short_texts = [
        f"Sent by host {name(i)} to user {name(i + 10_000)} today" for i in range(4)
    ]
    unrelated_text = "\n".join(
        f"Sent by post {name(i)} from our old office" for i in range(100)
    )
    docs = documents(spark, enumerate([long_text, *short_texts, unrelated_text]))
    split_result, unsplit_result = (
        index_by_id(drop_recurring_lines(docs, keep_first=keep_first, leaf_lines=n))
        for n in (leaf_lines, 10**6)
    )
    assert [split_result[doc_id]["n_removed"] for doc_id in range(6)] == [
        0 if keep_first else own_lines,
        1,
        1,
        1,
        1,
        0,
    ]
    assert split_result == unsplit_result


def test_merges_shards_of_node_that_cannot_branch(spark):
    def make_line(template_id: int, host: int, user: int) -> str:
        return f"{name(template_id)} {name(1000 + 10 * template_id + host)} {name(10_000 + 100 * template_id + user)}"

    texts = [
        "\n".join(
            make_line(template_id, 0, user)
            for template_id in range(30)
            for user in range(60)
        )
    ]
    texts += [
        "\n".join(make_line(template_id, host, 60 + host) for template_id in range(30))
        for host in range(1, 5)
    ]
    docs = documents(spark, enumerate(texts))
    result = index_by_id(
        drop_recurring_lines(
            docs, leading_tokens=0, similarity=0.3, min_constants=1, leaf_lines=10
        )
    )
    assert [row["text"] for row in result.values()] == [""] * 5
