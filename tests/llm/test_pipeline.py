import random
from collections import Counter

import pytest

import corpus_pipeline
from rollbook.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, write_corpus
from tests.support import to_multiset, records

FOOTER = "Subscribe to our made-up newsletter today"


@pytest.fixture(scope="module")
def rows():
    """Return 40 clean documents (half with a footer), followed by duplicates, boilerplate and texts without letters."""
    rng = random.Random(17)
    texts = [(random_text(rng, 120, lang), lang) for lang in ["aa", "bb"] * 20]
    texts[:20] = [(f"{text}\n{FOOTER}", lang) for text, lang in texts[:20]]
    texts += [
        texts[30],
        (f"{texts[31][0]} ein", "bb"),
        (texts[2][0].removesuffix(FOOTER), "aa"),
    ]
    texts += [(FOOTER, "aa"), (None, "aa"), ("123 456", None)]
    return [
        (doc_id, text, lang, f"s{doc_id % 3}", len(text or ""))
        for doc_id, (text, lang) in enumerate(texts)
    ]


def test_each_stage_produces_expected_output(spark, rows, tmp_path):
    data_dir = write_corpus(tmp_path, rows)
    outputs = {}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        apply(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = records(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in outputs.items()
    }

    assert id_counts["language_id"].keys() - {43} == set(range(43))
    assert id_counts["line_dedup"] == Counter(range(43))
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if FOOTER in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    assert id_counts["jaccard_join"] == Counter(range(40))
    assert {id_counts["mixing"][doc_id] for doc_id in range(40)} == {0, 1, 2}
    assert all(row in outputs["jaccard_join"] for row in outputs["mixing"])
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["start"] == 0)
        == id_counts["mixing"]
    )
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(
        outputs["packing"]
    )


@pytest.mark.parametrize(
    ("name", "apply"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows(spark, rows, name, apply):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        rows[25],
        (None, *rows[26][1:]),
    ]
    result = apply(
        spark,
        documents(
            spark, rows[20:30] + edge_case_rows, "score copies copy kept n_removed ids"
        ),
        "",
    )
    assert name == "packing" or result.columns == DOCUMENT_COLUMNS
    id_counts = Counter(row["doc_id"] for row in records(result))
    null_text_count = id_counts[100]
    null_id_count = id_counts[None]
    duplicate_count = id_counts[25]
    if name == "mixing":
        assert (null_text_count, null_id_count) == (0, 0) and duplicate_count <= 3
    else:
        assert (null_text_count, null_id_count, duplicate_count) == {
            "language_id": (0, 1, 2),
            "packing": (1, 1, 2),
        }.get(name, (1, 0, 1))


def test_drop_boilerplate_handles_many_lines_in_linear_time(spark):
    table_text = "\n".join(f"{i} {i + 1}" for i in range(200_000))
    docs = documents(
        spark, enumerate(f"{body}\n{FOOTER}" for body in [*"abcde", table_text])
    )
    assert (
        corpus_pipeline.drop_boilerplate(spark, docs, "")
        .filter("doc_id = 5")
        .first()
        .text
        == table_text
    )
