import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollbook.llm import jobs, sql
from rollbook.llm.corpus import deduplicate_by_doc_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_reference_sql,
    read_rows,
    write_corpus,
)
from tests.support import assert_tables_equal, to_multiset


@pytest.fixture(scope="module")
def corpus_dir(supplied_dir, tmp_path_factory):
    """Write the supplied documents, two copies of each edge-case text, and a few rule boundary cases."""
    passage = random_text(random.Random(1), 20)
    boundary_texts = [
        passage,
        f"{passage}\n{passage}\n \n \n",
        "MIT\nLicense, apache-LICENSE; submit license. mit licensé",
    ]
    extra_rows = [
        (-i, text)
        for i, text in enumerate(2 * EDGE_CASE_TEXTS + boundary_texts, start=1)
    ]
    supplied_rows = [tuple(row.values()) for row in read_rows(supplied_dir)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), supplied_rows + extra_rows)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.repeated_passage_report, sql.REPEATED_PASSAGE_REPORT, id="passages"
        ),
        pytest.param(
            jobs.exact_duplicate_report, sql.EXACT_DUPLICATE_REPORT, id="copies"
        ),
        pytest.param(jobs.license_report, sql.EXACT_LICENSE_NAMES, id="licences"),
        pytest.param(jobs.quality_report, sql.TEXT_MEASURES, id="measures"),
    ],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    expected = run_reference_sql(statement, corpus_dir)
    assert_tables_equal(job(spark, corpus_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "job",
    [
        jobs.language_predictions,
        jobs.near_duplicate_classes,
        jobs.repeated_passage_report,
        jobs.exact_duplicate_report,
        jobs.page_texts,
        jobs.license_report,
        jobs.quality_report,
        jobs.packed_documents,
        jobs.texts_without_boilerplate,
        jobs.source_mix,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    pages_schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )
    pq.write_table(pages_schema.empty_table(), tmp_path / "pages.parquet")
    assert job(spark, write_corpus(tmp_path, [])).collect() == []


def test_deduplicate_by_doc_id_keeps_max_text_and_drops_null_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None),
        (2, None),
        (None, "c"),
    ]
    assert to_multiset(
        deduplicate_by_doc_id(documents(spark, rows, "row"), "lang")
    ) == {(1, "b", "y"): 1, (2, None, None): 1}
