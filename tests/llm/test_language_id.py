import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.byte_cnn import ByteCnn
from rollbook.llm.jobs import language_predictions
from rollbook.llm.language_id import fit_identifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import get_executed_plan, records


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit an identifier with one rare language and a training sample smaller than the input table."""
    rng = random.Random(2)
    languages = ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 4
    rows = [
        (doc_id, random_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    invalid_rows = [
        (400, "unlabelled", None),
        (401, None, "dd"),
        (402, "123", "ee"),
        (None, random_text(rng, 9), "aa"),
    ]
    return fit_identifier(
        documents(spark, rows + rows[:2] + invalid_rows, "count excerpt"),
        max_training_rows=60,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(3, (1, 3), 2, rng)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = rng.integers(0, 12, (5, 9), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.standard_normal(param.shape) * (gradient != 0)
        base_loss = compute_loss()
        param += perturbation
        assert gradient.any() and compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_held_out_documents_are_predicted_without_their_labels(
    spark, supplied_dir, tmp_path
):
    rows = read_rows(supplied_dir)
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            "hidden" if row["doc_id"] in held_out else row["lang"],
        )
        for row in rows
    ]
    result = index_by_id(
        language_predictions(spark, write_corpus(tmp_path, masked_rows))
    )
    assert {
        doc_id for doc_id, row in result.items() if row["held_out"]
    } == held_out.keys()
    assert (
        np.mean(
            [result[doc_id]["lang_pred"] == lang for doc_id, lang in held_out.items()]
        )
        > 0.97
    )
    assert len(result) == len(rows) and all(
        0 <= row["score"] <= 1 for row in result.values()
    )


def test_learns_rare_language_and_ignores_rows_without_label_or_letters(identifier):
    rng = random.Random(3)
    assert identifier.languages == ["aa", "bb", "cc"]
    predictions = identifier.predict(
        pa.array([random_text(rng, 12, lang) for lang in identifier.languages * 20])
    )
    assert predictions.field("lang_pred").to_pylist() == identifier.languages * 20


def test_prediction_uses_full_text_of_long_document(identifier):
    rng = random.Random(4)
    (prediction,) = identifier.predict(
        pa.array([f"{random_text(rng, 20_000)} {random_text(rng, 40_000, 'bb')}"])
    ).to_pylist()
    assert prediction["lang_pred"] == "bb" and 0.6 < prediction["score"] < 0.85


def test_handles_edge_case_and_duplicate_rows(spark, identifier):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "ka tiro"), (None, "ka tiro")],
        "score lang_pred other",
    )
    result = records(identifier.identify(docs))
    assert len(result) == len(EDGE_CASE_TEXTS) + 2 and list(result[0])[-3:] == [
        "other",
        "lang_pred",
        "score",
    ]
    for row in result:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter

    confident_docs = identifier.keep_confident(docs)
    assert (
        confident_docs.columns == docs.columns
        and get_executed_plan(confident_docs).count("ArrowEvalPython") == 1
    )
    assert confident_docs.count() == sum(row["score"] >= 0.5 for row in result)


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "ka tiro")])
    assert fit_identifier(docs).identify(docs).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
