import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollbook.llm.mixing import mix_sources
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents


def compute_water_filling_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if level * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_reach_target_sizes_regardless_of_partitioning(large_spark):
    rng = random.Random(16)
    doc_counts = {
        "hot": 900,
        "b": 200,
        "B": 60,
        "é": 45,
        "😀": 3,
        "￮": 1,
        "": 20,
        None: 150,
    }
    texts = [
        ("w " * rng.randint(1, 40), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    texts += [(text, "b") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        ("w\n" * 9000, "b"),
    ]
    rows = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]
    docs = documents(
        large_spark,
        [*rows, rows[0], (None, "no id", None, "b")],
        "size key rank target copies",
    )
    result = index_by_id(mix_sources(docs, fan_in=8))
    assert result == index_by_id(mix_sources(docs.repartition(5, "text"), fan_in=8))

    rows_by_source = defaultdict(list)
    for doc_id, text, _, source in rows:
        assert result[doc_id]["size"] == len((text or "").encode().split())
        rows_by_source[source].append(result.pop(doc_id))
    assert not result
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_water_filling_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["copies"] in (
                (math.floor(sampling_rate), math.ceil(sampling_rate))
                if row["size"]
                else (0,)
            )
            assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = documents(
        spark, [(doc_id, "w " * (30 if doc_id % 2 else 1)) for doc_id in range(20_000)]
    )
    mixed = mix_sources(docs, lambda source, rank: lit(1), share=0.3).toArrow()
    sizes = mixed["size"].to_numpy()
    copies = mixed["copies"].to_numpy()
    assert [np.mean(copies[sizes == size]) for size in (1, 30)] == pytest.approx(
        [0.3, 0.3], abs=0.015
    )
    assert abs(sizes @ copies - 0.3 * sizes.sum()) <= 15
