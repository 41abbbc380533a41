import random
from collections import defaultdict

import pytest

from rollbook.llm.exact_dedup import build_index, open_index
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, random_text
from tests.support import to_multiset, records


@pytest.mark.parametrize("key_bits", [62, 3])
def test_dedup_matches_brute_force_despite_hash_collisions(
    large_spark, tmp_path, key_bits
):
    rng = random.Random(8)
    texts = (
        [random_text(rng, 5) for _ in range(400)]
        + ["hot"] * 200
        + 2 * EDGE_CASE_TEXTS
        + ["Hot", "hot ", "é", "é"]
    )
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)

    docs_df = documents(
        large_spark, [*rows, rows[0], (None, "hot")], "key bucket salt kept"
    )
    index = build_index(
        docs_df, str(tmp_path), bucket_bytes=1500, run_documents=16, key_bits=key_bits
    )
    expected = {
        (doc_id, max(ids), len(ids), doc_id == max(ids)): 1
        for ids in ids_by_text.values()
        for doc_id in ids
    }
    assert to_multiset(index.verdicts()) == expected
    assert max(len(run["doc_ids"]) for run in records(index.runs)) < 40

    entries = records(index.buckets)
    directory = {row["slot"]: row for row in records(index.directory)}
    assert len({(entry["key"], entry["link"]) for entry in entries}) == len(ids_by_text)
    assert (max(entry["link"] for entry in entries) > 0) == (key_bits == 3)
    for entry in entries:
        slot = directory[entry["key"] >> key_bits - index.depth]
        assert (
            entry["bucket"]
            == slot["bucket"]
            == (entry["key"] + 2**key_bits) >> key_bits - slot["local_depth"]
        )
    assert len(list(tmp_path.glob("buckets/bucket=*/*.parquet"))) == len(
        {entry["bucket"] for entry in entries}
    )


def test_splits_only_overflowing_buckets(spark):
    index = build_index(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(1000)]),
        bucket_bytes=32 * 16,
    )
    bucket_sizes = dict(index.buckets.groupBy("bucket").count().collect())
    assert (
        max(bucket_sizes.values()) <= 16
        and len({bucket.bit_length() for bucket in bucket_sizes}) > 1
    )
    for bucket in bucket_sizes:
        parent_prefix = bin(bucket)[:-1]
        assert (
            sum(
                size
                for other, size in bucket_sizes.items()
                if bin(other).startswith(parent_prefix)
            )
            > 16
        )


def test_reopened_index_matches_duplicates_by_content_not_hash(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(f"text {i % 30}" for i in range(50))]
    indexed_df = documents(spark, enumerate(texts))
    canonical_ids = {text or "": doc_id for doc_id, text in enumerate(texts)}
    build_index(
        indexed_df, f"{tmp_path}/index", bucket_bytes=400, run_documents=4, key_bits=4
    )

    new_texts = [
        *EDGE_CASE_TEXTS,
        *(f"text {i}" for i in range(60)),
        *["text 7"] * 40,
        "Text 7",
        "text 7 ",
    ]
    new_df = documents(
        spark,
        [*enumerate(new_texts), (9, new_texts[9]), (None, "text 1")],
        "key keep_id slot",
    )
    actual = index_by_id(
        open_index(spark, f"{tmp_path}/index").find(new_df, indexed_df)
    )
    assert [row["keep_id"] for _, row in sorted(actual.items())] == [
        canonical_ids.get(text or "") for text in new_texts
    ]
