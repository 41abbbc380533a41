"""Similarity join that finds strings at edit distance 1 without comparing all pairs.

Two strings differ by a substitution if they are equal after deleting the same position from both, and by
an insertion if deleting a position from one gives the other. Each string is therefore hashed in full and
with each code point deleted, so an equi-join on the hashes yields only true matches, barring collisions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    length,
    posexplode_outer,
    xxhash64,
)

from rollbook.functions.text import within_one_edit
from rollbook.operators.skew import salted_join
from rollbook.workspace import stage

# Must be odd to have an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def deletion_hashes(text_col: str) -> Column:
    """Return an array of the full string's hash, followed by its hash with each code point deleted in turn.

    A polynomial hash computes them all in linear time, which matters for very long strings.
    """
    base = np.uint64(_HASH_BASE)
    inverse = np.uint64(pow(_HASH_BASE, -1, 2**64))

    @arrow_udf("array<bigint>")
    def hash_deletions(texts: pa.Array) -> pa.Array:
        # Reserve an extra slot before each string for the hash of the full string.
        sizes = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), " ")[
            0
        ].as_py()
        codes = np.frombuffer(f" {joined}".encode("utf-32-le"), np.uint32)[
            : offsets[-1]
        ] + np.uint64(1)
        codes[offsets[:-1]] = 0
        terms = codes * np.cumprod(np.full(len(codes), base))
        prefix_sums = np.cumsum(terms)
        start, end = (
            np.repeat(positions, sizes) for positions in (offsets[:-1], offsets[1:] - 1)
        )
        suffix_shift = np.where(codes > 0, inverse, np.uint64(1))
        hashes = (
            prefix_sums
            - terms
            - prefix_sums[start]
            + (prefix_sums[end] - prefix_sums) * suffix_shift
        )
        hashes *= np.cumprod(np.full(len(codes), inverse))[start]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    return hash_deletions(text_col)


def one_edit_pairs(
    items: DataFrame, id_col: str, blocking_cols: list[str], text_col: str
) -> DataFrame:
    """Return all pairs of items with equal `blocking_cols` whose `text_col` values are at edit distance 1.

    Items must be unique by `id_col` and by blocking key and text, all of which must be non-null. Each
    pair appears once, as structs `a` and `b` of the items' columns.
    """
    items = stage(items.withColumn("_block", xxhash64(*blocking_cols)))
    # Prune strings that cannot match: alone in their block, or over one character longer than the rest combined.
    block_stats = items.groupBy("_block").agg(
        count("*").alias("_texts"), F.sum(length(text_col)).alias("_letters")
    )
    candidates = salted_join(items, block_stats.filter("_texts > 1"), "_block").filter(
        f"2L * length({text_col}) <= _letters + 1"
    )
    hashes = posexplode_outer(deletion_hashes(text_col)).alias("_lost", "_hash")
    variants = stage(candidates.select("_block", col(id_col).alias("_id"), hashes))

    deletions = variants.filter("_lost > 0")
    other_variants = variants.withColumnRenamed("_id", "_other")
    originals = other_variants.filter("_lost = 0").drop("_lost")
    substitutions = salted_join(
        deletions, other_variants, ["_block", "_hash", "_lost"], like=variants
    ).filter("_id < _other")
    insertions = salted_join(
        deletions, originals, ["_block", "_hash"], like=variants
    ).filter("_id != _other")
    pairs = _join_pair_items(
        substitutions.unionByName(insertions).select("_id", "_other"),
        items.drop("_block"),
        id_col,
    )

    # Verify each pair against the actual values to rule out hash collisions.
    same_block = " AND ".join(f"a.{name} = b.{name}" for name in blocking_cols)
    return pairs.filter(same_block).filter(
        within_one_edit(col(f"a.{text_col}"), col(f"b.{text_col}"))
    )


def _join_pair_items(id_pairs: DataFrame, items: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate the two-column `id_pairs` and attach their items as structs `a` and `b`, smaller id first."""
    pairs = (
        id_pairs.toDF("one", "other")
        .selectExpr("least(one, other) AS _a", "greatest(one, other) AS _b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            items.selectExpr(f"{id_col} AS _{side}", f"struct(*) AS {side}"), f"_{side}"
        )
    return pairs.select("a", "b")
