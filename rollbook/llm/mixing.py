"""Resample sources to target weights with pivotal dependent rounding, using only DataFrame operations.

All documents in a source have the same fractional sampling rate. Rounding each one independently would miss the
source's target by many documents. Instead, the fractional parts are rounded in pairs: expected words are moved
from one document to the other until either has a whole number of copies, with probabilities that preserve both
expected values. The unresolved document is carried into the next pair, in a tree aggregation over small groups
distributed across the cluster. Each step preserves the source's total, so the only error comes from rounding
the single document left at the root.

See Deville and Tillé, "Unequal Probability Sampling Without Replacement Through a Splitting Method" (1998).
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rollbook.llm.corpus import WORD_PATTERN, deduplicate_by_doc_id
from rollbook.operators.skew import salted_join
from rollbook.operators.timeline import count_before, scan
from rollbook.workspace import stage


def repeating_weights(source: Column, rank: Column) -> Column:
    """Return weights that cycle through 1, 2, 3 by source rank."""
    return rank % 3 + 1


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[Column, Column], Column] = repeating_weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each document to sample so that the sources match their target weights.

    Returns one row per document with `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`.
    Sizes are in words.

    A budget of `share` times the total word count is allocated to sources by weight. `weight_fn` receives a source
    and its zero-based rank (code point order, nulls last). Each target is capped at `max_copies` times the source's
    size, and the excess is redistributed to the other sources by weight. A source's total `taken` is within half
    its longest document of its `target`, and each document's `copies` is the source's sampling rate rounded up or
    down. The result is deterministic for the same rows and `seed`, regardless of partitioning.

    A null source is its own group. Texts that are null or have no words get size 0 and no copies, and long texts are
    not truncated. Equal sizes need no tie-breaker because pairs are ordered by a hash of the id. For null and
    duplicate ids, see `deduplicate_by_doc_id`. Other columns are ignored. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree needs at least two children")
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    doc_sizes = stage(
        deduplicate_by_doc_id(docs, "source").select(
            "doc_id", join_key, size.alias("size")
        )
    )
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = stage(
        sources.select("*", col("key.source").isNull().alias("is_null"), "key.source")
    )
    sources = scan(sources, [], ["is_null", "source"], rank=count_before())
    sources = stage(
        sources.withColumn(
            "weight", weight_fn(col("source"), col("rank")).cast("double")
        )
    )

    target = least(
        _solve_words_per_weight(sources, share, max_copies) * col("weight"),
        max_copies * col("source_size"),
    )
    sources = sources.withColumns(
        {"target": target, "leaves": ceil(col("documents") / fan_in)}
    )
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = salted_join(doc_sizes, sources, "key").withColumn("rate", rate)

    fraction = col("rate") - floor("rate")
    unresolved = doc_rates.filter(fraction > 0).select(
        "rank",
        pmod(xxhash64("doc_id", lit(seed)), "leaves").alias("node"),
        struct("doc_id", "size", (fraction * col("size")).alias("mass")).alias(
            "holder"
        ),
    )
    rounded_up = _apply_dependent_rounding(
        unresolved, sources.agg(F.max("leaves")).first()[0] or 1, fan_in, seed
    )
    copies = floor("rate") + coalesce("extra", lit(0))
    mixed = doc_rates.join(
        rounded_up.withColumn("extra", lit(1)), "doc_id", "left"
    ).withColumn("copies", copies)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def _solve_words_per_weight(sources: DataFrame, share: float, max_copies: int) -> float:
    """Return the words per unit of weight for uncapped sources, iterating until no more sources hit their cap."""
    words_per_weight = 0.0
    cap = max_copies * col("source_size")
    while True:
        is_capped = cap < words_per_weight * col("weight")
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        estimate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if estimate is None or estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _round_pair(state: Column, candidate: Column, seed: int) -> Column:
    """Apply one pivotal rounding step to a pair of documents, preserving their total `mass`.

    A document's `mass` is its probability of getting an extra copy multiplied by its size.
    """
    pivot = state["holder"]
    mass = pivot["mass"] + candidate["mass"]
    min_mass = greatest(mass - candidate["size"], lit(0.0))
    max_mass = least(mass, pivot["size"])
    uniform_draw = (
        shiftrightunsigned(
            xxhash64(pivot["doc_id"], candidate["doc_id"], lit(seed)), 11
        )
        / 2**53
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        """Round the recipient up if the total mass covers its size; otherwise round the donor down."""
        rounds_up = mass >= recipient["size"]
        return struct(
            when(rounds_up, donor.withField("mass", mass - recipient["size"]))
            .otherwise(recipient.withField("mass", mass))
            .alias("holder"),
            when(rounds_up, array_append(state["up"], recipient["doc_id"]))
            .otherwise(state["up"])
            .alias("up"),
        )

    pivot_is_recipient = uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass
    return when(pivot_is_recipient, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _apply_dependent_rounding(
    unresolved: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the `doc_id`s to round up. Each tree node reduces about `fan_in` documents to one for its parent."""
    members, rounded_up = col("members"), []
    initial = struct(
        members[0].alias("holder"), array().cast("array<bigint>").alias("up")
    )
    outcome = aggregate(
        F.slice(members, 2, F.size(members)),
        initial,
        lambda acc, doc: _round_pair(acc, doc, seed),
    )
    hash_ordered = array_sort(
        collect_list(struct(F.hash("holder.doc_id", lit(seed)), "holder"))
    )["holder"]
    while True:
        nodes = unresolved.groupBy("rank", "node").agg(hash_ordered.alias("members"))
        nodes = stage(nodes.select("rank", "node", outcome.alias("outcome")))
        rounded_up.append(nodes.select(explode("outcome.up").alias("doc_id")))
        unresolved = nodes.selectExpr(
            "rank", f"node DIV {fan_in} AS node", "outcome.holder"
        )
        if n_leaves == 1:
            rounded_up.append(
                unresolved.filter("2 * holder.mass >= holder.size").select(
                    "holder.doc_id"
                )
            )
            return reduce(DataFrame.union, rounded_up)
        n_leaves = -(-n_leaves // fan_in)
