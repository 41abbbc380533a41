"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated, so any number of copies costs the same as one document.
2. Only ids are shuffled on the band hashes, to find the sets that share a bucket with another set.
3. Those sets are partitioned into bounded-size blocks that keep similar sets together. A set is sent to one *tile*
   (a pair of blocks) per block in which it has a candidate, so a pair is compared exactly once however many bands
   it shares, and a group of near duplicates is usually shuffled only once.
4. Each tile verifies its pairs on the full n-gram sets.

A skewed bucket is thus split into many bounded tiles, without capping it or materializing its pairs as rows. In a
*skewed group*, a group of near duplicates spanning several blocks, most pairs need no tile either: the sets close to
the group's core (its common n-grams) provably form a clique, so their links are counted with a sum.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rollbook.llm.corpus import deduplicate_by_doc_id, readable, join_on_doc_id
from rollbook.llm.minhash import Banding, find_core_clique, ngram_sets, overlaps
from rollbook.llm.tasks import iter_chunk_slices, list_array, map_chunks
from rollbook.operators.graph import connected_components
from rollbook.operators.skew import salted_join
from rollbook.workspace import row_bound, stage, with_row_bound

# Blocks are also limited to roughly this many n-grams, to bound tile memory for long documents.
BLOCK_NGRAMS = 500_000

# All sets in a block share a leader, and either all or none of them are known to be in the leader's class.
_LEADER_GROUP_KEY = ("leader", "is_joined")
_SUMMARY_SCHEMA = "set_id long, root long, links long"


class JaccardJoin:
    """Links documents whose sets of lowercased `ngram_words`-grams have a Jaccard similarity of at least `threshold`.

    Bands and rows are chosen so that a pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability. Every link is verified, so there are no false positives.

    A text shorter than one n-gram matches only texts with the same words, and a null or wordless text matches
    nothing. Texts are never truncated. See `deduplicate_by_doc_id` for the handling of null and duplicate ids.
    Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        ngram_words: int = 5,
        recall: float = 0.9999,
        max_hashes: int = 128,
        block_documents: int = 1024,
    ):
        self.threshold = threshold
        self.ngram_words = ngram_words
        self.banding = Banding.for_recall(threshold, recall, max_hashes)
        self._docs = deduplicate_by_doc_id(docs).select("doc_id", readable())
        self._signatures = stage(_signatures(self._docs, ngram_words, self.banding))
        self._sets = stage(
            self._signatures.groupBy("digest").agg(
                F.min("doc_id").alias("set_id"),
                count("*").alias("copies"),
                first("size").alias("size"),
                first("buckets").alias("buckets"),
            )
        )
        self._followers = stage(_followers(self._sets, self.banding))
        self._block_documents = block_documents

    @cached_property
    def _all_tickets(self) -> DataFrame:
        block_assignments = _assign_blocks(self._followers, self._block_documents)
        return _find_partner_blocks(block_assignments, block_assignments)

    @cached_property
    def _floods(self) -> DataFrame | None:
        """The sets in skewed leader groups (more than two blocks) with their `block`, or None if there are none."""
        skewed_groups = stage(
            _block_counts(self._followers, self._block_documents).filter("blocks > 2")
        )
        return (
            stage(_with_block(self._followers, skewed_groups).drop("shared"))
            if row_bound(skewed_groups)
            else None
        )

    def membership(self) -> DataFrame:
        """Return each `doc_id` with `set_id`, the smallest id with the same n-gram set, and that set's `copies` count."""
        sets = self._sets.select("digest", "set_id", "copies")
        doc_sets = salted_join(
            self._signatures.select("doc_id", "digest"),
            sets,
            "digest",
            like=self._signatures,
        )
        all_docs = self._docs.select("doc_id").join(doc_sets, "doc_id", "left")
        return all_docs.selectExpr(
            "doc_id",
            "coalesce(set_id, doc_id) AS set_id",
            "coalesce(copies, 1) AS copies",
        )

    def pairs(self) -> DataFrame:
        """Return the links between distinct sets: `set_id`, a greater `other_set_id`, and their `similarity`.

        The output is quadratic in the size of a near-duplicate group. `classes` avoids materializing these pairs.
        """
        return self._verify(
            self._all_tickets,
            _tile_pairs,
            "set_id long, other_set_id long, similarity double",
        )

    def classes(self) -> DataFrame:
        """Return one row per document: `doc_id`, `class_id`, `n_links`, `set_id` and `kept`.

        `class_id` is the smallest id in the connected component, and only that document is `kept`.
        `n_links` counts the other documents similar to this one, including exact duplicates. A skewed group takes
        linear work, except for sets whose distance from its core is over half of what the threshold allows.
        """
        summaries = stage(self._links(self._cliques))
        link_counts = summaries.groupBy("set_id").agg(F.sum("links").alias("links"))
        components = connected_components(
            summaries.select("set_id", "root")
        ).withColumnRenamed("node", "set_id")
        linked_sets = link_counts.join(components, "set_id", "left")
        return salted_join(
            stage(self.membership()), linked_sets, "set_id", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(component, set_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "set_id",
            "doc_id = coalesce(component, set_id) AS kept",
        )

    def redundant(self) -> DataFrame:
        """Return the `doc_id`s that `classes` does not keep, without counting links.

        A skewed group then takes linear work: each of its blocks is verified together with the group's leader,
        and sets found to be connected to the leader are not compared with each other again.
        """
        edges = self._links(self._joined_to_leader).select("set_id", "root")
        exact_duplicates = self.membership().filter("doc_id != set_id").select("doc_id")
        return exact_duplicates.union(connected_components(edges).select("node"))

    def _links(self, resolve_skewed: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return rows of a `set_id`, a `root` in the same class and a partial count of its `links`.

        `resolve_skewed` returns these rows for the skewed groups, at most one per set, and may omit `links`. Sets
        that it assigns the same root are not compared with each other; all other candidates are.
        """
        if self._floods is None:
            return self._verify(self._all_tickets, _tile_summary, _SUMMARY_SCHEMA)
        resolved = stage(resolve_skewed(self._floods))
        candidates = self._followers.join(
            resolved.select("set_id", "root"), "set_id", "left"
        )
        candidates = candidates.withColumns(
            {"leader": coalesce("root", "leader"), "is_joined": isnotnull("root")}
        )
        tile_assignments = _find_cross_group_partner_blocks(
            _assign_blocks(stage(candidates), self._block_documents)
        )
        return self._verify(
            tile_assignments, _tile_summary, _SUMMARY_SCHEMA
        ).unionByName(resolved, allowMissingColumns=True)

    def _cliques(self, candidates: DataFrame) -> DataFrame:
        """Return each `set_id` close to its block's core, with the clique's smallest id as `root` and in-clique `links`."""
        threshold = self.threshold
        ngram_words = self.ngram_words

        def find_clique_members(block: pa.Table) -> pa.Table:
            core, is_member = find_core_clique(
                _build_ngram_sets(block, ngram_words), threshold
            )
            members = block.select(["set_id", "copies"]).filter(is_member)
            return members.append_column(
                "core", pa.repeat(xxh3_128_digest(core), len(members))
            )

        blocks = join_on_doc_id(
            self._docs,
            candidates.selectExpr("set_id AS doc_id", "set_id", "copies", "block"),
        )
        members = stage(
            blocks.groupBy("block").applyInArrow(
                find_clique_members, "set_id long, copies long, core binary"
            )
        )
        cliques = members.groupBy("core").agg(
            F.min("set_id").alias("root"), F.sum("copies").alias("documents")
        )
        return salted_join(members, cliques, "core").selectExpr(
            "set_id", "root", "documents - copies AS links"
        )

    def _joined_to_leader(self, candidates: DataFrame) -> DataFrame:
        """Return each `set_id` connected to its leader by links within its own block, with the leader as `root`."""
        members = candidates.select(
            explode(array("set_id", "leader")).alias("set_id"), "block"
        ).distinct()
        summaries = self._verify(
            members.selectExpr("*", "block AS partner", "1L AS copies"),
            _tile_summary,
            _SUMMARY_SCHEMA,
        )
        return candidates.selectExpr("set_id", "leader AS root").join(
            summaries, ["set_id", "root"], "left_semi"
        )

    def _verify(
        self,
        tile_assignments: DataFrame,
        build_output: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `build_output` to each tile's rows, sorted by id, and their similarity matrix (0 for unlinked pairs)."""
        threshold = self.threshold
        ngram_words = self.ngram_words

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_id")
            return build_output(
                tile, _compute_similarities(tile, ngram_words, threshold)
            )

        tiles = join_on_doc_id(
            self._docs, tile_assignments.withColumn("doc_id", col("set_id"))
        )
        tiles = tiles.withColumn("tile", sort_array(array("block", "partner"))).drop(
            "doc_id"
        )
        return tiles.groupBy("tile").applyInArrow(verify_tile, schema)


def _signatures(docs: DataFrame, ngram_words: int, banding: Banding) -> DataFrame:
    def compute_signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = ngram_sets(chunk["text"], ngram_words)
        sizes = np.array(list(map(len, sets)))
        sets = [ngrams for ngrams in sets if len(ngrams)]
        columns = {
            "doc_id": chunk["doc_id"].filter(sizes > 0),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "size": sizes[sizes > 0],
            "buckets": list_array(
                banding.buckets(sets).ravel(), np.arange(len(sets) + 1) * banding.bands
            ),
        }
        return pa.record_batch(columns)

    return map_chunks(
        docs,
        compute_signatures,
        "doc_id long, digest binary, size long, buckets array<long>",
    )


def _followers(sets: DataFrame, banding: Banding) -> DataFrame:
    """Return the sets that have candidate matches, with their `shared` buckets, a `leader` and `is_joined` false."""
    entries = sets.select("set_id", explode("buckets").alias("bucket"))
    entries = with_row_bound(entries, row_bound(sets) * banding.bands)
    buckets = entries.groupBy("bucket").agg(
        F.min("set_id").alias("leader"), count("*").alias("sets")
    )
    entries = stage(
        salted_join(entries, buckets.filter("sets > 1").drop("sets"), "bucket")
    )

    # A set's leader is the smallest id in any of its buckets, so near duplicates almost always share a leader.
    candidates = entries.groupBy("set_id").agg(
        F.min("leader").alias("leader"), collect_list("bucket").alias("shared")
    )
    return candidates.join(
        sets.select("set_id", "copies", "size"), "set_id"
    ).withColumn("is_joined", lit(False))


def _block_counts(candidates: DataFrame, block_documents: int) -> DataFrame:
    n_blocks = ceil(
        greatest(count("*") / block_documents, F.sum("size") / BLOCK_NGRAMS)
    )
    return candidates.groupBy(*_LEADER_GROUP_KEY).agg(n_blocks.alias("blocks"))


def _with_block(candidates: DataFrame, block_counts: DataFrame) -> DataFrame:
    block = xxhash64(*_LEADER_GROUP_KEY, pmod(xxhash64("set_id"), "blocks"))
    return salted_join(candidates, block_counts, _LEADER_GROUP_KEY).withColumn(
        "block", block
    )


def _assign_blocks(candidates: DataFrame, block_documents: int) -> DataFrame:
    """Assign each set to a `block`, returning one row per set and shared `bucket`."""
    block_assignments = _with_block(
        candidates, _block_counts(candidates, block_documents)
    )
    return stage(
        block_assignments.select(
            "set_id",
            "copies",
            "block",
            *_LEADER_GROUP_KEY,
            explode("shared").alias("bucket"),
        )
    )


def _find_partner_blocks(probes: DataFrame, bucket_index: DataFrame) -> DataFrame:
    """Return each probe set with its `block` and every `partner` block that has a candidate in one of its buckets."""
    partners = bucket_index.groupBy("bucket", col("block").alias("partner")).count()
    matches = salted_join(probes, partners, "bucket").filter(
        "partner != block OR count > 1"
    )
    return matches.select("set_id", "copies", "block", "partner").distinct()


def _find_cross_group_partner_blocks(block_assignments: DataFrame) -> DataFrame:
    """Like `_find_partner_blocks`, but skip pairs joined to the same leader by giving them their own sub-bucket."""
    block_assignments = block_assignments.withColumn(
        "part", xxhash64("bucket", when(col("is_joined"), col("leader")))
    )
    sub_buckets = block_assignments.selectExpr(
        "bucket", "part AS other_part"
    ).distinct()
    probes = salted_join(block_assignments, sub_buckets, "bucket").filter(
        "part != other_part OR NOT is_joined"
    )
    probes = stage(
        probes.selectExpr("set_id", "copies", "block", "other_part AS bucket")
    )
    return _find_partner_blocks(
        probes, block_assignments.selectExpr("block", "part AS bucket")
    )


def _build_ngram_sets(table: pa.Table, ngram_words: int) -> list[np.ndarray]:
    texts = table["text"].combine_chunks()
    return [
        ngrams
        for chunk in iter_chunk_slices(texts)
        for ngrams in ngram_sets(texts[chunk], ngram_words)
    ]


def _compute_similarities(
    tile: pa.Table, ngram_words: int, threshold: float
) -> np.ndarray:
    sets = _build_ngram_sets(tile, ngram_words)
    sizes = np.array(list(map(len, sets)), np.int32)
    intersection_sizes = overlaps(sets)
    similarities = intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
    # Pairs within a block are counted in that block's own tile, so exclude them from cross-block tiles.
    in_other_tile = tile["block"].to_numpy()[:, None] != tile["partner"].to_numpy()
    similarities[in_other_tile | (similarities < threshold)] = 0
    return similarities


def _tile_pairs(tile: pa.Table, similarities: np.ndarray) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    rows, cols = np.nonzero(np.triu(similarities))
    return pa.table(
        {
            "set_id": ids[rows],
            "other_set_id": ids[cols],
            "similarity": similarities[rows, cols],
        }
    )


def _tile_summary(tile: pa.Table, similarities: np.ndarray) -> pa.Table:
    """Return each linked set, the smallest id in its connected component within the tile, and its linked document count."""
    ids = tile["set_id"].to_numpy()
    adjacency = similarities > 0
    roots = np.arange(len(ids), dtype=np.int32)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        min_roots = np.where(adjacency, roots, roots[:, None]).min(1)
        roots, previous_roots = min_roots[min_roots], roots
    link_counts = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
    return pa.table(
        {
            "set_id": ids[link_counts > 0],
            "root": ids[roots[link_counts > 0]],
            "links": link_counts[link_counts > 0],
        }
    )
