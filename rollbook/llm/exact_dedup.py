"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A text's *key* is its hash. The *directory* maps a key prefix to a *bucket* and doubles in size until every
overflowing bucket can be split; other buckets keep their shorter prefix. Each bucket is therefore a key range
with a bounded load. A single task processes each bucket: it compares texts with the same key byte for byte,
assigns each distinct text a position in that key's collision chain, and writes the bucket file.

Only texts whose key occurs more than once are compared. Duplicates are pre-aggregated across the cluster into
bounded *runs*. The bucket's task reads one row per run, so even a text that is a third of the corpus causes no skew.

See Fagin et al., "Extendible Hashing: A Fast Access Method for Dynamic Files" (1979).
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rollbook.llm.corpus import deduplicate_by_doc_id, join_on_doc_id
from rollbook.operators.skew import salted_join, get_shuffle_partitions
from rollbook.workspace import Folder, create_scratch_folder, stage, write_and_count

_ENTRY_BYTES = 32

# Written last, so a partially built index cannot be opened.
_METADATA_FILE = "index.json"
_TABLE_SCHEMAS = {
    "directory": "slot long, bucket long, local_depth int",
    "buckets": "key long, link int, run_id long, keep_id long, group_size long, bucket long",
    "runs": "run_id long, doc_ids array<long>",
}

# Lower bound on bucket capacity when it is reduced to give every task a bucket.
_MIN_BUCKET_BYTES = 128 << 10


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index: its key width in bits, the directory's global depth, and three tables.

    directory: `slot`, `bucket`, `local_depth`. A bucket id is a leading 1 bit followed by its key prefix.
    buckets: `bucket`, `key`, `link` (position in the key's collision chain), `run_id`, `keep_id`, `group_size`.
    runs: `run_id` and its `doc_ids`, for duplicate keys. Any other run contains only the document `run_id`.
    """

    key_bits: int
    depth: int
    directory: DataFrame
    buckets: DataFrame
    runs: DataFrame

    def verdicts(self) -> DataFrame:
        """Return each document's `doc_id`, `keep_id` (highest id with identical text), `group_size` and `kept`."""
        member_ids = explode(coalesce("doc_ids", array("run_id"))).alias("doc_id")
        documents = self.buckets.join(self.runs, "run_id", "left").select(
            member_ids, "keep_id", "group_size"
        )
        return documents.withColumn("kept", col("doc_id") == col("keep_id"))

    def find(self, docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Look up `docs` in the index, returning each `doc_id` with the `keep_id` of an identical text, or null.

        `indexed_docs` is the table the index was built from. On both sides, only texts with matching keys are
        shuffled and compared. Nulls, duplicate ids and extra columns are handled as in `build_index`.
        """
        docs = _prepare_documents(docs)
        probes = stage(docs.select("doc_id", _key(self.key_bits)))
        probe_keys = _assign_buckets(
            probes.select("key").distinct(), self.directory, self.key_bits - self.depth
        )
        chains = self.buckets.filter("run_id = keep_id").join(
            probe_keys, ["bucket", "key"], "left_semi"
        )
        chains = stage(chains.selectExpr("key", "keep_id AS doc_id"))
        hits = stage(
            join_on_doc_id(
                docs, salted_join(probes, chains.select("key"), "key", "left_semi")
            )
        )
        candidates = join_on_doc_id(
            _prepare_documents(indexed_docs), chains
        ).withColumnRenamed("doc_id", "keep_id")
        exact_matches = salted_join(hits, candidates, ["key", "text"]).select(
            "doc_id", "keep_id"
        )
        return probes.select("doc_id").join(exact_matches, "doc_id", "left")


def open_index(spark: SparkSession, location: str) -> HashIndex:
    """Load the index that `build_index` wrote to `location`."""
    metadata = json.loads(Folder(spark, location).read_text(_METADATA_FILE))
    tables = {
        name: spark.read.schema(schema).parquet(f"{location}/{name}")
        for name, schema in _TABLE_SCHEMAS.items()
    }
    return HashIndex(**metadata, **tables)


def build_index(
    docs: DataFrame,
    location: str | None = None,
    bucket_bytes: int = 64 << 20,
    run_documents: int = 65_536,
    key_bits: int = 62,
) -> HashIndex:
    """Index the texts of `docs` in the new folder `location`, by default a scratch folder on shared storage.

    Texts of any length are compared byte for byte, with null treated as empty. Fewer `key_bits` produce longer
    collision chains, but no tuning parameter affects the deduplication result. For null and duplicate ids, see
    `deduplicate_by_doc_id`. Extra columns are ignored, and an empty table produces an empty index.
    """
    if not 1 <= key_bits <= 62:
        raise ValueError("A key has from 1 to 62 bits")
    spark = docs.sparkSession
    location = location or create_scratch_folder(spark).location

    def materialize(df: DataFrame, name: str) -> DataFrame:
        write_and_count(df, f"{location}/{name}")
        return spark.read.schema(df.schema).parquet(f"{location}/{name}")

    docs = _prepare_documents(docs)
    hashed = stage(
        docs.select("doc_id", _key(key_bits), octet_length("text").alias("bytes"))
    )
    key_stats = hashed.groupBy("key").agg(
        count("*").alias("copies"),
        F.max("doc_id").alias("run_id"),
        F.max("bytes").alias("bytes"),
    )
    key_stats = stage(key_stats.withColumn("runs", ceil(col("copies") / run_documents)))

    depth, directory = _build_directory(key_stats, key_bits, bucket_bytes)
    directory = materialize(directory, "directory")
    runs = materialize(
        _group_equal_texts(docs, hashed, key_stats.filter("copies > 1")), "runs"
    )
    singletons = key_stats.filter("copies = 1").select("key", "run_id", "copies")
    entries = runs.drop("doc_ids").unionByName(singletons, allowMissingColumns=True)
    write_and_count(
        _build_collision_chains(_assign_buckets(entries, directory, key_bits - depth)),
        f"{location}/buckets",
        ["bucket"],
    )
    Folder(spark, location).create_text(
        _METADATA_FILE, json.dumps({"key_bits": key_bits, "depth": depth})
    )
    return open_index(spark, location)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs).fillna({"text": ""})


def _key(key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64("text"), 64 - key_bits).alias("key")


def _assign_buckets(
    entries: DataFrame, directory: DataFrame, suffix_bits: int
) -> DataFrame:
    """Assign each entry a `bucket` by looking up its `key` prefix in the directory."""
    return entries.withColumn("slot", shiftright("key", suffix_bits)).join(
        directory, "slot"
    )


def _build_directory(
    key_stats: DataFrame, key_bits: int, bucket_bytes: int
) -> tuple[int, DataFrame]:
    """Return the global depth and a directory mapping each occupied slot to its shortest prefix within capacity."""
    load = _ENTRY_BYTES + when(col("copies") > 1, col("bytes") * col("runs")).otherwise(
        0
    )
    total_load = key_stats.agg(F.sum(load)).first()[0] or 1
    capacity = min(
        bucket_bytes,
        max(
            total_load // get_shuffle_partitions(key_stats.sparkSession),
            _MIN_BUCKET_BYTES,
        ),
    )
    # A single key cannot be split, so cap its load to stop a hot key from doubling the directory indefinitely.
    load = least(load, lit(capacity / 8))

    def get_slot_loads(depth: int) -> DataFrame:
        return key_stats.groupBy(shiftright("key", key_bits - depth).alias("slot")).agg(
            F.sum(load).alias("load")
        )

    depth = 0
    while (
        depth < key_bits
        and (max_load := get_slot_loads(depth).agg(F.max("load")).first()[0] or 0)
        > capacity
    ):
        depth = min(depth + math.ceil(math.log2(max_load / capacity)), key_bits)

    prefixes = get_slot_loads(depth).select(
        "*", explode(sequence(lit(0), lit(depth))).alias("local_depth")
    )
    prefixes = prefixes.withColumn(
        "bucket", expr(f"shiftright(slot + {1 << depth}L, {depth} - local_depth)")
    )
    bucket_loads = prefixes.groupBy("bucket").agg(F.sum("load").alias("bucket_load"))
    candidates = prefixes.join(bucket_loads, "bucket").filter(
        f"bucket_load <= {capacity} OR local_depth = {depth}"
    )
    return depth, candidates.groupBy("slot").agg(
        *(F.min(name).alias(name) for name in ("bucket", "local_depth"))
    )


def _group_equal_texts(
    docs: DataFrame, hashed: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Group documents with duplicate keys into runs of identical texts. Texts are joined by id to avoid skew."""
    candidates = salted_join(hashed, duplicate_keys.select("key", "runs"), "key")
    candidates = candidates.select(
        "doc_id", "key", pmod(xxhash64("doc_id"), "runs").alias("salt")
    )
    runs = join_on_doc_id(docs, candidates).groupBy("key", "salt", "text")
    return runs.agg(
        F.max("doc_id").alias("run_id"),
        count("*").alias("copies"),
        collect_list("doc_id").alias("doc_ids"),
    ).drop("salt")


def _build_collision_chains(entries: DataFrame) -> DataFrame:
    """Build each key's collision chain. Sorting each bucket once by key and text makes identical texts adjacent."""
    partitioned = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "bucket"
    )
    chain_position = (
        dense_rank().over(Window.partitionBy("bucket", "key").orderBy("text")) - 1
    )
    duplicate_window = Window.partitionBy("bucket", "key", "link")
    return partitioned.withColumn("link", chain_position).select(
        "key",
        "link",
        "run_id",
        F.max("run_id").over(duplicate_window).alias("keep_id"),
        F.sum("copies").over(duplicate_window).alias("group_size"),
        "bucket",
    )
