"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A commit is a small JSON manifest that lists the directories of each
table, so readers never see a partial write and a failed job leaves only unreferenced directories behind.
Nothing is overwritten. Upserts are merge-on-read: they append the changed rows, and reading a keyed table
returns the latest row per key. Large writes to a keyed table are bucketed by key, so that looking up
a few keys opens only a few files.

    <root>/_commits/0000000007.json
    <root>/<table>/0000000007-<random>/part-*.parquet
    <root>/<table>/0000000001-<random>/{rows,index}/bucket=<number>/part-*.parquet
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from rollbook import settings
from rollbook.operators.skew import (
    MAX_BUCKETS,
    KeyFilter,
    key_bucket,
    get_shuffle_partitions,
)
from rollbook.operators.tables import latest
from rollbook.workspace import (
    Folder,
    FreshFolder,
    new_scratch_path,
    staging_scope,
    with_row_bound,
    write_and_count,
)

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 8
_SMALLEST_BUCKET_SHARE = 16


@dataclass(frozen=True)
class Table:
    """A table definition. A keyed table keeps the row with the greatest `newest` (a SQL expression) per key.

    The default is last write wins. A table without a key is an append-only log and can be
    specified by name alone. `indexed` names a secondary index column for looking up keys.
    """

    name: str
    key: tuple[str, ...] = ()
    newest: str = "_commit"
    indexed: str | None = field(default=None, compare=False)

    @property
    def view_name(self) -> str:
        """The name in SQL. The suffix tells a topic such as `student-profiles` from the keyed table it feeds."""
        return self.name.replace("-", "_") + ("" if self.key else "_log")

    def newest_rows(self, versions_df: DataFrame) -> DataFrame:
        return latest(versions_df, self.key, expr(self.newest), clustered=True)


@dataclass(frozen=True)
class Part:
    """One data directory of a table. `rows` is the row count of the entire write. See `key_bucket` for the layout."""

    path: str
    rows: int
    partition: str | None = None
    buckets: int = 0
    index: str | None = None
    lanes: int = 1

    @property
    def by_index(self) -> "Part":
        """The part to scan for an indexed-column lookup: the bucketed index, or all rows if there is no index."""
        return (
            replace(self, path=self.index) if self.index else replace(self, buckets=0)
        )


@dataclass(frozen=True)
class _Contents:
    table: Table
    schema: dict
    parts: list[Part]

    @classmethod
    def parse(cls, entry: dict) -> "_Contents":
        table = Table(**entry["table"] | {"key": tuple(entry["table"]["key"])})
        return cls(table, entry["schema"], [Part(**part) for part in entry["parts"]])


def _table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def _commit_path(commit_number: int) -> str:
    return f"_commits/{commit_number:010d}.json"


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables as of one commit. It remains readable while later commits are made."""

    store: "Store"
    number: int = 0
    progress: dict = field(default_factory=dict)
    tables: dict[str, _Contents] = field(default_factory=dict)

    def has(self, table: Table | str) -> bool:
        return _table_name(table) in self.tables

    def stored_rows(self, table: Table | str) -> int:
        """Return an unpartitioned table's on-disk row count: exact for a log, an upper bound for a keyed table."""
        return (
            sum(part.rows for part in self.tables[_table_name(table)].parts)
            if self.has(table)
            else 0
        )

    def read(
        self, table: Table | str, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read a table's current rows. For a keyed table, `key_filter` is applied before deduplication."""
        metadata = self.tables[_table_name(table)]
        table, parts = metadata.table, metadata.parts
        df = self.versions(table, key_filter)
        if not table.key:
            return df
        delta_count = sum(part.rows for part in parts[1:])
        if key_filter:
            df = table.newest_rows(df)
        elif delta_count and delta_count <= min(
            parts[0].rows // 4, settings.BROADCAST_MAX_KEYS.get(self.store.spark)
        ):
            # Most rows in a large base part have never been updated, so avoid shuffling them.
            base_df, delta_df = (
                self.store.scan(replace(metadata, parts=subset))
                for subset in (parts[:1], parts[1:])
            )
            changed_keys = KeyFilter(with_row_bound(delta_df, delta_count), table.key)
            changed_df = changed_keys.matching(base_df, table.key).union(delta_df)
            df = changed_keys.others(base_df, table.key).union(
                table.newest_rows(changed_df)
            )
        elif delta_count:
            df = table.newest_rows(df)
        return df.filter("NOT _deleted").drop("_commit", "_deleted")

    def versions(
        self, table: Table | str, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read all stored row versions, optionally filtered by key. Keyed tables include `_commit` and `_deleted`."""
        metadata = self.tables[_table_name(table)]
        df = self.store.scan(metadata, key_filter)
        return key_filter.matching(df, metadata.table.key) if key_filter else df

    def keys_with(self, table: Table | str, value_filter: KeyFilter) -> DataFrame:
        """Return the keys of all row versions, even superseded ones, whose indexed column matches `value_filter`."""
        metadata = self.tables[_table_name(table)]
        index_df = self.store.scan(
            replace(metadata, parts=[part.by_index for part in metadata.parts]),
            value_filter,
        )
        return value_filter.matching(index_df, metadata.table.indexed).select(
            *metadata.table.key
        )


class Transaction:
    """A set of writes that commit atomically. They run as concurrent Spark jobs, one per table."""

    def __init__(self, base: Snapshot, pool: ThreadPoolExecutor):
        self.base = base
        self.number = base.number + 1
        self.progress = dict(base.progress)
        self._store = base.store
        self._pool = pool
        self._writes: dict[str, Future[_Contents]] = {}
        self._tables: dict[str, _Contents] = {}

    def write(
        self,
        table: Table | str,
        df: DataFrame,
        deleted: Column | None = None,
        at_most: int = 0,
        clustered: bool = False,
    ) -> None:
        """Append to a log, or upsert one row per key into a keyed table, deleting the rows flagged by `deleted`.

        A large upsert is written once if `at_most` gives an upper bound on its row count, and twice otherwise. It can
        skip the shuffle if it is also `clustered`, as by `repartition(*key)`. Neither hint affects the result.
        """
        table = Table(table) if isinstance(table, str) else table
        if table.key:
            system_columns = {
                "_commit": lit(self.number),
                "_deleted": lit(False) if deleted is None else deleted,
            }
            df = df.withColumns(system_columns).sortWithinPartitions(*table.key)
        self._start(table, df, {}, at_most, clustered)

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Mapping[str, Column]
    ) -> None:
        """Write a partitioned log, overwriting only the top-level partitions that receive rows."""
        self._start(Table(name), df, partition_by)

    def compact(self, table: Table | str) -> None:
        """Rewrite a keyed table with only its live rows, dropping superseded versions and tombstones."""
        metadata = self.base.tables[_table_name(table)]
        live_df = metadata.table.newest_rows(self._store.scan(metadata)).filter(
            "NOT _deleted"
        )
        self.base = replace(
            self.base,
            tables=self.base.tables | {_table_name(table): replace(metadata, parts=[])},
        )
        self._start(
            metadata.table, live_df.sortWithinPartitions(*metadata.table.key), {}
        )

    def written(self, table: Table | str) -> DataFrame:
        """Wait for a table's write to finish and read back the written rows, for use in downstream outputs."""
        write_metadata = self._writes[_table_name(table)].result()
        return with_row_bound(
            self._store.scan(write_metadata).drop("_commit", "_deleted"),
            write_metadata.parts[0].rows,
        )

    def outcomes(self, table: Table, existing: str, new: str) -> DataFrame:
        """Return each written key with `outcome` set to `existing` if it was already in the table, otherwise `new`."""
        written_df = self.written(table)
        existing_df = self.base.read(table, KeyFilter(written_df, table.key)).select(
            *table.key, lit(existing).alias("outcome")
        )
        return (
            written_df.select(*table.key)
            .join(existing_df, list(table.key), "left")
            .fillna({"outcome": new})
        )

    def finish(self) -> dict[str, _Contents]:
        """Wait for all writes, and raise the first failure."""
        for future in self._writes.values():
            future.result()
        return self._tables

    def _start(
        self,
        table: Table,
        df: DataFrame,
        partition_by: Mapping[str, Column],
        at_most: int = 0,
        clustered: bool = False,
    ) -> None:
        if table.name in self._writes:
            raise ValueError(f"{table.name} is written twice in one transaction")
        write_task = inheritable_thread_target(self._store.spark)(self._add)
        self._writes[table.name] = self._pool.submit(
            write_task, table, df, partition_by, at_most, clustered
        )

    def _add(
        self,
        table: Table,
        df: DataFrame,
        partition_by: Mapping[str, Column],
        at_most: int,
        clustered: bool,
    ) -> _Contents:
        part = self._write_part(table, df, partition_by, at_most, clustered)
        write_metadata = _Contents(table, df.schema.jsonValue(), [part])
        parts = self.base.tables[table.name].parts if self.base.has(table) else []
        if partition_by:
            partition_names = self._store.folder.names(f"{part.path}/*=*")
            parts = [
                old_part
                for old_part in parts
                if old_part.partition not in partition_names
            ]
            parts += [
                replace(part, path=f"{part.path}/{name}", partition=name)
                for name in partition_names
            ]
        elif part.rows:
            parts = self._merge_small_parts(write_metadata, [*parts, part])
        self._tables[table.name] = replace(write_metadata, parts=parts)
        log.info("Wrote %d rows to %s", part.rows, table.name)
        return write_metadata

    def _write_part(
        self,
        table: Table,
        df: DataFrame,
        partition_by: Mapping[str, Column],
        at_most: int = 0,
        clustered: bool = False,
    ) -> Part:
        rows_per_bucket = settings.BUCKET_ROWS.get(self._store.spark)
        if table.key and at_most > rows_per_bucket:
            num_partitions = get_shuffle_partitions(df.sparkSession)
            # Shuffle even clustered input if it has few rows per partition, to avoid writing many small files.
            skip_shuffle = (
                clustered
                and at_most * _SMALLEST_BUCKET_SHARE >= num_partitions * rows_per_bucket
            )
            return self._split(
                table, df, at_most, num_partitions if skip_shuffle else 1
            )
        if partition_by:
            # Rebalance so that a small partition gets one file and a large one is split across tasks.
            df = df.withColumns(dict(partition_by)).hint("rebalance", *partition_by)
        path = self._store.new_part(table, self.number)
        part = Part(
            path,
            write_and_count(
                df, self._store.path(path), list(partition_by), compact=True
            ),
        )
        if table.key and part.rows > rows_per_bucket:
            written_df = self._store.scan(
                _Contents(table, df.schema.jsonValue(), [part])
            )
            part = self._split(table, written_df, part.rows)
            self._store.discard(path)
        return part

    def _split(
        self, table: Table, df: DataFrame, at_most: int, num_partitions: int = 1
    ) -> Part:
        """Write a bucketed part. If `num_partitions` > 1, reuse that existing partitioning by key without a shuffle."""
        part_dir = self._store.new_part(table, self.number)
        extra_buckets = (at_most - 1) // (
            num_partitions * settings.BUCKET_ROWS.get(self._store.spark)
        )
        num_buckets = min(
            1 << extra_buckets.bit_length(), max(MAX_BUCKETS // num_partitions, 1)
        )

        def write_buckets(
            path: str, output_df: DataFrame, key: Sequence[str], skip_shuffle: bool
        ) -> int:
            output_df = output_df.withColumn(
                "bucket", key_bucket(key, num_buckets, num_partitions)
            )
            output_df = (
                output_df if skip_shuffle else output_df.hint("rebalance", "bucket")
            )
            output_df = output_df.sortWithinPartitions("bucket", *key)
            return write_and_count(
                output_df, self._store.path(path), ["bucket"], compact=True
            )

        path = f"{part_dir}/rows"
        index_path = table.indexed and f"{part_dir}/index"
        part = Part(
            path,
            write_buckets(path, df, table.key, skip_shuffle=num_partitions > 1),
            buckets=num_buckets,
            index=index_path,
            lanes=num_partitions,
        )
        if index_path:
            written_df = self._store.scan(
                _Contents(table, df.schema.jsonValue(), [part])
            )
            write_buckets(
                index_path,
                written_df.select(table.indexed, *table.key),
                [table.indexed],
                skip_shuffle=False,
            )
        return part

    def _merge_small_parts(self, metadata: _Contents, parts: list[Part]) -> list[Part]:
        """Compact the latest parts once they reach the fan-in and the oldest is no larger than the rest combined.

        This keeps both the directory count and write amplification logarithmic in the table size.
        """
        table = metadata.table
        fan_in = max(settings.MERGE_FAN_IN.get(self._store.spark), 2)
        for start in range(len(parts) - fan_in + 1):
            if parts[start].rows <= sum(part.rows for part in parts[start + 1 :]):
                df = self._store.scan(replace(metadata, parts=parts[start:]))
                if table.key:
                    df = table.newest_rows(df).sortWithinPartitions(*table.key)
                return [*parts[:start], self._write_part(table, df, {})]
        return parts


class Store:
    """A table store under `root`, or a new shared scratch directory. Supports a single writer and many readers."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "store"))
        self._known = Snapshot(self)
        self._own_parts: dict[str, FreshFolder] = {}

    def path(self, relative_path: str) -> str:
        return f"{self.folder.location}/{relative_path}"

    def snapshot(self) -> Snapshot:
        """Return the snapshot of the latest commit."""
        commit_number = self._known.number
        if not commit_number:
            latest_manifest = self.folder.last_name("_commits/*.json")
            commit_number = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        while self.folder.has(_commit_path(commit_number + 1)):
            commit_number += 1
        if commit_number != self._known.number:
            self._known = self.as_of(commit_number)
        return self._known

    def as_of(self, commit_number: int) -> Snapshot:
        """Return the snapshot of the given commit, which is readable until its directories are deleted."""
        manifest = json.loads(self.folder.read_text(_commit_path(commit_number)))
        tables = {
            name: _Contents.parse(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, commit_number, manifest["progress"], tables)

    def read(self, table: Table | str) -> DataFrame:
        return self.snapshot().read(table)

    def scan(
        self, metadata: _Contents, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read the parts listed in `metadata`, pruning buckets that cannot match `key_filter`."""
        schema = StructType.fromJson(metadata.schema)
        paths = []
        for part in metadata.parts:
            bucket_ids = (
                key_filter.buckets(part.buckets, part.lanes)
                if key_filter and part.buckets
                else None
            )
            if bucket_ids is None or 2 * len(bucket_ids) > part.buckets * part.lanes:
                paths.append(part.path)
            else:
                paths += filter(
                    self.folder.has,
                    (f"{part.path}/bucket={bucket_id}" for bucket_id in bucket_ids),
                )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(self.path, paths))
        )

    def files_of(self, table: Table | str) -> DataFrame:
        """Read all of a table's files, including those the latest commit does not reference."""
        return self.scan(
            replace(
                self.snapshot().tables[_table_name(table)],
                parts=[Part(_table_name(table), 0)],
            )
        )

    def new_part(self, table: Table, commit_number: int) -> str:
        part_dir = FreshFolder(
            self.spark, self.path(f"{table.name}/{commit_number:010d}")
        )
        self._own_parts[part_dir.location] = part_dir
        return part_dir.location.removeprefix(self.path(""))

    def discard(self, part_path: str) -> None:
        """Delete a part only if this instance created it. Parts from other runs are never deleted."""
        if part_dir := self._own_parts.pop(self.path(part_path), None):
            part_dir.remove()

    def purge(self, table: Table | str) -> None:
        """Atomically compact a keyed table so that its referenced files contain only live rows.

        Replaced directories are deleted if this instance wrote them, which invalidates older snapshots. Any
        others are reported by `unlisted_folders`.
        """
        snapshot = self.snapshot()
        if (
            len(snapshot.tables[_table_name(table)].parts) > 1
            or not snapshot.versions(table).filter("_deleted").isEmpty()
        ):
            with self.transaction() as transaction:
                transaction.compact(table)
        for location in self.unlisted_folders():
            if location.startswith(self.path(f"{_table_name(table)}/")):
                self.discard(location.removeprefix(self.path("")))

    @contextmanager
    def transaction(self, afresh: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, unless the block or any of its writes fails.

        With `afresh`, the written tables are overwritten, which makes reruns idempotent.
        Keyed tables that are written are registered as temporary views of the same name. Data staged
        in the block is deleted on exit.
        """
        base = self.snapshot()
        with staging_scope(), ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            transaction = Transaction(
                replace(base, tables={}) if afresh else base, pool
            )
            yield transaction
            written_tables = transaction.finish()
        for name in written_tables.keys() & base.tables.keys():
            if written_tables[name].table != base.tables[name].table:
                raise ValueError(
                    f"{self.folder.location} already holds another kind of table named {name}"
                )
        tables = {
            name: asdict(metadata)
            for name, metadata in (base.tables | written_tables).items()
        }
        manifest_json = json.dumps({"progress": transaction.progress, "tables": tables})
        self.folder.create_text(_commit_path(transaction.number), manifest_json)
        self.register_views(
            [name for name, metadata in written_tables.items() if metadata.table.key]
        )

    def save(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        with self.transaction(afresh=True) as transaction:
            transaction.write(table, df)
        return self.read(table)

    def register_views(self, table_names: list[str] | None = None) -> None:
        """Register tables as temporary views under their `view_name`, for use in `spark.sql`."""
        snapshot = self.snapshot()
        for name in snapshot.tables if table_names is None else table_names:
            snapshot.read(name).createOrReplaceTempView(
                snapshot.tables[name].table.view_name
            )

    def unlisted_folders(self) -> list[str]:
        """List the directories that the latest commit does not reference, for a retention policy to delete."""
        snapshot = self.snapshot()
        unreferenced_paths = []
        for name, metadata in snapshot.tables.items():
            referenced_dirs = {part.path.split("/")[1] for part in metadata.parts}
            for dir_name in self.folder.names(f"{name}/*"):
                if (
                    dir_name not in referenced_dirs
                    and int(dir_name.split("-")[0]) <= snapshot.number
                ):
                    unreferenced_paths.append(self.path(f"{name}/{dir_name}"))
        return unreferenced_paths
