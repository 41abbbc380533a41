"""Manage folders on the cluster's shared storage for outputs and intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_staged_in_scope: ContextVar[list["FreshFolder"] | None] = ContextVar(
    "staged_in_scope", default=None
)
_row_bounds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()

_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, failing if the destination exists."""
        self._files.mkdirs(self._child(name).getParent())
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )


class FreshFolder(Folder):
    """A folder whose path is `prefix` plus a random suffix. Rollbook never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path(self.location), True)

    def remove_on_exit(self) -> None:
        # Hadoop ignores deleteOnExit for a path that does not exist yet.
        self._files.mkdirs(self._path(self.location))
        self._files.deleteOnExit(self._path(self.location))


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def row_bound(rows: DataFrame) -> int:
    """Return a tight upper bound on the row count. If none is cached, count the rows and cache the result."""
    if rows not in _row_bounds:
        _row_bounds[rows] = rows.count()
    return _row_bounds[rows]


def with_row_bound(rows: DataFrame, max_rows: int) -> DataFrame:
    """Cache an upper bound for `row_bound`, such as a count observed during a write, and return `rows`."""
    _row_bounds[rows] = max_rows
    return rows


def bounded_union(*tables: DataFrame) -> DataFrame:
    """Union the tables by name, filling missing columns with nulls, and cache the sum of their row bounds."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return with_row_bound(union_df, sum(map(row_bound, tables)))


def write_and_count(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    lasting: bool = True,
    compact: bool = False,
) -> int:
    """Write Parquet to a folder that does not exist yet, and return the row count.

    Dictionary encoding saves space but takes a third of the write time, so only long-lived (`lasting`) files use it.
    `compact` selects Zstandard, which compresses IDs, dates and timestamps much better than Snappy.
    """
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write.option(
        "parquet.enable.dictionary", lasting
    )
    writer.options(**(_ZSTD_OPTIONS if compact else {})).partitionBy(
        *partition_by
    ).parquet(location)
    return observation.get["rows"]


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a shared folder that is deleted when the enclosing `staging_scope` exits, or else on application exit."""
    folder = FreshFolder(spark, f"{get_shared_root(spark).rstrip('/')}/staged")
    scope = _staged_in_scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


def stage(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize `rows` to shared storage and read them back.

    This truncates lineage in a way that survives executor loss and still allows column pruning
    downstream. See `create_scratch_folder` for the lifetime of the staged files.
    """
    return stage_all([rows], compact)[0]


def stage_all(tables: Sequence[DataFrame], compact: bool = False) -> list[DataFrame]:
    """Materialize independent tables in concurrent Spark jobs. See `stage`."""
    spark = tables[0].sparkSession
    folders = [create_scratch_folder(spark) for _ in tables]

    @inheritable_thread_target(spark)
    def materialize(rows: DataFrame, folder: Folder) -> DataFrame:
        location = f"{folder.location}/rows"
        row_count = write_and_count(rows, location, lasting=False, compact=compact)
        return with_row_bound(
            spark.read.schema(rows.schema).parquet(location), row_count
        )

    with ThreadPoolExecutor(len(tables)) as pool:
        return list(pool.map(materialize, tables, folders))


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged within the block on exit, so long-running streams do not leak temporary files."""
    staged_folders: list[FreshFolder] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.remove()
