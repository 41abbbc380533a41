"""Replay a stored log, which may have grown since the last run, to a streaming job in arrival order."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
)

from rollbook import settings
from rollbook.operators.skew import salted_join
from rollbook.operators.tables import fingerprint
from rollbook.session import create_streaming_session
from rollbook.sinks.store import Snapshot, Store
from rollbook.streaming.batches import BatchWriter, start_stream
from rollbook.workspace import write_and_count

DEFAULT_BATCHES = 3

# Columns that uniquely identify a message or an exported change. The first is the arrival timestamp.
MESSAGE_ORDER = ("arrived_at", "topic", "partition_no", "log_offset")
CHANGE_ORDER = ("arrival.arrived_at", "arrival.feed", "arrival.seq")

_INBOX_DIR = "_inbox"
_NUM_QUANTILES = 60


def build_time_slice_filters(
    rows: DataFrame,
    time_col: str,
    get_num_slices: Callable[[int], int],
    breaks: Sequence[int] = (),
) -> list[Column]:
    """Build filters that split `rows` by `time_col` into slices of roughly equal size.

    `get_num_slices` maps the row count to the target number of slices. Rows with the same timestamp share a slice,
    and each of `breaks` (epoch microseconds) starts a new one. Returns an empty list for empty input.
    """
    time_micros = unix_micros(time_col)

    def compute_count_and_quantiles(num_quantiles: int) -> tuple[int, list[int]]:
        probabilities = expr(
            f"array({', '.join(f'{i / num_quantiles}D' for i in range(num_quantiles + 1))})"
        )
        return rows.select(
            count("*"),
            percentile_approx(time_micros, probabilities, 10 * num_quantiles),
        ).first()

    row_count, quantiles = compute_count_and_quantiles(_NUM_QUANTILES)
    if not row_count:
        return []
    num_slices = get_num_slices(row_count)
    if num_slices > _NUM_QUANTILES // 4:
        _, quantiles = compute_count_and_quantiles(num_slices)
    splits = {
        quantiles[i * (len(quantiles) - 1) // num_slices] + 1
        for i in range(1, num_slices)
    } | set(breaks)
    boundaries = (
        timestamp_micros(lit(split))
        for split in sorted(splits)
        if quantiles[0] < split <= quantiles[-1]
    )
    boundary_filters = [
        lit(True),
        *(col(time_col) >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [start & ~end for start, end in pairwise(boundary_filters)]


class Replay:
    """Writes rows that a store's stream has not yet received to an inbox directory watched by Spark's file source.

    The whole log is split into at least `batches` batches, or more if they would exceed the `BATCH_ROWS`
    setting. Each is written only after the previous one completes, so the stream never reads a partial batch.
    The inbox also tracks which rows have been delivered, so it must be retained with the store.
    """

    def __init__(
        self,
        rows: DataFrame,
        store: Store,
        batches: int = DEFAULT_BATCHES,
        identity: Sequence[str] = MESSAGE_ORDER,
        breaks: Sequence[int] = (),
    ):
        self._rows = rows
        self._store = store
        self._batches = batches
        self._identity = identity
        self._breaks = breaks
        self._is_resumed = store.folder.has(_INBOX_DIR)
        store.folder.make(_INBOX_DIR)
        self.delivered, self.stream = (
            reader.schema(rows.schema)
            .option("recursiveFileLookup", True)
            .parquet(store.path(_INBOX_DIR))
            for reader in (
                store.spark.read,
                create_streaming_session(store.spark).readStream,
            )
        )

    def run(
        self,
        write_batch: BatchWriter,
        stream: DataFrame | None = None,
        output_mode: str = "append",
        on_commit: Callable[[Snapshot], object] = lambda snapshot: None,
    ) -> None:
        """Run `stream` (by default, the replayed rows) until the whole log has been processed."""
        stream = self.stream if stream is None else stream
        store = self._store
        backlog_df, delivered_count = (
            self._resume() if self._is_resumed else (self._rows, 0)
        )
        if delivered_count:
            start_stream(stream, store, write_batch, output_mode).awaitTermination()

        deliveries = self._deliveries(backlog_df, delivered_count)

        def on_batch_complete() -> None:
            on_commit(store.snapshot())
            next(deliveries, None)

        if next(deliveries, None):
            query = start_stream(
                stream,
                store,
                write_batch,
                output_mode,
                every="0 seconds",
                after_batch=on_batch_complete,
            )
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        if not store.snapshot().tables:
            # Spark runs no micro-batch for an empty log, but the job's output tables must still be created.
            with store.transaction() as transaction:
                write_batch(store.spark.createDataFrame([], stream.schema), transaction)

    def _resume(self) -> tuple[DataFrame, int]:
        """Backfill missing rows up to the inbox's latest timestamp. Return later rows and the prior inbox row count.

        Rows can be missing if they were added with an old timestamp or a delivery was interrupted. This is rare,
        so checksums are compared first to avoid a shuffle.
        """
        time_col = self._identity[0]
        delivered_count, high_water_mark = self.delivered.select(
            count("*"), F.max(unix_micros(time_col))
        ).first()
        if not delivered_count:
            return self._rows, 0
        is_expected = col(time_col) <= timestamp_micros(lit(high_water_mark))
        expected_df = self._rows.filter(is_expected)
        if fingerprint(expected_df.select(*self._identity)) != fingerprint(
            self.delivered.select(*self._identity)
        ):
            join_key = struct(*self._identity).alias("_identity")
            missing_df = salted_join(
                expected_df.select("*", join_key),
                self.delivered.select(join_key),
                "_identity",
                "left_anti",
            )
            self._deliver(missing_df.drop("_identity"))
        return self._rows.filter(~is_expected), delivered_count

    def _deliveries(self, backlog_df: DataFrame, delivered_count: int) -> Iterator[int]:
        """Return an iterator that lazily writes each non-empty batch to the inbox and yields its row count."""
        max_batch_rows = settings.BATCH_ROWS.get(self._store.spark)

        def get_num_batches(pending: int) -> int:
            return max(
                round(self._batches * pending / (pending + delivered_count)),
                math.ceil(pending / max_batch_rows),
            )

        slice_filters = build_time_slice_filters(
            backlog_df, self._identity[0], get_num_batches, self._breaks
        )
        return filter(
            None,
            (
                self._deliver(backlog_df.filter(is_in_slice))
                for is_in_slice in slice_filters
            ),
        )

    def _deliver(self, rows: DataFrame) -> int:
        return write_and_count(
            rows,
            self._store.path(f"{_INBOX_DIR}/{uuid.uuid4().hex}"),
            lasting=False,
            compact=True,
        )
