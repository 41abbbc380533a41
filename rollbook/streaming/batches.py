"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.sinks.store import Store, Transaction

BatchWriter = Callable[[DataFrame, Transaction], object]

_CHECKPOINT_DIR = "_progress"


def has_checkpoint(store: Store) -> bool:
    """Return whether the store contains a streaming checkpoint."""
    return store.folder.has(_CHECKPOINT_DIR)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: BatchWriter,
    output_mode: str = "append",
    every: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` in one transaction per micro-batch, checkpointing to the store.

    The batch ID is committed atomically with the batch's outputs. When Spark retries a batch after
    a failure, either none of its outputs were committed, or all of them were and the batch is skipped.

    `every` is the trigger interval (for example "10 seconds"). Without it, the query processes the available
    data and stops. The query does not poll for new input while `after_batch` runs.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream {store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.snapshot().progress.get(progress_key, -1):
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.transaction() as transaction:
                write_batch(batch_df, transaction)
                transaction.progress[progress_key] = batch_id
        after_batch()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", store.path(_CHECKPOINT_DIR)).start()
