"""Write streams to batch tables with exactly-once semantics across restarts.

Spark replays an incomplete micro-batch with the same batch ID and messages, and a batch
table skips batches it has already committed. Together, replay and idempotent writes give
exactly-once semantics, even for a handler that writes to multiple tables.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.settings import limit_codegen_method_size
from tillcast.sources.files import short_lived_tables
from tillcast.sources.tables import INITIAL_BATCH, BatchTable, KeyedTable

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerPolicy:
    """Trigger settings for a streaming query.

    With a trigger interval such as ``every="30 seconds"``, the query runs until stopped
    and calls the source maintenance callback ``tend`` in every micro-batch.
    """

    every: str | None = None
    tend: Callable[[], None] | None = None


def consume(
    stream: DataFrame,
    table: BatchTable,
    handle: BatchHandler,
    *,
    pace: TriggerPolicy = TriggerPolicy(),
    output_mode: str = "append",
) -> None:
    """Call ``handle(batch_df, batch_id)`` per micro-batch, by default until the stream is drained.

    The checkpoint is stored under the table's path, so batch IDs stay in sync with ``table``.
    """

    def process_batch(batch_df: DataFrame, spark_batch_id: int) -> None:
        with short_lived_tables(table.spark):
            handle(batch_df, INITIAL_BATCH + 1 + spark_batch_id)
            if pace.every and pace.tend:
                pace.tend()

    table.create()
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .foreachBatch(process_batch)
        .trigger(
            **({"processingTime": pace.every} if pace.every else {"availableNow": True})
        )
    )
    with limit_codegen_method_size(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def reading_once(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each micro-batch, so multiple actions read the source only once."""

    def handle_with_cache(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return handle_with_cache


def upsert_totals(
    totals_stream: DataFrame, path: str, keys: list[str], pace: TriggerPolicy
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows per micro-batch and return the table contents.

    There is no watermark, so late data is never dropped. The state store holds one row per key.
    """
    table = KeyedTable(totals_stream.sparkSession, path, totals_stream.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark updates the state store as rows are computed, so the batch must be evaluated
        # exactly once, even if it is a replay that the table has already committed.
        batch_df.count()
        table.upsert(batch_df, batch_id)

    consume(
        totals_stream,
        table,
        reading_once(upsert_batch),
        pace=pace,
        output_mode="update",
    )
    return table.read()
