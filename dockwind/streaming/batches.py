"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockwind.store import Store


def start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    query_name: str,
    process_batch: Callable[[DataFrame, Store], None],
    every: str | None = None,
    open_store: Callable[[SparkSession, str], Store] = Store,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` sets a processing-time trigger interval. Without it, the query processes the available
    data and stops.

    Spark replays a batch if the job stopped before checkpointing its progress. To keep writes
    idempotent, the batch ID is committed together with them and committed batches are skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = open_store(batch.sparkSession, root)
        if batch_id <= store.progress.get(query_name, -1):
            # Force evaluation: upstream stateful operators only save state when the batch runs.
            batch.write.format("noop").mode("overwrite").save()
            return
        with store:
            process_batch(batch, store)
            store.progress[query_name] = batch_id

    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/_streams/{query_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
