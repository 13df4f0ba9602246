"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from termgrid.session import overridden
from termgrid.storage.scratch import materialize, scratch_scope

# Spark rejects chained stateful operators in case a watermark drops rows between them. These jobs set no watermark.
WATERMARK_CHECK_CONF = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"


def run_stream(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, int], None],
    poll: str | None = None,
    mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. A replayed batch keeps its ID.

    Each batch is materialized first, so a stateful query commits its state exactly once per batch,
    even if the handler reads the rows twice or skips them because the delivery is already committed.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch_df, spark), batch_id)

    trigger = {"processingTime": poll} if poll else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with overridden(spark, WATERMARK_CHECK_CONF, "false"):
        query = writer.trigger(**trigger).foreachBatch(handle_batch).start()
    query.awaitTermination()
