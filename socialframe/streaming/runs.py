"""Running streams that keep stored tables up to date.

Structured Streaming's checkpoint records which batches committed, so a
stream that is started again resumes after the last of them. A batch that was
cut short runs again under the same number and replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialframe.sources.stored import StoredTable


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything the source holds now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.outputMode("append").foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_updates(stream: DataFrame, stored: StoredTable, changes: Callable[[DataFrame], DataFrame], table: str,
                checkpoint: str) -> None:
    """Merge what ``changes`` makes of every batch into a stored table."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored.upsert(changes(batch), table, batch_id)
        stored.compact(spark, table)

    run_available(stream, handle, checkpoint)
