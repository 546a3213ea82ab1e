"""Shared streaming utilities for checkpointing, triggers and exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark retries the last batch with the same id.

    Committing `marks` with a table's rows lets the retry detect and skip the completed write.
    """

    rows: DataFrame
    stream: str
    id: int

    @property
    def marks(self) -> dict[str, int]:
        return {self.stream: self.id}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to `table`."""
        return table.mark(self.stream) == self.id


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Run `process_batch` on each batch of new or updated rows, resuming from the checkpoint.

    `every` is the trigger interval, such as '5 minutes'. Without one, the stream processes all
    available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                MicroBatch(batch_df, name, batch_id)
            )
        )
        .start()
    )
