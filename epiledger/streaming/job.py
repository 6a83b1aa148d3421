"""Run streaming jobs, either on a schedule or continuously."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epiledger.operators.bundles import limit_split_size
from epiledger.sources.tables import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler and its target table."""

    source: DataFrame
    process: Callable[[DataFrame, int], None]
    progress_folder: str
    table: StoredTable
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``, or if unset, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source.writeStream.foreachBatch(self.process)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> StoredTable:
        """:meth:`start` the query with small splits, await termination and return the table."""
        with limit_split_size(self.source.sparkSession):
            self.start(interval).awaitTermination()
        return self.table


def batch_partition_value(batch_id: int) -> str:
    """Return the partition value for the rows appended by a micro-batch."""
    return f"batch-{batch_id:08d}"
