"""Vehicle rows and their counts per window, as streams leave them, and merging what many batches left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockwatch.schemas import CAPACITY
from dockwatch.sinks.compaction import BatchedTable
from dockwatch.streaming.common import start
from dockwatch.streaming.serving import WINDOW_COUNTS, merge_windows, window_partials


def window_table(spark: SparkSession, root: str) -> BatchedTable:
    """Counts per station, type and window: partial ones for each batch, one row for each group once compacted."""
    return BatchedTable(spark, root, WINDOW_COUNTS, merge_windows)


def vehicle_table(spark: SparkSession, root: str) -> BatchedTable:
    return BatchedTable(spark, root, CAPACITY)


def start_windowed_counts(capacity: DataFrame, counts: BatchedTable, checkpoint: str, vehicles: BatchedTable | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep counting vehicle rows per window, and keep the rows themselves if a table is given for them."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if vehicles:
            vehicles.write(batch, batch_id)
        counts.write(window_partials(batch), batch_id)
    return start(capacity.writeStream.foreachBatch(run), checkpoint, trigger)
