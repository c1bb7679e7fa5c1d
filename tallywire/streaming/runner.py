"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tallywire.frames import extend
from tallywire.session import materialize, resolve_output_dir
from tallywire.sources.tables import Inputs, Tables, open_tables
from tallywire.storage import exists, is_directory, get_total_bytes

log = logging.getLogger(__name__)

# Micro-batch size limits: on-disk bytes per core, and fraction of the backlog.
BATCH_BYTES_PER_CORE = 256 << 20
BACKLOG_FRACTION = 0.6

_LAST_EVENT_WAIT_SECONDS = 10


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its inputs and the output directory for its checkpoint and tables."""

    name: str
    tables: Tables
    out: str
    interval: str | None

    @classmethod
    def open(
        cls,
        name: str,
        spark: SparkSession,
        inputs: Inputs,
        out_dir: str | None,
        interval: str | None,
    ) -> StreamJob:
        """Create a job from the arguments common to all streaming jobs."""
        return cls(
            name,
            open_tables(spark, inputs),
            resolve_output_dir(spark, out_dir),
            interval,
        )

    def read(self, table: str, *columns: str) -> DataFrame:
        """Stream the given columns (default: all) from the table's streaming DataFrame, or else from its files."""
        spark = self.tables.spark
        source_df = self.tables.read(table).select(*columns or "*")
        if source_df.isStreaming:
            return source_df
        if table not in self.tables.frames and is_directory(
            spark, self.tables.path(table)
        ):
            source_dir = self.tables.path(table)
        else:
            source_dir = self._sliced(source_df)
        max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        if not self.interval:
            max_bytes = min(
                max_bytes,
                int(get_total_bytes(spark, source_dir) * BACKLOG_FRACTION) + 1,
            )
        return (
            spark.readStream.schema(source_df.schema)
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(source_dir)
        )

    def _sliced(self, df: DataFrame) -> str:
        """Stage a table as Parquet files and return the path, since a file stream source requires a directory.

        Each restart appends only the rows added or changed since the table was last staged.
        """
        spark = self.tables.spark
        staging_dir = f"{self.out}/checkpoints/{self.name}-input"
        if exists(spark, staging_dir):
            df = materialize(
                _except_all(df, spark.read.schema(df.schema).parquet(staging_dir))
            )
        if (row_count := df.count()) or not exists(spark, staging_dir):
            rows_per_file = math.ceil(
                row_count / (2 * spark.sparkContext.defaultParallelism)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir, mode="append"
            )
        return staging_dir

    def run(self, writer: DataStreamWriter) -> None:
        """Run the query until all available input is processed, or indefinitely if a trigger interval is set."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.out}/checkpoints/{self.name}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """:meth:`run` the stream, calling ``process_batch`` on each micro-batch."""
        self.run(df.writeStream.foreachBatch(process_batch))

    def show(self, df: DataFrame, output_mode: str = "append") -> None:
        """:meth:`run` the stream with the console sink, to inspect a source's output."""
        self.run(
            df.writeStream.outputMode(output_mode)
            .format("console")
            .option("truncate", False)
        )


def _except_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return ``df.exceptAll(other)``. Spark cannot compare maps, so they are compared as sorted entry arrays."""
    map_cols = [name for name, dtype in df.dtypes if dtype.startswith("map")]
    sorted_entries = {name: f"sort_array(map_entries({name}))" for name in map_cols}
    difference = extend(df, **sorted_entries).exceptAll(extend(other, **sorted_entries))
    return extend(
        difference, **{name: f"map_from_entries({name})" for name in map_cols}
    )


class ProgressLogger(StreamingQueryListener):
    """Context manager that logs the start, progress and termination of the session's streaming queries."""

    def __init__(self, spark: SparkSession) -> None:
        self._streams = spark.streams
        self._idle = threading.Event()
        self._idle.set()

    def __enter__(self) -> ProgressLogger:
        self._streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self._idle.wait(_LAST_EVENT_WAIT_SECONDS)
        self._streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._idle.clear()
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        log.info(
            "stream %s read %d rows in batch %d",
            progress.id,
            progress.numInputRows,
            progress.batchId,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("stream %s ended: %s", event.id, event.exception or "no error")
        self._idle.set()
