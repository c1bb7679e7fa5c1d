"""Deduplication of incoming messages within and across batches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallywire.frames import extend
from tallywire.functions.periods import hour_key
from tallywire.sinks.tables import PartitionedTable

_HOUR_PARTITION = {"hour": hour_key("received_at")}


class Inbox:
    """Stores the first delivery of each ``message_id``, partitioned by ``received_at`` hour and batch.

    Duplicates share the same ``received_at``, so a batch is only checked against the hours it covers.
    Each batch writes only to its own partitions.
    """

    def __init__(self, messages: DataFrame, path: str) -> None:
        """Define the table at ``path``, using ``messages`` for its schema."""
        self._table = PartitionedTable.like(
            extend(messages, batch="''"), path, _HOUR_PARTITION | {"batch": "batch"}
        )

    def admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the messages not seen in any other batch. Replaying the latest batch is idempotent."""
        hour_partitions = replace(self._table, folders=_HOUR_PARTITION).folders_of(
            messages
        )
        batch_filter = f"batch = '{batch_id:d}'"
        new_df = messages.distinct().join(
            self._table.read_folders(hour_partitions, f"NOT {batch_filter}"),
            "message_id",
            "left_anti",
        )
        self._table.replace_folders(extend(new_df, batch=f"'{batch_id:d}'"))
        return self._table.read_folders(hour_partitions, batch_filter).drop("batch")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the stored messages for ``batch_id``, or for all batches if it is None."""
        return self._table.read(
            "TRUE" if batch_id is None else f"batch = '{batch_id:d}'"
        ).drop("batch")
