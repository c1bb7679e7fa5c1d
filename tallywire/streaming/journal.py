"""Streaming aggregation with file-backed state, which allows arbitrarily late data."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallywire.frames import extend
from tallywire.functions.periods import hour_key
from tallywire.functions.sql import is_in
from tallywire.session import create_empty_df, reused, generate_run_name
from tallywire.sinks.tables import PartitionedTable
from tallywire.storage import glob_paths

# Number of adjacent change log segments that are compacted into one.
MERGE_FANOUT = 8


class HourlyPartialStore:
    """Incrementally maintains a result table from mergeable partial aggregates with a ``slot_ts`` column.

    With unbounded lateness, Spark's state store could never evict a slot, and there are too many slots
    to retain. Instead, each batch writes its partial aggregates to a journal partitioned by hour and
    batch ID. Only the affected hours are then recomputed, from the partials of this and other batches.
    Both writes overwrite whole partitions, so replaying a batch is idempotent.
    """

    def __init__(
        self,
        partials: DataFrame,
        finalize: Callable[[DataFrame], DataFrame],
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """``partials`` provides the schema; ``finalize`` computes results from all partials of the affected hours.

        If each batch has one row per key, ``merge`` can combine several batches back into one row per key.
        ``finalize`` then receives one row per key, and hours written by only one batch skip the merge.
        """
        hour_partition = {"hour": hour_key("slot_ts")}
        self._finish, self._merge = finalize, merge
        self._journal = PartitionedTable.like(
            extend(partials, batch="''"),
            f"{path}_journal",
            hour_partition | {"batch": "batch"},
        )
        self.results = PartitionedTable.like(
            finalize(self._journal.read_folders([])), path, hour_partition
        )

    def add(self, partials: DataFrame, batch_id: int) -> None:
        """Write one batch's partial aggregates and recompute the affected hours."""
        batch_literal = f"'{batch_id:d}'"
        with reused(partials):
            affected_hours = self.results.folders_of(partials)
            new_hours = [
                hour for hour in affected_hours if not self._journal.has_folder(hour)
            ]
            self._journal.replace_folders(extend(partials, batch=batch_literal))
            existing_partials = self._journal.read_folders(
                affected_hours, f"batch <> {batch_literal}"
            ).drop("batch")
            if self._merge is None:
                all_partials = existing_partials.unionByName(partials)
            elif new_hours == affected_hours:
                all_partials = partials
            else:
                is_new_hour = is_in(
                    f"concat_ws('=', 'hour', {hour_key('slot_ts')})", new_hours
                )
                merged = self._merge(
                    existing_partials.unionByName(partials.where(f"NOT {is_new_hour}"))
                )
                all_partials = merged.unionByName(partials.where(is_new_hour))
            self.results.replace_folders(self._finish(all_partials))


class ChangeLog:
    """A merge-on-read table for keyed state that has no time column to partition by.

    Each batch writes its changes as one segment directory, and reads merge the segments. Adjacent
    segments are compacted level by level, so few are read and each change is rewritten only O(log n)
    times. A segment is live once its write succeeds, until a compacted segment covers its batch range.
    """

    def __init__(
        self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], path: str
    ) -> None:
        """``changes`` provides the schema; ``merge`` reduces rows of that schema to one per key."""
        self._spark = changes.sparkSession
        self._schema = changes.schema
        self._merge, self._path = merge, path

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch's changes unless already committed, and compact segments when due."""
        self._write(range(batch_id, batch_id + 1), changes)
        batch_count = MERGE_FANOUT
        while (batch_id + 1) % batch_count == 0:
            batch_range = range(batch_id + 1 - batch_count, batch_id + 1)
            self._write(
                batch_range,
                self._rows(
                    [
                        path
                        for live_range, path in self._live()
                        if live_range.start in batch_range
                    ]
                ),
            )
            batch_count *= MERGE_FANOUT

    def read(self) -> DataFrame:
        """Merge the live segments and return one row per key."""
        return self._merge(self._rows([path for _, path in self._live()]))

    def _live(self) -> list[tuple[range, str]]:
        paths = (
            marker.rpartition("/")[0]
            for marker in glob_paths(self._spark, f"{self._path}/batches-*/*/_SUCCESS")
        )
        segments = (
            (range(*map(int, re.findall("[0-9]+", path.split("/")[-2]))), path)
            for path in paths
        )
        live_segments: list[tuple[range, str]] = []
        for batch_range, path in sorted(
            segments, key=lambda segment: (segment[0].start, -segment[0].stop)
        ):
            if not live_segments or batch_range.start >= live_segments[-1][0].stop:
                live_segments.append((batch_range, path))
        return live_segments

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, batch_range: range, changes: DataFrame) -> None:
        if not any(
            batch_range[0] in live_range and batch_range[-1] in live_range
            for live_range, _ in self._live()
        ):
            segment_dir = (
                f"{self._path}/batches-{batch_range.start}-until-{batch_range.stop}"
            )
            self._merge(changes).write.parquet(f"{segment_dir}/{generate_run_name()}")
