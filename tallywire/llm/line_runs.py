"""LSM-style store of previously seen line hashes, organized as levels of sorted runs.

A run is a Parquet table, bucketed and sorted by line hash, that covers consecutive batches. Batches
are matched against runs with bucketed joins, so runs are shuffled only during compaction.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.storage import exists, get_qualified_uri, glob_paths

LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


class RunMetadata(NamedTuple):
    """Metadata encoded in a run's directory name."""

    first_batch: int
    last_batch: int
    level: int
    buckets: int
    attempt: int = 0


class LineRunStore:
    """Sorted runs stored in ``folder``. Every ``fanout`` runs at one level are compacted into one at the next.

    A run is committed only once its write succeeds, so a job interrupted at any point can reopen the store
    and resume. Nothing is deleted: ``superseded`` lists the directories that are no longer read.
    ``buckets`` defaults to the session's shuffle partition count and is fixed by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = get_qualified_uri(spark, folder)
        self._fanout = fanout
        self.live: list[RunMetadata] = []
        for run in sorted(
            self._stored(), key=lambda run: (run.first_batch, -run.level)
        ):
            if run.first_batch == self.batches:
                self.live.append(run)
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = self.live[0].buckets if self.live else requested_buckets

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return self.live[-1].last_batch + 1 if self.live else 0

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Add the batch with zero-based ``batch_id``, unless it is already committed.

        ``lines`` has one row per hash, with ``n_docs`` and a candidate ``keeper``. The candidate is used only
        for new hashes, found by sort-merge anti-joins against all runs. Counts are always accumulated.
        """
        if batch_id > self.batches:
            raise ValueError(f"batch {self.batches} must come before batch {batch_id}")
        if batch_id == self.batches:
            batch = unseen = lines.select(
                *LINE_HASH_COLUMNS, "n_docs", "keeper"
            ).repartition(self._buckets, *LINE_HASH_COLUMNS)
            for run in self.live:
                unseen = unseen.join(
                    self._read(run).hint("merge"), LINE_HASH_COLUMNS, "left_anti"
                )
            entries = self._merge(
                [
                    unseen.withColumn("n_docs", F.lit(0)),
                    batch.withColumn("keeper", F.lit(None)),
                ]
            )
            self.live.append(
                self._write(RunMetadata(batch_id, batch_id, 0, self._buckets), entries)
            )
        self._compact()

    def entries(self, lines: DataFrame | None = None) -> DataFrame:
        """Return each stored hash with its total ``n_docs`` and ``keeper``, filtered to ``lines`` if given."""
        run_dfs = map(self._read, self.live)
        if lines is not None:
            lookup_keys = (
                lines.select(*LINE_HASH_COLUMNS)
                .repartition(self._buckets, *LINE_HASH_COLUMNS)
                .hint("merge")
            )
            run_dfs = (
                run_df.join(lookup_keys, LINE_HASH_COLUMNS, "left_semi")
                for run_df in run_dfs
            )
        return self._merge(run_dfs)

    def superseded(self) -> list[str]:
        """Return the paths of runs that were replaced by compaction."""
        return [self._path(run) for run in self._stored() if run not in self.live]

    def _compact(self) -> None:
        while (
            len(tail := self.live[-self._fanout :]) == self._fanout
            and tail[0].level == tail[-1].level
        ):
            merged = RunMetadata(
                tail[0].first_batch,
                tail[-1].last_batch,
                tail[0].level + 1,
                self._buckets,
            )
            self.live[-self._fanout :] = [
                self._write(merged, self._merge(map(self._read, tail)))
            ]

    def _merge(self, dfs: Iterable[DataFrame]) -> DataFrame:
        # The computed column is required: Spark 4.1 can incorrectly treat a union of bare columnar scans as bucketed.
        union_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("n_docs", F.zeroifnull("n_docs")) for df in dfs),
        )
        by_hash = union_df.repartition(self._buckets, *LINE_HASH_COLUMNS).groupBy(
            *LINE_HASH_COLUMNS
        )
        return by_hash.agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _stored(self) -> list[RunMetadata]:
        markers = glob_paths(self._spark, f"{self._folder}/batches-*/_SUCCESS")
        return [
            RunMetadata(*map(int, re.findall(r"\d+", marker.split("/")[-2])))
            for marker in markers
        ]

    def _path(self, run: RunMetadata) -> str:
        return "{}/batches-{}-{}-level-{}-buckets-{}-attempt-{}".format(
            self._folder, *run
        )

    def _write(self, run: RunMetadata, entries: DataFrame) -> RunMetadata:
        while exists(self._spark, self._path(run)):
            run = run._replace(attempt=run.attempt + 1)
        with self._table_name() as name:
            writer = entries.write.bucketBy(run.buckets, *LINE_HASH_COLUMNS).sortBy(
                *LINE_HASH_COLUMNS
            )
            writer.saveAsTable(name, "parquet", path=self._path(run))
        return run

    def _read(self, run: RunMetadata) -> DataFrame:
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} (hash_a long, hash_b long, n_docs long, keeper long) USING parquet "
                f"CLUSTERED BY (hash_a, hash_b) SORTED BY (hash_a, hash_b) INTO {run.buckets} BUCKETS LOCATION :path",
                args={"path": self._path(run)},
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit. Spark tracks bucketing only in its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
