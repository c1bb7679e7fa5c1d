"""Resolve and read the jobs' input tables."""

from __future__ import annotations

from copy import copy
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.frames import extend, prepare_skew_join
from tallywire.session import set_utc_timezone
from tallywire.sources.schemas import SCHEMAS
from tallywire.storage import iter_file_sizes

# Broadcast size limit for a table's values cast to strings, regardless of how well its files compress.
MAX_LOOKUP_BYTES = 64 << 20

_MAX_LOOKUP_FILES = 64
_SPLIT_BYTES = 128 << 20

# Salt the partition key per chunk of this many rows in a file, so even duplicate rows are distributed.
_RUN_ROWS = 16_384

# High-cardinality repartition keys that colocate related rows, for tables that are expensive to parse.
_SPREAD_KEYS = {
    "counter_messages": "hash(message_key, unix_seconds(arrived_at) DIV 900)",
    "landing_files": "file_path",
    "counter_lake": "hash(host, slot_key)",
    "kpi_store": "hash(nodename, unix_seconds(slot_ts) DIV 86400)",
}


class Tables:
    """Input tables, read from ``<name>.parquet`` files or directories in one folder or supplied as DataFrames.

    A DataFrame overrides the table of the same name, so any job can read from a database or a topic::

        Tables(spark, "/data/network", network_elements=read_jdbc(spark, url, "SELECT * FROM elements"))
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **frames: DataFrame
    ) -> None:
        if unknown_tables := frames.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = set_utc_timezone(spark)
        self.folder = folder
        self.frames = frames
        self._schemas = SCHEMAS
        self._measured: dict[str, int] = {}

    def declaring(self, **schemas: str) -> Tables:
        """Return a copy with the given table schemas overridden."""
        tables_copy = copy(self)
        tables_copy._schemas = self._schemas | schemas
        return tables_copy

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a new instance with the given tables overridden by DataFrames."""
        return Tables(self.spark, self.folder, **self.frames | frames)

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        if self.folder is None:
            raise ValueError(f"neither a folder nor a frame was given for {name}")
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, or return its DataFrame override."""
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def spread(self, name: str, **derived_columns: str) -> DataFrame:
        """Read the table, repartitioning it if a few small files would otherwise leave most cores idle.

        Larger tables are not shuffled. ``derived_columns`` are added first, so wide columns that are
        only needed to compute them can be pruned before the shuffle.
        """
        source_df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        df = extend(source_df, **derived_columns) if derived_columns else source_df
        size_bytes = self._size_if_few_files(name, parallelism - 1)
        if size_bytes is None or size_bytes > parallelism * _SPLIT_BYTES:
            return df
        return df.repartition(
            parallelism,
            F.expr(_SPREAD_KEYS[name]),
            F.expr(f"_metadata.row_index DIV {_RUN_ROWS}"),
        )

    def lookup(self, df: DataFrame, name: str = "network_elements") -> DataFrame:
        """Add a broadcast hint to a DataFrame derived from the named table, if that table is small enough.

        Otherwise the join shuffles, and Spark splits skewed partitions. File size alone is unreliable
        because long repeated values compress very well, so the uncompressed size is checked too.
        """
        size_bytes = self._size_if_few_files(name, _MAX_LOOKUP_FILES)
        if size_bytes is None or size_bytes > MAX_LOOKUP_BYTES:
            return prepare_skew_join(df)
        if self._value_bytes(name) > MAX_LOOKUP_BYTES:
            # Force a sort-merge join: Spark estimates from file size and would auto-broadcast the table.
            return prepare_skew_join(df).hint("merge")
        return F.broadcast(df)

    def _value_bytes(self, name: str) -> int:
        if name not in self._measured:
            total_bytes_df = self.read(name).selectExpr(
                "sum(octet_length(CAST(struct(*) AS STRING)))"
            )
            self._measured[name] = total_bytes_df.first()[0] or 0
        return self._measured[name]

    def _size_if_few_files(self, name: str, max_files: int) -> int | None:
        if name in self.frames:
            return None
        file_sizes = list(
            islice(iter_file_sizes(self.spark, self.path(name)), max_files + 1)
        )
        return sum(file_sizes) if len(file_sizes) <= max_files else None


type Inputs = str | Tables


def open_tables(spark: SparkSession, inputs: Inputs) -> Tables:
    """Create a :class:`Tables` from a folder path, or return an existing instance unchanged."""
    return inputs if isinstance(inputs, Tables) else Tables(spark, str(inputs))
