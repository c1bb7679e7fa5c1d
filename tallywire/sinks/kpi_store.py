"""KPI storage: job-specific KPI map tables and tables with the KPI store schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywire.functions.periods import (
    ALL_TIME,
    Period,
    TimeRange,
    slot_partition_columns,
)
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.schemas import SCHEMAS, SERIES_KEY

# One partition per slot, so writing a slot does not rewrite any others.
STORE_PARTITIONS = {"frequency": "frequency", **slot_partition_columns("slot_ts")}


def copy_to_store(df: DataFrame, path: str) -> DataFrame:
    """Upsert KPI store rows into the table at ``path`` and return the full table.

    Rows are matched on series key and slot, so an interrupted write can be completed by rerunning it.
    """
    table = PartitionedTable.like(df, path, STORE_PARTITIONS)
    table.upsert(df, [*SERIES_KEY, "slot_ts"])
    return table.read()


def finalize_and_upsert(
    df: DataFrame, finalize: Callable[[DataFrame], DataFrame], path: str
) -> None:
    """Upsert like :func:`copy_to_store`, with ``finalize`` adding the map columns in the write tasks.

    String maps are several times larger than the numeric values they encode, so they are built after the shuffle.
    """
    schema = StructType.fromDDL(SCHEMAS["kpi_store"])
    options = {"compression": "zstd", "order": SERIES_KEY}
    table = PartitionedTable(
        df.sparkSession, path, schema, STORE_PARTITIONS, complete=finalize, **options
    )
    table.upsert(df, [*SERIES_KEY, "slot_ts"])


def read_kpi_store(
    spark: SparkSession, path: str, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Read the store at ``path`` with the ``kpi_store`` schema, pruning partitions outside ``time_range``."""
    table = PartitionedTable(
        spark, path, StructType.fromDDL(SCHEMAS["kpi_store"]), STORE_PARTITIONS
    )
    return table.read(time_range.contains_folders())


def open_kpi_map_table(maps: DataFrame, period: Period, path: str) -> PartitionedTable:
    """Return the table for rows with a ``period_start`` and a ``kpis`` map, partitioned by period."""
    return PartitionedTable.like(maps, path, {"period_key": period.key("period_start")})


def store_maps(
    maps: DataFrame, keys: Sequence[str], period: Period, path: str
) -> DataFrame:
    """Upsert ``kpis`` maps by ``keys`` and ``period_start``, and return the affected periods with one row per KPI.

    Empty maps are written too, because they must overwrite values from earlier runs.
    """
    table = open_kpi_map_table(maps, period, path)
    return explode_kpi_map(
        table.read_folders(table.upsert(maps, [*keys, "period_start"]))
    )


def explode_kpi_map(df: DataFrame, map_column: str = "kpis") -> DataFrame:
    """Explode a map column into one row per entry, as ``kpi_code`` and ``value``."""
    return df.selectExpr("*", f"explode({map_column}) AS (kpi_code, value)")
