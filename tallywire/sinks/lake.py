"""Write counters to the data lake in the layout that :mod:`tallywire.sources.lake` reads."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywire.frames import extend
from tallywire.functions.periods import (
    ALL_TIME,
    Period,
    TimeRange,
    slot_partition_columns,
    slot_key,
)
from tallywire.functions.sql import choose, literal, named_struct
from tallywire.functions.text import NULL_STRING
from tallywire.operators.lanes import LaneLayout
from tallywire.session import materialize
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.schemas import BASIC_CELLS, BY_COUNTER_COLUMN, lake_schema
from tallywire.storage import create_marker, glob_paths

LAKE_PARTITIONS = {
    "frequency": "frequency",
    "vendor": "vendor",
    "slot_date": "left(slot_key, 8)",
    "slot_time": "right(slot_key, 4)",
    "category": "category",
}

_READINGS_TYPE = "MAP<STRING, DOUBLE>"


def _open_lake_table(
    spark: SparkSession, out_dir: str, cells: Iterable[int]
) -> PartitionedTable:
    schema = StructType.fromDDL(
        f"{lake_schema(cells)}, {BY_COUNTER_COLUMN} {_READINGS_TYPE}"
    )
    return PartitionedTable(
        spark, f"{out_dir}/counter_lake", schema, LAKE_PARTITIONS, "orc"
    )


def _cell_marker_path(out_dir: str, cell: int | str) -> str:
    """Return the marker path for a cell column. Markers allow schema discovery without opening data files."""
    return f"{out_dir}/counter_lake/_cells/{cell}"


def _list_marked_cells(spark: SparkSession, out_dir: str) -> set[int]:
    return {
        int(marker.rpartition("/")[2])
        for marker in glob_paths(spark, _cell_marker_path(out_dir, "[0-9]*"))
    }


def loaded_lake(
    spark: SparkSession, out_dir: str, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Read the lake under ``out_dir`` as a ``counter_lake`` table, including all cell columns.

    Both ``time_range`` and any downstream filter on ``slot_key`` prune partitions.
    """
    table = _open_lake_table(spark, out_dir, _list_marked_cells(spark, out_dir))
    return table.read(
        time_range.contains_folders(), slot_key="concat(slot_date, slot_time)"
    )


def write_lake(
    values: DataFrame,
    lanes: LaneLayout,
    period: Period,
    out_dir: str,
    by_counter: bool = False,
) -> None:
    """Write slot values with one column per sequence number, overwriting the affected partitions.

    Entire rows are replaced, so ``lanes`` must cover the full catalog and ``values`` must include the text fields.
    ``ptime`` is the slot in which a row's first data arrived and identifies late-arriving data.
    ``by_counter`` also writes a map keyed by counter ID, keeping readings distinct when counters share a cell.
    """
    exprs_by_cell: dict[int, dict] = defaultdict(dict)
    for lane in lanes:
        text_expr = f"coalesce(string({lane['value']}), {lane['text']})"
        for counter in lane.counters:
            if counter.field and (counter.sequence_no or 0) > 0:
                exprs_by_cell[counter.sequence_no].setdefault(
                    counter.category, text_expr
                )
    cell_exprs = {
        cell: choose("category", exprs_by_cell[cell], NULL_STRING)
        for cell in exprs_by_cell
    }
    _write_rows(
        values,
        cell_exprs,
        _counter_map_expr(lanes) if by_counter else "NULL",
        period,
        out_dir,
    )


def write_rolled_up(
    values: DataFrame, lanes: LaneLayout, period: Period, out_dir: str
) -> None:
    """Like :func:`write_lake`, but populate only the counter map, as counters sharing a cell differ after a rollup."""
    _write_rows(values, {}, _counter_map_expr(lanes), period, out_dir)


def _counter_map_expr(lanes: LaneLayout) -> str:
    entries = ", ".join(
        named_struct(id=lane.counter_id, value=lane["value"]) for lane in lanes
    )
    return (
        f"map_from_entries(filter(array({entries}), entry -> entry.value IS NOT NULL))"
    )


def _write_rows(
    df: DataFrame,
    cell_exprs: Mapping[int, str],
    readings_expr: str,
    period: Period,
    out_dir: str,
) -> None:
    spark = df.sparkSession
    for cell in cell_exprs.keys() - BASIC_CELLS - _list_marked_cells(spark, out_dir):
        create_marker(spark, _cell_marker_path(out_dir, cell))
    lake_df = extend(
        df,
        interface_name="entity",
        frequency=literal(period.frequency),
        slot_key=slot_key("slot_ts"),
        ptime=slot_key(period.start("coalesce(arrived_at, slot_ts)")),
        **{
            f"c{cell}": cell_exprs.get(cell, NULL_STRING)
            for cell in {*BASIC_CELLS, *cell_exprs}
        },
        **{BY_COUNTER_COLUMN: f"CAST({readings_expr} AS {_READINGS_TYPE})"},
    )
    _open_lake_table(spark, out_dir, cell_exprs).replace_folders(lake_df)


def write_by_slot(df: DataFrame, path: str, *leading_partition_cols: str) -> DataFrame:
    """Write ORC partitioned by ``slot_ts`` date and time, overwriting the affected partitions, and return the rows."""
    df = materialize(df)
    partition_exprs = {
        name: name for name in leading_partition_cols
    } | slot_partition_columns("slot_ts")
    PartitionedTable.like(df, path, partition_exprs, "orc").replace_folders(df)
    return df
