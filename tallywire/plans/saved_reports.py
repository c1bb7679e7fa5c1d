"""Jobs that run saved reports against the KPI store.

All reports in a run are computed together. Their columns differ, so each is then written to its own
CSV directory from its partition of the staged result. The UTC offset only affects time labels, and
daily reports omit the time of day.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, project
from tallywire.functions.numbers import displayed
from tallywire.functions.periods import Period, add_seconds
from tallywire.operators.report_rows import (
    pivot_by_time,
    apply_exception_filter,
    mask_trend_values,
    assign_cell_colours,
    build_report_rows,
    select_store_rows,
    explode_report_values,
    build_time_axes,
)
from tallywire.session import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_small_df,
)
from tallywire.sinks.reports import new_report_dir, write_csv
from tallywire.sinks.tables import PartitionedTable
from tallywire.sources.inventory import with_element_details
from tallywire.sources.kpi_store import metadata_expr
from tallywire.sources.report_definitions import (
    EXCEPTION,
    METRIC,
    TREND,
    Report,
    load_reports,
)
from tallywire.sources.tables import Inputs, Tables, open_tables
from tallywire.storage import get_total_bytes

log = logging.getLogger(__name__)

_REGION = "metajson['DL1']"
_LINE = ("report_id", "nodename", "slot_ts")
_LABELS = ("local_date", "local_time")
_LEDGER = "report_id bigint, titles array<string>, title_groups array<string>, file_path string, file_size bigint"


def _add_local_time_labels(rows: DataFrame, utc_offset_minutes: int) -> DataFrame:
    local_ts = add_seconds("slot_ts", utc_offset_minutes * 60)
    return extend(
        rows,
        local_date=Period.DAY.label(local_ts),
        local_time=f"date_format({local_ts}, 'HH:mm')",
    )


def _rows(
    tables: Tables, reports: list[Report], utc_offset_minutes: int = 0, **details: str
) -> DataFrame:
    return _add_local_time_labels(
        build_report_rows(
            tables.spread("kpi_store", region=_REGION, **details), reports
        ),
        utc_offset_minutes,
    )


def _stage_by_report(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows partitioned by report and read them back, so per-report reads can prune partitions."""
    rows.hint("rebalance", "report_id").write.partitionBy("report_id").parquet(
        f"{folder}/rows"
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(f"{folder}/rows")
        .select(*rows.columns)
    )


def _export_reports[T](
    staged_df: DataFrame,
    reports: Iterable[Report],
    folder: str,
    write: Callable[[Report, DataFrame, str], T],
) -> list[T]:
    """Call ``write`` concurrently with each report, its staged rows and its CSV directory."""

    def export_report(report: Report) -> T:
        return write(
            report,
            staged_df.where(f"report_id = {report.report_id}"),
            f"{folder}/{report.report_id}",
        )

    return run_concurrently(
        staged_df.sparkSession, [partial(export_report, report) for report in reports]
    )


def _with_error_logging[T](
    write: Callable[[Report, DataFrame, str], T],
) -> Callable[[Report, DataFrame, str], T | None]:
    """Wrap ``write`` to log Spark errors and return None, so one failed report does not stop the others."""

    def try_write(report: Report, rows: DataFrame, path: str) -> T | None:
        try:
            return write(report, rows, path)
        except (PySparkException, Py4JJavaError):
            log.exception("report %s could not be written", report.report_id)
            return None

    return try_write


def _time_columns(report: Report) -> list[tuple[str, str]]:
    is_daily = report.frequency == Period.DAY.frequency
    return (
        [("DATE", "local_date")]
        if is_daily
        else [("DATE", "local_date"), ("TIME", "local_time")]
    )


def _kpi_columns(report: Report) -> list[tuple[str, str]]:
    return [
        (entry.title, displayed(f"kpi_values[{position}]"))
        for position, entry in enumerate(report.entries)
    ]


def _write_lines(
    report: Report, rows: DataFrame, path: str, details: Iterable[str] = ()
) -> None:
    columns = [
        *_time_columns(report),
        ("NODE", "nodename"),
        *((name.upper(), name) for name in details),
    ]
    write_csv(
        rows.orderBy("slot_ts", "nodename"), [*columns, *_kpi_columns(report)], path
    )


def _write_trend(
    report: Report, lines: DataFrame, path: str, axes: DataFrame, layout: str = "wide"
) -> None:
    axis_df = axes.where(f"report_id = {report.report_id}")
    time_columns = _time_columns(report)
    if layout == "wide":
        labels = sorted(
            axis_df.select("column_no", *(label for _, label in time_columns)).collect()
        )
        columns = [
            (" ".join(label), displayed(f"cells[{column_no - 1}]"))
            for column_no, *label in labels
        ]
    else:
        cells_df = extend(
            lines.selectExpr("*", "posexplode(cells) AS (position, value)"),
            column_no="position + 1",
        )
        lines = cells_df.join(axis_df, ["report_id", "column_no"])
        columns = [*time_columns, ("VALUE", displayed("value"))]
    sorted_df = lines.sortWithinPartitions("nodename", "kpi_code")
    write_csv(sorted_df, [("NODE", "nodename"), ("KPI", "kpi_code"), *columns], path)


def metric_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    utc_offset_minutes: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the saved metric reports: one row per node and slot, in time order, with KPIs and inventory details."""
    tables = open_tables(spark, inputs)
    folder = new_report_dir(spark, out_dir, "metric")
    reports = load_reports(tables, METRIC)
    detail_columns = ("entity_name", "ne_type", "ne_status")
    report_df = _rows(
        tables,
        reports,
        utc_offset_minutes,
        shown=metadata_expr("ENTITY_NAME", "NAM", otherwise="nodename"),
    )
    metrics_df = project(
        report_df, *_LINE, *_LABELS, "kpi_values", entity_name="upper(shown)"
    )
    enriched_df = with_element_details(
        metrics_df, tables, "nodename", "ne_type", "ne_status"
    )
    staged_df = _stage_by_report(
        enriched_df.select(*_LINE, *_LABELS, *detail_columns, "kpi_values"), folder
    )
    _export_reports(
        staged_df, reports, folder, partial(_write_lines, details=detail_columns)
    )
    return staged_df.withColumnsRenamed(
        {"local_date": "report_date", "local_time": "report_time"}
    )


def exception_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    utc_offset_minutes: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the saved exception reports, keeping only rows that meet each report's combined thresholds."""
    tables = open_tables(spark, inputs)
    folder = new_report_dir(spark, out_dir, "exception")
    reports = load_reports(tables, EXCEPTION)
    exceptions_df = apply_exception_filter(_rows(tables, reports, utc_offset_minutes))
    staged_df = _stage_by_report(
        exceptions_df.select(*_LINE, *_LABELS, "kpi_values"), folder
    )
    _export_reports(staged_df, reports, folder, _write_lines)
    return staged_df.drop(*_LABELS)


def trend_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    layout: str = "wide",
    utc_offset_minutes: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the saved trend reports: one row per node and KPI, one column per slot, with values masked by thresholds.

    The ``long`` layout unpivots the slots into rows, for trends that are too wide for a spreadsheet.
    """
    if layout not in ("wide", "long"):
        raise ValueError("layout must be wide or long")
    tables = open_tables(spark, inputs)
    folder = new_report_dir(spark, out_dir, "trend")
    reports = load_reports(tables, TREND)
    selected_df = select_store_rows(
        extend(tables.read("kpi_store"), region=_REGION), reports
    )
    axes_df = materialize(
        _add_local_time_labels(build_time_axes(selected_df), utc_offset_minutes)
    )
    staged_df = _stage_by_report(
        pivot_by_time(
            explode_report_values(mask_trend_values(_rows(tables, reports))), axes_df
        ),
        folder,
    )
    _export_reports(
        staged_df, reports, folder, partial(_write_trend, axes=axes_df, layout=layout)
    )
    return staged_df


def local_time_report_delivery(
    spark: SparkSession,
    inputs: Inputs,
    *,
    utc_offset_minutes: int = 330,
    out_dir: str | None = None,
) -> DataFrame:
    """Export every saved metric, trend and exception report in its own layout and in the recipient's local time."""
    tables = open_tables(spark, inputs)
    folder = new_report_dir(spark, out_dir, "delivery")
    reports = load_reports(tables, METRIC, TREND, EXCEPTION)
    report_df = mask_trend_values(
        apply_exception_filter(_rows(tables, reports, utc_offset_minutes))
    )
    labelled_df = extend(
        report_df,
        local_time=f"IF(frequency = '{Period.DAY.frequency}', NULL, local_time)",
    )
    staged_df = _stage_by_report(
        labelled_df.select(*_LINE, *_LABELS, "kpi_values", "codes"), folder
    )

    def write_report(report: Report, rows: DataFrame, path: str) -> None:
        if report.report_type == TREND:
            axes_df = materialize(
                _add_local_time_labels(build_time_axes(rows), utc_offset_minutes)
            )
            _write_trend(
                report,
                pivot_by_time(explode_report_values(rows), axes_df),
                path,
                axes_df,
            )
        else:
            _write_lines(report, rows, path)

    _export_reports(staged_df, reports, folder, _with_error_logging(write_report))
    return staged_df.drop("codes")


def rag_report(
    spark: SparkSession, inputs: Inputs, *, out_dir: str | None = None
) -> DataFrame:
    """Rate every cell of the saved reports red, amber or green using the first matching colour rule."""
    tables = open_tables(spark, inputs)
    cells_df = assign_cell_colours(_rows(tables, load_reports(tables)))
    return _stage_by_report(cells_df, new_report_dir(spark, out_dir, "rated"))


def report_batch_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    utc_offset_minutes: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all saved reports with KPI columns grouped, and upsert their status and file metadata into the ledger.

    A report that cannot be read or written is recorded as FAILED and does not stop the others.
    """
    tables = open_tables(spark, inputs)
    output_root = resolve_output_dir(spark, out_dir)
    reports = load_reports(tables)
    folder = new_report_dir(spark, output_root, "batch")
    staged_df = _stage_by_report(
        _rows(tables, reports, utc_offset_minutes).select(
            *_LINE, *_LABELS, "kpi_values"
        ),
        folder,
    )

    @_with_error_logging
    def write_report(report: Report, rows: DataFrame, path: str) -> dict:
        positions = report.grouped_positions()
        columns = _kpi_columns(report)
        grouped_columns = [columns[position] for position in positions]
        write_csv(
            rows,
            [*_time_columns(report), ("NODE", "nodename"), *grouped_columns],
            path,
            quote_all=True,
        )
        return {
            "report_id": report.report_id,
            "titles": [report.entries[position].title for position in positions],
            "title_groups": [report.entries[position].group for position in positions],
            "file_path": path,
            "file_size": get_total_bytes(spark, path),
        }

    files_df = create_small_df(
        spark,
        filter(None, _export_reports(staged_df, reports, folder, write_report)),
        _LEDGER,
    )
    counts_df = aggregate(
        staged_df,
        ["report_id"],
        row_count="count(*)",
        node_count="count(DISTINCT nodename)",
    )
    generated_df = extend(
        files_df.join(counts_df, "report_id", "left").fillna(0, counts_df.columns),
        state="'GENERATED'",
    )
    status_df = (
        tables.read("report_configs")
        .join(generated_df, "report_id", "left")
        .fillna("FAILED", ["state"])
    )
    entries_df = status_df.select(
        "report_id", "state", "row_count", "node_count", *files_df.columns[1:]
    )
    ledger = PartitionedTable.like(
        entries_df,
        f"{output_root}/report_ledger",
        {"thousand": "CAST(report_id DIV 1000 AS STRING)"},
    )
    ledger.upsert(entries_df, ["report_id"])
    return ledger.read()
