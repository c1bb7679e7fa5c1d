"""Write report files. Each run uses its own directory, so published reports are immutable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywire.functions.numbers import displayed
from tallywire.functions.sql import identifier
from tallywire.functions.text import DASH
from tallywire.session import materialize, resolve_output_dir, generate_run_name

# Keep files small enough to open easily in a spreadsheet.
ROWS_PER_FILE = 50_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": DASH,
    "timestampFormat": "yyyy-MM-dd HH:mm",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def new_report_dir(spark: SparkSession, out_dir: str | None, report_type: str) -> str:
    """Return a new directory path for one run of the given report type."""
    return f"{resolve_output_dir(spark, out_dir)}/reports/{report_type}/{generate_run_name()}"


def write_csv(
    rows: DataFrame,
    columns: Sequence[tuple[str, str]],
    path: str,
    quote_all: bool = False,
) -> None:
    """Write ``(header, expression)`` columns as CSV. Every file has a header, and empty input still produces one file."""
    headers, expressions = zip(*columns, strict=True)
    rows.selectExpr(*expressions).toDF(*headers).write.options(
        quoteAll=quote_all, **_CSV_OPTIONS
    ).csv(path)


def export_report(
    report_df: DataFrame, out_dir: str | None, report_type: str
) -> DataFrame:
    """Export a report as CSV with four decimal places and dashes for nulls, and return it unformatted."""
    report_df = materialize(report_df)
    column_exprs = {name: identifier(name) for name in report_df.columns}
    column_exprs |= {
        name: displayed(column_exprs[name])
        for name, dtype in report_df.dtypes
        if dtype == "double"
    }
    write_csv(
        report_df,
        list(column_exprs.items()),
        new_report_dir(report_df.sparkSession, out_dir, report_type),
    )
    return report_df
