"""Read and parse the landing files that collectors write under ``VENDOR/yyyyMMdd/HHmm/``.

Every parser returns the same columns as :func:`tallywire.sources.polls.explode_sample_fields`.
A file's ``arrived_at`` is the time slot of its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, extend, extend_with_barrier, project
from tallywire.functions.packed import csv_cells, csv_lines, unquote_csv_field
from tallywire.functions.periods import TimeRange, compact_time
from tallywire.functions.sql import literal
from tallywire.functions.text import canonical, normalize_text
from tallywire.sources.archives import extract_archive_lines
from tallywire.sources.polls import (
    SAMPLE_HEADER_COLUMNS,
    explode_sample_fields,
    samples,
)

IS_CSV = "endswith(file_path, '.csv')"
FOLDER_SLOT = compact_time(
    f"replace(regexp_extract(file_path, {literal(r'(?:^|/)([0-9]{8}/[0-9]{4})/[^/]*\z')}, 1), '/')"
)

# Optical vendor export: one value per line, with columns at these indexes.
PIPE_VENDOR = "MAPLE"
PIPE_CATEGORY = "ODU OTU PERFORMANCE"
PIPE_CELLS = {"field": 2, "node": 5, "port": 6, "time": 7, "text": 8}
MULTIPLEX_PORT_MARKER = "OM-"

# Radio vendor export: one column per counter after the time column. The category comes from the file name.
WIDE_VENDOR = "ROWAN"
WIDE_COLUMNS = {"node": "Node IP", "object": "Object Name", "time": "End Time"}
WIDE_FILE_NAME_PATTERN = r"PMReport_(.*?)_\d{2}_\d{2}_\d{4}_\d{2}_\d{2}_\d{2}"
WIDE_DEFAULT_CATEGORY = "N/A"
AFTER_WEEKDAY_PATTERN = "^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.*)"
TEXT_TIMESTAMP_FORMAT = "MMM dd HH:mm:ss 'UTC' yyyy"

# How far a sample timestamp may be ahead of its folder slot: collectors name files by start time, and clocks drift.
EARLY_SECONDS = 3600

_LINES_PER_CHUNK = 4096
_FIELD_COLUMNS = (*SAMPLE_HEADER_COLUMNS, "field_no", "field", "text")


def read_landing_folder(
    spark: SparkSession, folder: str, file_pattern: str = "*"
) -> DataFrame:
    """Recursively read the files in a folder as a ``landing_files`` table.

    File content is read only if the column is selected, and only for files that pass any path or vendor filters.
    """
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=file_pattern,
    )
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return project(
        files_df,
        file_path=path_expr,
        vendor=f"try_element_at(split({path_expr}, '/'), -4)",
        modified_at="modificationTime",
        content="content",
    )


def filter_files_by_folder_slot(
    files_df: DataFrame, slot_range: TimeRange
) -> DataFrame:
    """Return the files whose folder slot is in the range. Files without a slot match only if the range has no end."""
    return files_df.where(
        f"coalesce({slot_range.contains(FOLDER_SLOT)}, {literal(slot_range.end is None)})"
    )


def filter_files_by_sample_time(
    files_df: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Return the files that may contain samples in the range. Late-arriving files can be in any later folder."""
    return filter_files_by_folder_slot(
        files_df, TimeRange(time_range.with_history(EARLY_SECONDS).start)
    )


def parse_archive_fields(decompressed_df: DataFrame) -> DataFrame:
    """Parse the JSON lines in decompressed zip archives into one row per field."""
    return explode_sample_fields(
        extend(samples(extract_archive_lines(decompressed_df)), arrived_at=FOLDER_SLOT)
    ).select(*_FIELD_COLUMNS)


def parse_pipe_fields(files_df: DataFrame, vendor: str = PIPE_VENDOR) -> DataFrame:
    """Parse pipe-delimited exports into one row per field.

    Lines with too few columns, or without a field name, node, port or valid timestamp, are skipped.
    """
    records_df = _split_csv_records(_read_csv_files(files_df, vendor, "|"), "|").where(
        f"size(cells) > {max(PIPE_CELLS.values())}"
    )
    extracted_df = project(
        records_df,
        "arrived_at",
        **{
            f"_{name}": unquote_csv_field(f"cells[{index}]")
            for name, index in PIPE_CELLS.items()
        },
    )
    port_expr = f"IF(contains(_port, '{MULTIPLEX_PORT_MARKER}'), regexp_replace(_port, {literal(r'-[^-]*\z')}, ''), _port)"
    valid_df = extend_with_barrier(
        extend(
            extracted_df,
            _field=_strip_parentheses("_field"),
            _node=_strip_parentheses("_node"),
            _port=_strip_parentheses(port_expr),
        ),
        field=canonical("_field"),
        host=canonical("_node"),
        entity=f"concat({canonical('_node')}, '_', {canonical('_port')})",
        sample_ts=f"coalesce({compact_time('_time')}, {compact_time('_time', with_seconds=True)})",
    ).where("field IS NOT NULL AND entity IS NOT NULL AND sample_ts IS NOT NULL")
    return extend(
        valid_df, category=literal(PIPE_CATEGORY), field_no="0", text="_text"
    ).select(*_FIELD_COLUMNS)


def parse_wide_fields(files_df: DataFrame, vendor: str = WIDE_VENDOR) -> DataFrame:
    """Unpivot wide-format exports into one row per field, using each file's own header.

    Lines with fewer columns than the header are skipped.
    """
    file_name = "substring_index(file_path, '/', -1)"
    pattern = literal(WIDE_FILE_NAME_PATTERN)
    with_header_df = extend_with_barrier(
        _read_csv_files(files_df, vendor, ","),
        header=f"transform({csv_cells('get(lines, 0)', ',')}, title -> {unquote_csv_field('title')})",
        category=f"IF({file_name} RLIKE {pattern}, upper(regexp_extract({file_name}, {pattern}, 1)), '{WIDE_DEFAULT_CATEGORY}')",
    )
    with_indexes_df = extend(
        with_header_df,
        names=f"transform(header, title -> {normalize_text('title')})",
        **{
            f"{role}_at": f"CAST(array_position(header, '{column}') - 1 AS INT)"
            for role, column in WIDE_COLUMNS.items()
        },
    )
    records_df = _split_csv_records(with_indexes_df, ",").where(
        "size(cells) >= size(names)"
    )
    extracted_df = extend(
        records_df,
        **{
            f"_{role}": unquote_csv_field(f"get(cells, {role}_at)")
            for role in WIDE_COLUMNS
        },
    )
    text_timestamp_expr = f"try_to_timestamp(regexp_extract(_time, '{AFTER_WEEKDAY_PATTERN}', 1), {literal(TEXT_TIMESTAMP_FORMAT)})"
    valid_df = extend_with_barrier(
        extracted_df,
        host=canonical("_node"),
        entity=f"concat({canonical('_node')}, '_', {canonical('_object')})",
        sample_ts=f"coalesce({compact_time('_time', with_seconds=True)}, {text_timestamp_expr})",
    ).where("entity IS NOT NULL AND sample_ts IS NOT NULL")
    counters_df = valid_df.selectExpr("*", "posexplode(names) AS (at, field)").where(
        "at > time_at"
    )
    return extend(
        counters_df, field_no="at - time_at - 1", text=unquote_csv_field("cells[at]")
    ).select(*_FIELD_COLUMNS)


def landed_fields(files_df: DataFrame, decompressed_df: DataFrame) -> DataFrame:
    """Union the parsed fields of the decompressed archives and all files with a supported vendor and extension."""
    return (
        parse_archive_fields(decompressed_df)
        .unionByName(parse_pipe_fields(files_df))
        .unionByName(parse_wide_fields(files_df))
    )


def count_raw_files(files_df: DataFrame, decompressed_df: DataFrame) -> DataFrame:
    """Count archive entries and CSV files as ``raw_file_count`` per ``vendor`` and folder slot (``audit_time``)."""
    csv_counts_df = project(
        files_df, "file_path", "vendor", entries=f"IF({IS_CSV}, 1L, 0L)"
    )
    all_counts_df = csv_counts_df.union(
        decompressed_df.where("entries > 0").select(*csv_counts_df.columns)
    )
    with_slot_df = extend(all_counts_df, audit_time=FOLDER_SLOT).where(
        "audit_time IS NOT NULL"
    )
    return aggregate(
        with_slot_df, ["vendor", "audit_time"], raw_file_count="sum(entries)"
    )


def _read_csv_files(files_df: DataFrame, vendor: str, separator: str) -> DataFrame:
    """Select a vendor's CSV files and split their content into ``lines``."""
    csv_files_df = files_df.where(f"vendor = {literal(vendor)} AND {IS_CSV}")
    return extend_with_barrier(
        csv_files_df, arrived_at=FOLDER_SLOT, lines=csv_lines("content", separator)
    )


def _split_csv_records(csv_files_df: DataFrame, separator: str) -> DataFrame:
    """Explode the lines after the header and split each into ``cells``.

    Lines are repartitioned in chunks so that a very large file does not cause a straggler task.
    """
    lines_df = csv_files_df.selectExpr(
        "* EXCEPT (content, lines)", "posexplode(lines) AS (line_no, line)"
    ).where("line_no > 0")
    repartitioned_df = extend(
        lines_df, run=f"line_no DIV {_LINES_PER_CHUNK}"
    ).repartition("file_path", "run")
    return extend_with_barrier(repartitioned_df, cells=csv_cells("line", separator))


def _strip_parentheses(expr: str) -> str:
    return f"replace(replace({expr}, '('), ')')"
