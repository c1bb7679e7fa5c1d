"""Edge-case tests for the row-level helper functions."""

import math
from datetime import datetime

import pytest

from tallywire.functions.numbers import (
    displayed,
    number,
    round_half_up,
    round_with_tolerance,
)
from tallywire.functions.packed import (
    attribute,
    csv_cells,
    csv_lines,
    parse_json_object,
    unquote_csv_field,
)
from tallywire.functions.periods import (
    Period,
    TimeRange,
    compact_time,
    format_week_range,
)
from tallywire.functions.sql import literal
from tallywire.functions.text import canonical
from tests.support import evaluate


def test_number_parses_only_finite_decimals(spark):
    valid = {" 12 ": 12, "+3": 3, "-4.5": -4.5, "1E2": 100, ".5": 0.5, "5.": 5}
    invalid = [None, "", "NaN", "Infinity", "1,5", "1d", "0x10", "1e999", "7\n", "1 2"]
    assert evaluate(spark, number("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_ties_round_away_from_zero(spark):
    assert evaluate(
        spark, round_half_up("x"), [0.00005, -0.00005, 80.00004, 2.00025], "double"
    ) == [1e-4, -1e-4, 80, 2.0003]


def test_computed_tie_rounds_up_despite_floating_point_error(spark):
    assert (0.0001 + 0.0024) / 2 < 0.00125
    assert evaluate(
        spark, round_with_tolerance("(x + 0.0024D) / 2"), [0.0001], "double"
    ) == [0.0013]


def test_rounding_with_tolerance_is_consistent_across_magnitudes(spark):
    magnitudes = [1.0, 9e8, 2e9, 7e9]
    just_below_ties = [
        math.nextafter(magnitude + 0.00005, 0) for magnitude in magnitudes
    ]
    assert evaluate(spark, round_with_tolerance("x"), just_below_ties, "double") == [
        magnitude + 0.0001 for magnitude in magnitudes
    ]
    assert evaluate(
        spark, round_with_tolerance("x"), [0.0, -3e12, 1e300], "double"
    ) == [0, -3e12, 1e300]


def test_report_cells_have_four_decimals_or_a_dash(spark):
    assert evaluate(spark, displayed("x"), [1e12, 0.33335, None], "double") == [
        "1000000000000.0000",
        "0.3334",
        "-",
    ]


def test_placeholder_names_canonicalize_to_null(spark):
    assert evaluate(
        spark, canonical("x"), [" é1 ", "nulls", " NuLL ", "-", " ", None]
    ) == ["É1", "NULLS", *[None] * 4]


@pytest.mark.parametrize(
    "text",
    ["it's", "back\\slash\\", "${env:HOME}", "'); --", "two\nlines", "\\u0041 %_"],
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert evaluate(spark, literal(text), [""]) == [text]


def test_slot_keys_must_be_valid_timestamps(spark):
    invalid = [
        "202502290000",
        "202412312400",
        "202412312360",
        "20241231234",
        " 202412312345",
        None,
    ]
    assert evaluate(spark, compact_time("x"), ["202402292345"]) == [
        datetime(2024, 2, 29, 23, 45)
    ]
    assert evaluate(spark, compact_time("x"), invalid) == [None] * len(invalid)
    assert evaluate(
        spark, compact_time("x", with_seconds=True), ["20241231235960"]
    ) == [None]


def test_week_keys_and_labels_use_iso_year(spark):
    start = Period.WEEK.start("x")
    labels_expr = f"array({Period.WEEK.key(start)}, {Period.WEEK.label(start)}, {format_week_range(start)})"
    assert evaluate(
        spark, labels_expr, [datetime(2024, 12, 31), datetime(2021, 1, 3)], "timestamp"
    ) == [
        ["2501", "W01-2025", "30 Dec 2024 - 05 Jan 2025"],
        ["2053", "W53-2020", "28 Dec 2020 - 03 Jan 2021"],
    ]


@pytest.mark.parametrize("period", Period)
def test_period_start_matches_between_sql_and_python(spark, period):
    times = [
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
        datetime(1969, 7, 20, 20, 17),
    ]
    assert evaluate(spark, period.start("x"), times, "timestamp") == [
        period.around(time)[0] for time in times
    ]
    assert all(
        period.around(period.around(time)[1])[0] == period.around(time)[1] > time
        for time in times
    )


def test_time_range_expands_to_period_boundaries():
    assert TimeRange.of("2025-01-01T10:20+02:00", "2025-01-01 10:00").whole(
        Period.HOUR
    ) == TimeRange.of("2025-01-01 08:00", "2025-01-01 10:00")


def test_attribute_returns_last_non_null_value(spark):
    packed = ["M1@a##M1@b@c##M1@null", "M10@a##M1", None]
    assert evaluate(spark, attribute("x", "M1"), packed) == ["b@c", None, None]


def test_json_parsing_requires_a_single_complete_object(spark):
    # Synthetic input lines, most of them intentionally malformed.
    valid_json = '{"a": 1}'
    lines = [
        valid_json,
        '{"a": "x"}',
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        '{"a": 1,',
        "[1]",
        "{'a': 1}",
    ]
    parsed = parse_json_object("x", "a bigint")
    assert evaluate(
        spark, f"IF({parsed} IS NULL, 'broken', string({parsed}.a))", lines
    ) == ["1", None, *["broken"] * 6]


def test_csv_handles_quoted_delimiters_and_newlines_and_isolates_unclosed_quote(spark):
    # Synthetic file whose third record is truncated inside a quoted field.
    content = '\N{BYTE ORDER MARK}a,"b,""c""",\r\n"x\ny",,z\n\n"cut\n"d, e",f'.encode()
    fields_expr = f"transform({csv_lines('x', ',')}, line -> transform({csv_cells('line', ',')}, cell -> {unquote_csv_field('cell')}))"
    expected = [["a", 'b,"c"', ""], ["x\ny", "", "z"], ['"cut'], ["d, e", "f"]]
    assert evaluate(spark, fields_expr, [content], "binary") == [expected]


def test_csv_handles_wide_records_and_long_fields(spark):
    content = ",".join(['"' + 'a""' * 20_000 + '"', *map(str, range(20_000))]).encode()
    fields_expr = csv_cells(f"{csv_lines('x', ',')}[0]", ",")
    assert evaluate(spark, f"size({fields_expr})", [content], "binary") == [20_001]
