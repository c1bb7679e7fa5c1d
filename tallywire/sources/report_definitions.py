"""Saved report definitions: filters, KPI columns, thresholds and colours."""

from __future__ import annotations

import logging
import math
import re
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallywire.frames import project
from tallywire.functions.numbers import parse_number
from tallywire.functions.periods import Period
from tallywire.functions.sql import is_in
from tallywire.session import collect_bounded, create_small_df
from tallywire.sources.configuration import with_parsed_settings
from tallywire.sources.schemas import FEED_KEY, SCOPE_KEY, string_columns_ddl
from tallywire.sources.tables import Tables

log = logging.getLogger(__name__)

METRIC = "METRIC"
TREND = "TREND"
EXCEPTION = "EXCEPTION"

DATE_FORMAT = "yyyy-MM-dd HH:mm"
DEFAULT_TITLE = "N/A"
DEFAULT_GROUP = "OTHER"

# Maps the condition names used in colour rules to comparison operators.
COLOUR_COMPARISONS = {
    "equals": "=",
    "notEquals": "!=",
    "gt": ">",
    "gte": ">=",
    "lt": "<",
    "lte": "<=",
}

_SETTINGS_SCHEMA = """
    frequency array<string>, fromDate string, toDate string, geography_l1 array<string>,
    kpi array<struct<
        kpicode string, kpiName string, headerName string, kpigroup string,
        Threshold string, threshold_conditions string, logical_conditions string,
        colorInputRangeConfig array<struct<
            selectedCondition string, inputFilter string, selectedHexColor string,
            inputRange array<struct<inputFrom string, inputTo string, selectedHexColor string>>>>>>"""

_BANDS_TYPE = (
    "array<struct<low double, high double, inside boolean, entry int, colour string>>"
)
_REPORT_SCHEMA = f"""
    report_id bigint, {string_columns_ddl("report_type", *SCOPE_KEY)},
    first_time timestamp, last_time timestamp, regions array<string>,
    codes array<string>, conditions {_BANDS_TYPE}, alternatives array<{_BANDS_TYPE}>, colours array<{_BANDS_TYPE}>"""


@dataclass(frozen=True)
class Band:
    """A threshold or colour rule that tests whether a report ``entry``'s value is inside or outside a closed range.

    Representing rules as data lets a single join cover all reports, so the query plan does not grow with them.
    """

    low: float = -math.inf
    high: float = math.inf
    inside: bool = True
    entry: int = 0
    colour: str | None = None

    @classmethod
    def between(cls, low: str | None, high: str | None) -> Band:
        """Build a band from ``low`` to ``high`` inclusive. The band is empty unless both bounds are numeric."""
        bounds = parse_number(low), parse_number(high)
        return EMPTY_BAND if None in bounds else cls(*bounds)

    @classmethod
    def compared(cls, operator: str | None, operand: str | None) -> Band:
        """Build a band from a comparison. The band is empty for an unknown operator or a non-numeric operand."""
        threshold = parse_number(operand)
        if threshold is None:
            return EMPTY_BAND
        return {
            "=": cls(threshold, threshold),
            "==": cls(threshold, threshold),
            "!=": cls(threshold, threshold, inside=False),
            ">": cls(low=math.nextafter(threshold, math.inf)),
            ">=": cls(low=threshold),
            "<": cls(high=math.nextafter(threshold, -math.inf)),
            "<=": cls(high=threshold),
        }.get(operator, EMPTY_BAND)

    @classmethod
    def parse(cls, condition: str | None) -> Band:
        """A threshold such as ``>= 5`` or ``Between#1to9``. Anything else never holds."""
        if range_match := re.fullmatch(" *Between *#(.*?)to(.*)", condition or ""):
            return cls.between(*range_match.groups())
        comparison_match = re.fullmatch(" *([<>=!]+)(.*)", condition or "")
        return (
            cls.compared(*comparison_match.groups()) if comparison_match else EMPTY_BAND
        )


EMPTY_BAND = Band(inside=False)


def in_band(value: str, band: str) -> str:
    """Build a SQL predicate that tests a value against a :class:`Band` struct. A null value yields null."""
    return f"(({value} >= {band}.low AND {value} <= {band}.high) = {band}.inside)"


@dataclass(frozen=True)
class ReportEntry:
    """One KPI column of a report. If ``or_next`` is set, its condition is combined with the next one using OR."""

    code: str | None
    title: str = DEFAULT_TITLE
    group: str = DEFAULT_GROUP
    condition: Band | None = None
    or_next: bool = False
    colours: tuple[Band, ...] = ()

    @classmethod
    def from_row(cls, row: Row | None, position: int) -> ReportEntry:
        """Parse an item of a configuration's ``kpi`` list."""
        if row is None:
            return cls(None)
        header, name, group = (
            (text or "").strip(" ")
            for text in (row.headerName, row.kpiName, row.kpigroup)
        )
        condition = replace(Band.parse(row.threshold_conditions), entry=position)
        colour_bands = (
            band
            for rule in filter(None, row.colorInputRangeConfig or ())
            for band in _parse_colour_bands(rule)
        )
        return cls(
            code=row.kpicode,
            title=header or name or DEFAULT_TITLE,
            group=group or DEFAULT_GROUP,
            condition=condition if row.Threshold == "true" else None,
            or_next=(row.logical_conditions or "").upper() == "OR",
            colours=tuple(band for band in colour_bands if band.colour is not None),
        )


def _parse_colour_bands(rule: Row) -> list[Band]:
    if rule.selectedCondition == "inRange":
        range_rows = filter(None, rule.inputRange or ())
        return [
            replace(
                Band.between(row.inputFrom, row.inputTo), colour=row.selectedHexColor
            )
            for row in range_rows
        ]
    band = Band.compared(
        COLOUR_COMPARISONS.get(rule.selectedCondition), rule.inputFilter
    )
    return [replace(band, colour=rule.selectedHexColor)]


@dataclass(frozen=True)
class Report:
    """A parsed report definition. Time bounds are inclusive; ``regions`` are upper-cased, and an empty list means all."""

    report_id: int
    report_type: str | None
    domain: str | None
    vendor: str | None
    technology: str | None
    datalevel: str | None
    frequency: str
    first_time: datetime
    last_time: datetime
    regions: list[str]
    entries: list[ReportEntry]

    def alternatives(self) -> list[list[Band]]:
        """Return the conditions in disjunctive normal form (an OR of AND groups). AND takes precedence over OR."""
        and_groups: list[list[Band]] = [[]]
        start_new_group = False
        for entry in self.entries:
            if entry.condition:
                if start_new_group:
                    and_groups.append([])
                and_groups[-1].append(entry.condition)
                start_new_group = entry.or_next
        return and_groups

    def grouped_positions(self) -> list[int]:
        """Return the entry positions sorted by group, with groups in order of first appearance."""
        groups = [entry.group for entry in self.entries]
        return sorted(
            range(len(groups)), key=lambda position: groups.index(groups[position])
        )


def load_reports(tables: Tables, *report_types: str) -> list[Report]:
    """Load report definitions, optionally filtered by type. Invalid configurations are logged and skipped."""
    configs_df = tables.read("report_configs")
    if report_types:
        configs_df = configs_df.where(is_in("report_type", report_types))
    parsed_df = project(
        with_parsed_settings(configs_df, _SETTINGS_SCHEMA),
        *("report_id", "report_type", *FEED_KEY, "datalevel"),
        frequency=f"coalesce(upper(get(settings.frequency, 0)), '{Period.QUARTER_HOUR.frequency}')",
        first_time=f"unix_seconds(try_to_timestamp(settings.fromDate, '{DATE_FORMAT}'))",
        last_time=f"unix_seconds(try_to_timestamp(settings.toDate, '{DATE_FORMAT}'))",
        regions="transform(coalesce(settings.geography_l1, array()), region -> upper(region))",
        entries="settings.kpi",
    )
    reports = []
    for row in sorted(
        collect_bounded(parsed_df, "reports"), key=lambda row: row.report_id
    ):
        if None in (row.first_time, row.last_time, row.entries):
            log.warning(
                "skipping report %s: its configuration is not readable", row.report_id
            )
            continue
        time_bounds = {
            column: datetime.fromtimestamp(row[column], UTC)
            for column in ("first_time", "last_time")
        }
        entries = [
            ReportEntry.from_row(item, position)
            for position, item in enumerate(row.entries)
        ]
        reports.append(Report(**row.asDict() | time_bounds | {"entries": entries}))
    return reports


def create_reports_df(spark: SparkSession, reports: list[Report]) -> DataFrame:
    """Create a DataFrame of the reports with a broadcast hint. The report count is bounded at load time."""
    records = (
        vars(report)
        | {
            "codes": [entry.code for entry in report.entries],
            "conditions": [
                asdict(entry.condition) for entry in report.entries if entry.condition
            ],
            "alternatives": [
                [asdict(band) for band in bands] for bands in report.alternatives()
            ],
            "colours": [
                [asdict(band) for band in entry.colours] for entry in report.entries
            ],
        }
        for report in reports
    )
    return F.broadcast(create_small_df(spark, records, _REPORT_SCHEMA))
