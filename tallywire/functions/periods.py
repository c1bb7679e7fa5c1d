"""Time slots, calendar periods and time ranges. All are in UTC and identified by their start time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from enum import Enum

from tallywire.functions.sql import all_of, choose, literal

_REFERENCE_MONDAY = datetime(2001, 1, 1)


class Period(Enum):
    """A time granularity, with its ``frequency`` name for reports and stores and its ``job_type`` name."""

    FIVE_MINUTES = ("5 MIN", "FIVEMIN", 300)
    QUARTER_HOUR = ("15 MIN", "QUARTERLY", 900)
    HOUR = ("PERHOUR", "HOURLY", 3600)
    DAY = ("PERDAY", "DAILY", 86400)
    WEEK = ("PERWEEK", "WEEKLY", None)
    MONTH = ("PERMONTH", "MONTHLY", None)
    YEAR = ("PERYEAR", "YEARLY", None)

    def __init__(self, frequency: str, job_type: str, seconds: int | None) -> None:
        self.frequency = frequency
        self.job_type = job_type
        self.seconds = seconds

    @classmethod
    def named(cls, name: str) -> Period:
        """Look up a period by frequency or job type, ignoring case."""
        for period in cls:
            if name.upper() in (period.frequency, period.job_type):
                return period
        raise ValueError(
            f"unknown frequency {name!r}; use one of {[period.frequency for period in cls]}"
        )

    def start(self, ts: str) -> str:
        """Truncate a timestamp to the start of its period. Weeks start on Monday."""
        return (
            slot_start(ts, self.seconds)
            if self.seconds
            else f"date_trunc('{self.name}', {ts})"
        )

    def around(self, ts: datetime) -> tuple[datetime, datetime]:
        """Return the start and exclusive end of the period containing ``ts``."""
        if self is Period.YEAR:
            return datetime(ts.year, 1, 1), datetime(ts.year + 1, 1, 1)
        if self is Period.MONTH:
            return datetime(ts.year, ts.month, 1), datetime(
                ts.year + ts.month // 12, ts.month % 12 + 1, 1
            )
        duration = (
            timedelta(seconds=self.seconds) if self.seconds else timedelta(weeks=1)
        )
        start = ts - (ts - _REFERENCE_MONDAY) % duration
        return start, start + duration

    def key(self, start: str) -> str:
        """Format the compact period key used in row keys and store tables. Weeks use the ISO week-based year."""
        if self is Period.WEEK:
            return f"format_string('%02d%02d', {_iso_year(start)} % 100, weekofyear({start}))"
        patterns = {
            Period.HOUR: "yyMMddHH",
            Period.DAY: "yyMMdd",
            Period.MONTH: "yyMM",
            Period.YEAR: "yy",
        }
        return f"date_format({start}, '{patterns.get(self, 'yyMMddHHmm')}')"

    def label(self, start: str) -> str:
        """Format the period label used in reports, such as ``W01-2025`` or ``Dec-2024``."""
        if self is Period.WEEK:
            return f"format_string('W%02d-%d', weekofyear({start}), {_iso_year(start)})"
        patterns = {
            Period.DAY: "dd/MM/yyyy",
            Period.MONTH: "MMM-yyyy",
            Period.YEAR: "yyyy",
        }
        return f"date_format({start}, '{patterns.get(self, 'dd/MM/yyyy HH:mm')}')"


SLOT_SECONDS = {period.frequency: period.seconds for period in Period if period.seconds}


def _iso_year(ts: str) -> str:
    return f"extract(YEAROFWEEK FROM {ts})"


def format_week_range(monday: str) -> str:
    """A week spelled out, such as ``30 Dec 2024 - 05 Jan 2025``."""
    return f"concat(date_format({monday}, 'dd MMM yyyy'), ' - ', date_format(date_add({monday}, 6), 'dd MMM yyyy'))"


def slot_start(ts: str, seconds: int | str) -> str:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    return (
        f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), {seconds}))"
    )


def slot_seconds(frequency: str) -> str:
    """Map a frequency to its slot duration in seconds. Unknown frequencies default to 15 minutes."""
    durations = {name: str(seconds) for name, seconds in SLOT_SECONDS.items()}
    return choose(frequency, durations, otherwise=str(Period.QUARTER_HOUR.seconds))


def add_seconds(ts: str, seconds: int | str) -> str:
    """Add ``seconds`` to a timestamp."""
    return f"timestamp_micros(unix_micros({ts}) + ({seconds}) * 1000000L)"


def compact_time(text: str, with_seconds: bool = False) -> str:
    """Parse a ``yyyyMMddHHmm`` or ``yyyyMMddHHmmss`` string as a timestamp, or null if invalid.

    Extracting substrings is more than twice as fast as using a date parser.
    """
    pattern = literal(r"^[0-9]{12}[0-5][0-9]\z" if with_seconds else r"^[0-9]{12}\z")
    parts = [
        f"int(left({text}, 4))",
        *(f"int(substring({text}, {start}, 2))" for start in (5, 7, 9, 11)),
    ]
    seconds = f"int(substring({text}, 13))" if with_seconds else "0"
    return f"IF({text} RLIKE {pattern}, try_make_timestamp({', '.join(parts)}, {seconds}), NULL)"


def slot_key(ts: str) -> str:
    """Format a timestamp as the slot key stored in the data lake."""
    return f"date_format({ts}, 'yyyyMMddHHmm')"


def date_key(ts: str) -> str:
    """Format a timestamp as a date partition value."""
    return f"date_format({ts}, 'yyyyMMdd')"


def hour_key(ts: str) -> str:
    """Format a timestamp as an hour partition value."""
    return f"date_format({ts}, 'yyyyMMddHH')"


def slot_partition_columns(slot: str) -> dict[str, str]:
    """Return the date and time partition column expressions for a slot."""
    return {"slot_date": date_key(slot), "slot_time": f"date_format({slot}, 'HHmm')"}


def parse_utc_time(ts: str | datetime) -> datetime:
    """Convert an ISO date or timestamp to a naive UTC datetime. Values without an offset are assumed to be UTC."""
    parsed = datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[start, end)``. Either side may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of(
        cls,
        start: str | datetime | None,
        end: str | datetime | None,
        slot: str | None = None,
    ) -> TimeRange:
        """Build a range from two ISO timestamps or, if ``slot`` is given, one matching only that slot start."""
        if slot:
            return cls(
                parse_utc_time(slot), parse_utc_time(slot) + timedelta.resolution
            )
        return cls(
            parse_utc_time(start) if start else None,
            parse_utc_time(end) if end else None,
        )

    def whole(self, *periods: Period) -> TimeRange:
        """Expand the range to the boundaries of each given period, so none is computed from partial data."""
        return TimeRange(
            self.start and min(period.around(self.start)[0] for period in periods),
            self.end
            and max(
                period.around(self.end - timedelta.resolution)[1] for period in periods
            ),
        )

    def with_history(self, seconds: int) -> TimeRange:
        """Extend the range back by ``seconds`` to include the history needed for deltas and lookbacks."""
        if self.start is None or seconds > (self.start - datetime.min).total_seconds():
            return TimeRange(None, self.end)
        return TimeRange(self.start - timedelta(seconds=seconds), self.end)

    def contains(self, ts: str) -> str:
        """Build a predicate that tests whether a timestamp is in the range."""
        return all_of(f"{ts} {op} {literal(bound)}" for op, bound in self._bounds())

    def contains_key(self, key: str) -> str:
        """Build the :meth:`contains` predicate on a slot key string, enabling data skipping in file scans."""
        return all_of(
            f"{key} {op} '{bound:%Y%m%d%H%M}'" for op, bound in self._bounds()
        )

    def contains_folders(self) -> str:
        """Build the :meth:`contains` predicate on :func:`slot_partition_columns`, enabling partition pruning."""
        return self.contains_key("concat(slot_date, slot_time)")

    def _bounds(self) -> list[tuple[str, datetime]]:
        return [
            (op, bound) for op, bound in ((">=", self.start), ("<", self.end)) if bound
        ]


ALL_TIME = TimeRange()
