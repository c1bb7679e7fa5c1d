"""The counter catalog, which maps fields and lake cells to counters and defines their aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Row

from tallywire.frames import extend
from tallywire.functions.aggregation import Aggregation
from tallywire.session import collect_bounded
from tallywire.sources.tables import Tables

# A subcategory whose allowed values contain this keyword requests a breakdown and applies no filter.
UNRESTRICTED = "Individual"


@dataclass(frozen=True)
class CounterFilter:
    """Restricts a counter to lake rows where cell ``sequence_no`` contains one of the allowed values."""

    sequence_no: int
    allowed: tuple[str, ...]


@dataclass(frozen=True)
class Counter:
    """A catalog entry, with ``category`` and ``field`` in uppercase.

    ``column`` is the counter's column name in wide DataFrames. It is derived only from the ID, hex-encoded
    to support any character, so stored columns remain valid when the catalog changes.
    """

    counter_id: str
    column: str
    category: str | None
    field: str | None
    sequence_no: int | None
    node_aggregation: Aggregation
    time_aggregation: Aggregation
    cumulative: bool
    attribute: bool
    gates: tuple[CounterFilter, ...]

    @classmethod
    def from_row(cls, row: Row) -> Counter:
        """Parse a catalog row. A counter with subcategories exists only in the lake, so it has no source field."""
        return cls(
            counter_id=row.counter_id,
            column=f"_counter_{row.counter_id.encode().hex()}_",
            category=row.category,
            field=None if row.subcategories else row.counter_name,
            sequence_no=row.sequence_no,
            node_aggregation=Aggregation.named(row.node_aggregation),
            time_aggregation=Aggregation.named(row.time_aggregation),
            cumulative=bool(row.is_delta) and not row.is_attribute,
            attribute=bool(row.is_attribute),
            gates=tuple(
                CounterFilter(
                    subcategory.sequence_no, tuple(subcategory.allowed.split(","))
                )
                for subcategory in row.subcategories or ()
                if subcategory
                and None not in tuple(subcategory)
                and UNRESTRICTED not in subcategory.allowed
            ),
        )


class CounterCatalog:
    """The full counter catalog or a subset of it, indexed by counter ID."""

    def __init__(self, counters: Iterable[Counter]) -> None:
        self._by_id = {counter.counter_id: counter for counter in counters}

    @classmethod
    def load(cls, tables: Tables) -> CounterCatalog:
        """Load the full catalog."""
        catalog_df = extend(
            tables.read("counter_catalog"),
            category="upper(category)",
            counter_name="upper(counter_name)",
        )
        rows = sorted(
            collect_bounded(catalog_df, "counters"), key=lambda row: row.counter_id
        )
        return cls(map(Counter.from_row, rows))

    def __iter__(self) -> Iterator[Counter]:
        return iter(self._by_id.values())

    def where(self, predicate: Callable[[Counter], bool]) -> CounterCatalog:
        """Return the counters that match the predicate."""
        return CounterCatalog(filter(predicate, self))

    def numeric(self) -> CounterCatalog:
        """Exclude attribute counters, which describe a row and are never aggregated."""
        return self.where(lambda counter: not counter.attribute)

    def only(self, counter_ids: Iterable[str]) -> CounterCatalog:
        """Return the numeric counters with the given IDs."""
        requested_ids = set(counter_ids)
        return self.numeric().where(lambda counter: counter.counter_id in requested_ids)

    def cells(self) -> set[int]:
        """Return the sequence numbers of the lake cells used by these counters or their filters."""
        sequence_numbers = {
            item.sequence_no for counter in self for item in (counter, *counter.gates)
        }
        return {cell for cell in sequence_numbers if cell is not None and cell > 0}

    def columns(self) -> list[str]:
        """Return the counters' column names in wide DataFrames."""
        return [counter.column for counter in self]

    def column(self, counter_id: str) -> str | None:
        """Return the counter's column name in wide DataFrames, or None if it is not in this catalog."""
        return self._by_id[counter_id].column if counter_id in self._by_id else None
