"""From the text cells of lake rows to the readings of counters.

A row gives a reading of each numeric counter of its category whose gates it passes and whose cell
holds a number. Junk is no reading, never a zero. A row that lists its readings by counter gives just those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywire.frames import extend, filter_with_barrier
from tallywire.functions.numbers import NULL_DOUBLE, number
from tallywire.functions.sql import all_of, any_of, literal, is_in
from tallywire.functions.text import NULL_STRING
from tallywire.operators.lanes import Lane, LaneLayout
from tallywire.sources.counters import Counter, CounterCatalog
from tallywire.sources.lake import cell_numbers
from tallywire.sources.schemas import BY_COUNTER_COLUMN


def _counter_filter_condition(counter: Counter, cells: Sequence[int]) -> str:
    return all_of(
        (
            is_in(f"c{gate.sequence_no}", gate.allowed)
            if gate.sequence_no in cells
            else "FALSE"
        )
        for gate in counter.gates
    )


def _stored(counters: CounterCatalog, cells: Sequence[int]) -> CounterCatalog:
    return counters.numeric().where(lambda counter: counter.sequence_no in cells)


def _select_reading_source(rows: DataFrame, from_cells: str, from_list: str) -> str:
    return (
        f"IF({BY_COUNTER_COLUMN} IS NULL, {from_cells}, {from_list})"
        if BY_COUNTER_COLUMN in rows.columns
        else from_cells
    )


def filter_rows_with_readings(rows: DataFrame, catalog: CounterCatalog) -> DataFrame:
    """The rows that give a reading of at least one of the counters."""
    cells = cell_numbers(rows)
    categories: dict[tuple[int, str], set[str | None]] = {}
    for counter in _stored(catalog, cells):
        categories.setdefault(
            (counter.sequence_no, _counter_filter_condition(counter, cells)), set()
        ).add(counter.category)
    has_reading = any_of(
        f"{is_in('_category', names)} AND {gates} AND {number(f'c{cell}')} IS NOT NULL"
        for (cell, gates), names in sorted(categories.items())
    )
    known = ", ".join(literal(counter.counter_id) for counter in catalog.numeric())
    has_reading = _select_reading_source(
        rows,
        has_reading,
        f"arrays_overlap(map_keys({BY_COUNTER_COLUMN}), array({known}))",
    )
    return filter_with_barrier(
        extend(rows, _category="upper(category)"), has_reading
    ).drop("_category")


def counter_columns(rows: DataFrame, counters: CounterCatalog) -> DataFrame:
    """Replace the cells by one double column per counter, null where the row gives no reading of it."""
    cells = cell_numbers(rows)
    stored = _stored(counters, cells)
    numbers = {
        f"_number_{counter.sequence_no}": number(f"c{counter.sequence_no}")
        for counter in stored
    }
    columns = dict.fromkeys((counter.column for counter in counters), NULL_DOUBLE)
    for counter in stored:
        applies = f"_category = {literal(counter.category)} AND {_counter_filter_condition(counter, cells)}"
        columns[counter.column] = f"IF({applies}, _number_{counter.sequence_no}, NULL)"
    for counter in counters.numeric():
        listed = f"{BY_COUNTER_COLUMN}[{literal(counter.counter_id)}]"
        columns[counter.column] = _select_reading_source(
            rows, columns[counter.column], listed
        )
    parsed = extend(rows, _category="upper(category)", **numbers)
    return extend(parsed, **columns).drop(
        "_category", *numbers, *(f"c{cell}" for cell in cells)
    )


def counter_lanes(rows: DataFrame, lanes: LaneLayout) -> DataFrame:
    """Add each lane's ``value``, null where the row gives no reading of its counter."""
    cells = cell_numbers(rows)

    def cell(counter: Counter) -> str:
        stored = counter.sequence_no in cells
        return (
            f"IF({_counter_filter_condition(counter, cells)}, c{counter.sequence_no}, NULL)"
            if stored
            else NULL_STRING
        )

    def value(lane: Lane) -> str:
        return _select_reading_source(
            rows, number(lane["text"]), f"{BY_COUNTER_COLUMN}[{lane.counter_id}]"
        )

    texts = extend(
        extend(rows, category="upper(category)"),
        **lanes.each(text=lambda lane: lane.pick(cell, NULL_STRING)),
    )
    return extend(texts, **lanes.each(value=value))
