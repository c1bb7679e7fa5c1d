"""Evaluate the KPI catalog on wide-format rows with one column per counter."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from tallywire.frames import extend
from tallywire.functions.formula_sql import formula_to_sql
from tallywire.functions.formula_syntax import (
    Attribute,
    CounterValue,
    LaggedKpi,
    KpiValue,
    Operand,
    operands,
)
from tallywire.functions.numbers import NULL_DOUBLE
from tallywire.functions.packed import attribute_map
from tallywire.functions.periods import Period
from tallywire.functions.sql import literal, map_without_nulls
from tallywire.operators.lookback import LookbackAggregate, look_back
from tallywire.sources.counters import CounterCatalog
from tallywire.sources.formulas import FormulaCatalog


class KpiCalculator:
    """Evaluates selected KPIs (all by default), resolving the formulas and ``counters`` they depend on.

    KPIs are computed in dependency layers, each KPI once per row, so the query plan grows with
    the number of formulas rather than their nesting depth.
    """

    def __init__(
        self,
        catalog: CounterCatalog,
        formulas: FormulaCatalog,
        codes: Iterable[str] | None = None,
        counter_ids: Iterable[str] = (),
    ) -> None:
        self.catalog = catalog
        self.codes = formulas.codes() if codes is None else list(codes)
        self._formulas = formulas
        self._layers = formulas.layers(self.codes)
        self._columns = {
            code: f"_kpi_{index}" for index, code in enumerate(chain(*self._layers))
        }
        referenced_ids = (
            operand.code for operand in self._operands(self._columns, CounterValue)
        )
        self.counters = catalog.only([*counter_ids, *referenced_ids])

    def _operands[T](self, codes: Iterable[str], operand_type: type[T]) -> list[T]:
        all_operands = (
            operand for code in codes for operand in operands(self._formulas[code])
        )
        return list(
            dict.fromkeys(
                operand for operand in all_operands if isinstance(operand, operand_type)
            )
        )

    def within(self, categories: Collection[str]) -> KpiCalculator:
        """Return a calculator for the same KPIs restricted to ``categories``. Spark constant-folds other counters."""
        catalog = self.catalog.where(lambda counter: counter.category in categories)
        return KpiCalculator(
            catalog,
            self._formulas,
            self.codes,
            (counter.counter_id for counter in self.counters),
        )

    def slots_back(self) -> int:
        """Return the maximum lookback, in slots, that any KPI requires."""
        lookbacks: dict[str, int] = {}
        for code in self._columns:
            dependencies = self._operands([code], KpiValue | LaggedKpi)
            lookbacks[code] = max(
                (
                    lookbacks.get(dep.code, 0) + getattr(dep, "slots", 0)
                    for dep in dependencies
                ),
                default=0,
            )
        return max(lookbacks.values(), default=0)

    def with_attributes(self, elements: DataFrame) -> DataFrame:
        """Parse the packed ``attributes`` column into a map of the attributes that the formulas reference."""
        keys = sorted(
            {operand.key for operand in self._operands(self._columns, Attribute)}
        )
        return extend(elements, attributes=attribute_map("attributes", keys))

    def evaluate(
        self, df: DataFrame, series_keys: Sequence[str] = ("entity",)
    ) -> DataFrame:
        """Add one column per KPI. Attributes are read from the ``attributes`` map column, if present.

        A lagged KPI reads the row with the same ``series_keys`` the given number of quarter-hours earlier.
        """
        bindings: dict[Operand, str] = {}
        if "attributes" in df.columns:
            bindings = {
                attr: f"attributes[{literal(attr.key)}]"
                for attr in self._operands(self._columns, Attribute)
            }
        for layer in self._layers:
            lag_aggs = {}
            for lag in self._operands(layer, LaggedKpi):
                if lag not in bindings:
                    bindings[lag] = f"_earlier_{len(bindings)}"
                    lag_aggs[bindings[lag]] = LookbackAggregate(
                        f"max({self.value(lag.code)})", lag.slots, lag.slots
                    )
            kpi_exprs = {
                self._columns[code]: formula_to_sql(
                    self._formulas[code],
                    lambda operand: bindings.get(operand) or self.bind(operand),
                )
                for code in layer
            }
            df = extend(
                look_back(df, series_keys, Period.QUARTER_HOUR.seconds, **lag_aggs),
                **kpi_exprs,
            )
        return df

    def bind(self, operand: Operand) -> str | None:
        """Resolve a KPI or counter operand to its column in the evaluated DataFrame."""
        match operand:
            case KpiValue(code):
                return self._columns.get(code)
            case CounterValue(code):
                return self.counters.column(code)
        return None

    def value(self, code: str) -> str:
        """Return the SQL expression for a KPI's value in an evaluated row."""
        return self.bind(KpiValue(code)) or NULL_DOUBLE

    def counter_value(self, counter_id: str) -> str:
        """Return the SQL expression for a counter's value in an evaluated row."""
        return self.bind(CounterValue(counter_id)) or NULL_DOUBLE

    def value_map(self) -> str:
        """Return a SQL map expression of an evaluated row's non-null KPI values, keyed by code."""
        return map_without_nulls(
            {code: self._columns[code] for code in self.codes if code in self._columns},
            "DOUBLE",
        )
