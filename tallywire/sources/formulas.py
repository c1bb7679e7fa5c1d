"""The KPI catalog: stored formulas and their dependency order."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from tallywire.frames import project
from tallywire.functions.formula_syntax import (
    LaggedKpi,
    Formula,
    FormulaError,
    KpiValue,
    operands,
    parse,
)
from tallywire.functions.text import is_filled
from tallywire.session import collect_bounded
from tallywire.sources.tables import Tables

log = logging.getLogger(__name__)


def parse_or_skip(text: str | None, owner: str) -> Formula | None:
    """Parse a formula, returning None if it is missing or invalid so that one user error cannot fail the job."""
    if not text:
        return None
    try:
        return parse(text)
    except FormulaError as error:
        log.warning("skipping the formula of %s: %s", owner, error)
        return None


def load_generic_aliases(tables: Tables) -> DataFrame:
    """Return one row per non-deleted ``kpi_code`` and vendor-neutral ``generic_code`` it is published under."""
    active_df = tables.read("kpi_formulas").where("deleted IS NOT TRUE")
    aliases_df = project(
        active_df, "kpi_code", generic_code="explode(array_distinct(generic_codes))"
    )
    return aliases_df.where(is_filled("generic_code"))


class FormulaCatalog:
    """Evaluable formulas indexed by KPI code. Formulas in a dependency cycle are excluded."""

    def __init__(self, formulas_by_code: Mapping[str, Formula]) -> None:
        self._by_code = dict(formulas_by_code)
        self._inputs = {
            code: {
                operand.code
                for operand in operands(formula)
                if isinstance(operand, KpiValue | LaggedKpi)
            }
            for code, formula in formulas_by_code.items()
        }
        for code in [
            code
            for code in formulas_by_code
            if code in self.needed_for(self._inputs[code])
        ]:
            log.warning("skipping the formula of KPI %s: it depends on itself", code)
            del self._by_code[code]

    @classmethod
    def load(cls, tables: Tables) -> FormulaCatalog:
        """Load the catalog, skipping deleted and invalid formulas."""
        active_df = (
            tables.read("kpi_formulas")
            .where("deleted IS NOT TRUE")
            .select("kpi_code", "formula")
        )
        parsed = {
            code: parse_or_skip(text, f"KPI {code}")
            for code, text in collect_bounded(active_df, "formulas")
        }
        return cls({code: parsed[code] for code in sorted(parsed) if parsed[code]})

    def __getitem__(self, code: str) -> Formula:
        return self._by_code[code]

    def codes(self) -> list[str]:
        """Return all KPI codes."""
        return list(self._by_code)

    def shifted_codes(self) -> list[str]:
        """Return the codes of formulas that reference a lagged KPI."""
        return [
            code
            for code in self._by_code
            if any(isinstance(operand, LaggedKpi) for operand in operands(self[code]))
        ]

    def unshifted(self) -> FormulaCatalog:
        """Return the formulas without lagged operands, which can be evaluated from a single row."""
        lagged_codes = set(self.shifted_codes())
        return FormulaCatalog(
            {
                code: formula
                for code, formula in self._by_code.items()
                if code not in lagged_codes
            }
        )

    def needed_for(self, codes: Iterable[str]) -> set[str]:
        """Return the given codes and their transitive dependencies, omitting codes without a formula."""
        required_codes: set[str] = set()
        pending = list(codes)
        while pending:
            code = pending.pop()
            if code in self._by_code and code not in required_codes:
                required_codes.add(code)
                pending.extend(self._inputs[code])
        return required_codes

    def layers(self, codes: Iterable[str]) -> list[list[str]]:
        """Topologically sort the result of :meth:`needed_for` into layers that depend only on earlier layers."""
        required_codes = self.needed_for(codes)
        sorter = TopologicalSorter(
            {code: self._inputs[code] & required_codes for code in required_codes}
        )
        sorter.prepare()
        layers = []
        while sorter.is_active():
            layers.append(sorted(sorter.get_ready()))
            sorter.done(*layers[-1])
        return layers
