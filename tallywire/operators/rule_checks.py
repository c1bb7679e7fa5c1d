"""Evaluate alarm rules against rows. All rules share one scan, and identical formulas share one expression."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from tallywire.frames import extend, extend_with_barrier, project, filter_with_barrier
from tallywire.functions.formula_sql import Bindings, holds
from tallywire.functions.formula_syntax import (
    CounterValue,
    KpiValue,
    Operand,
    TrendTerm,
    operands,
)
from tallywire.functions.numbers import round_half_up, round_with_tolerance
from tallywire.functions.periods import slot_seconds
from tallywire.functions.sql import any_of, choose, literal, named_struct
from tallywire.operators.lookback import LookbackAggregate, look_back
from tallywire.sources.kpi_store import prefilter_by_scope, stored_value
from tallywire.sources.rules import RuleSet, Trigger
from tallywire.sources.schemas import SCOPE_KEY, SERIES_KEY

type Triggers = Mapping[str, Trigger]

_EMPTY_TERMS = "CAST(array() AS ARRAY<STRUCT<kpi_code STRING, current_value DOUBLE, baseline DOUBLE>>)"


def rule_match_expr(triggers: Triggers, bindings: Bindings) -> str:
    """Build a SQL predicate that evaluates the formula for each row's ``alert_id``."""
    return choose(
        "alert_id",
        {
            alert_id: holds(trigger.formula, bindings)
            for alert_id, trigger in triggers.items()
        },
        "FALSE",
    )


def codes_read(
    triggers: Iterable[Trigger],
    operand_type: type = KpiValue | CounterValue | TrendTerm,
) -> list[str]:
    """Return the distinct codes referenced by the formulas, in ascending order."""
    return sorted(
        {
            operand.code
            for trigger in triggers
            for operand in operands(trigger.formula)
            if isinstance(operand, operand_type)
        }
    )


class _StoreValueColumns:
    """Columns for the KPI store values referenced by formulas, each parsed and rounded once per row."""

    def __init__(self, triggers: Iterable[Trigger]) -> None:
        self.exact = {
            code: f"_exact_{code.encode().hex()}" for code in codes_read(triggers)
        }
        self.shown = {code: f"_shown_{index}" for index, code in enumerate(self.exact)}

    def parse(self, store_df: DataFrame) -> DataFrame:
        """Parse missing value columns. Column names depend only on the code, so existing columns are reused."""
        missing_columns = {
            column: stored_value(code)
            for code, column in self.exact.items()
            if column not in store_df.columns
        }
        return (
            extend_with_barrier(store_df, **missing_columns)
            if missing_columns
            else store_df
        )

    def add_to(self, store_df: DataFrame) -> DataFrame:
        if not self.exact:
            return store_df
        parsed_df = self.parse(store_df)
        return extend_with_barrier(
            parsed_df,
            **{
                self.shown[code]: round_half_up(column)
                for code, column in self.exact.items()
            },
        )

    def bind(self, operand: Operand) -> str | None:
        return (
            self.shown[operand.code]
            if isinstance(operand, KpiValue | CounterValue)
            else None
        )


def filter_monitored_rows(store_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return store rows in any rule's scope, replacing ``kpijson`` with the values the opening formulas use.

    The result is much smaller than the store and can replace it when evaluating any of these formulas.
    """
    in_scope_df = prefilter_by_scope(store_df, rules).join(
        rules.frame(*SCOPE_KEY), list(SCOPE_KEY), "left_semi"
    )
    return (
        _StoreValueColumns(rule.opening for rule in rules)
        .parse(in_scope_df)
        .drop("kpijson")
    )


def find_rule_matches(
    store_df: DataFrame, rules: RuleSet, /, **checks: Triggers
) -> DataFrame:
    """Return each rule's store rows that match any of its formulas, with the ``alert_id`` and a flag per check."""
    value_columns = _StoreValueColumns(
        [trigger for triggers in checks.values() for trigger in triggers.values()]
    )
    in_scope_df = value_columns.add_to(prefilter_by_scope(store_df, rules)).join(
        rules.frame(*SCOPE_KEY, "slot_seconds"), list(SCOPE_KEY)
    )
    evaluated_df = extend_with_barrier(
        in_scope_df,
        **{
            name: rule_match_expr(triggers, value_columns.bind)
            for name, triggers in checks.items()
        },
    )
    return evaluated_df.where(any_of(checks))


def consistent_rows(
    store_df: DataFrame, rules: RuleSet, /, **checks: Triggers
) -> DataFrame:
    """Return each rule's store rows that pass at least one N-out-of-M check, with the ``alert_id``.

    A row passes if the formula matches both that row and at least N of the last M slots in its series.
    Each check adds a ``<name>`` flag and ``<name>_count``, the number of matching slots. Only matching
    rows are shuffled, since a non-matching row is equivalent to a missing one.
    """
    count_aggs, result_exprs = {}, {}
    for name, triggers in checks.items():
        window_sizes = {
            alert_id: trigger.out_of_last for alert_id, trigger in triggers.items()
        }
        count_aggs |= {
            f"_{name}_{size}": LookbackAggregate(f"count_if({name})", size - 1, 0)
            for size in window_sizes.values()
        }
        match_count = choose(
            "alert_id",
            {alert_id: f"_{name}_{size}" for alert_id, size in window_sizes.items()},
            "0",
        )
        required_count = choose(
            "alert_id",
            {
                alert_id: str(trigger.instances)
                for alert_id, trigger in triggers.items()
            },
            "1",
        )
        result_exprs |= {
            name: f"{name} AND {match_count} >= {required_count}",
            f"{name}_count": f"CAST({match_count} AS INT)",
        }
    counts_df = look_back(
        find_rule_matches(store_df, rules, **checks),
        ["nodename", "alert_id"],
        "slot_seconds",
        **count_aggs,
    )
    return (
        extend(counts_df, **result_exprs)
        .where(any_of(checks))
        .select("alert_id", *store_df.columns, *result_exprs)
    )


class _TrendValueColumns(_StoreValueColumns):
    """Store value and baseline columns for trend terms. Identical lookback aggregates share a column."""

    def __init__(self, triggers: Collection[Trigger]) -> None:
        super().__init__(triggers)
        lookbacks = (
            self._buffer(trigger, term)
            for trigger in triggers
            for term in _get_trend_terms(trigger)
        )
        self._baselines = {
            lookback: f"_baseline_{index}"
            for index, lookback in enumerate(dict.fromkeys(lookbacks))
        }

    def _buffer(self, trigger: Trigger, term: TrendTerm) -> LookbackAggregate:
        return LookbackAggregate(
            f"{trigger.buffer_function}({self.exact[term.code]})",
            trigger.buffer_window,
            1,
        )

    def _compared(self, trigger: Trigger, term: TrendTerm) -> dict[str, str]:
        return {
            "current_value": self.shown[term.code],
            "baseline": self._baselines[self._buffer(trigger, term)],
        }

    def add_to(self, store_df: DataFrame) -> DataFrame:
        baseline_aggs = {
            column: lookback for lookback, column in self._baselines.items()
        }
        baselines_df = look_back(
            super().add_to(store_df),
            SERIES_KEY,
            slot_seconds("frequency"),
            **baseline_aggs,
        )
        return extend(
            baselines_df,
            **{column: round_with_tolerance(column) for column in baseline_aggs},
        )

    def holds(self, trigger: Trigger) -> str:
        term_exprs = {
            term: _term_match_expr(term, **self._compared(trigger, term))
            for term in _get_trend_terms(trigger)
        }
        return holds(
            trigger.formula,
            lambda operand: term_exprs.get(operand) or self.bind(operand),
        )

    def terms(self, trigger: Trigger) -> str:
        term_structs = (
            named_struct(kpi_code=literal(term.code), **self._compared(trigger, term))
            for term in _get_trend_terms(trigger)
        )
        return f"array({', '.join(term_structs)})"


def _get_trend_terms(trigger: Trigger) -> list[TrendTerm]:
    return [
        operand
        for operand in operands(trigger.formula)
        if isinstance(operand, TrendTerm)
    ]


def find_trend_matches(
    store_df: DataFrame, rules: RuleSet, triggers: Triggers
) -> DataFrame:
    """Return each rule's store rows that match its trend formula, with the ``alert_id``.

    ``terms`` lists the ``kpi_code``, ``current_value`` and ``baseline`` of each formula term. Baselines are
    computed before joining rows to rules, so a series is shuffled once no matter how many rules apply to it.
    """
    value_columns = _TrendValueColumns(triggers.values())
    scopes_df = rules.frame(*SCOPE_KEY)
    in_scope_df = value_columns.add_to(
        prefilter_by_scope(store_df, rules).join(
            scopes_df, list(SCOPE_KEY), "left_semi"
        )
    )
    match_exprs = {
        alert_id: value_columns.holds(trigger) for alert_id, trigger in triggers.items()
    }
    matches_df = filter_with_barrier(
        in_scope_df.join(scopes_df, list(SCOPE_KEY)),
        choose("alert_id", match_exprs, "FALSE"),
    )
    terms_expr = choose(
        "alert_id",
        {
            alert_id: value_columns.terms(trigger)
            for alert_id, trigger in triggers.items()
        },
        _EMPTY_TERMS,
    )
    return project(matches_df, "alert_id", *store_df.columns, terms=terms_expr)


def _term_match_expr(term: TrendTerm, current_value: str, baseline: str) -> str:
    """Build a 1/0 SQL expression for a trend term. A null value or baseline yields 0, so other terms can still match."""
    increased = f"{current_value} >= {round_with_tolerance(f'{baseline} * {literal(1 + term.percent / 100)}')}"
    decreased = f"{current_value} <= {round_with_tolerance(f'{baseline} * {literal(1 - term.percent / 100)}')}"
    changed = (
        f"{increased} OR {decreased}"
        if term.percent
        else f"{current_value} <> {baseline}"
    )
    condition = {"+": increased, "-": decreased, "+/-": changed}[term.direction]
    return f"IF({condition}, 1D, 0D)"
