"""A compact wide format for counters that avoids one column per catalog counter.

Data arrives by category, and each category uses only a small subset of the counters. Lane ``k`` of a row
holds the ``k``-th counter of the row's ``category``, so rows stay dense and narrow, and a shuffle
moves one row per category instead of one per counter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.frames import aggregate, extend, explode_variants
from tallywire.functions.aggregation import Aggregation, PartialAggregate
from tallywire.functions.numbers import NULL_DOUBLE
from tallywire.functions.periods import Period
from tallywire.functions.sql import choose, literal, is_in
from tallywire.functions.text import NULL_STRING
from tallywire.session import create_small_df
from tallywire.sources.counters import Counter, CounterCatalog

type Rule = Callable[[Counter], Aggregation]

NODE_AGGREGATION: Rule = attrgetter("node_aggregation")
TIME_AGGREGATION: Rule = attrgetter("time_aggregation")

_LANE_MAPPING_SCHEMA = "category string, field string, lane int, counter_id string, cumulative boolean, repeats_field boolean"


@dataclass(frozen=True)
class Lane:
    """A column group holding at most one counter per category. ``lane["value"]`` returns one of its column names."""

    number: int
    counters: tuple[Counter, ...]

    @property
    def prefix(self) -> str:
        """The prefix of this lane's column names."""
        return f"_lane_{self.number}_"

    @property
    def counter_id(self) -> str:
        """The SQL expression for the id of the row's counter in this lane."""
        return self.pick(lambda counter: literal(counter.counter_id), NULL_STRING)

    def __getitem__(self, metric: str) -> str:
        return self.prefix + metric

    def holds(self, predicate: Callable[[Counter], bool]) -> str:
        """Return a SQL condition that is true where the row's counter in this lane satisfies ``predicate``."""
        return is_in(
            "category",
            (counter.category for counter in self.counters if predicate(counter)),
        )

    def pick(
        self, build_expr: Callable[[Counter], str], otherwise: str = NULL_DOUBLE
    ) -> str:
        """Build a CASE on ``category`` that selects the expression for the row's counter in this lane."""
        return choose(
            "category",
            {counter.category: build_expr(counter) for counter in self.counters},
            otherwise,
        )


class LaneLayout:
    """Assigns counters to lanes. Cumulative counters come first so that few lanes need deltas."""

    def __init__(self, counters: CounterCatalog) -> None:
        by_category = defaultdict(list)
        for counter in sorted(
            counters,
            key=lambda counter: (not counter.cumulative, counter.sequence_no or 0),
        ):
            by_category[counter.category].append(counter)
        by_lane = list(zip_longest(*by_category.values())) or [()]
        self._lanes = [
            Lane(index, tuple(filter(None, lane_counters)))
            for index, lane_counters in enumerate(by_lane)
        ]

    def __iter__(self) -> Iterator[Lane]:
        return iter(self._lanes)

    def each(self, **expr_builders: Callable[[Lane], str]) -> dict[str, str]:
        """Build one expression per metric and lane, keyed by column name."""
        return {
            lane[name]: build_expr(lane)
            for name, build_expr in expr_builders.items()
            for lane in self
        }

    def _parts(
        self, rule: Rule, extra_parts: tuple[PartialAggregate, ...]
    ) -> Iterator[tuple[Lane, PartialAggregate]]:
        for lane in self:
            required = {
                PartialAggregate.READINGS,
                *extra_parts,
                *(part for counter in lane.counters for part in rule(counter).parts),
            }
            yield from ((lane, part) for part in PartialAggregate if part in required)

    def partial(self, rule: Rule, *extra_parts: PartialAggregate) -> dict[str, str]:
        """Build partial aggregates of each lane's ``value``: ``readings``, those ``rule`` needs and ``extra_parts``."""
        return {
            part.column(lane.prefix): part.of(lane["value"])
            for lane, part in self._parts(rule, extra_parts)
        }

    def merged(self, rule: Rule, *extra_parts: PartialAggregate) -> dict[str, str]:
        """Build the aggregate expressions that merge multiple :meth:`partial` rows into one."""
        return {
            part.column(lane.prefix): part.merged(lane.prefix)
            for lane, part in self._parts(rule, extra_parts)
        }

    def finish(self, partials: DataFrame, rule: Rule) -> DataFrame:
        """Add each lane's final ``value`` to :meth:`partial` rows."""
        value_exprs = self.each(
            value=lambda lane: lane.pick(
                lambda counter: rule(counter).finished(lane.prefix)
            )
        )
        return extend(partials, **value_exprs)

    def over_time(
        self, slots: DataFrame, keys: Sequence[str], period: Period, *sum_metrics: str
    ) -> DataFrame:
        """Roll up per-slot :meth:`partial` node aggregates to one row per key, ``period_start`` and counter.

        Each output row has a ``value``, a ``reading_count`` and the sum of each metric in ``sum_metrics``.
        """
        slot_values = extend(
            self.finish(slots, NODE_AGGREGATION), period_start=period.start("slot_ts")
        )
        sums = {
            lane[name]: f"sum({lane[name]})" for name in sum_metrics for lane in self
        }
        counts = self.each(reading_count=lambda lane: f"sum({lane['readings']})")
        partials = aggregate(
            slot_values,
            ["category", *keys, "period_start"],
            **self.partial(TIME_AGGREGATION),
            **sums,
            **counts,
        )
        unpivoted = self.unpack(
            self.finish(partials, TIME_AGGREGATION),
            "value",
            "reading_count",
            *sum_metrics,
        )
        return unpivoted.where("reading_count > 0")

    def feeds(self, spark: SparkSession) -> DataFrame:
        """Return a broadcast lookup from ``category`` and ``field`` to ``lane``. Its size was checked at load time.

        ``repeats_field`` is true if the field also maps to an earlier lane.
        """
        records, seen_fields = [], set()
        for lane in self:
            for counter in lane.counters:
                field_key = (counter.category, counter.field)
                records.append(
                    vars(counter)
                    | {"lane": lane.number, "repeats_field": field_key in seen_fields}
                )
                seen_fields.add(field_key)
        return F.broadcast(create_small_df(spark, records, _LANE_MAPPING_SCHEMA))

    def unpack(self, df: DataFrame, *metrics: str) -> DataFrame:
        """Unpivot each row to one row per lane, with its ``counter_id``, ``sequence_no`` and the given metrics."""
        return explode_variants(
            df,
            (
                {
                    "counter_id": lane.counter_id,
                    "sequence_no": lane.pick(
                        lambda counter: literal(counter.sequence_no),
                        "CAST(NULL AS INT)",
                    ),
                    **{name: lane[name] for name in metrics},
                }
                for lane in self
            ),
        )

    def side_by_side(self, df: DataFrame, counters: CounterCatalog) -> DataFrame:
        """Add one column per given counter, as formulas require. Each is null in rows of other categories."""
        columns = dict.fromkeys((counter.column for counter in counters), NULL_DOUBLE)
        for lane in self:
            for counter in lane.counters:
                if counter.column in columns:
                    columns[counter.column] = choose(
                        "category", {counter.category: lane["value"]}
                    )
        return extend(df, **columns)
