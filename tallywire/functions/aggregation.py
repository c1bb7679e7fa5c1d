"""The catalog's aggregation rules, applied directly or through mergeable partial aggregates.

Averaging averages gives the wrong result, so rollups propagate sums and counts and divide at the end.
"""

from __future__ import annotations

from enum import Enum


class PartialAggregate(Enum):
    """A partial aggregate, defined by its SQL template and the function that merges its results."""

    TOTAL = ("sum({})", "sum")
    READINGS = ("count({})", "sum")
    NONZERO = ("count_if({} <> 0)", "sum")
    LOW = ("min({})", "min")
    HIGH = ("max({})", "max")

    def __init__(self, template: str, merge_function: str) -> None:
        self._template = template
        self._merge_function = merge_function

    def column(self, prefix: str = "") -> str:
        """Return the name of the column that stores this partial aggregate."""
        return prefix + self.name.lower()

    def of(self, value: str) -> str:
        """Build the aggregate expression that computes this partial aggregate from raw values."""
        return self._template.format(value)

    def merged(self, prefix: str = "") -> str:
        """Build the aggregate expression that merges this partial aggregate across rows."""
        return f"{self._merge_function}({self.column(prefix)})"


class Aggregation(Enum):
    """A counter aggregation rule, defined as one partial aggregate or the ratio of two."""

    SUM = (PartialAggregate.TOTAL,)
    MAX = (PartialAggregate.HIGH,)
    MIN = (PartialAggregate.LOW,)
    COUNT = (PartialAggregate.READINGS,)
    AVG = (PartialAggregate.TOTAL, PartialAggregate.READINGS)
    EXCLUDE_ZERO_AVG = (PartialAggregate.TOTAL, PartialAggregate.NONZERO)

    @classmethod
    def named(cls, code: str | None) -> Aggregation:
        """Look up a rule by catalog code, ignoring case. Missing or unknown codes default to ``AVG``."""
        return cls.__members__.get((code or "").upper(), cls.AVG)

    @property
    def parts(self) -> tuple[PartialAggregate, ...]:
        """The partial aggregates this rule requires."""
        return self.value

    def of(self, value: str) -> str:
        """Build the aggregate expression that applies this rule to raw values. It is null if there are none."""
        return self._result([partial.of(value) for partial in self.parts])

    def merged(self, prefix: str = "") -> str:
        """Build the aggregate expression that merges partial aggregates into the final result."""
        return self._result([partial.merged(prefix) for partial in self.parts])

    def finished(self, prefix: str) -> str:
        """Build the expression that computes the final result from a single row's partial aggregates."""
        return self._result([partial.column(prefix) for partial in self.parts])

    def _result(self, partials: list[str]) -> str:
        if self is Aggregation.COUNT:
            return f"IF({partials[0]} > 0, CAST({partials[0]} AS DOUBLE), NULL)"
        return (
            partials[0]
            if len(partials) == 1
            else f"try_divide({partials[0]}, {partials[1]})"
        )
