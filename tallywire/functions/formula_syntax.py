"""Parser for the expression language used in KPI formulas and alarm rules.

Operands are decimals, ``"text"``, ``CK<id>`` or ``COUNTER#<id>``, ``KPI#<code>``, ``#KEY#`` (string
attribute) and ``#$KEY$#`` (numeric attribute). ``(KPI#<code>).TimeShift(k)`` lags a KPI by ``k``
slots, and ``(KPI#<code>)+ 20%`` compares a KPI with its baseline. Braces are treated as
parentheses and backslashes are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from dataclasses import dataclass


class FormulaError(ValueError):
    """Raised when a string is not a valid formula."""


@dataclass(frozen=True)
class Constant:
    """A numeric or string literal."""

    value: float | str


@dataclass(frozen=True)
class CounterValue:
    """A reference to a counter in the current row, by id."""

    code: str


@dataclass(frozen=True)
class KpiValue:
    """A reference to another KPI in the current row, by code."""

    code: str


@dataclass(frozen=True)
class LaggedKpi:
    """A reference to a KPI in the same time series, lagged by a number of slots."""

    code: str
    slots: int


@dataclass(frozen=True)
class Attribute:
    """An inventory attribute of the row's network element, read as a string or a number."""

    key: str
    numeric: bool


@dataclass(frozen=True)
class TrendTerm:
    """Tests whether a value is a given percentage above (``+``), below (``-``) or either side of its baseline."""

    code: str
    direction: str
    percent: float


@dataclass(frozen=True)
class Call:
    """An operator or function call with its operands."""

    name: str
    operands: tuple[Formula, ...]


type Operand = CounterValue | KpiValue | LaggedKpi | Attribute | TrendTerm
type Formula = Constant | Operand | Call

# Binary operators from lowest to highest precedence. Unary signs and exponentiation bind tighter than all of them.
PRECEDENCE = (
    ("||",),
    ("&&",),
    (">", ">=", "<", "<=", "=", "==", "!="),
    ("+", "-"),
    ("*", "/"),
)

_UNSIGNED = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TOKEN = re.compile(
    rf"""\s*(?:
        (?P<trend>(?P<direction>\+/-|[+-])\s*(?P<percent>{_UNSIGNED})\s*%)
      | \.TimeShift\s*[({{]\s*(?P<shift>[0-9]{{1,9}})\s*[)}}]
      | (?P<number>{_UNSIGNED})
      | "(?P<text>[^"]*)"
      | KPI\#(?P<kpi>[A-Za-z0-9]+)
      | (?:COUNTER\#|CK)(?P<counter>[A-Za-z0-9]+)
      | \#\$(?P<numeric_attribute>[^\#]+)\$\#
      | \#(?P<attribute>[^\#]+)\#
      | (?P<function>[A-Za-z_]+)
      | (?P<open>[({{])
      | (?P<close>[)}}])
      | (?P<symbol>&&|\|\||[<>=!]=|\S)
    )""",
    re.VERBOSE,
)
_OPERAND_TOKENS = {
    "number": lambda text: Constant(float(text)),
    "text": Constant,
    "kpi": KpiValue,
    "counter": CounterValue,
    "numeric_attribute": lambda key: Attribute(key, numeric=True),
    "attribute": lambda key: Attribute(key, numeric=False),
}

# Supported functions and their arity; None means one or more arguments.
FUNCTIONS = {
    "NVL": 2,
    "IF": 3,
    "MIN": None,
    "MAX": None,
    "FLOOR": 1,
    "CEILING": 1,
    "ROUND": 2,
    "DECTOHEX": 1,
    "LEN": 1,
    "LEFT": 2,
    "RIGHT": 2,
    "HEXTODEC": 1,
    "EQUALS": 2,
    "NOT_EQUALS": 2,
}


def parse(text: str) -> Formula:
    """Parse a formula string into a syntax tree. Raises :class:`FormulaError` on invalid input."""
    return _FormulaParser(text.replace("\\", "")).whole()


def operands(formula: Formula | None) -> Iterator[Operand]:
    """Yield the formula's non-constant operands from left to right."""
    stack = [formula]
    while stack:
        match stack.pop():
            case Call(_, args):
                stack.extend(reversed(args))
            case Constant() | None:
                pass
            case operand:
                yield operand


type _Step = Generator[_Step, Formula, Formula]


class _FormulaParser:
    """Recursive descent parser for one formula. Steps are trampolined generators, so nesting depth is unlimited."""

    def __init__(self, text: str) -> None:
        self._tokens = list(_TOKEN.finditer(text))[::-1]

    def whole(self) -> Formula:
        stack, formula = [self._binary()], None
        while stack:
            try:
                stack.append(stack[-1].send(formula))
                formula = None
            except StopIteration as exc:
                stack.pop()
                formula = exc.value
        if self._tokens:
            raise self._unexpected()
        return formula

    def _take(self, kind: str, *allowed_values: str) -> re.Match | None:
        if self._tokens and self._tokens[-1].lastgroup == kind:
            if not allowed_values or self._tokens[-1][kind] in allowed_values:
                return self._tokens.pop()
        return None

    def _expect(self, kind: str) -> None:
        if not self._take(kind):
            raise self._unexpected()

    def _unexpected(self) -> FormulaError:
        return FormulaError(
            f"unexpected {self._tokens[-1][0].strip()!r}"
            if self._tokens
            else "unexpected end"
        )

    def _binary(self, level: int = 0) -> _Step:
        if level == len(PRECEDENCE):
            return (yield self._signed())
        left = yield self._binary(level + 1)
        while operator := self._take("symbol", *PRECEDENCE[level]):
            left = Call(operator["symbol"], (left, (yield self._binary(level + 1))))
        return left

    def _signed(self) -> _Step:
        if sign := self._take("symbol", "+", "-"):
            return Call(sign["symbol"], (Constant(0.0), (yield self._signed())))
        base = self._with_suffix((yield self._primary()))
        return (
            Call("^", (base, (yield self._signed())))
            if self._take("symbol", "^")
            else base
        )

    def _with_suffix(self, operand: Formula) -> Formula:
        if isinstance(operand, KpiValue) and (shift := self._take("shift")):
            return LaggedKpi(operand.code, int(shift["shift"]))
        if isinstance(operand, KpiValue | CounterValue) and (
            trend := self._take("trend")
        ):
            return TrendTerm(operand.code, trend["direction"], float(trend["percent"]))
        return operand

    def _primary(self) -> _Step:
        for kind, build_node in _OPERAND_TOKENS.items():
            if token := self._take(kind):
                return build_node(token[kind])
        function = self._take("function")
        self._expect("open")
        args = [(yield self._binary())]
        while function and self._take("symbol", ","):
            args.append((yield self._binary()))
        self._expect("close")
        if not function:
            return args[0]
        name = function["function"].upper()
        if name not in FUNCTIONS or FUNCTIONS[name] not in (None, len(args)):
            raise FormulaError(f"no function {name} with {len(args)} operands")
        return Call(name, tuple(args))
