"""Translate formulas to Spark SQL expressions so they run in generated JVM code.

An operation returns null on a missing or wrongly typed operand, division by zero or a non-finite
result. This includes ``&&``, ``||``, ``MIN`` and ``MAX``, unlike their SQL equivalents. Only
``NVL`` and the untaken branch of ``IF`` do not propagate nulls.

Spark cannot parse or compile deeply nested expressions, so long or deep formulas are split into
subexpressions that one flat fold evaluates in sequence. The operations, their order and the result are unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from tallywire.functions.formula_syntax import (
    Attribute,
    Call,
    Constant,
    Formula,
    Operand,
)
from tallywire.functions.numbers import NULL_DOUBLE, finite_or_null, number
from tallywire.functions.sql import literal, named_struct
from tallywire.functions.text import NULL_STRING

# Resolves an operand to its SQL expression (string for attributes, otherwise double), or None if unavailable.
type Bindings = Callable[[Operand], str | None]

_COMPARISONS = {
    ">": ">",
    ">=": ">=",
    "<": "<",
    "<=": "<=",
    "=": "=",
    "==": "=",
    "!=": "<>",
}
_TEXT_COMPARISONS = {"EQUALS": "=", "NOT_EQUALS": "<>"}
_HEX_DIGITS = literal(r"^0*([1-9A-Fa-f][0-9A-Fa-f]*+|0)\z")

# Every double of at least this magnitude is an integer.
_MIN_INTEGRAL_DOUBLE = literal(2.0**52)

# A double has no significant digits beyond this many places on either side of the decimal point.
_MAX_DECIMAL_PLACES = 400

# An operation that reaches this nesting depth or SQL length is extracted into a subexpression.
_MAX_SUBEXPRESSION_DEPTH = 16
_MAX_SUBEXPRESSION_LENGTH = 8_000


def formula_to_sql(formula: Formula, bindings: Bindings) -> str:
    """Translate a formula to a double expression that is null where there is no numeric result."""
    return _FormulaTranslator(bindings).whole(formula)


def holds(formula: Formula | None, bindings: Bindings) -> str:
    """Build a null-safe predicate that tests whether the formula equals 1. A missing formula is always false."""
    return f"({formula_to_sql(formula, bindings)} <=> 1)" if formula else "FALSE"


class _SqlValue(NamedTuple):
    """SQL expressions for a formula's numeric and string values. At most one is non-null in any row."""

    number: str = NULL_DOUBLE
    text: str = NULL_STRING
    unchecked: str | None = None  # Numeric expression before the overflow-to-null check
    depth: int = 0


class _FormulaTranslator:
    """Translates one formula to SQL bottom-up, without recursion."""

    def __init__(self, bindings: Bindings) -> None:
        self._bindings = bindings
        self._parts: list[str] = []

    def whole(self, formula: Formula) -> str:
        nodes, stack = [], [formula]
        while stack:
            nodes.append(node := stack.pop())
            stack.extend(node.operands if isinstance(node, Call) else ())
        values: list[_SqlValue] = []
        for node in reversed(nodes):
            if isinstance(node, Call):
                values[-len(node.operands) :] = [
                    self._call(node, values[-len(node.operands) :])
                ]
            else:
                values.append(self._operand(node))
        if not self._parts:
            return values[0].number
        branches = " ".join(
            f"WHEN {index} THEN {subexpr}" for index, subexpr in enumerate(self._parts)
        )
        return (
            f"aggregate(sequence(0, {len(self._parts) - 1}), CAST(array() AS ARRAY<STRUCT<n DOUBLE, t STRING>>), "
            f"(_parts, _part) -> array_append(_parts, CASE _part {branches} END), _parts -> {values[0].number})"
        )

    def _operand(self, formula: Formula) -> _SqlValue:
        match formula:
            case Constant(str(value)):
                return _SqlValue(text=literal(value))
            case Constant(value):
                return _SqlValue(
                    literal(value) if math.isfinite(value) else NULL_DOUBLE
                )
            case Attribute(numeric=False):
                return _SqlValue(text=self._bindings(formula) or NULL_STRING)
            case Attribute():
                return _SqlValue(number(self._bindings(formula) or NULL_STRING))
        return _SqlValue(self._bindings(formula) or NULL_DOUBLE)

    def _call(self, call: Call, operands: list[_SqlValue]) -> _SqlValue:
        value = _translate_call(call, operands)
        depth = 1 + max(operand.depth for operand in operands)
        if (
            depth < _MAX_SUBEXPRESSION_DEPTH
            and len(value.number) + len(value.text) < _MAX_SUBEXPRESSION_LENGTH
        ):
            return value._replace(depth=depth)
        subexpr_ref = f"get(_parts, {len(self._parts)})"
        self._parts.append(named_struct(n=value.number, t=value.text))
        return _SqlValue(
            f"{subexpr_ref}.n",
            NULL_STRING if value.text == NULL_STRING else f"{subexpr_ref}.t",
        )


def _translate_call(call: Call, operands: list[_SqlValue]) -> _SqlValue:
    match call.name, *operands:
        case "+" | "-" | "*" | "/" | "^", left, right:
            unchecked = _translate_arithmetic(call.name, left, right)
            return _SqlValue(finite_or_null(unchecked), unchecked=unchecked)
        case "IF", condition, then, otherwise:
            return _select_value(
                then,
                otherwise,
                lambda x, y: f"get(array({y}, {x}), {_to_boolean_int(condition)})",
            )
        case "NVL", value, default if value.text == default.text == NULL_STRING:
            return _SqlValue(f"coalesce({value.number}, {default.number})")
        case "NVL", value, default:
            is_null = f"{value.number} IS NULL AND {value.text} IS NULL"
            return _select_value(
                default, value, lambda x, y: f"IF({is_null}, {x}, {y})"
            )
        case "DECTOHEX", value:
            return _SqlValue(text=_to_hex(value.number))
        case "LEFT" | "RIGHT", text, length:
            return _SqlValue(
                text=f"{call.name}({text.text}, try_cast({length.number} AS INT))"
            )
    return _SqlValue(_translate_function(call, operands))


def _translate_arithmetic(operator: str, left: _SqlValue, right: _SqlValue) -> str:
    """Translate an arithmetic operation without checking its result for overflow.

    Overflow propagates through sums, products and numerators, so a chain of them needs only one check.
    """
    if operator == "^":
        return f"power({left.number}, {right.number})"
    if operator == "/":
        return f"try_divide({left.unchecked or left.number}, {right.number})"
    return f"({left.unchecked or left.number} {operator} {right.unchecked or right.number})"


def _select_value(
    first: _SqlValue, second: _SqlValue, selector: Callable[[str, str], str]
) -> _SqlValue:
    text = (
        NULL_STRING
        if first.text == second.text == NULL_STRING
        else selector(first.text, second.text)
    )
    return _SqlValue(selector(first.number, second.number), text)


def _to_boolean_int(value: _SqlValue) -> str:
    return f"CAST({value.number} <> 0 AS INT)"


def _translate_function(call: Call, operands: list[_SqlValue]) -> str:
    match call.name, *operands:
        case name, left, right if name in _COMPARISONS:
            return f"CAST({left.number} {_COMPARISONS[name]} {right.number} AS DOUBLE)"
        case name, left, right if name in _TEXT_COMPARISONS:
            return f"CAST({left.text} {_TEXT_COMPARISONS[name]} {right.text} AS DOUBLE)"
        case "&&" | "||", left, right:
            return f"CAST({_to_boolean_int(left)} {call.name[0]} {_to_boolean_int(right)} AS DOUBLE)"
        case "MAX", *values:
            return _greatest([value.number for value in values])
        case "MIN", *values:
            return f"negative({_greatest([f'negative({value.number})' for value in values])})"
        case "FLOOR" | "CEILING", _SqlValue(value):
            return f"IF(abs({value}) < {_MIN_INTEGRAL_DOUBLE}, CAST({call.name}({value}) AS DOUBLE), {value})"
        case "ROUND", value, places:
            return _round(value.number, places.number, call.operands[1])
        case "LEN", value:
            return f"CAST(length({value.text}) AS DOUBLE)"
        case "HEXTODEC", value:
            return _from_hex(value.text)
    return NULL_DOUBLE


def _round(value: str, places: str, places_node: Formula) -> str:
    match places_node:
        case Constant(float(constant_places)) if constant_places <= _MAX_DECIMAL_PLACES:
            return f"round({value}, {int(constant_places)})"
    scale = f"power(10, try_cast({places} AS INT))"
    return finite_or_null(f"try_divide(round({value} * {scale}), {scale})")


def _from_hex(text: str) -> str:
    """Convert a hex string to a double.

    Spark converts the first 16 digits, which exceeds double precision. Any remaining digits scale
    the result and, if nonzero, add 0.5 before scaling to break rounding ties.
    """
    digits = f"regexp_extract({text}, {_HEX_DIGITS}, 1)"
    mantissa = f"concat(conv(left({digits}, 16), 16, 10), IF(substring({digits}, 17) RLIKE '[^0]', '.5', ''))"
    return finite_or_null(
        f"CAST({mantissa} AS DOUBLE) * power(16, greatest(length({digits}) - 16, 0))"
    )


def _to_hex(value: str) -> str:
    """Convert a double to a hex string, using 64-bit two's complement for negative values.

    Large doubles have trailing hex zeros, which are divided out before the cast and appended afterwards.
    """
    num_zeros = f"CAST(greatest(floor(log2({value}) / 4) - 14, 0) AS INT)"
    return f"concat(hex(try_cast({value} / power(16, {num_zeros}) AS BIGINT)), repeat('0', {num_zeros}))"


def _greatest(values: list[str]) -> str:
    """Return the greatest value, or null if any value is null.

    Spark skips nulls but orders NaN above all numbers, so NaN is used as a sentinel to propagate them.
    """
    if len(values) == 1:
        return values[0]
    args_sql = ", ".join(f"coalesce({value}, {literal(math.nan)})" for value in values)
    return f"nanvl(greatest({args_sql}), {NULL_DOUBLE})"
