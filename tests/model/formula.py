"""Evaluate formulas by translating them to Python expressions and walking the resulting AST."""

import ast
import math
import operator
import re
from functools import cache

from tests.model.basics import round_half_up

_REWRITES = (
    (r"\\", ""),
    (r"\{", "("),
    (r"\}", ")"),
    (r"\(\((?:KPI|COUNTER)#(\w+)\)\)(\+/-|\+|-) *([\d.]+)%", r"term('\1', '\2', \3)"),
    (r"\(KPI#(\w+)\)\.TimeShift\((\d+)\)", r"earlier('\1', \2)"),
    (r"KPI#(\w+)", r"kpi('\1')"),
    (r"(?:COUNTER#|CK)(\w+)", r"counter('\1')"),
    (r"#\$(\w+)\$#", r"numeric_attribute('\1')"),
    (r"#(\w+)#", r"attribute('\1')"),
    (r"(?<![<>=!])=(?!=)", "=="),
    (r"\^", "**"),
    (r"&&", " and "),
    (r"\|\|", " or "),
)

# Maps each operation to (operand types, function). "n" is a number, "t" is a string, and None means variadic numeric.
_OPERATIONS = {
    ast.Add: ("nn", operator.add),
    ast.Sub: ("nn", operator.sub),
    ast.Mult: ("nn", operator.mul),
    ast.Div: ("nn", operator.truediv),
    ast.Pow: ("nn", math.pow),
    ast.USub: ("n", operator.neg),
    ast.UAdd: ("n", operator.pos),
    ast.Gt: ("nn", operator.gt),
    ast.GtE: ("nn", operator.ge),
    ast.Lt: ("nn", operator.lt),
    ast.LtE: ("nn", operator.le),
    ast.Eq: ("nn", operator.eq),
    ast.NotEq: ("nn", operator.ne),
    ast.And: (None, lambda *values: all(values)),
    ast.Or: (None, lambda *values: any(values)),
    "MIN": (None, lambda *values: min(values)),
    "MAX": (None, lambda *values: max(values)),
    "FLOOR": ("n", math.floor),
    "CEILING": ("n", math.ceil),
    "ROUND": ("nn", lambda value, scale: round_half_up(value, int(scale))),
    "DECTOHEX": (
        "n",
        lambda value: (
            f"{int(value) + 2**64 * (value <= -1):X}" if value >= -(2**63) else None
        ),
    ),
    "LEN": ("t", len),
    "LEFT": ("tn", lambda text, length: text[: max(int(length), 0)]),
    "RIGHT": ("tn", lambda text, length: text[-int(length) :] if length >= 1 else ""),
    "HEXTODEC": (
        "t",
        lambda text: int(text, 16) if re.fullmatch("[0-9A-Fa-f]+", text) else None,
    ),
    "EQUALS": ("tt", operator.eq),
    "NOT_EQUALS": ("tt", operator.ne),
}


@cache
def tree(text):
    """Parse a formula into an AST, returning None if it is missing or malformed."""
    for pattern, replacement in _REWRITES:
        text = re.sub(pattern, replacement, text or "")
    try:
        return ast.parse(text.strip(), mode="eval").body
    except SyntaxError:
        return None


def _apply_operation(operation, *operands):
    signature, function = _OPERATIONS[operation]
    expected_types = [
        {"n": float, "t": str}[type_code]
        for type_code in signature or "n" * len(operands)
    ]
    if list(map(type, operands)) != expected_types:
        return None
    try:
        result = function(*operands)
    except (ArithmeticError, ValueError):
        return None
    if result is None or isinstance(result, str):
        return result
    return float(result) if math.isfinite(result) else None


def evaluate(text, **resolvers):
    """Evaluate a formula to a float or None. ``resolvers`` look up operand values (kpi, counter, attribute, etc.)."""

    def evaluate_node(node):
        match node:
            case ast.Constant(value):
                return value if isinstance(value, str) else float(value)
            case ast.BinOp(left, operation, right):
                return _apply_operation(
                    type(operation), evaluate_node(left), evaluate_node(right)
                )
            case ast.UnaryOp(operation, operand):
                return _apply_operation(type(operation), evaluate_node(operand))
            case ast.BoolOp(operation, operands):
                return _apply_operation(type(operation), *map(evaluate_node, operands))
            case ast.Compare(left, operations, comparators):
                result = evaluate_node(left)
                for operation, comparator in zip(operations, comparators, strict=True):
                    result = _apply_operation(
                        type(operation), result, evaluate_node(comparator)
                    )
                return result
        function_name = node.func.id
        operands = list(map(evaluate_node, node.args))
        if function_name == "NVL":
            return operands[1] if operands[0] is None else operands[0]
        if function_name == "IF":
            return (
                operands[1 if operands[0] else 2]
                if isinstance(operands[0], float)
                else None
            )
        if function_name in _OPERATIONS:
            return _apply_operation(function_name, *operands)
        return (
            resolvers[function_name](*operands) if function_name in resolvers else None
        )

    result = evaluate_node(tree(text)) if tree(text) else None
    return result if isinstance(result, float) else None
