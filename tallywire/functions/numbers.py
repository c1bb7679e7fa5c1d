"""Numeric string parsing and formatting, and the rounding rules shared by reports and alarms."""

from __future__ import annotations

import math
import re

from tallywire.functions.sql import literal
from tallywire.functions.text import DASH

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DECIMAL_PLACES = 4
NULL_DOUBLE = "CAST(NULL AS DOUBLE)"

# Tolerance for floating-point error: a few units in the last place (ULPs) of a double, capped at
# one hundredth of the last retained decimal place.
_RELATIVE_TOLERANCE = 1e-15
_ABSOLUTE_TOLERANCE = 1e-6


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null.

    Modulo infinity leaves finite numbers unchanged and turns the rest into NaN. This references
    ``value`` only once, so nested checks do not double the expression size.
    """
    return f"nanvl(({value}) % {literal(math.inf)}, {NULL_DOUBLE})"


def number(text: str) -> str:
    """Parse a decimal string as a finite double, or null. A plain cast would also accept ``NaN`` or ``1d``."""
    return f"IF({text} RLIKE {literal(rf'^ *+{DECIMAL_PATTERN} *+\z')}, {finite_or_null(f'CAST({text} AS DOUBLE)')}, NULL)"


def parse_number(config_value: object) -> float | None:
    """Parse a config value in Python, using the same rules as :func:`number`."""
    text = str(config_value).strip(" ")
    return (
        float(text)
        if re.fullmatch(DECIMAL_PATTERN, text) and math.isfinite(float(text))
        else None
    )


def round_half_up(value: str) -> str:
    """Round to four decimal places, with ties away from zero."""
    return f"round({value}, {DECIMAL_PLACES})"


def round_with_tolerance(value: str) -> str:
    """Apply :func:`round_half_up` to a mean or product that floating-point error may have put just below a tie."""
    tolerance = f"least({literal(_RELATIVE_TOLERANCE)}, try_divide({literal(_ABSOLUTE_TOLERANCE)}, abs({value})))"
    return round_half_up(f"({value}) * (1 + {tolerance})")


def percent_change(value: str, baseline: str) -> str:
    """Compute the percent change from a baseline. Any change from a zero baseline counts as 100."""
    return f"IF({baseline} = 0, 100 * int({value} <> 0), 100 * ({value} - {baseline}) / {baseline})"


def displayed(value: str) -> str:
    """Format a value for reports with four decimal places, or as a dash if null."""
    return f"IF({value} IS NULL, {literal(DASH)}, format_string('%.{DECIMAL_PLACES}f', {value}))"
