"""Shared string, numeric, timestamp and aggregation helpers for the reference model."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

EPOCH = datetime(1970, 1, 1)
FIVE, QUARTER, HOUR, DAY = (timedelta(minutes=minutes) for minutes in (5, 15, 60, 1440))


def trim(text):
    return None if text is None else text.strip(" ")


def upper(text):
    return None if text is None else text.upper()


def blank(text):
    return text is None or trim(text).lower() in ("", "-", "null")


def name(text):
    return None if blank(text) else trim(text).upper()


def first_non_blank(*candidates, otherwise=None):
    return next((text for text in candidates if not blank(text)), otherwise)


def number(text):
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trim(text), re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def exact(value):
    return Decimal(repr(value))


def round_half_up(value, scale=4):
    if value is None:
        return None
    decimal = value if isinstance(value, Decimal) else exact(value)
    return float(
        decimal.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=400))
    )


def present(values):
    return [value for value in values if value is not None]


def mean(values):
    values = present(values)
    return sum(values) / len(values) if values else None


def combine(aggregation, values):
    values, aggregation = present(values), upper(aggregation)
    if aggregation == "EXCLUDE_ZERO_AVG":
        values = [value for value in values if value]
    return (
        float(
            {"SUM": sum, "MAX": max, "MIN": min, "COUNT": len}.get(aggregation, mean)(
                values
            )
        )
        if values
        else None
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, item in pairs:
        groups[key].append(item)
    return dict(groups)


def floor_time(time, interval):
    return time - (time - EPOCH) % interval


def monday(time):
    return floor_time(time, DAY) - timedelta(days=time.weekday())


def first_of_month(time):
    return datetime(time.year, time.month, 1)


def slot_length(frequency):
    return {"5 MIN": FIVE, "PERHOUR": HOUR, "PERDAY": DAY}.get(frequency, QUARTER)


def parse_compact_timestamp(text, allowed_lengths=(12,)):
    if (
        text is None
        or len(text) not in allowed_lengths
        or not re.fullmatch("[0-9]+", text)
    ):
        return None
    try:
        return datetime(int(text[:4]), *map(int, re.findall("..", text[4:])))
    except ValueError:
        return None


def parse_json_object(text):
    def reject_non_finite(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_non_finite)
    except (ValueError, TypeError):
        return None
    return parsed if isinstance(parsed, dict) else None
