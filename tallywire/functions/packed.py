"""Parse and build multi-value strings: JSON objects, inventory attributes, object paths and CSV."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from tallywire.functions.sql import literal, map_without_nulls
from tallywire.functions.text import is_filled

ENTRY_SEPARATOR = "##"
KEY_SEPARATOR = "@"

# Object paths of handover counters: the network prefix of a value, the prefix of a cell
# identity, and the number of cell identities per site.
NETWORK_PREFIX = "PLMN-PLMN/"
CELL_IDENTITY_PREFIX = "ECI-"
CELLS_PER_SITE = 256


def parse_json_object(text: str, fields: str, single_quotes: bool = False) -> str:
    """Parse ``fields`` from exactly one JSON object. Other input yields null, and wrongly typed fields are null.

    ``from_json`` alone accepts trailing text and returns partial results for malformed objects. The input
    is therefore wrapped in an array with a sentinel element, and is valid only if the sentinel comes next.
    """
    json_array = f"concat('[', {text}, ',{{\"_closing\":true}}]')"
    options = f"map('allowSingleQuotes', '{single_quotes}', 'allowNonNumericNumbers', 'False')"
    items = f"from_json({json_array}, {literal(f'array<struct<{fields}, _closing boolean>>')}, {options})"
    return f"transform(array({items}), _items -> IF(size(_items) = 2 AND get(_items, 1)._closing, _items[0], NULL))[0]"


def _values_with_prefix(entries: str, prefix: str) -> str:
    matches = f"filter({entries}, _piece -> startswith(_piece, {prefix}))"
    return f"transform({matches}, _piece -> substring(_piece, length({prefix}) + 1))"


def attribute(attributes: str, key: str) -> str:
    """Extract the last non-placeholder value of ``key`` from a ``KEY@value##KEY@value`` string."""
    values = _values_with_prefix(
        f"split({attributes}, '{ENTRY_SEPARATOR}')", literal(key + KEY_SEPARATOR)
    )
    return f"try_element_at(filter({values}, _value -> {is_filled('_value')}), -1)"


def attribute_map(attributes: str, keys: Iterable[str]) -> str:
    """Extract the requested attributes into a map."""
    return map_without_nulls(
        {key: attribute(attributes, key) for key in keys}, "STRING"
    )


def pack_attributes(values: Mapping[str, str]) -> str:
    """Serialize strings as ``KEY@value##KEY@value``, writing ``null`` for missing values."""
    entries = [
        f"concat({literal(key + KEY_SEPARATOR)}, coalesce({value}, 'null'))"
        for key, value in values.items()
    ]
    return f"concat_ws('{ENTRY_SEPARATOR}', {', '.join(entries)})"


def extract_path_value(path: str, name: str) -> str:
    """Extract the last non-empty value of ``name`` from a path like ``SITE=1,CELL=2`` or ``SITE-1/CELL-2``."""
    comma_values = _values_with_prefix(f"split({path}, ',')", literal(f"{name}="))
    slash_values = _values_with_prefix(f"split({path}, '/')", literal(f"{name}-"))
    values = f"IF(contains({path}, ','), {comma_values}, {slash_values})"
    stripped_values = (
        f"transform({values}, _value -> replace(_value, '{NETWORK_PREFIX}'))"
    )
    return f"try_element_at(array_remove({stripped_values}, ''), -1)"


def cell_identity(path: str) -> str:
    """Extract the one to nine digits after the path's last cell identity prefix as a bigint."""
    digits = f"regexp_extract(substring_index({path}, '{CELL_IDENTITY_PREFIX}', -1), '^[0-9]{{1,9}}(?![0-9])', 0)"
    return f"IF(contains({path}, '{CELL_IDENTITY_PREFIX}'), try_cast({digits} AS BIGINT), NULL)"


def cell_name(cell_identity: str) -> str:
    """Format a cell identity as the ``site_cell`` name the cell reports under."""
    return f"concat({cell_identity} DIV {CELLS_PER_SITE}, '_', {cell_identity} % {CELLS_PER_SITE})"


def _csv_field_pattern(separator: str) -> str:
    """Build the regex for one CSV field.

    A field counts as quoted only if it ends at its closing quote, so a stray quote corrupts at most one line.
    """
    escaped = re.escape(separator)
    return rf'(?:"(?:[^"]++|"")*+"(?={escaped}|\n|\z)|[^{escaped}\n]*+)'


def csv_lines(content: str, separator: str) -> str:
    """Split UTF-8 CSV content with LF or CRLF line endings into non-empty records. Quoted fields may span lines."""
    field = _csv_field_pattern(separator)
    text = f"replace(trim(LEADING '\\uFEFF' FROM CAST({content} AS STRING)), '\\r\\n', '\\n')"
    return f"regexp_extract_all({text}, {literal(rf'(?=[^\n]){field}(?:{re.escape(separator)}{field})*+')}, 0)"


def csv_cells(record: str, separator: str) -> str:
    """Split a CSV record into raw fields. Use :func:`unquote_csv_field` to get a field's value."""
    pattern = f"{re.escape(separator)}({_csv_field_pattern(separator)})"
    return f"regexp_extract_all(concat({literal(separator)}, {record}), {literal(pattern)}, 1)"


def unquote_csv_field(field: str) -> str:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    content = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF({field} LIKE '"%"', replace({content}, '""', '"'), {field})"""
