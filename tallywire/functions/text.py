"""Name normalization and null placeholder handling for vendor data."""

from __future__ import annotations

from collections.abc import Iterable

from tallywire.functions.sql import literal, is_in

# Values that collectors write for missing data, after trimming and uppercasing.
NULL_PLACEHOLDERS = ("", "-", "NULL")

# Shown in reports for missing values.
DASH = "-"

NULL_STRING = "CAST(NULL AS STRING)"


def is_filled(text: str) -> str:
    """Build a predicate that is false for nulls and placeholders.

    Most strings are too long to be a placeholder, so checking the length first avoids uppercasing them.
    """
    max_length = max(map(len, NULL_PLACEHOLDERS))
    return f"((octet_length(trim({text})) > {max_length} OR NOT {is_in(normalize_text(text), NULL_PLACEHOLDERS)}) IS TRUE)"


def filled(text: str) -> str:
    """Replace placeholders with null, leaving other strings unchanged."""
    return f"IF({is_filled(text)}, {text}, NULL)"


def normalize_text(text: str) -> str:
    """Trim and uppercase a string."""
    return f"upper(trim({text}))"


def canonical(text: str) -> str:
    """Normalize a name for matching: trim, uppercase and replace placeholders with null."""
    return normalize_text(filled(text))


def first_non_placeholder(*candidates: str, otherwise: str = "NULL") -> str:
    """Return the first candidate that is neither null nor a placeholder, unchanged."""
    return f"coalesce({', '.join(map(filled, candidates))}, {otherwise})"


def matches_selection(name: str, selection: Iterable[str]) -> str:
    """Test whether an uppercased name is in a user's selection, ignoring case. An empty selection matches all."""
    in_list = ", ".join(f"upper({literal(item)})" for item in selection)
    return f"{name} IN ({in_list})" if in_list else "TRUE"


def null_to_dash(text: str) -> str:
    """Replace null with a dash."""
    return f"coalesce({text}, {literal(DASH)})"


def concat_sorted_distinct(text: str) -> str:
    """Build an aggregate expression that joins the distinct strings with commas, in ascending order."""
    return f"array_join(sort_array(collect_set({text})), ',')"
