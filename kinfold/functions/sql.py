"""Small helpers for composing SQL expressions."""

from collections.abc import Iterable


def literal(value: str | int | bool) -> str:
    """Render a Python value as a SQL literal."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def array_literal(values: Iterable[str | int]) -> str:
    """Render Python values as a SQL array."""
    return f"array({comma_join(map(literal, values))})"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests the expression against the Python values."""
    return f"({expression} IN ({comma_join(map(literal, values))}))"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def present(*expressions: str) -> str:
    """Check that all expressions are non-null."""
    return all_of(f"{expression} IS NOT NULL" for expression in expressions)


def weighted_mode_struct(value: str, weight: str) -> str:
    """Aggregate to a struct whose ``value`` is the ``weighted_mode``. Usable over a window."""
    return (
        f"min(IF({value} IS NULL, NULL, struct(-{weight} AS rank, {value} AS value)))"
    )


def weighted_mode(value: str, weight: str) -> str:
    """Aggregate to the non-null value with the highest weight, breaking ties by smallest value."""
    return f"{weighted_mode_struct(value, weight)}.value"
