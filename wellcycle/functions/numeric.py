"""Numeric SQL expressions with explicit null, NaN and infinity handling. Spark orders NaN above every number."""

import math
from collections.abc import Iterable, Sequence

INFINITY = "double('inf')"
NAN = "double('nan')"


def number(value: float) -> str:
    """Format ``value`` as a full-precision SQL double literal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` to [low, high], preserving null and NaN."""
    low_sql, high_sql = number(low), number(high)
    return (
        f"CASE WHEN {value} < {low_sql} THEN {low_sql} "
        f"WHEN {value} > {high_sql} AND NOT isnan({value}) THEN {high_sql} ELSE {value} END"
    )


def clamp_unchecked(value: str, low: float, high: float) -> str:
    """Clamp a value that is neither null nor NaN. Cheaper than ``clamp`` because it evaluates ``value`` once."""
    return f"least(greatest({value}, {number(low)}), {number(high)})"


def exceeds(value: str, limit: float) -> str:
    """Check whether ``value > limit``, returning false for NaN."""
    return f"({value} > {number(limit)} AND NOT isnan({value}))"


def is_finite(value: str) -> str:
    """Check whether ``value`` is neither NaN nor infinite. Null input returns null."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null so that missing values have a single representation."""
    return f"nanvl({value}, NULL)"


def all_finite(values: str) -> str:
    """Check that a non-empty array contains no null, NaN or infinite values."""
    no_null_or_nan = f"array_contains({values}, float('nan')) <=> false"
    return f"({no_null_or_nan} AND array_max({values}) < {INFINITY} AND array_min({values}) > -{INFINITY})"


def array_of(exprs: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(exprs)})"


def name_at(names: Iterable[str], index: str) -> str:
    """Return the name at the zero-based ``index``, or null if it is out of range."""
    return f"get({array_of(repr(name) for name in names)}, {index})"


def total(terms: Sequence[str]) -> str:
    """Sum ``terms``, returning 0 if empty. Long sums are split recursively to keep the expression tree shallow."""
    if len(terms) <= 32:
        return f"({' + '.join(terms) or '0D'})"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"
