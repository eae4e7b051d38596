"""Numeric conventions shared by all operators."""

import numpy as np

# MW and MWh amounts this close to zero are solver noise or rounding error.
TOLERANCE = 1e-6


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def snap_to_zero(value: str) -> str:
    """Replace values within the tolerance of zero with exactly 0."""
    return f"if(abs({value}) <= {TOLERANCE}, 0D, {value})"


def snap_array_to_zero(values: np.ndarray) -> np.ndarray:
    """Apply the equivalent of ``snap_to_zero`` to a NumPy array."""
    return np.where(np.abs(values) <= TOLERANCE, 0.0, values)


def positive_part(value: str) -> str:
    """Return ``value`` if it is positive, otherwise 0. Null also becomes 0."""
    return f"greatest({value}, 0D)"


def total(value: str, where: str = "") -> str:
    """Sum ``value`` over the rows that match ``where``, returning 0 instead of null if there is nothing to sum."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0D)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient if the divisor is positive, otherwise null."""
    return f"if({divisor} > 0, ({dividend}) / ({divisor}), NULL)"


def exceeds(value: str, limit: str = "0") -> str:
    """Test whether ``value`` exceeds ``limit`` by more than the tolerance; false if either is null."""
    return f"coalesce(({value}) - ({limit}) > {TOLERANCE}, false)"
