"""Exact KPI arithmetic. A null operand or a zero divisor returns null.

Doubles round ties incorrectly (23/160 is 14.38 %, not 14.37 %) and decimal division is slow. Quotients
are therefore truncated to integer thousandths, whose last digit determines the rounding direction exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Largest percentage numerator that can be scaled without overflowing a 64-bit integer.
_MAX_LONG_PART = (2**63 - 1) // 100_000


def idiv(numerator: str, divisor: str) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return expr(f"div({numerator}, nullif({divisor}, 0))")


def pct(part: str, whole: str) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimal places with ties away from zero."""
    return _thousandths_to_decimal(
        f"CASE WHEN ({whole}) = 0 THEN NULL "
        f"WHEN abs({part}) <= {_MAX_LONG_PART} THEN div(100000L * ({part}), {whole}) "
        f"ELSE div(100000 * CAST({part} AS DECIMAL(20, 0)), {whole}) END"
    )


def hours(seconds: str) -> Column:
    """Convert seconds to hours, rounded to two decimal places with ties away from zero."""
    return _thousandths_to_decimal(f"div(10L * ({seconds}), 36)")


def _thousandths_to_decimal(thousandths: str) -> Column:
    return expr(f"CAST({thousandths} * 0.001 AS DECIMAL(18, 2))")
