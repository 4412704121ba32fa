"""Detect rows that violate a target's column constraints, so that one bad row does not fail its whole queue."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import expr

from queuetally.schemas import KPI_ROWS


@dataclass(frozen=True)
class ColumnLimit:
    """Constraints on one column of a target table.

    Attributes:
        max_length: Maximum string length in code points, including padding.
        counts_utf16: Whether length is measured in UTF-16 code units instead, as it is in many databases.
        bounds: Minimum and maximum numeric value, both inclusive.
        nullable: Whether nulls are allowed.
    """

    max_length: int | None = None
    counts_utf16: bool = False
    bounds: tuple[int | Decimal, int | Decimal] | None = None
    nullable: bool = True


ColumnLimits = Mapping[str, ColumnLimit]
NO_LIMITS: ColumnLimits = MappingProxyType({})


def integer_bounds(bits: int, signed: bool = True) -> tuple[int, int]:
    """Return the minimum and maximum value of an integer type."""
    return (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1) if signed else (0, 2**bits - 1)


def decimal_bounds(precision: int, scale: int) -> tuple[Decimal, Decimal]:
    """Return the minimum and maximum value of a decimal type."""
    return Decimal(f"-{'9' * precision}E{-scale}"), Decimal(
        f"{'9' * precision}E{-scale}"
    )


def first_limit_violation(limits: ColumnLimits) -> Column:
    """Return ``(bad_column, reason)`` for the first KPI column that violates its limit, or null if none does."""
    if unknown_cols := set(limits) - set(KPI_ROWS.names):
        raise ValueError(
            f"there are limits for unknown columns: {sorted(unknown_cols)}"
        )
    cases = [
        f"WHEN {condition} THEN struct('{name}' AS bad_column, '{reason}' AS reason)"
        for name in KPI_ROWS.names
        for reason, condition in _violation_conditions(
            name, limits.get(name, ColumnLimit())
        )
    ]
    null_struct = "CAST(NULL AS STRUCT<bad_column: STRING, reason: STRING>)"
    return expr(f"CASE {' '.join(cases)} END" if cases else null_struct)


def _violation_conditions(name: str, limit: ColumnLimit) -> Iterator[tuple[str, str]]:
    if not limit.nullable:
        yield "null_value", f"{name} IS NULL"
    if limit.max_length is not None:
        surrogate_pairs = (
            rf"regexp_count({name}, r'[\x{{10000}}-\x{{10FFFF}}]')"
            if limit.counts_utf16
            else 0
        )
        yield "too_long", f"length({name}) + {surrogate_pairs} > {limit.max_length}"
    if limit.bounds is not None:
        yield "out_of_range", f"{name} < {limit.bounds[0]} OR {name} > {limit.bounds[1]}"
