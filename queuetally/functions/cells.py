"""Parsers for arrays of string cells. Unparseable cells become null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from queuetally.functions.text import is_present_sql


def read_ids(cells: str) -> Column:
    """Replace blank and sentinel cells with null, leaving other ids unchanged."""
    return _transform_cells(cells, f"CASE WHEN {is_present_sql('cell')} THEN cell END")


def read_whole_numbers(cells: str) -> Column:
    """Parse cells as 64-bit integers, accepting forms like ``7.0`` and ``7e0``. Fractional values become null."""
    decimal_sql = "try_cast(cell AS DECIMAL(38, 19))"
    # The DOUBLE and regex checks catch fractions too small to represent in 19 decimal places.
    is_integer_sql = rf"{decimal_sql} % 1 = 0 AND try_cast(cell AS DOUBLE) % 1 = 0 AND cell NOT RLIKE r'\.0*+[1-9]\d*+\s*+$'"
    return _transform_cells(
        cells,
        f"coalesce(try_cast(cell AS BIGINT), if({is_integer_sql}, try_cast({decimal_sql} AS BIGINT), NULL))",
    )


def read_decimals(cells: str) -> Column:
    """Parse cells as decimals, rounded to two decimal places with ties away from zero."""
    return _transform_cells(cells, "try_cast(cell AS DECIMAL(18, 2))")


def has_unparseable_cell(parsed_by_cell: Mapping[str, str]) -> Column:
    """Return whether any cell parsed to null despite holding a value other than a blank, a sentinel or NaN."""
    # When Spark reads an unquoted JSON NaN token as a string, the result includes quotes.
    has_value_sql = f"""{is_present_sql("cell")} AND cell NOT IN ('NaN', '"NaN"')"""
    unparsed_cells_sql = ", ".join(
        f"if({parsed} IS NULL, {cell}, NULL)" for cell, parsed in parsed_by_cell.items()
    )
    return expr(f"exists(array({unparsed_cells_sql}), cell -> {has_value_sql})")


def _transform_cells(cells: str, parse_sql: str) -> Column:
    return expr(f"transform({cells}, cell -> {parse_sql})")
