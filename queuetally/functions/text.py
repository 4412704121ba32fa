"""String cleaning for ids and cells. Whitespace always means Unicode whitespace, including no-break spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Sentinel strings that upstream systems use for missing values. Case-sensitive: 'Null' is a valid value.
_NULL_SENTINELS_SQL = "('', 'NULL', 'null')"


def is_present(text: str) -> Column:
    """Return whether ``text`` is not null, blank or a sentinel. The result is never null."""
    return expr(is_present_sql(text))


def null_sentinels(text: str) -> Column:
    """Replace sentinel strings with null."""
    return expr(f"CASE WHEN {text} NOT IN {_NULL_SENTINELS_SQL} THEN {text} END")


def null_blanks(text: str) -> Column:
    """Replace sentinels and whitespace-only strings with null. Other values are not trimmed."""
    return expr(f"CASE WHEN {is_present_sql(text)} THEN {text} END")


def strip_id(text: str) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that ``trim`` would leave."""
    return expr(rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s+\z', '')")


def is_present_sql(text: str) -> str:
    """Return the ``is_present`` predicate as a SQL string, for use inside a larger expression."""
    # Fast path: a string starting with a visible ASCII character is not blank, so most rows skip the regex.
    not_blank_sql = rf"({text} >= '!' AND {text} <= '~' OR {text} RLIKE r'(?U)\S')"
    return f"{text} IS NOT NULL AND {text} NOT IN {_NULL_SENTINELS_SQL} AND {not_blank_sql}"
