"""Column expressions that use only built-in Spark functions.

Operands are column names or SQL expression strings; results are ``Column`` objects.
"""
