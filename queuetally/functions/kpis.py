"""Definitions of the 20 additive sums and the 21 KPIs derived from them at any grain.

Sums ignore nulls and are null when there are no non-null inputs. Nulls propagate through the formulas,
so a counter that was never reported is not mistaken for zero.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from queuetally.functions.arithmetic import hours, idiv, pct
from queuetally.schemas import COUNTERS, KPI_NAMES

# Talk time is computed in two ways. The talk KPIs add the two counters after aggregation, while t_on_any_acd
# adds them per row and so excludes rows where either is null. As a result, talk_pct can exceed 100.
_TALK_TIME_SQL = "t_on_acd + t_on_other_acd"
_ACD_TIME_SQL = "t_available + t_on_any_acd + t_dnd"
_MANUAL_CALLS_SQL = "n_out - n_out_acd"
_MANUAL_TIME_SQL = "t_out - t_out_acd"

# Maps each sum to the row-level expression it aggregates.
SUM_TERMS = {name: name for name in COUNTERS} | {"t_on_any_acd": _TALK_TIME_SQL}
SUM_NAMES = tuple(SUM_TERMS)

# Maps each KPI name to (function, *operands).
_KPI_FORMULAS = {
    "received": (expr, "n_answered + n_abandoned"),
    "answered": (expr, "n_answered"),
    "abandoned": (expr, "n_abandoned"),
    "abandoned_5s": (expr, "n_abandoned_sl1"),
    "avg_talk_s": (idiv, "t_talk", "n_answered"),
    "hold_pct": (pct, "t_hold", "t_talk"),
    "avg_wait_answered_s": (idiv, "t_answered_wait", "n_answered"),
    "avg_wait_abandoned_s": (idiv, "t_abandoned_wait", "n_abandoned"),
    "available_h": (hours, "t_available"),
    "talk_h": (hours, _TALK_TIME_SQL),
    "dnd_h": (hours, "t_dnd"),
    "acw_h": (hours, "t_acw"),
    "unavailable_h": (hours, "t_on_non_acd + t_not_available"),
    "logged_in_h": (hours, "t_logged_in"),
    "acd_h": (hours, _ACD_TIME_SQL),
    "available_pct": (pct, "t_available", _ACD_TIME_SQL),
    "talk_pct": (pct, _TALK_TIME_SQL, _ACD_TIME_SQL),
    "dnd_pct": (pct, "t_dnd", _ACD_TIME_SQL),
    "manual_out_calls": (expr, _MANUAL_CALLS_SQL),
    "manual_out_h": (hours, _MANUAL_TIME_SQL),
    "avg_manual_out_s": (idiv, _MANUAL_TIME_SQL, _MANUAL_CALLS_SQL),
}

# Call KPIs, as opposed to agent-time KPIs. These depend only on the call counters.
CALL_KPI_NAMES = KPI_NAMES[:8]


def build_sum_aggregates(*names: str, **aliased_exprs: str) -> list[Column]:
    """Build sum aggregates. Positional columns keep their names; keyword expressions are aliased to the keyword."""
    operands = {name: name for name in names} | aliased_exprs
    return [expr(f"sum({operand}) AS {name}") for name, operand in operands.items()]


def build_counter_aggregates() -> list[Column]:
    """Build the aggregates that compute the 20 sums from source rows."""
    return build_sum_aggregates(**SUM_TERMS)


def build_kpi_columns(names: Iterable[str] = KPI_NAMES) -> list[Column]:
    """Build column expressions that derive the named KPIs from the sums."""
    return [_build_kpi_column(name) for name in names]


def get_kpi_inputs(name: str) -> list[str]:
    """Return the names of the sums that a KPI depends on."""
    _, *operands = _KPI_FORMULAS[name]
    tokens = " ".join(operands).split()
    return [sum_name for sum_name in SUM_NAMES if sum_name in tokens]


def _build_kpi_column(name: str) -> Column:
    formula_fn, *operands = _KPI_FORMULAS[name]
    return formula_fn(*operands).alias(name)
