"""Erlang C staffing as a column expression."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

# Search radius around the offered load, in standard deviations. Terms outside this range are
# below double precision.
_NUM_STD_DEVS = 9


def erlang_c_staffing(
    load: str, handle_time_s: str, target_level: float, answer_time_s: float
) -> Column:
    """Return the minimum staffing that meets service level ``target_level``, as an ``(agents, level)`` struct.

    ``load`` is in erlangs. The Erlang B recurrence B(n) = a B(n-1) / (n + a B(n-1)) cannot overflow
    and converges within a few standard deviations regardless of its initial value, so iteration starts
    just below the load. Each row therefore takes O(sqrt(load)) steps, even for very large loads.
    """
    if not 0 < target_level < 1:
        raise ValueError(f"target_level must lie between 0 and 1, got {target_level}")
    offered_load = expr(load)
    handle_time = expr(handle_time_s)
    search_radius = _NUM_STD_DEVS * (sqrt(offered_load) + 2)
    candidates = sequence(
        greatest(floor(offered_load - search_radius), lit(1)),
        ceil(offered_load + search_radius),
    )

    def service_level(state: Column) -> Column:
        agents = state["agents"]
        blocking_prob = state["blocked"]
        wait_prob = (
            agents
            * blocking_prob
            / (agents - offered_load + offered_load * blocking_prob)
        )
        level = 1 - wait_prob * exp(
            answer_time_s * (offered_load - agents) / handle_time
        )
        return when(agents > offered_load, level).otherwise(0.0)

    def add_agent(state: Column, agents: Column) -> Column:
        blocked_load = offered_load * state["blocked"]
        next_state = struct(
            agents.alias("agents"),
            (blocked_load / (agents + blocked_load)).alias("blocked"),
        )
        return when(service_level(state) >= target_level, state).otherwise(next_state)

    return aggregate(
        candidates,
        expr("named_struct('agents', 0L, 'blocked', 1D)"),
        add_agent,
        lambda state: struct(
            state["agents"].alias("agents"), service_level(state).alias("level")
        ),
    )
