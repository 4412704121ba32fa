"""Reports on queues, agents and staffing.

All reports are computed from the source counters, never from rounded hourly KPIs. Rows are aggregated
before any window function, so a queue or agent partition holds calendar periods, not source rows.
"""
