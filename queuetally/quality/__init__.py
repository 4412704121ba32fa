"""Data quality checks for the source, the stored KPI table and the agent rosters."""
