"""Call-centre KPIs on Spark: hourly roll-ups, incremental loads, quality checks and reports."""
