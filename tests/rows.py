"""Helpers for building small test inputs. All IDs and values in the tests are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from queuetally import schemas

TABLE_SCHEMAS = {
    "interval_stats": schemas.INTERVAL_STATS,
    "agent_hourly_kpi": schemas.KPI_TABLE,
    "frames": schemas.FRAMES,
    "queues": schemas.QUEUES,
    "agent_registry": schemas.AGENTS,
    "agent_allowlist": schemas.AGENTS,
    "agent_watchlist": schemas.AGENTS,
}


def at(timestamp):
    """Parse ``MM-DD HH:MM`` as a datetime in 2025. Return non-string values unchanged."""
    return (
        datetime.fromisoformat(f"2025-{timestamp}")
        if isinstance(timestamp, str)
        else timestamp
    )


def interval(start, agent="ana", queue="sales", arrived=None, **values):
    """Build a summary-level source row. Counters default to zero."""
    return {
        "interval_start_utc": at(start),
        "agent": agent,
        "queue": queue,
        "hkey3": "*",
        "hkey4": "*",
        **dict.fromkeys(schemas.COUNTERS, 0),
        "arrived_at_utc": at(arrived or start),
        **values,
    }


def make_kpi_row(hour, agent="ana", queue="sales", loaded="07-01 00:00", **kpis):
    """Build a KPI table row. KPIs default to null."""
    return {
        "hour_local": at(hour),
        "agent": agent,
        "queue": queue,
        "loaded_at": at(loaded),
        **kpis,
    }


def to_epoch_ms(utc_time):
    return int(at(utc_time).replace(tzinfo=UTC).timestamp() * 1000)


def make_frame(**columns):
    """Build a response frame, mapping column names to their field labels where defined."""
    fields = [{"name": schemas.LABELS.get(name, name)} for name in columns]
    return {"schema": {"fields": fields}, "data": {"values": list(columns.values())}}


def make_payload(*frames):
    return json.dumps({"results": {"A": {"frames": list(frames)}}})


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.INTERVAL_STATS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_agents_df(spark, *agents):
    return make_df(spark, [{"agent": agent} for agent in agents], schemas.AGENTS)


def make_responses_df(spark, *payloads, queue="sales", first_id=1):
    rows = [
        {"response_id": response_id, "queue": queue, "payload": payload}
        for response_id, payload in enumerate(payloads, first_id)
    ]
    return make_df(spark, rows, schemas.FRAMES)


def write_dataset(data_dir: Path, **tables):
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
