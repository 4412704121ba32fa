"""Table schemas, and the column labels used in reports and query responses."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

COUNT = LongType()
DECIMAL_18_2 = DecimalType(18, 2)
TEXT = StringType()
TIME = TimestampNTZType()


class TimePartitioning(NamedTuple):
    """A table's timestamp column, and its date partition column when the table is partitioned by day."""

    time: str
    day: str


BY_UTC_START = TimePartitioning("interval_start_utc", "date_utc")
BY_LOCAL_HOUR = TimePartitioning("hour_local", "date_local")


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**column_types).fields)


# Additive source counters: n_* are call counts, t_* are durations in seconds.
CALL_COUNTERS = (
    "n_answered",
    "n_abandoned",
    "n_abandoned_sl1",
    "t_talk",
    "t_hold",
    "t_answered_wait",
    "t_abandoned_wait",
)
STATE_COUNTERS = (
    "t_available",
    "t_on_acd",
    "t_on_other_acd",
    "t_dnd",
    "t_acw",
    "t_on_non_acd",
    "t_not_available",
)
OUTBOUND_COUNTERS = ("n_out", "n_out_acd", "t_out", "t_out_acd")
COUNTERS = (*CALL_COUNTERS, *STATE_COUNTERS, "t_logged_in", *OUTBOUND_COUNTERS)

INTERVAL_STATS = build_schema(
    interval_start_utc=TIME,
    agent=TEXT,
    queue=TEXT,
    hkey3=TEXT,
    hkey4=TEXT,
    **dict.fromkeys(COUNTERS, COUNT),
    arrived_at_utc=TIME,
)

# Hourly report columns as (name, type, published label). Whitespace in labels is significant.
_REPORT_COLUMNS = (
    ("hour_local", TIME, "time"),
    ("agent", TEXT, "cName"),
    ("queue", TEXT, "cReportGroup"),
    ("received", COUNT, "Recibidas"),
    ("answered", COUNT, "Respondidas"),
    ("abandoned", COUNT, "Abandonadas"),
    ("abandoned_5s", COUNT, "Abandonadas 5s"),
    ("avg_talk_s", COUNT, "TMO s tHablado/int "),
    ("hold_pct", DECIMAL_18_2, "% Hold"),
    ("avg_wait_answered_s", COUNT, "TME Respondida"),
    ("avg_wait_abandoned_s", COUNT, "TME Abandonada"),
    ("available_h", DECIMAL_18_2, "Tiempo Disponible H"),
    ("talk_h", DECIMAL_18_2, "Tiempo Hablado  H"),
    ("dnd_h", DECIMAL_18_2, "Tiempo Recarga  H"),
    ("acw_h", DECIMAL_18_2, "Tiempo ACW  H"),
    ("unavailable_h", DECIMAL_18_2, "Tiempo No Disponible  H"),
    ("logged_in_h", DECIMAL_18_2, "Tiempo Total LoggedIn"),
    ("acd_h", DECIMAL_18_2, "Hora ACD"),
    ("available_pct", DECIMAL_18_2, "% Disponible"),
    ("talk_pct", DECIMAL_18_2, "% Hablado"),
    ("dnd_pct", DECIMAL_18_2, "% Recarga"),
    ("manual_out_calls", COUNT, "Int. Salientes manuales"),
    ("manual_out_h", DECIMAL_18_2, "Tiempo en int. salientes manuales (H)"),
    ("avg_manual_out_s", COUNT, "TMO s Int. Salientes manuales"),
    ("loaded_at", TIME, "fechaCarga"),
)

LABELS = {name: label for name, _, label in _REPORT_COLUMNS}
KPI_TABLE = build_schema(**{name: data_type for name, data_type, _ in _REPORT_COLUMNS})
KPI_ROWS = StructType([field for field in KPI_TABLE if field.name != "loaded_at"])
KPI_KEY = ["hour_local", "agent", "queue"]
KPI_NAMES = tuple(name for name in KPI_ROWS.names if name not in KPI_KEY)

QUEUES = build_schema(queue=TEXT, queue_ord=COUNT)
AGENTS = build_schema(agent=TEXT)
FRAMES = build_schema(response_id=COUNT, queue=TEXT, payload=TEXT)

# Query service responses are column-major: ``fields`` names the arrays in ``values``.
# Values are read as strings because one array may mix numbers, quoted numbers and text.
FRAME = build_schema(
    schema=build_schema(fields=ArrayType(build_schema(name=TEXT))),
    data=build_schema(values=ArrayType(ArrayType(TEXT))),
)
# Frames are read as variants so that one malformed frame does not affect the others.
RESPONSE = build_schema(
    results=build_schema(A=build_schema(frames=ArrayType(VariantType())))
)
