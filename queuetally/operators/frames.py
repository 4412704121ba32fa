"""Decode saved responses from the query service. Malformed payloads never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from queuetally import schemas
from queuetally.functions.cells import (
    has_unparseable_cell,
    read_decimals,
    read_ids,
    read_whole_numbers,
)
from queuetally.functions.times import epoch_ms_to_utc, utc_to_local
from queuetally.operators.batches import with_reject_reason, split_rejected_rows
from queuetally.schemas import KPI_KEY, KPI_NAMES, KPI_ROWS, LABELS
from queuetally.settings import DEFAULT_ZONE

# Spark's JSON parser converts numbers via double, so numbers in arrays are quoted first to preserve precision. Each
# match resumes where the previous one ended and skips whole strings and other tokens up to the next such number.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,\]])"
_NEXT_NUMBER_PATTERN = rf'\G((?:[\s,\[]++|{_STRING_PATTERN}|(?!{_NUMBER_PATTERN})[^"\s,\[]++)*+)([-+.\deE]++)'

# The parser also ignores content after the first JSON value, so each payload is wrapped in an envelope. The parsed
# envelope has exactly one response and a matching payload hash (``seal``) only if the payload is one valid value.
_ENVELOPE_SCHEMA = schemas.build_schema(
    responses=ArrayType(schemas.RESPONSE), seal=schemas.COUNT
)
_IS_ENVELOPE_VALID_SQL = (
    "envelope.seal = xxhash64(payload) AND size(envelope.responses) = 1"
)
_FRAMES_SQL = (
    f"if({_IS_ENVELOPE_VALID_SQL}, get(envelope.responses, 0).results.A.frames, NULL)"
)

_ERROR_REASON_SQL = f"""CASE
    WHEN payload IS NULL THEN 'no_payload'
    WHEN frame IS NULL THEN 'no_frame'
    WHEN array_contains(labels, '{LABELS["hour_local"]}') IS NOT TRUE THEN 'no_time'
    WHEN (array_size(arrays) = array_size(labels) AND forall(arrays, a -> a IS NOT NULL)) IS NOT TRUE
        THEN 'bad_shape'
END"""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response into the ``labels`` and ``arrays`` of its first frame, its shape and any error reason."""
    quoted = regexp_replace("payload", _NEXT_NUMBER_PATTERN, '$1"$2"')
    envelope_json = concat(
        lit('{"responses":['), quoted, lit('],"seal":'), xxhash64("payload"), lit("}")
    )
    envelope = from_json(
        envelope_json, _ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"}
    )
    parsed_df = _with_pushdown_barrier(
        responses_df.withColumn("envelope", envelope), "envelope"
    ).withColumn("frames", expr(_FRAMES_SQL))
    parsed_df = _with_pushdown_barrier(
        parsed_df.withColumn("frame", get("frames", 0).try_cast(schemas.FRAME)), "frame"
    )
    return (
        parsed_df.selectExpr(
            "*", "frame.schema.fields.name AS labels", "frame.data.values AS arrays"
        )
        .selectExpr("*", f"{_ERROR_REASON_SQL} AS error_reason")
        .selectExpr(
            "*",
            "if(error_reason IS NULL, transform(arrays, a -> bigint(array_size(a))), NULL) AS lengths",
        )
        .selectExpr(
            "response_id",
            "queue",
            "payload",
            "labels",
            "arrays",
            "error_reason",
            "array_min(lengths) AS n_rows",
            "array_max(lengths) - array_min(lengths) AS n_cut",
            "if(error_reason IS NULL, array_size(frames) - 1L, NULL) AS n_extra_frames",
        )
    )


def frame_status(responses_df: DataFrame) -> DataFrame:
    """Classify each response as ``ok``, ``empty`` or ``error``, and count the rows and frames that decoding drops."""
    status = "CASE WHEN error_reason IS NOT NULL THEN 'error' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status"
    return parse_responses(responses_df).selectExpr(
        "response_id",
        "queue",
        status,
        "error_reason",
        "n_rows",
        "n_cut",
        "n_extra_frames",
    )


def explode_response_cells(responses_df: DataFrame) -> DataFrame:
    """Return one row per response and array position, with the 24 fields raw in ``cells`` and parsed in ``values``.

    Arrays are converted before they are transposed. Converting 24 columns in one projection would
    generate a method too large for the JVM to compile.
    """
    metadata_cols = ["response_id", "requested_queue", "error_reason", "failed_payload"]
    field_exprs = [
        f"coalesce(get(arrays, int(array_position(labels, '{LABELS[name]}')) - 1), array()) AS {name}"
        for name in KPI_ROWS.names
    ]
    arrays_df = parse_responses(responses_df).selectExpr(
        "response_id",
        "queue AS requested_queue",
        "error_reason",
        "if(error_reason IS NULL, NULL, payload) AS failed_payload",
        "n_rows",
        *field_exprs,
    )
    cells = arrays_zip(*KPI_ROWS.names)
    values = arrays_zip(*map(_parse_field, KPI_ROWS.names))
    rows = F.slice(
        arrays_zip(cells.alias("cells"), values.alias("values")), 1, expr("int(n_rows)")
    )
    return arrays_df.select(
        *metadata_cols, posexplode_outer(rows).alias("pos", "row")
    ).select(*metadata_cols, "pos", "row.*")


def decode_responses(responses_df: DataFrame, zone: str) -> DataFrame:
    """Decode responses into the KPI rows and error details needed by a load, parsing each payload once.

    A decoded row has its ``pos``, typed KPI columns, a ``reject_reason`` and, if rejected, its
    ``raw`` cells as JSON. A response without rows appears once with a null ``pos``; if it failed, it
    also has an ``error_reason`` and its payload in ``raw``. ``requested_queue`` is the queue that was queried.
    """
    typed_df = (
        explode_response_cells(responses_df)
        .select("*", "values.*")
        .withColumn("hour_utc", epoch_ms_to_utc("hour_local"))
        .withColumn("hour_local", utc_to_local("hour_utc", zone))
    )
    has_bad_value = has_unparseable_cell({f"cells.{name}": name for name in KPI_NAMES})
    return _with_pushdown_barrier(
        with_reject_reason(typed_df, has_bad_value), "reject_reason"
    ).selectExpr(
        "response_id",
        "requested_queue",
        "error_reason",
        "bigint(pos) AS pos",
        *KPI_ROWS.names,
        "if(pos IS NULL, NULL, reject_reason) AS reject_reason",
        "CASE WHEN pos IS NULL THEN failed_payload WHEN reject_reason IS NOT NULL THEN to_json(cells) END AS raw",
    )


def decode_frames(responses_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return typed KPI rows by response and position, with a ``reject_reason`` on those that cannot be stored.

    Fields are matched by label. Only a response's first frame is read, truncated to its shortest array.
    """
    decoded_df = decode_responses(responses_df, zone).filter("pos IS NOT NULL")
    return decoded_df.select("response_id", "pos", *KPI_ROWS.names, "reject_reason")


def frame_restatements(decoded_df: DataFrame) -> DataFrame:
    """Return the keys whose values differ between reads; a first-write-wins load keeps only the first version."""
    valid_df, _ = split_rejected_rows(decoded_df)
    occurrence = struct("response_id", "pos", "received")
    versions_df = valid_df.groupBy(*KPI_ROWS.names).agg(
        count("*").alias("n_reads"),
        F.min(occurrence).alias("earliest"),
        F.max(occurrence).alias("latest"),
    )
    return (
        versions_df.groupBy(*KPI_KEY)
        .agg(
            expr("sum(n_reads) AS n_reads"),
            expr("count(*) AS n_versions"),
            expr("min(earliest).response_id AS first_response_id"),
            expr("min(earliest).received AS first_received"),
            expr("max(latest).response_id AS last_response_id"),
            expr("max(latest).received AS last_received"),
        )
        .filter("n_versions > 1")
    )


def _parse_field(name: str) -> Column:
    parsers = {schemas.TEXT: read_ids, schemas.DECIMAL_18_2: read_decimals}
    return parsers.get(KPI_ROWS[name].dataType, read_whole_numbers)(name).alias(name)


def _with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Pass an expensive column through a one-row generator so the optimizer does not inline it into later filters."""
    return df.withColumn(column, explode(array(column)))
