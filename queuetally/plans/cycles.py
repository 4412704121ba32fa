"""Run recurring load cycles. All state is in the table and the registry, so a job resumes after a restart."""

import logging
import re
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from queuetally.functions.times import timestamp_ntz_literal
from queuetally.operators.batches import AUDIT_COUNTS
from queuetally.settings import LoadSettings, utc_now
from queuetally.streaming.runs import create_heartbeat_stream
from queuetally.workspace import new_run_path, materialize_in_memory

log = logging.getLogger(__name__)

# Loads the given queues with the given settings and returns the audit.
LoadFunction = Callable[[DataFrame, LoadSettings], DataFrame]

# SQLSTATE prefixes that a single queue's rows can cause: data exception, constraint violation, corrupt file.
_DATA_ERROR_STATES = ("22", "23", "KD001")


class QueueLoadError(RuntimeError):
    """Raised when at least one queue failed to load. The remaining queues were loaded."""


def filter_arrived_by(stats: DataFrame, as_of_utc: datetime) -> DataFrame:
    """Return the source rows that had arrived by ``as_of_utc``, for replaying a past cycle."""
    return stats.filter(col("arrived_at_utc") <= timestamp_ntz_literal(as_of_utc))


def run_cycle(
    load_fn: LoadFunction, queues: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Load all queues and return the audit with ``cycle_utc`` and ``error``.

    A queue that fails gets the status ``error`` and the others proceed. On a data error, the queues are
    bisected and each half is retried in order to isolate the failure. Retries are safe because loads are
    idempotent. Any other failure, such as an outage, is reported for all queues without a retry.
    """
    return _load_isolating_failures(load_fn, queues, settings).select(
        timestamp_ntz_literal(settings.as_of_utc).alias("cycle_utc"), "*"
    )


def run_cycles(
    load_fn: LoadFunction,
    queues: DataFrame,
    settings: LoadSettings,
    clocks_utc: Iterable[datetime],
) -> DataFrame:
    """Run one cycle per as-of time in ``clocks_utc``, back to back, and return the union of their audits."""
    audits = [
        run_cycle(load_fn, queues, settings.at(as_of_utc)) for as_of_utc in clocks_utc
    ]
    if not audits:
        raise ValueError("clocks_utc must hold at least one clock")
    return reduce(DataFrame.unionByName, audits)


def run_hourly(
    load_fn: LoadFunction,
    queues: DataFrame,
    settings: LoadSettings,
    on_audit: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Run a cycle immediately and then on every wall-clock hour until the query is stopped.

    The stream carries no data and is used only for its trigger, which Spark aligns to the hour. If a whole
    cycle fails, the error is logged and the next cycle loads the missed hours.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            on_audit(run_cycle(load_fn, queues, settings.at(utc_now())))
        except Exception:
            log.exception("Cycle %d failed", batch_id)

    spark = queues.sparkSession
    return (
        create_heartbeat_stream(spark)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", new_run_path(spark, "hourly-trigger"))
        .trigger(processingTime="1 hour")
        .start()
    )


def raise_on_failure(audit: DataFrame) -> None:
    """Raise ``QueueLoadError`` if any queue failed, for callers that must not treat a partial load as a success."""
    failure = audit.filter("status = 'error'").first()
    if failure:
        raise QueueLoadError(
            f"queue {failure.queue!r} failed as of {failure.cycle_utc} UTC: {failure.error}"
        )


def _load_isolating_failures(
    load_fn: LoadFunction, queues: DataFrame, settings: LoadSettings
) -> DataFrame:
    try:
        return load_fn(queues, settings).withColumn("error", expr("string(NULL)"))
    except (PySparkException, Py4JJavaError) as error:
        error_message = str(
            error.java_exception if isinstance(error, Py4JJavaError) else error
        ).splitlines()[0]
        is_data_error = _get_sql_state(queues.sparkSession, error).startswith(
            _DATA_ERROR_STATES
        )
    n_queues = queues.count()
    log.warning("A load of %d queue(s) failed: %s", n_queues, error_message)
    if n_queues <= 1 or not is_data_error:
        zero_counts = (f"0L AS {name}" for name in AUDIT_COUNTS)
        failure_audit = queues.selectExpr(
            "queue", "'error' AS status", "false AS backfilled", *zero_counts
        )
        return failure_audit.withColumn("error", lit(error_message))
    sorted_queues = queues.orderBy("queue_ord")
    first_half_audit = _load_isolating_failures(
        load_fn, materialize_in_memory(sorted_queues.limit(n_queues // 2)), settings
    )
    return first_half_audit.unionByName(
        _load_isolating_failures(
            load_fn,
            materialize_in_memory(sorted_queues.offset(n_queues // 2)),
            settings,
        )
    )


def _get_sql_state(spark: SparkSession, error: PySparkException | Py4JJavaError) -> str:
    """Return the SQLSTATE of a JDBC error or of the innermost Spark error, or an empty string if there is none."""
    cause = getattr(error, "java_exception", None)
    if cause is not None and is_instance_of(
        spark.sparkContext._gateway, cause, "java.sql.SQLException"
    ):
        return cause.getSQLState() or ""
    return "".join(re.findall(r"SQLSTATE: (\w{5})", str(error))[-1:])
