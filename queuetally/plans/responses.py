"""Load saved query responses into the KPI table."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, to_json, when

from queuetally.operators.batches import (
    dedup_batch,
    filter_new_rows,
    split_rejected_rows,
    stamp_load_time,
    filter_new_rows_null_safe,
)
from queuetally.operators.filters import (
    ReadableSource,
    filter_matching_days,
    filter_queues,
)
from queuetally.operators.frames import decode_responses
from queuetally.operators.limits import NO_LIMITS, ColumnLimits, first_limit_violation
from queuetally.operators.ranges import high_water_marks
from queuetally.plans.loading import KpiTarget
from queuetally.schemas import BY_LOCAL_HOUR, COUNT, KPI_ROWS, TEXT, build_schema
from queuetally.settings import LoadSettings
from queuetally.sources.tables import ParquetTable
from queuetally.workspace import materialize, materialize_in_memory

_QUARANTINE_SCHEMA = build_schema(
    response_id=COUNT, pos=COUNT, requested_queue=TEXT, reason=TEXT, raw=TEXT
)


@dataclass(frozen=True)
class ResponseLoadPlan:
    """The planned writes and audit for a batch of responses.

    Attributes:
        inserts: The KPI rows to append.
        set_aside: Failed responses and rejected rows, in the schema of ``response_quarantine_table``.
        audit: Per requested queue, response counts by status and row counts by outcome.
    """

    inserts: DataFrame
    set_aside: DataFrame
    audit: DataFrame


@dataclass(frozen=True)
class GapHoldPolicy:
    """Prevent a queue's high-water mark from advancing past hours that a failed response may have contained.

    A failed response opens a gap after the latest hour stored or received before it. The queue's rows for later
    hours are held back until a subsequent response resends that hour or the failed response is ``acknowledged``.
    """

    acknowledged: Collection[int] = ()


def response_quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for rejected rows and failed responses.

    Rejected rows keep their raw cells. Failed responses keep their payload and have a null ``pos``.
    """
    return ParquetTable(spark, path, _QUARANTINE_SCHEMA)


def plan_response_load(
    frames: DataFrame,
    stored: ReadableSource,
    queues: DataFrame,
    settings: LoadSettings,
    hold_policy: GapHoldPolicy | None = None,
    limits: ColumnLimits = NO_LIMITS,
) -> ResponseLoadPlan:
    """Decode the listed queues' responses and select the earliest valid row for each key not yet stored.

    An undecodable response or a row that violates the target's ``limits`` is quarantined without failing the load.
    With ``hold_policy``, the audit also includes the ``held`` row count and the blocking response ID in ``held_by``.
    """
    decoded = _apply_column_limits(
        materialize(decode_responses(filter_queues(frames, queues), settings.zone)),
        limits,
    )
    valid, rejected = split_rejected_rows(decoded.filter("pos IS NOT NULL"))
    rows_by_outcome = {}
    if hold_policy:
        gaps = materialize_in_memory(
            _find_open_gaps(
                decoded,
                valid,
                high_water_marks(stored, queues, settings.loaded_at),
                hold_policy,
            )
        )
        is_after_gap = expr("requested_queue = gap_queue AND hour_local > gap_after")
        valid, rows_by_outcome["held"] = valid.join(
            gaps, is_after_gap, "left_anti"
        ), valid.join(gaps, is_after_gap, "left_semi")
    deduplicated = dedup_batch(
        valid.select("response_id", "pos", "requested_queue", *KPI_ROWS.names),
        ["response_id", "pos"],
    )
    inserts = materialize(
        filter_new_rows(
            deduplicated, filter_matching_days(stored, valid, BY_LOCAL_HOUR)
        )
    )
    audit = _build_audit(decoded, queues, inserted=inserts, **rows_by_outcome)
    if hold_policy:
        audit = audit.join(
            gaps.selectExpr("gap_queue AS queue", "held_by"), "queue", "left"
        )
    quarantine_rows = decoded.filter("error_reason IS NOT NULL").unionByName(rejected)
    quarantine_rows = quarantine_rows.withColumn(
        "reason", coalesce("error_reason", "reject_reason")
    )
    return ResponseLoadPlan(
        inserts, quarantine_rows.select(*_QUARANTINE_SCHEMA.names), audit
    )


def load_frames(
    frames: DataFrame,
    target: KpiTarget,
    queues: DataFrame,
    settings: LoadSettings,
    quarantine: ParquetTable,
    hold_policy: GapHoldPolicy | None = None,
) -> DataFrame:
    """Execute the plan from ``plan_response_load`` and return its audit. Reloading the same responses is idempotent."""
    plan = plan_response_load(
        frames, target, queues, settings, hold_policy, target.limits
    )
    audit = materialize_in_memory(plan.audit)
    if not audit.filter("n_errors + rejected > 0").isEmpty():
        quarantine.append(
            filter_new_rows_null_safe(
                plan.set_aside, quarantine.read(), ["response_id", "pos"]
            )
        )
    if not audit.filter("inserted > 0").isEmpty():
        target.append(stamp_load_time(plan.inserts, settings.loaded_at))
    return audit


def _apply_column_limits(decoded: DataFrame, limits: ColumnLimits) -> DataFrame:
    """Mark rows that violate the target's column limits as rejected, with their decoded values as JSON in ``raw``."""
    violation_reason = when(isnotnull("pos"), first_limit_violation(limits)["reason"])
    row_json = when(violation_reason.isNotNull(), to_json(struct(*KPI_ROWS.names)))
    return decoded.withColumns(
        {
            "reject_reason": coalesce("reject_reason", violation_reason),
            "raw": coalesce("raw", row_json),
        }
    )


def _find_open_gaps(
    decoded: DataFrame,
    valid: DataFrame,
    watermarks: DataFrame,
    hold_policy: GapHoldPolicy,
) -> DataFrame:
    """Return each queue's first open gap as ``(gap_queue, gap_after, held_by)``."""
    sent_hours = valid.groupBy(col("requested_queue").alias("queue"), "hour_local").agg(
        F.min("response_id").alias("response_id"),
        F.max("response_id").alias("last_sent"),
    )
    failed_responses = decoded.filter(
        isnotnull("error_reason")
        & ~col("response_id").isin(list(hold_policy.acknowledged))
    )
    failed_responses = failed_responses.selectExpr(
        "requested_queue AS queue", "response_id"
    )
    latest_sent = F.max("hour_local").over(
        Window.partitionBy("queue").orderBy("response_id")
    )
    return (
        sent_hours.unionByName(failed_responses, allowMissingColumns=True)
        .withColumn("latest_sent", latest_sent)
        .filter("hour_local IS NULL")
        .join(watermarks, "queue")
        .selectExpr(
            "queue", "response_id", "greatest(latest_sent, hwm_local) AS hour_local"
        )
        .join(sent_hours.drop("response_id"), ["queue", "hour_local"], "left")
        .filter("hour_local IS NOT NULL AND (last_sent > response_id) IS NOT TRUE")
        .groupBy(col("queue").alias("gap_queue"))
        .agg(
            F.min("hour_local").alias("gap_after"),
            F.min("response_id").alias("held_by"),
        )
    )


def _build_audit(
    decoded: DataFrame, queues: DataFrame, **rows_by_outcome: DataFrame
) -> DataFrame:
    """Count responses and rows per queue. Valid rows not in any ``rows_by_outcome`` subset count as duplicates."""
    event_type_expr = """CASE WHEN error_reason IS NOT NULL THEN 'error' WHEN pos IS NULL THEN 'empty'
        WHEN reject_reason IS NULL THEN 'valid' ELSE 'rejected' END"""
    events = decoded.selectExpr(
        "requested_queue AS queue",
        f"{event_type_expr} AS event",
        "coalesce(pos, 0) = 0 AS is_first",
    )
    events = events.union(queues.selectExpr("queue", "'listed'", "false"))
    for outcome, rows in rows_by_outcome.items():
        events = events.union(
            rows.selectExpr("requested_queue", f"'{outcome}'", "false")
        )
    count_exprs = {
        outcome: f"count_if(event = '{outcome}')" for outcome in rows_by_outcome
    }
    return events.groupBy("queue").agg(
        expr("count_if(is_first) AS n_responses"),
        expr("count_if(event = 'error') AS n_errors"),
        expr("count_if(event = 'empty') AS n_empty"),
        expr("count_if(event IN ('valid', 'rejected')) AS total"),
        *(
            expr(f"{count_expr} AS {outcome}")
            for outcome, count_expr in count_exprs.items()
        ),
        expr(
            f"count_if(event = 'valid') - {' - '.join(count_exprs.values())} AS duplicates"
        ),
        expr("count_if(event = 'rejected') AS rejected"),
    )
