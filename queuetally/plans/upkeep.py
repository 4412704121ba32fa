"""Maintenance jobs that correct or compact stored rows, which regular loads never modify.

Each job commits its change atomically: a failure loses no rows, and a rerun completes the work.
"""

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_date

from queuetally.functions.text import is_present
from queuetally.operators.batches import filter_new_rows, stamp_load_time
from queuetally.operators.filters import (
    ReadableSource,
    filter_queues,
    filter_time_range,
)
from queuetally.operators.hot_keys import salted_join
from queuetally.operators.key_filter import flag_possible_matches
from queuetally.operators.ranges import load_ranges, filter_stored_by_ranges
from queuetally.operators.rollup import hourly_agent_kpis
from queuetally.plans.loading import read_batch
from queuetally.schemas import COUNT, KPI_KEY, KPI_NAMES, KPI_TABLE, TEXT, extend_schema
from queuetally.settings import LoadSettings
from queuetally.sources.tables import BatchId, ParquetTable
from queuetally.workspace import materialize


def upsert_recent_hours(
    stats: ReadableSource,
    target: ParquetTable,
    queues: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Upsert each queue's lookback range into the table, correcting hours stored while incomplete.

    A stored row whose KPIs differ is updated with the new KPIs and load time. Only days with updates
    are rewritten. Returns the ``inserted``, ``updated`` and ``unchanged`` row counts per queue.
    """
    ranges = load_ranges(target, queues, settings)
    kpis = read_batch(stats, ranges, settings.zone).filter(is_present("agent"))
    batch = materialize(stamp_load_time(kpis, settings.loaded_at))
    stored_in_range = filter_stored_by_ranges(target, ranges, settings.zone)
    inserts = materialize(filter_new_rows(batch, stored_in_range))

    matches = _join_fresh_values(stored_in_range, batch).filter("fresh IS NOT NULL")
    outcome_counts = materialize(
        matches.selectExpr(
            "hour_local", "queue", "if(differs, 'updated', 'unchanged') AS outcome"
        )
        .union(inserts.selectExpr("hour_local", "queue", "'inserted'"))
        .groupBy("hour_local", "queue", "outcome")
        .count()
    )
    if not outcome_counts.filter("outcome != 'unchanged'").isEmpty():
        updated_days = target.days_of(outcome_counts.filter("outcome = 'updated'"))
        merge_exprs = [
            f"if(differs, fresh.{name}, {name}) AS {name}"
            for name in (*KPI_NAMES, "loaded_at")
        ]
        merged = _join_fresh_values(target.read(updated_days), batch).selectExpr(
            *KPI_KEY, *merge_exprs
        )
        target.replace_days(updated_days, merged.unionByName(inserts))
    queue_counts = (
        outcome_counts.groupBy("queue")
        .pivot("outcome", ["inserted", "updated", "unchanged"])
        .sum("count")
    )
    return ranges.select("queue").join(queue_counts, "queue", "left").fillna(0)


def restate_date_range(
    stats: ReadableSource,
    target: ParquetTable,
    queues: DataFrame,
    first_day: date,
    last_day: date,
    settings: LoadSettings,
) -> DataFrame:
    """Recompute and overwrite the given queues' rows for an inclusive range of local dates.

    Other queues keep their rows and other dates are not written. As in a regular load, source rows
    after ``settings.end_utc`` are not read. Returns the ``removed`` and ``written`` row counts per day.
    """
    if not settings.start_local.date() <= first_day <= last_day:
        raise ValueError(
            f"{first_day} to {last_day} is not a range of days from the start date on"
        )
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    start = max(
        settings.to_utc(datetime.combine(first_day, time.min)), settings.start_utc
    )
    # Add a one-hour margin so the last hour is complete in time zones with a fractional UTC offset.
    end = min(
        settings.to_utc(datetime.combine(last_day, time.max)) + timedelta(hours=1),
        settings.end_utc,
    )
    kpis = hourly_agent_kpis(
        filter_time_range(stats, start, end), queues, start, end, settings.zone
    )
    in_date_range = to_date("hour_local").between(first_day, last_day)
    recomputed = materialize(
        stamp_load_time(kpis.filter(in_date_range), settings.loaded_at)
    )

    stored = target.read(days)
    target.replace_days(
        days, stored.join(queues, "queue", "left_anti").unionByName(recomputed)
    )

    removed = filter_queues(stored, queues).selectExpr(
        "to_date(hour_local) AS date_local", "false AS is_new"
    )
    changes = removed.union(recomputed.selectExpr("to_date(hour_local)", "true"))
    return changes.groupBy("date_local").agg(
        expr("count_if(NOT is_new) AS removed"), expr("count_if(is_new) AS written")
    )


def compaction_quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of rows removed by compaction, each with its ``reason``.

    Identical rows are stored once and counted in ``n_rows``.
    """
    return ParquetTable(
        spark, path, extend_schema(KPI_TABLE, reason=TEXT, n_rows=COUNT)
    )


def compact_kpi_table(
    stored: DataFrame, target: ParquetTable, quarantine: ParquetTable
) -> None:
    """Deduplicate ``stored`` by key and compact it into ``target``, quarantining duplicates and rows without an agent.

    The earliest loaded row is kept, with ties broken by the smallest KPIs. To compact in place, pass
    ``target.read()``: readers keep seeing the old rows until the new ones are complete. A scan of the
    key columns finds the duplicate keys first, so very few other rows are shuffled for comparison.
    """
    valid_rows = stored.filter(is_present("agent"))
    duplicate_keys = materialize(
        valid_rows.groupBy(*KPI_KEY).count().filter("count > 1")
    )
    flagged = flag_possible_matches(valid_rows, duplicate_keys, KPI_KEY, "may_repeat")
    candidates = materialize(_count_identical_rows(flagged.filter("may_repeat")))
    versions = candidates.join(duplicate_keys, KPI_KEY, "left_semi")
    version_struct = struct("loaded_at", *KPI_NAMES)
    earliest_versions = materialize(
        versions.groupBy(*KPI_KEY).agg(F.min(version_struct).alias("kept"))
    )

    duplicate_rows = (
        versions.join(earliest_versions, KPI_KEY)
        .withColumn(
            "n_rows", col("n_rows") - (version_struct == col("kept")).cast("long")
        )
        .filter("n_rows > 0")
        .select(*versions.columns, lit("extra_copy").alias("reason"))
    )
    missing_agent_rows = _count_identical_rows(
        stored.filter(~is_present("agent"))
    ).withColumn("reason", lit("no_agent"))
    batch_id = BatchId(f"compaction:{target.path}", target.version().number)
    quarantine.append(duplicate_rows.unionByName(missing_agent_rows), batch_id)
    unique_key_dfs = [
        flagged.filter("NOT may_repeat"),
        candidates.join(duplicate_keys, KPI_KEY, "left_anti"),
    ]
    output_dfs = [*unique_key_dfs, earliest_versions.select(*KPI_KEY, "kept.*")]
    target.replace(
        reduce(DataFrame.union, (df.select(*KPI_TABLE.names) for df in output_dfs))
    )


def _join_fresh_values(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Left join the batch's values to the stored rows as ``fresh``, and flag changed KPIs in ``differs``."""
    fresh = batch.select(*KPI_KEY, struct(*KPI_NAMES, "loaded_at").alias("fresh"))
    kpis_equal = " AND ".join(f"{name} <=> fresh.{name}" for name in KPI_NAMES)
    joined = salted_join(stored, fresh, KPI_KEY, "left")
    return joined.withColumn(
        "differs", expr(f"fresh IS NOT NULL AND NOT ({kpis_equal})")
    )


def _count_identical_rows(stored: DataFrame) -> DataFrame:
    return stored.groupBy(*KPI_TABLE.names).agg(count("*").alias("n_rows"))
