"""Row filters that support predicate pushdown to the Parquet scan or the database where possible."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time
from itertools import groupby
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, to_date

from queuetally.functions.text import is_present
from queuetally.schemas import BY_UTC_START, TimePartitioning

# The value of both breakdown keys on the summary row that aggregates an interval's detail rows.
SUMMARY_MARKER = "*"


class TimeRange(NamedTuple):
    """An inclusive range from ``first`` to ``last`` for the given ``queues``. ``None`` means unrestricted."""

    first: datetime | None = None
    last: datetime | None = None
    queues: Sequence[str] | None = None


class RangePrunedSource(Protocol):
    """A table that can prune its scan to the requested time ranges."""

    def scan(self, time_ranges: Sequence[TimeRange] = ...) -> DataFrame:
        """Return all rows within ``time_ranges``. Pruning is best-effort, so other rows may be included."""

    def last_days(self, queues: Sequence[str]) -> dict[str, date]:
        """Return an upper bound on each queue's latest day, omitting queues for which that would need a scan."""


ReadableSource = DataFrame | RangePrunedSource


def is_summary_row() -> Column:
    """Return a predicate for summary rows. Detail rows break down the same calls by channel and skill."""
    return expr(f"hkey3 = '{SUMMARY_MARKER}' AND hkey4 = '{SUMMARY_MARKER}'")


def has_usable_key() -> Column:
    """Return a predicate for source rows that have a start time, an agent and a queue. It is never null."""
    return isnotnull("interval_start_utc") & is_present("agent") & is_present("queue")


def filter_summary_rows(stats_df: DataFrame) -> DataFrame:
    """Keep only the summary rows to avoid double-counting calls."""
    return stats_df.filter(is_summary_row())


def filter_valid_summary_rows(stats_df: DataFrame) -> DataFrame:
    """Keep the summary rows that have a start time, an agent and a queue."""
    return stats_df.filter(is_summary_row() & has_usable_key())


def filter_time_range(
    source: ReadableSource,
    start: datetime,
    end: datetime | None,
    partitioning: TimePartitioning = BY_UTC_START,
) -> DataFrame:
    """Keep the rows from ``start`` to ``end``, both inclusive. If ``end`` is ``None``, there is no upper bound."""
    return filter_by_time_ranges(source, [TimeRange(start, end)], partitioning)


def collect_queue_names(queues: DataFrame) -> list[str]:
    """Collect the queue names. They come from configuration, so they are few enough to inline in predicates."""
    return [row.queue for row in queues.select("queue").collect()]


def filter_queues(df: DataFrame, queues: DataFrame) -> DataFrame:
    """Keep the rows of the listed queues."""
    return df.filter(col("queue").isin(collect_queue_names(queues)))


def filter_agent_allowlist(df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Keep the rows of the listed agents. The list grows with headcount, so the join strategy is left to Spark."""
    return df.join(agents_df.select("agent"), "agent", "left_semi").select(*df.columns)


def filter_queue_ranges(
    source: ReadableSource, bounds_df: DataFrame, partitioning: TimePartitioning
) -> DataFrame:
    """Keep each queue's rows within its own inclusive range; ``bounds_df`` is (queue, start, end)."""
    return filter_by_time_ranges(
        source, build_time_ranges(bounds_df.collect()), partitioning
    )


def filter_matching_days(
    source: ReadableSource, other_df: DataFrame, partitioning: TimePartitioning
) -> DataFrame:
    """Keep the rows whose day occurs in ``other_df``. An outlier timestamp adds only its own day to the scan."""
    days = sorted(
        row[0].toordinal()
        for row in other_df.select(to_date(partitioning.time))
        .dropna()
        .distinct()
        .collect()
    )
    time_ranges = []
    for _, consecutive_days in groupby(
        enumerate(days), lambda indexed_day: indexed_day[1] - indexed_day[0]
    ):
        dates = [date.fromordinal(day) for _, day in consecutive_days]
        time_ranges.append(
            TimeRange(
                datetime.combine(dates[0], time.min),
                datetime.combine(dates[-1], time.max),
            )
        )
    return filter_by_time_ranges(source, time_ranges, partitioning)


def build_time_ranges(
    bounds: Iterable[tuple[str, datetime, datetime | None]],
) -> list[TimeRange]:
    """Group (queue, start, end) tuples into one ``TimeRange`` per distinct range; most queues share a few ranges."""
    queues_by_range = defaultdict(list)
    for queue, start, end in bounds:
        queues_by_range[start, end].append(queue)
    return [
        TimeRange(*endpoints, queues)
        for endpoints, queues in sorted(queues_by_range.items())
    ]


def filter_by_time_ranges(
    source: ReadableSource,
    time_ranges: Sequence[TimeRange],
    partitioning: TimePartitioning,
) -> DataFrame:
    """Keep the rows within any time range, using a literal predicate so the scan can skip files and row groups."""
    source = source if isinstance(source, DataFrame) else source.scan(time_ranges)
    has_day_col = partitioning.day in source.columns

    def build_predicate(time_range: TimeRange) -> Column:
        bounds = {
            op: bound
            for op, bound in ((">=", time_range.first), ("<=", time_range.last))
            if bound
        }
        conditions = [
            f"{partitioning.time} {op} TIMESTAMP_NTZ '{bound}'"
            for op, bound in bounds.items()
        ]
        conditions += [
            f"{partitioning.day} {op} DATE '{bound.date()}'"
            for op, bound in bounds.items()
            if has_day_col
        ]
        in_range = expr(" AND ".join(conditions) or "true")
        return (
            in_range
            if time_range.queues is None
            else in_range & col("queue").isin(list(time_range.queues))
        )

    return source.filter(
        any_of([build_predicate(time_range) for time_range in time_ranges])
    )


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR as a balanced tree, so that a long list does not overflow the planner's stack."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return any_of(predicates[: len(predicates) // 2]) | any_of(
        predicates[len(predicates) // 2 :]
    )
