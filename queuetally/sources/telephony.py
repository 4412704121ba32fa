"""Read interval statistics from the telephony system's database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from queuetally.functions.times import timestamp_ntz_literal
from queuetally.operators.filters import SUMMARY_MARKER
from queuetally.operators.ranges import apply_load_ranges
from queuetally.schemas import INTERVAL_STATS
from queuetally.sources.database import Database, map_columns_to_schema
from queuetally.sources.dataset import create_empty_df

# Maps source schema columns to their names in the telephony database.
TELEPHONY_COLUMNS = {
    "interval_start_utc": "dIntervalStartUTC",
    "agent": "cName",
    "queue": "cReportGroup",
    "hkey3": "cHKey3",
    "hkey4": "cHKey4",
    "n_answered": "nAnsweredAcd",
    "n_abandoned": "nAbandonedAcd",
    "n_abandoned_sl1": "nAbandonAcdSvcLvl1",
    "t_talk": "tTalkAcd",
    "t_hold": "tHoldAcd",
    "t_answered_wait": "tAnsweredAcd",
    "t_abandoned_wait": "tAbandonedAcd",
    "t_available": "tAgentAvailable",
    "t_on_acd": "tAgentOnAcdCall",
    "t_on_other_acd": "tAgentOnOtherAcdCall",
    "t_dnd": "tAgentDnd",
    "t_acw": "tAgentInAcw",
    "t_on_non_acd": "tAgentOnNonAcdCall",
    "t_not_available": "tAgentNotAvailable",
    "t_logged_in": "tAgentLoggedIn",
    "n_out": "nInternToExternCalls",
    "n_out_acd": "nInternToExternAcdCalls",
    "t_out": "tInternToExternCalls",
    "t_out_acd": "tInternToExternAcdCalls",
}


@dataclass(frozen=True)
class DatabaseIntervals:
    """A database table of interval statistics that loads and extracts read by time range.

    ``column_names`` maps schema column names to database column names where they differ; see ``TELEPHONY_COLUMNS``.
    """

    database: Database
    table: str
    column_names: Mapping[str, str] = field(default_factory=dict)

    def summary_rows(self, ranges_df: DataFrame) -> DataFrame:
        """Return the raw summary rows within each queue's load range.

        If the table has no arrival timestamp, ``arrived_at_utc`` is set to the latest range end.
        """
        bounds = list(
            chain(
                *ranges_df.select("start_utc", "end_utc")
                .filter("start_utc <= end_utc")
                .collect()
            )
        )
        if not bounds:
            return create_empty_df(ranges_df.sparkSession, INTERVAL_STATS)
        time_column = self.column_names.get("interval_start_utc", "interval_start_utc")
        raw_df = self.database.read_between(
            ranges_df.sparkSession, self.table, time_column, *bounds
        )
        if "arrived_at_utc" not in (
            *self.column_names,
            *map(str.lower, raw_df.columns),
        ):
            raw_df = raw_df.withColumn(
                "arrived_at_utc", timestamp_ntz_literal(max(bounds))
            )
        stats_df = map_columns_to_schema(raw_df, INTERVAL_STATS, self.column_names)
        # Use range predicates: with equalities, the optimizer would drop the binary comparison below as redundant.
        summary_filter = " AND ".join(
            f"{key} >= '{SUMMARY_MARKER}' AND {key} <= '{SUMMARY_MARKER}'"
            for key in ("hkey3", "hkey4")
        )
        candidates_df = apply_load_ranges(stats_df.filter(summary_filter), ranges_df)
        # Pushed-down filters use the database's collation, so recheck with a binary comparison in Spark.
        exact_match = expr(
            f"binary(hkey3) = binary('{SUMMARY_MARKER}') AND binary(hkey4) = binary('{SUMMARY_MARKER}') "
            "AND binary(queue) = wanted AND interval_start_utc >= start_utc AND interval_start_utc <= end_utc"
        )
        binary_ranges_df = ranges_df.selectExpr(
            "binary(queue) AS wanted", "start_utc", "end_utc"
        )
        return candidates_df.join(binary_ranges_df, exact_match, "left_semi")
