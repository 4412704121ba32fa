"""Storage for job run reports, such as audits and alerts. Reports are stored in full."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from queuetally.functions.times import timestamp_ntz_literal


class RunReportStore:
    """A directory with one plain Parquet table per report type. Every run appends its rows."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.folder = base_path

    def add(
        self, report_name: str, df: DataFrame, cycle_utc: datetime | None = None
    ) -> None:
        """Append ``df`` to the named report, adding a ``cycle_utc`` column if a timestamp is given."""
        report_df = (
            df.select(timestamp_ntz_literal(cycle_utc).alias("cycle_utc"), "*")
            if cycle_utc
            else df
        )
        report_df.hint("rebalance").write.parquet(
            f"{self.folder}/{report_name}", mode="append"
        )

    def read(self, report_name: str) -> DataFrame:
        """Read the named report's rows from all runs."""
        return self.spark.read.parquet(f"{self.folder}/{report_name}")
