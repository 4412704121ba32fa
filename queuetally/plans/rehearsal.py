"""Sandbox copies of a data directory's state, so that a job can run without modifying the original."""

from pyspark.sql import DataFrame, SparkSession

from queuetally.operators.limits import NO_LIMITS, ColumnLimits
from queuetally.sources.dataset import Dataset
from queuetally.sources.published import TableVersion
from queuetally.sources.registry import AgentRegistry, write_lines_atomically
from queuetally.sources.run_reports import RunReportStore
from queuetally.sources.tables import ParquetTable, interval_table, kpi_table
from queuetally.workspace import new_run_path


class JobSandbox(Dataset):
    """A data folder together with a new folder, under ``spark.checkpoint.dir``, for whatever a job writes.

    Its tables live for one job and are then read whole, so they have folders by day but none by queue.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self.folder = new_run_path(spark, "rehearsal")
        self.reports = RunReportStore(spark, self.path("reports"))
        self._copied = TableVersion()

    def path(self, name: str) -> str:
        """Return a path inside the sandbox directory."""
        return f"{self.folder}/{name}"

    def new_kpi_table(self, limits: ColumnLimits = NO_LIMITS) -> ParquetTable:
        """Return a KPI table that has not been written yet."""
        return kpi_table(self.spark, self.path("kpis"), by_queue=False, limits=limits)

    def new_interval_table(self) -> ParquetTable:
        """Return a source interval table that has not been written yet."""
        return interval_table(self.spark, self.path("intervals"), by_queue=False)

    def copy_kpi_table(self, limits: ColumnLimits = NO_LIMITS) -> ParquetTable:
        """Create a KPI table seeded with the dataset's stored KPI rows."""
        table = self.new_kpi_table(limits)
        table.append(self.stored, regroup=False)
        self._copied = table.version()
        return table

    def copy_registry(self) -> AgentRegistry:
        """Create a registry from the dataset's raw registry lines, with its allow-list as the default."""
        write_lines_atomically(
            self.registry_lines, self.path("registry"), self.path("registry_draft")
        )
        return AgentRegistry(self.spark, self.path("registry"), self.allowlist)

    def appended_to(self, table: ParquetTable) -> DataFrame:
        """Return the rows appended to ``table`` since ``copy_kpi_table`` created it."""
        return table.written_since(self._copied)
