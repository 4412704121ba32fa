"""Agent registry stored as a text file with one agent ID per line."""

import logging
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from queuetally.functions.text import strip_id
from queuetally.operators.agents import parse_agent_registry, sort_registry
from queuetally.schemas import AGENTS, TEXT, build_schema
from queuetally.sources.dataset import create_empty_df
from queuetally.sources.folder import Folder
from queuetally.sources.tables import ParquetTable
from queuetally.workspace import materialize

log = logging.getLogger(__name__)


def read_agent_list(spark: SparkSession, path: str) -> DataFrame:
    """Read agent IDs from a text file or directory, stripping whitespace and dropping blank lines."""
    return parse_agent_registry(_read_lines(spark, path))


class AgentRegistry:
    """Registry backed by the text file at ``path``, which may not exist yet and may be hand-edited between loads.

    Staging files, backups and the pending agents of unfinished loads are stored in ``<path>.state``.

    Lines are stripped on read until this instance has saved the registry. An ID that is whitespace-padded in
    the source therefore stays registered while the service runs, but is detected as new after a restart.
    Set ``keep_padding`` to preserve padded IDs across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        defaults: DataFrame | None = None,
        keep_padding: bool = False,
    ) -> None:
        if (location := Folder(spark, path)).exists() and not location.is_file():
            raise ValueError(f"the registry {path} must be a text file, not a folder")
        self.spark = spark
        self.path = path
        self.defaults = (
            create_empty_df(spark, AGENTS)
            if defaults is None
            else defaults.select("agent")
        )
        self._state = Folder(spark, f"{path}.state")
        self._is_exact = keep_padding and self._state.exists("saves")

    def read(self) -> DataFrame:
        """Return the registered IDs, or log a warning and return the defaults if the file is empty or unreadable."""
        try:
            lines_df = _read_lines(self.spark, self.path)
            agents_df = (
                lines_df.filter(strip_id("agent") != "")
                if self._is_exact
                else parse_agent_registry(lines_df)
            )
            fallback_reason = "is empty" if agents_df.isEmpty() else None
        except (PySparkException, Py4JJavaError) as error:
            fallback_reason = f"cannot be read ({str(error).splitlines()[0]})"
        if fallback_reason:
            log.warning(
                "Agent registry %s %s; using the default agents",
                self.path,
                fallback_reason,
            )
            return self.defaults
        # Materialize so that a later save cannot change the returned DataFrame.
        return materialize(agents_df)

    def save(self, agents_df: DataFrame) -> None:
        """Atomically overwrite the file with ``agents_df``, sorted by code point.

        A failed write raises and leaves the existing file intact.
        """
        write_lines_atomically(
            sort_registry(agents_df.select("agent")),
            self.path,
            f"{self._state.root}/saves/{uuid.uuid4().hex}",
        )
        self._is_exact = True
        self.pending().clear()

    def pending(self) -> ParquetTable:
        """Return the table of new agents per queue from loads started since the last save. Saving clears it."""
        return ParquetTable(
            self.spark,
            f"{self._state.root}/pending",
            build_schema(queue=TEXT, agent=TEXT),
        )


def write_lines_atomically(lines_df: DataFrame, path: str, staging_path: str) -> None:
    """Atomically write ``lines_df`` as a single text file at ``path``.

    The previous file is backed up in ``staging_path``, which must not exist yet.
    """
    lines_df.write.text(staging_path)
    staging_dir = Folder(lines_df.sparkSession, staging_path)
    part_files = [name for name in staging_dir.children() if name.startswith("part-")]
    staging_dir.join_files(sorted(part_files, key=_part_file_sort_key), "joined.txt")
    staging_dir.swap_in("joined.txt", path, "previous.txt")


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    """Parse the task number and per-task file counter from a part file name.

    Lexicographic order is wrong once these numbers exceed their zero padding.
    """
    return tuple(map(int, re.match(r"part-(\d+)-.*-c(\d+)\.", name).groups()))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").toDF("agent")
