"""Read input tables and validate them against their declared schemas."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from queuetally import schemas
from queuetally.operators.agents import parse_agent_registry


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source_name: str
) -> None:
    """Raise a single error listing every missing or incompatible column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif not _is_readable_as(actual_type, field.dataType):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{source_name}: {'; '.join(errors)}")


def _is_readable_as(actual_type: DataType, expected_type: DataType) -> bool:
    return (
        actual_type == expected_type
        or (expected_type == schemas.COUNT and isinstance(actual_type, IntegralType))
        or (expected_type == schemas.TIME and isinstance(actual_type, TimestampType))
    )


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with ``schema``, validating it first because Spark fills missing columns with nulls."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).filter("false")


def create_queues_df(spark: SparkSession, queue_names: Sequence[str]) -> DataFrame:
    """Create a ``(queue, queue_ord)`` DataFrame of the distinct queues to load, numbered from 1 in input order."""
    distinct_names = list(dict.fromkeys(queue_names))
    columns = {
        "queue": pa.array(distinct_names, pa.string()),
        "queue_ord": pa.array(range(1, len(distinct_names) + 1), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


class Dataset:
    """Read-only access to a data directory that holds each input table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def stats(self) -> DataFrame:
        """The source table: counters per half hour, agent, queue and two breakdown keys."""
        return self._read("interval_stats", schemas.INTERVAL_STATS)

    @cached_property
    def stored(self) -> DataFrame:
        """The hourly KPI table written by previous loads."""
        return self._read("agent_hourly_kpi", schemas.KPI_TABLE)

    @cached_property
    def frames(self) -> DataFrame:
        """Saved JSON responses from the query service."""
        return self._read("frames", schemas.FRAMES)

    @cached_property
    def queues(self) -> DataFrame:
        """The queues to load and their order."""
        return self._read("queues", schemas.QUEUES)

    @cached_property
    def registry_lines(self) -> DataFrame:
        """The raw lines of the agent registry file."""
        return self._read("agent_registry", schemas.AGENTS)

    @cached_property
    def allowlist(self) -> DataFrame:
        """The manually maintained list of agents to load, also used as the fallback for a missing registry."""
        return self._read("agent_allowlist", schemas.AGENTS)

    @cached_property
    def known_agents(self) -> DataFrame:
        """The agent IDs in the registry, or the allowlist if the registry is empty."""
        registered_df = parse_agent_registry(self.registry_lines)
        return self.allowlist if registered_df.isEmpty() else registered_df

    @cached_property
    def watchlist(self) -> DataFrame:
        """The agents to check for after each load."""
        return self._read("agent_watchlist", schemas.AGENTS)

    def table_path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_validated_parquet(self.spark, self.table_path(name), schema)
