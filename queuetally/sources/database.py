"""Read and write relational database tables over JDBC.

A database's collation may ignore case or trailing spaces when comparing strings. Pushed-down
predicates are therefore only a pre-filter; every comparison that affects a result is made in Spark.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cached_property
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_utc_timestamp, xxhash64
from pyspark.sql.types import StructType

from queuetally.functions.times import instant_to_local, utc_to_instant
from queuetally.operators.filters import TimeRange
from queuetally.operators.limits import (
    ColumnLimit,
    ColumnLimits,
    decimal_bounds,
    integer_bounds,
)
from queuetally.schemas import KPI_KEY, KPI_ROWS, KPI_TABLE, LABELS
from queuetally.sources.dataset import SchemaMismatchError, create_empty_df
from queuetally.workspace import materialize

# java.sql.Types codes: CHAR, VARCHAR, NCHAR and NVARCHAR; NUMERIC and DECIMAL; integer types mapped to bit widths.
_JDBC_TEXT_TYPES = (1, 12, -15, -9)
_JDBC_DECIMAL_TYPES = (2, 3)
_JDBC_INTEGER_BITS = {-6: 8, 5: 16, 4: 32, -5: 64}
_MAX_PRECISION = 38


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The database must support ANSI double-quoted identifiers.

    Attributes:
        url: The JDBC URL.
        user, password: Credentials, if the URL does not provide them.
        connections: The maximum number of concurrent connections.
        text_type: The SQL type of string columns in staging tables, such as ``VARCHAR(400)``. Needed only
            if the database's default text type does not support comparison.
        options: Additional options for Spark's JDBC source.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    text_type: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def properties(self) -> dict[str, str]:
        """The options for Spark's JDBC reader and writer."""
        credentials = {"user": self.user, "password": self.password}
        return {
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **{name: value for name, value in credentials.items() if value is not None},
            **self.options,
        }

    def read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table with one partition per SQL predicate. Timestamps keep their wall-clock value."""
        zone = _get_non_utc_jvm_zone(spark)
        properties = self.properties | {
            "preferTimestampNTZ": "false" if zone else "true"
        }
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        return df.withColumns(
            {
                name: instant_to_local(_quote_spark_identifier(name), zone or "UTC")
                for name in timestamp_cols
            }
        )

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        """Write with one commit per task, creating the table if needed. Timestamps keep their wall-clock value."""
        if zone := _get_non_utc_jvm_zone(df.sparkSession):
            ntz_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
            converted_cols = {
                name: to_utc_timestamp(
                    utc_to_instant(_quote_spark_identifier(name)), zone
                )
                for name in ntz_cols
            }
            df = df.withColumns(converted_cols)
        writer = df.write
        if self.text_type:
            column_types = [
                f"{_quote_spark_identifier(name)} {self.text_type}"
                for name, dtype in df.dtypes
                if dtype == "string"
            ]
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, table, mode, self.properties)

    def read_between(
        self, spark: SparkSession, table: str, time_column: str, *timestamps: datetime
    ) -> DataFrame:
        """Read rows from the earliest to the latest of ``timestamps`` in parallel, widening to whole seconds.

        The read is partitioned by time rather than by queue, so partitions cannot overlap under any collation
        and a busy queue is spread across all connections. Each partition takes a slice of every range between
        consecutive ``timestamps``, so recent hours are still spread out while one queue reads its full history.
        """
        boundaries = sorted(
            {timestamp.replace(microsecond=0) for timestamp in timestamps}
        )
        boundaries[1:] = [*boundaries[1:-1], boundaries[-1] + timedelta(seconds=1)]
        column = _quote_ansi_identifier(time_column)
        partition_clauses = [[] for _ in range(self.connections)]
        for start, stop in pairwise(boundaries):
            duration_s = int((stop - start).total_seconds())
            split_points = [
                start + timedelta(seconds=duration_s * i // len(partition_clauses))
                for i in range(len(partition_clauses) + 1)
            ]
            for clauses, (lower, upper) in zip(
                partition_clauses, pairwise(split_points)
            ):
                clauses.append(
                    f"({column} >= {{ts '{lower}'}} AND {column} < {{ts '{upper}'}})"
                )
        return self.read(
            spark, table, [" OR ".join(clauses) for clauses in partition_clauses]
        )

    @contextmanager
    def statement(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement on a dedicated connection in auto-commit mode."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def map_columns_to_schema(
    df: DataFrame, schema: StructType, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename and cast columns to match ``schema``. ``column_mapping`` maps field names to database column names."""
    db_columns = _resolve_column_names(
        df.columns, {name: column_mapping.get(name, name) for name in schema.names}
    )
    renamed_df = df.selectExpr(*map(_quote_spark_identifier, db_columns.values())).toDF(
        *db_columns
    )
    # Cast only mismatched types: even a cast from VARCHAR to string prevents predicate pushdown.
    mismatched_fields = [
        field
        for field in schema
        if renamed_df.schema[field.name].dataType != field.dataType
    ]
    return renamed_df.withColumns(
        {
            field.name: col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )


class DatabaseKpiTable:
    """An existing, append-only database table with the 25 report labels as column names."""

    def __init__(self, spark: SparkSession, database: Database, table: str) -> None:
        self.spark = spark
        self.database = database
        self.table = table

    @cached_property
    def limits(self) -> ColumnLimits:
        """The length, range and nullability constraints that the table declares."""
        with self.database.statement(self.spark) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self.table} WHERE 1 = 0"
            ).getMetaData()
            column_indexes = {
                metadata.getColumnLabel(index): index
                for index in range(1, metadata.getColumnCount() + 1)
            }
            db_columns = _resolve_column_names(list(column_indexes), LABELS)
            return {
                name: _get_column_limit(metadata, column_indexes[db_columns[name]])
                for name in KPI_ROWS.names
            }

    def scan(self, time_ranges: Sequence[TimeRange] = (TimeRange(),)) -> DataFrame:
        """Read the stored rows spanning ``time_ranges``, using internal column names. Filters are pushed down."""
        time_column = LABELS["hour_local"]
        bounds_query = f'(SELECT MIN({_quote_ansi_identifier(time_column)}) AS "lo", MAX({_quote_ansi_identifier(time_column)}) AS "hi" FROM {self.table}) lifetime'
        min_time, max_time = self.database.read(self.spark, bounds_query).first()
        if min_time is None or not time_ranges:
            return create_empty_df(self.spark, KPI_TABLE)
        boundaries = [
            min(max(bound, min_time), max_time)
            for time_range in time_ranges
            for bound in (time_range.first or min_time, time_range.last or max_time)
        ]
        return map_columns_to_schema(
            self.database.read_between(
                self.spark, self.table, time_column, *boundaries
            ),
            KPI_TABLE,
            LABELS,
        )

    def last_days(self, queues: Sequence[str]) -> dict[str, date]:
        """Return an empty mapping, since a queue's latest date is unknown without querying the database."""
        return {}

    @contextmanager
    def appending(self, df: DataFrame, is_new: Column) -> Iterator[DataFrame]:
        """Yield a materialized copy of ``df``, then insert the rows matching ``is_new`` if the block succeeds."""
        materialized_df = materialize(df)
        yield materialized_df
        self.append(materialized_df.filter(is_new))

    def append(self, df: DataFrame) -> None:
        """Insert rows with distinct keys, using one commit per queue.

        Spark's writer commits per task, so a failure could leave a queue partially written and a task
        retry could insert duplicates. Tasks therefore write to a staging table created for this call, and
        a single statement per queue deduplicates the staged rows and inserts them into the target.
        """
        if df.isEmpty():
            return
        db_columns = _resolve_column_names(
            self.database.read(self.spark, self.table).columns, LABELS
        )
        staging_table = f"kpi_staging_{uuid.uuid4().hex[:16]}"
        select_list = ", ".join(map(_quote_ansi_identifier, db_columns))
        # The hashes distinguish IDs that the database's collation would treat as equal.
        staging_df = df.select(
            *db_columns,
            xxhash64("agent").alias("agent_id"),
            xxhash64("queue").alias("queue_id"),
        )
        self.database.write(staging_df.limit(0), staging_table)
        with self.database.statement(self.spark) as statement:
            try:
                self.database.write(
                    staging_df.repartition(self.database.connections, *KPI_KEY),
                    staging_table,
                    "append",
                )
                statement.executeUpdate(
                    f'CREATE INDEX {staging_table}_q ON {staging_table} ("queue_id")'
                )
                for row in staging_df.select("queue_id").distinct().collect():
                    statement.executeUpdate(
                        f"INSERT INTO {self.table} ({', '.join(map(_quote_ansi_identifier, db_columns.values()))}) SELECT {select_list} "
                        f'FROM (SELECT DISTINCT * FROM {staging_table} WHERE "queue_id" = {row.queue_id}) once'
                    )
            finally:
                statement.executeUpdate(f"DROP TABLE {staging_table}")


def _get_column_limit(metadata: JavaObject, column_index: int) -> ColumnLimit:
    jdbc_type = metadata.getColumnType(column_index)
    precision = metadata.getPrecision(column_index)
    nullable = bool(metadata.isNullable(column_index))
    if jdbc_type in _JDBC_TEXT_TYPES and precision > 0:
        return ColumnLimit(max_length=precision, counts_utf16=True, nullable=nullable)
    if jdbc_type in _JDBC_INTEGER_BITS:
        return ColumnLimit(
            bounds=integer_bounds(
                _JDBC_INTEGER_BITS[jdbc_type], metadata.isSigned(column_index)
            ),
            nullable=nullable,
        )
    if jdbc_type in _JDBC_DECIMAL_TYPES and 0 < precision <= _MAX_PRECISION:
        return ColumnLimit(
            bounds=decimal_bounds(precision, metadata.getScale(column_index)),
            nullable=nullable,
        )
    return ColumnLimit(nullable=nullable)


def _get_non_utc_jvm_zone(spark: SparkSession) -> str | None:
    """Return the JVM's default time zone, which JDBC applies to timestamps, or ``None`` if it is UTC.

    In a non-UTC zone, unconverted timestamps would be shifted on read and write. Conversion corrects this,
    except during a DST gap, but prevents predicate pushdown on those columns. Prefer running the JVMs in UTC.
    """
    zone = spark._jvm.java.util.TimeZone.getDefault()
    return zone.getID() if zone.getRawOffset() or zone.observesDaylightTime() else None


def _resolve_column_names(
    actual_columns: list[str], expected_columns: Mapping[str, str]
) -> dict[str, str]:
    """Resolve expected columns to database names, ignoring case and trailing spaces (some databases strip them)."""
    columns_by_normalized_name = {
        column.rstrip(" ").lower(): column for column in actual_columns
    }
    missing_columns = [
        column
        for column in expected_columns.values()
        if column.rstrip(" ").lower() not in columns_by_normalized_name
    ]
    if missing_columns:
        raise SchemaMismatchError(
            f"the database table lacks the columns {missing_columns}"
        )
    return {
        name: columns_by_normalized_name[column.rstrip(" ").lower()]
        for name, column in expected_columns.items()
    }


def _quote_ansi_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_spark_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
