"""Test JDBC jobs against Derby embedded in Spark's JVM. Like many databases, Derby ignores trailing spaces."""

import uuid
from dataclasses import replace

import pytest
from queuetally.operators.ranges import load_ranges, filter_stored_by_ranges
from queuetally.schemas import KPI_TABLE
from queuetally.settings import LoadSettings
from queuetally.sources.database import Database
from queuetally.sources.telephony import TELEPHONY_COLUMNS, DatabaseIntervals
from tests.rows import at, make_df, values

NOON_SETTINGS = LoadSettings(at("08-10 17:00"))


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # These are dummy credentials for testing.
    return Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "app",
        "made-up",
        3,
        "VARCHAR(300)",
    )


@pytest.fixture(params=["UTC", "Europe/Madrid"])
def any_jvm_zone(spark, request):
    timezone_class = spark._jvm.java.util.TimeZone
    original_zone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone(request.param))
    yield
    timezone_class.setDefault(original_zone)


def create(database, table, df):
    replace(database, text_type="VARCHAR(20)").write(df, table)


def create_telephony_source(spark, database, *rows):
    create(
        database,
        "telephony",
        make_df(spark, rows)
        .drop("arrived_at_utc")
        .withColumnsRenamed(TELEPHONY_COLUMNS),
    )
    return DatabaseIntervals(database, "telephony", TELEPHONY_COLUMNS)


def test_repr_hides_credentials(database):
    assert "made-up" not in repr(database)
