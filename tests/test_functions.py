import math
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from queuetally.functions import text, times
from queuetally.functions.arithmetic import hours, idiv, pct
from queuetally.schemas import COUNT, TEXT, TIME, build_schema
from queuetally.settings import LoadSettings
from tests.rows import at, make_df

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
INTEGERS = st.integers(-4000, 4000) | st.integers(-(10**13), 10**13)


def round_to_two_places(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths) / 100


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(INTEGERS, INTEGERS), min_size=50, max_size=100))
@example(
    [
        (23, 160),
        (-23, 160),
        (25, -2),
        (18, 1),
        (-18, 1),
        (17, 1),
        (1, 0),
        (23 * 10**15, 160 * 10**15),
    ]
)
def test_arithmetic_is_exact(spark, pairs):
    df = make_df(
        spark, [{"n": n, "d": d} for n, d in pairs], build_schema(n=COUNT, d=COUNT)
    )
    for n, d, quotient, percentage, duration_hours in df.select(
        "*", idiv("n", "d"), pct("n", "d"), hours("n")
    ).collect():
        assert quotient == (int(Fraction(n, d)) if d else None)
        assert percentage == (round_to_two_places(Fraction(100 * n, d)) if d else None)
        assert duration_hours == round_to_two_places(Fraction(n, 3600))


@pytest.mark.parametrize(
    ("raw", "without_sentinel", "without_blank", "stripped"),
    [
        (None, None, None, None),
        ("", None, None, ""),
        ("NULL", None, None, "NULL"),
        ("null", None, None, "null"),
        ("\t 　\n", "\t 　\n", None, ""),
        ("Null", "Null", "Null", "Null"),
        (" NULL ", " NULL ", " NULL ", "NULL"),
        (" a  b \r\n", " a  b \r\n", " a  b \r\n", "a  b"),
        ("~x", "~x", "~x", "~x"),
    ],
)
def test_text_cleaning(spark, raw, without_sentinel, without_blank, stripped):
    cleaners = [text.null_sentinels, text.null_blanks, text.strip_id, text.is_present]
    row = (
        make_df(spark, [{"raw": raw}], build_schema(raw=TEXT))
        .select(*(clean("raw") for clean in cleaners))
        .first()
    )
    assert tuple(row) == (
        without_sentinel,
        without_blank,
        stripped,
        without_blank is not None,
    )


@pytest.mark.parametrize("zone", ["America/Lima", "Europe/Madrid", "Asia/Kolkata"])
def test_time_functions_ignore_session_timezone_dst(spark, zone):
    def to_local(timestamp):
        return (
            timestamp.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(zone))
            .replace(tzinfo=None)
        )

    new_york_dst_gap = at("03-09 02:30:59.999999")
    new_york_dst_overlap = at("11-02 01:45")
    timestamps = [
        new_york_dst_gap,
        new_york_dst_overlap,
        at("03-09 07:10"),
        at("08-02 03:30"),
        datetime(1965, 5, 5, 5, 5),
    ]
    converted_df = make_df(
        spark, [{"t": timestamp} for timestamp in timestamps], build_schema(t=TIME)
    ).withColumns(
        {
            "hour": times.floor_to_hour("t"),
            "local_hour": times.local_bucket_start("t", zone),
            "local": times.utc_to_local("t", zone),
            "earlier": times.subtract_lookback("t", 2),
            "bound": times.format_bound("t"),
        }
    )
    for row in converted_df.withColumn(
        "back", times.local_to_utc("local", zone)
    ).collect():
        assert row.hour == row.t.replace(minute=0, second=0, microsecond=0)
        assert (row.local_hour, row.local, row.back) == (
            to_local(row.hour),
            to_local(row.t),
            row.t,
        )
        assert (row.t - row.earlier).total_seconds() == 7200
        assert row.bound == row.t.strftime("%Y-%m-%d %H:%M:%S")


def test_settings_convert_between_utc_and_local_time():
    load_settings = LoadSettings(at("09-01 20:00"))
    assert (load_settings.start_utc, load_settings.loaded_at) == (
        at("08-01 05:00"),
        at("09-01 15:00"),
    )


@pytest.mark.parametrize(
    "wrong",
    [{"as_of_utc": datetime.now(UTC)}, {"lookback_hours": -1}, {"backfill_scope": "x"}],
)
def test_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError):
        LoadSettings(**{"as_of_utc": at("09-01 20:00")} | wrong)
