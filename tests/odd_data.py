"""Generate a small dataset of mostly edge-case rows. All data, including corrupt text, is synthetic."""

import random
from datetime import timedelta
from decimal import Decimal

from queuetally import schemas
from tests.rows import (
    at,
    to_epoch_ms,
    make_frame,
    interval,
    make_payload,
    make_kpi_row,
    write_dataset,
)

AGENTS = [
    "ana",
    "ANA",
    "ana ",
    " ana",
    "Ñico",
    "ñico",
    'o"neil, j',
    "b\\ob",
    "#cy",
    "Null",
    " NULL ",
    "～",
    "😀",
]
LATE_ARRIVING_AGENTS = ["dee", "Eli"]
NULL_LIKE_AGENTS = [None, "", "\t", "  ", "NULL", "null"]
LISTED_QUEUES = ["B_sales", "A_sales", "A_care_2", "o'hara", "A_", "never_seen"]
UNLISTED_QUEUES = ["A", "a_sales", "A_sales ", "*_*", None, " ", "null"]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "NaN",
    "Null",
    "7",
    "7.0",
    7.0,
    2.5,
    0.145,
    -0.005,
    1e30,
    "n/a",
    "1,5",
]


def write_edge_case_dataset(data_dir, seed=0):
    rng = random.Random(seed)
    source_rows = _generate_source_rows(rng)
    return write_dataset(
        data_dir,
        interval_stats=source_rows,
        agent_hourly_kpi=_generate_stored_rows(rng, source_rows),
        frames=_generate_frame_rows(rng),
        queues=[
            {"queue": queue, "queue_ord": ordinal}
            for ordinal, queue in enumerate(LISTED_QUEUES, 1)
        ],
        agent_registry=[
            {"agent": line}
            for line in ["ana", "ana", " Ñico\t", "", " ", "gone", *AGENTS[6:10]]
        ],
        agent_allowlist=[
            {"agent": agent} for agent in ["ana", "NULL", "dee", "gone", *AGENTS[2:]]
        ],
        agent_watchlist=[
            {"agent": agent} for agent in ["ana", "ana", "Ana", "dee", "gone"]
        ],
    )


def _random_counter_value(rng, name):
    if rng.random() < 0.06:
        return rng.choice([None, None, -3, 0])
    return rng.randrange(9) if name.startswith("n_") else rng.randrange(2000)


def _generate_source_rows(rng):
    days = [
        "07-31",
        "08-01",
        "08-02",
        "08-11",
        "08-12",
        "08-18",
        "08-26",
        "08-31",
        "09-01",
    ]
    rows = []
    for _ in range(2500):
        day = rng.choice(days)
        start = at(
            f"{day} {rng.choice([3, 4, 5, 7, 16, 17, 18, 19, 20]):02}:00"
        ) + timedelta(seconds=rng.choice([0, 0, 1800, 1800, 1799.999999, 0.5]))
        delay = timedelta(
            seconds=rng.choice(
                [1800, 1800, 1800, 3600, 3600.25, 0, -90.5, 10800, 10801, 200_000]
            )
        )
        agent = rng.choice(
            AGENTS
            + ["ana"] * 8
            + NULL_LIKE_AGENTS
            + (LATE_ARRIVING_AGENTS if day > "08-11" else [])
        )
        queue = rng.choice(LISTED_QUEUES[:-1] * 3 + UNLISTED_QUEUES)
        breakdown = rng.choice(
            [("*", "*")] * 12
            + [("voice", "*")] * 2
            + [("* ", "*"), ("*", None), (None, "*")]
        )
        counters = {name: _random_counter_value(rng, name) for name in schemas.COUNTERS}
        row = interval(
            start,
            agent,
            queue,
            start + delay,
            hkey3=breakdown[0],
            hkey4=breakdown[1],
            **counters,
        )
        rows.append(
            row
            | rng.choice(
                [{}] * 40 + [{"interval_start_utc": None}, {"t_hold": 2**31 - 1}]
            )
        )
    for row in rng.sample(rows, 200):
        resent_row = row | {
            "arrived_at_utc": row["arrived_at_utc"]
            + timedelta(days=rng.choice([0, 0, 1, 20]))
        }
        rows.append(resent_row | rng.choice([{}, {}, {"n_answered": 11}]))
    rows.append(
        interval(
            "08-11 17:00", "loner", "island", n_answered=1, t_talk=60, t_logged_in=1800
        )
    )
    rng.shuffle(rows)
    return rows


def _generate_kpis(rng):
    is_count = {
        name: schemas.KPI_TABLE[name].dataType == schemas.COUNT
        for name in schemas.KPI_NAMES
    }
    return {
        name: rng.choice([None, 1, 2] if is_integer else [None, Decimal("0.50")])
        for name, is_integer in is_count.items()
    }


def _generate_stored_rows(rng, source_rows):
    watermarks = {
        "B_sales": "09-01 12:00",
        "A_sales": "08-26 23:00",
        "A_care_2": "08-01 00:00",
        "o'hara": "09-01 23:00",
        "A_sales ": "09-01 23:00",
    }
    rows = []
    for row in source_rows:
        if (
            row["interval_start_utc"]
            and row["queue"] in watermarks
            and rng.random() < 0.7
        ):
            hour = row["interval_start_utc"].replace(
                minute=0, second=0, microsecond=0
            ) - timedelta(hours=5)
            if hour <= at(watermarks[row["queue"]]):
                loaded_at = hour + timedelta(
                    seconds=rng.choice([1800, 3599.5, 3600, 3600, 10801])
                )
                rows.append(
                    make_kpi_row(
                        hour,
                        row["agent"],
                        row["queue"],
                        loaded_at,
                        **_generate_kpis(rng),
                    )
                )
    rows.append(make_kpi_row("08-26 23:20", "off the hour", "A_sales"))
    return rows + rng.sample(rows, 40)


def _generate_frame_rows(rng):
    payloads = []
    for _ in range(30):
        num_rows = rng.randrange(6)
        hours = [
            to_epoch_ms(f"09-01 {rng.choice([16, 17])}:00") for _ in range(num_rows)
        ]
        columns = {
            "hour_local": [
                rng.choice([hour] * 6 + [str(hour), float(hour), None, "soon"])
                for hour in hours
            ],
            "agent": [
                rng.choice(AGENTS[:3] * 6 + NULL_LIKE_AGENTS)
                for _ in range(num_rows + rng.choice([0, 0, 2]))
            ],
            "queue": [
                rng.choice(LISTED_QUEUES[:2] * 6 + ["null"]) for _ in range(num_rows)
            ],
            "remark": ['annex "b", [1]'] * num_rows,
        }
        for name in rng.sample(schemas.KPI_NAMES, 19):
            columns[name] = [
                rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.05 else rng.randrange(3)
                for _ in range(num_rows)
            ]
        shuffled_columns = dict(rng.sample(list(columns.items()), len(columns)))
        payloads.append(
            make_payload(*[make_frame(**shuffled_columns)] * rng.choice([1, 1, 3]))
        )
    bad_shape_frame = make_frame(hour_local=[0], agent=["ana"]) | {
        "data": {"values": [[0]]}
    }
    payloads += [
        None,
        "",
        "<html>",
        payloads[0][:-1],
        make_payload(),
        make_payload(make_frame(agent=["ana"])),
        make_payload(bad_shape_frame),
    ]
    rng.shuffle(payloads)
    queues = LISTED_QUEUES[:5] + ["a_sales"]
    return [
        {"response_id": 3 * index, "queue": rng.choice(queues), "payload": payload}
        for index, payload in enumerate(payloads)
    ]
