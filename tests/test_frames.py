"""Test frame decoding and loading. All payloads, including the corrupt ones, are synthetic."""

import json
from decimal import Decimal

import pytest

from queuetally.operators.filters import filter_matching_days
from queuetally.operators.frames import decode_frames, frame_status
from queuetally.plans.responses import (
    GapHoldPolicy,
    load_frames,
    response_quarantine_table,
)
from queuetally.schemas import KPI_TABLE
from queuetally.settings import SNAPSHOT_SETTINGS
from queuetally.sources.dataset import Dataset, create_queues_df
from queuetally.sources.tables import kpi_table
from tests.compare import get_physical_plan
from tests.rows import (
    at,
    to_epoch_ms,
    make_frame,
    make_df,
    make_payload,
    make_responses_df,
    make_kpi_row,
    values,
)

HOUR_EPOCH_MS = to_epoch_ms("08-01 15:00")


def make_frame_with_keys(**columns):
    num_rows = len(next(iter(columns.values())))
    return make_frame(
        **{
            "hour_local": [HOUR_EPOCH_MS] * num_rows,
            "agent": ["ana"] * num_rows,
            "queue": ["sales"] * num_rows,
        }
        | columns
    )


def decode_cells(spark, column_name, cells):
    decoded_df = decode_frames(
        make_responses_df(
            spark, make_payload(make_frame_with_keys(**{column_name: cells}))
        )
    )
    return [row[1:] for row in values(decoded_df, "pos", column_name, "reject_reason")]


def test_frame_status_classifies_each_response_type(spark):
    valid_payload = make_payload(make_frame_with_keys(received=[1, 2]))
    cases = [
        (valid_payload, ("ok", None, 2, 0, 0)),
        (f" {valid_payload}\n", ("ok", None, 2, 0, 0)),
        (
            make_payload(make_frame(hour_local=[1, 2, 3], agent=["a"]), {}, None),
            ("ok", None, 1, 2, 2),
        ),
        *[
            (
                make_payload(make_frame_with_keys(received=[1]), extra_frame),
                ("ok", None, 1, 0, 1),
            )
            for extra_frame in (5, "x", [])
        ],
        (
            make_payload(
                {
                    "schema": {"fields": [7, {"name": "time"}]},
                    "data": {"values": [[1], [2]]},
                }
            ),
            ("ok", None, 1, 0, 0),
        ),
        (
            make_payload(make_frame(hour_local=[], agent=["a"])),
            ("empty", None, 0, 1, 0),
        ),
        *[
            (payload, ("error", reason, None, None, None))
            for reason, payloads in {
                "no_payload": [None],
                "no_frame": [
                    "",
                    "<html>",
                    "null",
                    valid_payload[:-1],
                    valid_payload + "}",
                    valid_payload + "x",
                    f"[{valid_payload}]",
                    make_payload(),
                ]
                + [
                    valid_payload.replace('"', "'"),
                    valid_payload.replace('"A"', '"B"'),
                    make_payload(None),
                    valid_payload + ', "more": 1',
                ]
                + [
                    valid_payload + '],"complete":true} junk',
                    valid_payload + '],"seal":1} junk',
                    make_payload(5),
                    make_payload([]),
                ]
                + [
                    valid_payload.replace("[1, 2]", malformed_array)
                    for malformed_array in ("[01, 2]", "[1., 2]", "[1 2]", "[{1, 2}]")
                ],
                "no_time": [
                    make_payload({}),
                    make_payload(make_frame(agent=["a"])),
                    make_payload(make_frame(Time=[1])),
                ],
                "bad_shape": [
                    make_payload(make_frame(hour_local=[1]) | {"data": data})
                    for data in (
                        None,
                        {"values": []},
                        {"values": [[1], [2]]},
                        {"values": [None]},
                        {"values": [1]},
                    )
                ],
            }.items()
            for payload in payloads
        ],
    ]
    responses_df = make_responses_df(spark, *(payload for payload, _ in cases))
    assert [row[2:] for row in values(frame_status(responses_df))] == [
        status for _, status in cases
    ]
    assert decode_frames(responses_df).count() == 9


def test_decodes_integers(spark):
    valid_cases = {"7": 7, "7.0": 7, 8.0: 8, 1e3: 1000, "-2": -2, 2**63 - 1: 2**63 - 1}
    null_cells = [None, "", " ", "NULL", "null", "NaN", float("nan")]
    invalid_cells = [
        2.5,
        "2.5",
        1e-30,
        1e30,
        2**63,
        "Null",
        "1,5",
        True,
        [1],
        "Infinity",
    ]
    assert decode_cells(
        spark, "received", [*valid_cases, *null_cells, *invalid_cells]
    ) == (
        [(number, None) for number in valid_cases.values()]
        + [(None, None)] * len(null_cells)
        + [(None, "bad_value")] * len(invalid_cells)
    )


def test_decodes_decimals(spark):
    valid_cases = {
        0.14000000000000001: "0.14",
        2.675: "2.68",
        "-0.005": "-0.01",
        7: "7",
        1e-30: "0",
        "1e2": "100",
    }
    invalid_cells = [1e16, 1e30, "n/a", "1e999999999"]
    assert decode_cells(spark, "hold_pct", [*valid_cases, *invalid_cells]) == (
        [(Decimal(number), None) for number in valid_cases.values()]
        + [(None, "bad_value")] * len(invalid_cells)
    )


def test_parses_unquoted_numbers_without_precision_loss(spark):
    id_with_numbers = 'a\\"[1.5, 2]'
    payload = make_payload(
        make_frame_with_keys(
            received=["w1", "w2", "w3"],
            hold_pct=["d1", "d2", 0],
            agent=[id_with_numbers] * 3,
        )
    )
    literals = {
        "w1": "9007199254740993.0",
        "w2": "7.0000000000000001",
        "w3": f"7.{'0' * 30}1",
    }
    for placeholder, literal in (
        literals | {"d1": "0.14499999999999999", "d2": "1234567890123456.78"}
    ).items():
        payload = payload.replace(f'"{placeholder}"', literal)
    assert values(
        decode_frames(make_responses_df(spark, payload)),
        "pos",
        "agent",
        "received",
        "hold_pct",
        "reject_reason",
    ) == [
        (0, id_with_numbers, 9007199254740993, Decimal("0.14"), None),
        (1, id_with_numbers, None, Decimal("1234567890123456.78"), "bad_value"),
        (2, id_with_numbers, None, 0, "bad_value"),
    ]


def test_decodes_timestamps_and_ids(spark):
    assert decode_cells(
        spark,
        "hour_local",
        [
            float(HOUR_EPOCH_MS),
            str(HOUR_EPOCH_MS + 1),
            None,
            "soon",
            HOUR_EPOCH_MS + 0.5,
            10**18,
        ],
    ) == [
        (at("08-01 10:00"), None),
        (at("08-01 10:00:00.001"), None),
        *[(None, "null_key")] * 4,
    ]
    assert decode_cells(spark, "agent", ["NaN", " NULL ", "null"]) == [
        ("NaN", None),
        (" NULL ", None),
        (None, "null_key"),
    ]


def test_columns_map_to_first_exact_label_match(spark):
    frame = make_frame_with_keys(received=[1], second=[2], unpadded=[3])
    frame["schema"]["fields"][-2:] = [
        {"name": "Recibidas"},
        {"name": "TMO s tHablado/int"},
    ]
    decoded_df = decode_frames(make_responses_df(spark, make_payload(frame)))
    assert values(decoded_df, "received", "avg_talk_s", "reject_reason") == [
        (1, None, None)
    ]


def test_load_quarantines_invalid_input_idempotently(spark, tmp_path):
    table = kpi_table(spark, str(tmp_path / "kpis"))
    quarantine = response_quarantine_table(spark, str(tmp_path / "aside"))
    responses_df = make_responses_df(
        spark,
        make_payload(make_frame_with_keys(received=["n/a", 2, 3])),
        "<html>",
        make_payload(make_frame_with_keys(received=[4])),
    )
    audit_dfs = [
        load_frames(
            responses_df,
            table,
            create_queues_df(spark, ["sales"]),
            SNAPSHOT_SETTINGS,
            quarantine,
        )
        for _ in range(2)
    ]
    assert [values(audit_df) for audit_df in audit_dfs] == [
        [("sales", 3, 1, 0, 4, 1, 2, 1)],
        [("sales", 3, 1, 0, 4, 0, 3, 1)],
    ]
    assert values(table.read(), "received") == [(2,)]
    bad_row, bad_response = values(
        quarantine.read(), "response_id", "pos", "reason", "raw"
    )
    assert (
        bad_row[:3] == (1, 0, "bad_value")
        and json.loads(bad_row[3])["received"] == "n/a"
    )
    assert bad_response == (2, None, "no_frame", "<html>")


@pytest.mark.parametrize("remedy", ["re-sent", "acknowledged"])
def test_held_queue_resumes_loading_after_gap_is_resolved(spark, tmp_path, remedy):
    table = kpi_table(spark, str(tmp_path / "kpis"))
    quarantine = response_quarantine_table(spark, str(tmp_path / "aside"))

    def make_hourly_payload(*offsets):
        return make_payload(
            make_frame_with_keys(
                hour_local=[HOUR_EPOCH_MS + 3_600_000 * offset for offset in offsets]
            )
        )

    def run_load(payloads, hold_policy):
        responses_df = make_responses_df(spark, *payloads)
        queues_df = create_queues_df(spark, ["sales"])
        audit_df = load_frames(
            responses_df, table, queues_df, SNAPSHOT_SETTINGS, quarantine, hold_policy
        )
        return values(audit_df, "total", "inserted", "duplicates", "held", "held_by")

    initial_payloads = [
        make_hourly_payload(0, 1),
        "<html>",
        make_hourly_payload(-1, 4, 5),
    ]
    assert run_load(initial_payloads, GapHoldPolicy()) == [(5, 3, 0, 2, 2)]
    if remedy == "re-sent":
        assert run_load(
            [*initial_payloads, make_hourly_payload(1, 2, 3)], GapHoldPolicy()
        ) == [(8, 4, 4, 0, None)]
    else:
        assert run_load(initial_payloads, GapHoldPolicy(acknowledged=[2])) == [
            (5, 2, 3, 0, None)
        ]


def test_outlier_timestamp_adds_only_its_partition_to_key_lookup(spark, tmp_path):
    table = kpi_table(spark, str(tmp_path))
    table.append(
        make_df(
            spark, [make_kpi_row(f"08-0{day} 10:00") for day in range(1, 7)], KPI_TABLE
        )
    )
    batch_df = make_df(
        spark, [make_kpi_row(f"08-0{day} 23:00") for day in (1, 5, 6)], KPI_TABLE
    )
    assert len(filter_matching_days(table, batch_df, table.axis).inputFiles()) == 3


def test_each_payload_is_parsed_once_and_never_shuffled(spark, odd_dir):
    valid_df = decode_frames(Dataset(spark, odd_dir).frames).filter(
        "reject_reason IS NULL AND received > 0"
    )
    assert (
        valid_df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
        == 1
    )
    assert "Exchange" not in get_physical_plan(valid_df)
