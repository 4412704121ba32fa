import re

import pytest
from queuetally.cli import main
from queuetally.sources.registry import AgentRegistry
from queuetally.sources.report_files import read_report
from queuetally.sources.run_reports import RunReportStore
from queuetally.sources.tables import kpi_table
from queuetally.streaming.cycle_load import pending_cycle_table
from tests.rows import (
    at,
    to_epoch_ms,
    make_frame,
    interval,
    make_df,
    make_payload,
    make_kpi_row,
    values,
    write_dataset,
)


@pytest.fixture
def data(tmp_path):
    payload = make_payload(
        make_frame(
            hour_local=[to_epoch_ms("08-03 15:00")],
            agent=["cy"],
            queue=["sales"],
            answered=[9],
        )
    )
    return write_dataset(
        tmp_path,
        interval_stats=[
            interval("08-02 15:00", "bo", n_answered=1),
            interval("08-10 15:00", "bo", n_answered=2),
        ]
        + [interval("08-10 15:30", "bo", n_answered=3), interval("08-10 15:00", None)],
        agent_hourly_kpi=[make_kpi_row("08-10 09:00", answered=7)] * 2
        + [make_kpi_row("08-05 09:00")],
        frames=[{"response_id": 1, "queue": "sales", "payload": payload}],
    )


def test_end_to_end_from_raw_files_to_report(spark, data, tmp_path, capsys):
    (tmp_path / "agents.txt").write_text("ana\n")
    table_args = f"--target {data}/kpis --queues sales"
    for command in [
        f"land --source {data}/interval_stats.parquet --out {data}/landed --quarantine {data}/keyless",
        f"import-table --source {data}/agent_hourly_kpi.parquet --target {data}/kpis",
        f"load --source {data}/landed {table_args} --registry {data}/agents.txt --watchlist {data}/agents.txt"
        " --as-of 2025-08-10T15:10",
        f"upsert --source {data}/landed {table_args} --as-of 2025-08-10T17:00",
        f"restate --source {data}/landed {table_args} --days 2025-08-05 2025-08-05",
        f"load-frames --source {data}/frames.parquet {table_args} --quarantine {data}/broken",
        f"compact --target {data}/kpis --quarantine {data}/copies",
        f"export {table_args} --out {data}/report",
    ]:
        main(command.split())
    assert "new_agents" in capsys.readouterr().out
    assert values(AgentRegistry(spark, f"{data}/agents.txt").read()) == [
        ("ana",),
        ("bo",),
    ]
    assert values(
        read_report(spark, f"{data}/report"),
        "position",
        "hour_local",
        "agent",
        "answered",
    ) == [
        (1, at("08-02 10:00"), "bo", 1),
        (2, at("08-03 10:00"), "cy", 9),
        (3, at("08-10 09:00"), "ana", 7),
        (4, at("08-10 10:00"), "bo", 5),
    ]


def test_run_reports_are_stored_without_truncation(spark, tmp_path):
    agents = [f"agent{i}" for i in range(120)]
    queues = " ".join(f"q{i}" for i in range(110))
    data_dir = write_dataset(
        tmp_path,
        interval_stats=[interval("08-10 15:00", agent, "q0") for agent in agents],
    )
    (tmp_path / "watched.txt").write_text("\n".join(agents))
    main(
        f"load --source {data_dir}/interval_stats.parquet --target {data_dir}/kpis --queues {queues} --as-of 2025-08-10T17:00"
        f" --registry {data_dir}/known.txt --watchlist {data_dir}/watched.txt --reports {data_dir}/reports".split()
    )
    reports = RunReportStore(spark, f"{data_dir}/reports")
    assert (
        reports.read("audit").count(),
        reports.read("watchlist").filter("present").count(),
    ) == (110, 120)
    assert values(reports.read("new_agents")) == [
        (at("08-10 17:00"), "q0", agent) for agent in sorted(agents)
    ]
    assert (tmp_path / "known.txt").read_text().split() == sorted(agents)


def test_stream_keeps_last_cycle_pending_until_finish_flag(spark, data, tmp_path):
    (tmp_path / "agents.txt").write_text("bo\n")
    spark.read.parquet(f"{data}/interval_stats.parquet").write.parquet(f"{data}/inbox")
    command = f"stream load --source {data}/inbox --target {data}/kpis --state {data}/state --queues sales"
    main(f"{command} --agents {data}/agents.txt".split())
    assert not pending_cycle_table(spark, f"{data}/state/open_cycle").read().isEmpty()
    main(f"{command} --agents {data}/agents.txt --finish".split())
    assert pending_cycle_table(spark, f"{data}/state/open_cycle").read().isEmpty()
    assert values(kpi_table(spark, f"{data}/kpis").read(), "answered") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job", "expected_rows"),
    [
        ("load-frames", 1),
        ("upsert", 3),
        ("closed-hours", 1),
        ("wallboard", 12),
        ("new-agents", 1),
        ("late-rows", 1),
        ("dedup", 3),
    ],
)
def test_streaming_job_writes_expected_row_count(
    spark, data, tmp_path, job, expected_rows
):
    (tmp_path / "agents.txt").write_text("ana\n")
    arrivals = {
        "08-02 10:00": "08-02 10:30",
        "08-02 20:00": "08-02 20:30",
        "08-02 15:00": "08-02 21:00",
    }
    source_df = make_df(
        spark,
        [interval(start, "bo", arrived=arrived) for start, arrived in arrivals.items()],
    )
    (
        spark.read.parquet(f"{data}/frames.parquet")
        if job == "load-frames"
        else source_df
    ).write.parquet(f"{data}/inbox")
    main(
        f"stream {job} --source {data}/inbox --target {data}/out --state {data}/state --queues sales"
        f" --agents {data}/agents.txt --quarantine {data}/aside".split()
    )
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(f"{data}/out").count()
        == expected_rows
    )


def test_query_accepts_command_line_options(spark, data):
    main(
        f"query hourly_queue_kpis --data {data} --zone UTC --out {data}/result".split()
    )
    assert values(spark.read.parquet(f"{data}/result"), "hour_local") == [
        (at("08-02 15:00"),),
        (at("08-10 15:00"),),
    ]


def test_list_queries_prints_descriptions(capsys):
    main(["list-queries"])
    assert (
        "busy_hour                   The busiest sixty minutes"
        in capsys.readouterr().out
    )


def test_load_requires_agent_list():
    with pytest.raises(SystemExit, match="--registry"):
        main("load --source in --target out --queues sales".split())
