import csv
from decimal import Decimal

from queuetally.schemas import KPI_TABLE, LABELS
from queuetally.sources.dataset import create_queues_df
from queuetally.sources.report_files import read_report, write_report
from tests.compare import assert_same_rows
from tests.rows import at, make_df, make_kpi_row, values

AGENTS = [
    "ana",
    "Zoe",
    " pad ",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "cr\r",
    "#1",
    "ñ😀",
]


def test_report_round_trip_preserves_labels_values_and_order(spark, tmp_path, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    queues = [f"q{letter}" for letter in "kjihgfedcba"]
    keys = [
        (queues[queue_index], at(f"08-01 {hour}:00"), agent)
        for queue_index in (1, 10)
        for hour in (10, 11)
        for agent in sorted(AGENTS)
    ]
    kpis_df = make_df(
        spark,
        [
            make_kpi_row(hour, agent, queue, hold_pct=Decimal("-0.50"))
            for queue, hour, agent in reversed(keys)
        ],
        KPI_TABLE,
    )
    write_report(kpis_df, create_queues_df(spark, queues), str(tmp_path / "report"))

    files = sorted((tmp_path / "report" / "queue_ord=2").glob("*.csv"))
    written_agents = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(LABELS.values())
        written_agents += [row[1] for row in rows]
    assert len(files) > 1 and written_agents == sorted(AGENTS) * 2

    report_df = read_report(spark, str(tmp_path / "report"))
    assert_same_rows(report_df.drop("position"), kpis_df)
    assert values(report_df, "position", "queue", "hour_local", "agent") == [
        (position, *key) for position, key in enumerate(keys, 1)
    ]
