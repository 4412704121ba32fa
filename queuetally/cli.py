"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from queuetally import commands, settings
from queuetally.catalog import discover_queries
from queuetally.commands import SOURCE_PASSWORD_ENV_VAR, TARGET_PASSWORD_ENV_VAR

_TIME_ARG_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "data": {"help": "folder with the input tables"},
    "source": {"help": "Parquet to read, or with --source-url a table name"},
    "source-url": {"help": "JDBC URL of the source"},
    "source-user": {
        "help": f"database user; the password is taken from {SOURCE_PASSWORD_ENV_VAR}"
    },
    "target": {"help": "folder of the KPI table, or with --target-url a table name"},
    "target-url": {"help": "JDBC URL of the KPI table"},
    "target-user": {
        "help": f"database user; the password is taken from {TARGET_PASSWORD_ENV_VAR}"
    },
    "target-text-type": {
        "help": "such as VARCHAR(400), if the database cannot compare its default text type"
    },
    "out": {"help": "folder to write to"},
    "quarantine": {"help": "folder for rows that are set aside"},
    "reports": {
        "help": "folder for audits and alerts; by default _reports in a Parquet target's folder"
    },
    "hold-gaps": {
        "action": "store_true",
        "help": "hold a queue's later hours while a broken response leaves a gap",
    },
    "acknowledge": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "broken responses that are to hold nothing",
    },
    "grace-minutes": {
        "type": int,
        "default": 5,
        "help": "how long after a full hour a stream load closes its cycle",
    },
    "queues": {"nargs": "+", "metavar": "QUEUE", "help": "the queues, in order"},
    "registry": {"help": "text file of known agents; need not exist yet"},
    "agents": {
        "help": "text file of agents: the allow-list, the registry's default, or the known agents"
    },
    "watchlist": {"help": "text file of agents to look for after the load"},
    "as-of": {**_TIME_ARG_KWARGS, "help": "the clock in UTC"},
    "start": {
        **_TIME_ARG_KWARGS,
        "default": settings.DEFAULT_START,
        "help": "local time at which history begins",
    },
    "lookback-hours": {"type": int, "default": settings.DEFAULT_LOOKBACK_HOURS},
    "settle-minutes": {
        "type": int,
        "help": "read only hours that ended at least this long before the clock",
    },
    "keep-padded-ids": {
        "action": "store_true",
        "help": "remember ids with their padding, so they backfill only once",
    },
    "zone": {"default": settings.DEFAULT_ZONE, "help": "time zone of the stored hours"},
    "backfill-all-queues": {
        "action": "store_true",
        "help": "backfill every queue that shows a new agent",
    },
    "cycles": {
        **_TIME_ARG_KWARGS,
        "nargs": "+",
        "help": "run a cycle for each UTC clock, on the rows that had arrived by then",
    },
    "hourly": {
        "action": "store_true",
        "help": "keep running: a cycle now and one at each full hour",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "local dates, inclusive",
    },
    "state": {"help": "folder in which a stream keeps its progress; one per stream"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute'; else stop when the input is used up",
    },
    "max-files": {"type": int, "help": "the most files in one micro-batch"},
    "finish": {
        "action": "store_true",
        "help": "when the stream stops, close its open cycles, or compact its upserts",
    },
    "telephony-names": {
        "action": "store_true",
        "help": "the source has the telephony system's column names",
    },
}
_TIME_OPTIONS = "as-of start lookback-hours settle-minutes zone"
_SOURCE_DB_OPTIONS = "source-user telephony-names"
_TARGET_DB_OPTIONS = "target-url target-user target-text-type"

# Each entry is (handler, required options, optional options).
_COMMANDS = [
    (commands.list_queries, "", ""),
    (commands.query, "data", f"out {_TIME_OPTIONS}"),
    (
        commands.load,
        "source target queues",
        "registry agents watchlist quarantine reports backfill-all-queues keep-padded-ids cycles hourly "
        f"{_TIME_OPTIONS} source-url {_SOURCE_DB_OPTIONS} {_TARGET_DB_OPTIONS}",
    ),
    (
        commands.load_frames,
        "source target queues quarantine",
        f"reports hold-gaps acknowledge {_TIME_OPTIONS} {_TARGET_DB_OPTIONS}",
    ),
    (
        commands.stream,
        "source target state",
        f"queues agents quarantine reports every max-files finish grace-minutes lookback-hours zone {_TARGET_DB_OPTIONS}",
    ),
    (commands.land, "source out quarantine", ""),
    (
        commands.extract,
        "source-url source target queues out",
        f"{_TIME_OPTIONS} {_SOURCE_DB_OPTIONS} {_TARGET_DB_OPTIONS}",
    ),
    (commands.import_table, "source target", ""),
    (commands.upsert, "source target queues", f"reports {_TIME_OPTIONS}"),
    (commands.restate, "source target queues days", f"reports {_TIME_OPTIONS}"),
    (commands.compact, "target quarantine", ""),
    (commands.export, "target queues out", _TARGET_DB_OPTIONS),
]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="queuetally", description="Call-centre KPIs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, required, optional in _COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(
            command=command, backfill_all_queues=False, target_url=None
        )
        if command is commands.query:
            subparser.add_argument(
                "name",
                choices=discover_queries(),
                metavar="NAME",
                help="see list-queries",
            )
        if command is commands.stream:
            subparser.add_argument("job", choices=commands.STREAM_JOBS)
        for option in required.split() + optional.split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("queuetally").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.command(args)
