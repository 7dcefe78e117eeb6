"""Reads the command line and runs the chosen command."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from tillstream.cli import commands
from tillstream.cli.menu import LIVE_VIEWS, REPORTS
from tillstream.session import build_session
from tillstream.sources.scratch import freeing_scratch
from tillstream.sources.topics import open_topic
from tillstream.sources.warehouse import DATABASE, EVENTS, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and then free the working space that it used."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)

    spark = build_session(dict(options.pop("settings")))
    layout = {
        name: options.pop(name)
        for name in ("root", "database", "table", "iceberg_catalog")
    }
    topic_options = dict(options.pop("topic_options", ()))
    if options.get("topic"):
        options["topic"] = open_topic(spark, options["topic"], **topic_options)
    with freeing_scratch():
        options.pop("run")(Warehouse(spark, **layout), **options)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options. Each option fills the command's parameter of its name."""
    parser = argparse.ArgumentParser(
        "tillstream", description="Land and analyse shop events."
    )
    choices = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser):
        about = inspect.getdoc(run)
        own = choices.add_parser(
            run.__name__.replace("_", "-"),
            help=about.splitlines()[0],
            description=about,
            parents=[_warehouse_options(), *shared],
        )
        own.set_defaults(run=run)
        return own.add_argument

    topic = _topic_options(required=True)
    trigger = _trigger_options()
    output = _output_options()

    option = command(commands.gate, topic, trigger)
    option(
        "--requests",
        required=True,
        help="folder that Parquet files of requests arrive in",
    )

    option = command(commands.ingest, topic, trigger)
    option("--rejects", choices=("quarantine", "log", "console"), default="quarantine")

    command(commands.ingest_unique, topic, trigger)
    command(commands.archive_topic, topic, trigger)

    option = command(commands.backfill)
    option("batch", help="Parquet file or folder of parsed events")
    option("--max-files", type=int, help="most files to write in one partition")
    option(
        "--load-id", help="name of this load; a second load of that name adds nothing"
    )

    option = command(commands.sql, output)
    option("statement")
    option(
        "--arg", dest="arguments", help="value of a :NAME marker", **_KEY_VALUE_KWARGS
    )

    option = command(commands.report, _topic_options(required=False), output)
    option("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    option(
        "--requests", help="Parquet file or folder of requests, for reports on the gate"
    )
    option(
        "--cutoff", type=_instant, help="models learn from the events before this time"
    )
    option("--model-path", help="new folder to save a model in")
    option(
        "--humans-only",
        action="store_true",
        help="leave out the table's automated sessions",
    )

    option = command(commands.watch, topic, trigger)
    option(
        "names",
        nargs="+",
        choices=LIVE_VIEWS,
        metavar="name",
        help=", ".join(LIVE_VIEWS),
    )

    option = command(commands.show, topic, output)
    option("name", choices=LIVE_VIEWS, metavar="name", help=", ".join(LIVE_VIEWS))

    option = command(commands.evolve, topic, output)
    option(
        "--allow",
        nargs="*",
        metavar="FIELD",
        help="add only these; with none, only report",
    )

    option = command(commands.upsert)
    option("batch", help="Parquet file or folder of parsed events")

    option = command(commands.rebuild, topic)
    option("days", nargs="+", type=_day)

    option = command(commands.compact)
    option("--file-mb", type=int, default=128, help="target size of a file")

    option = command(commands.expire)
    option("--before", type=_day, required=True, help="first day to keep")
    option("--archive", default="archive", help="table that takes the expired days")

    option = command(commands.erase)
    option("users", help="Parquet file or folder with the column user_id")

    command(commands.list_retired)
    command(commands.replay)
    command(commands.fill, topic)
    command(commands.merge, topic)
    command(commands.dedupe)
    command(commands.repair_dates, output)
    command(commands.summarize, output)
    return parser


def _warehouse_options() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    option = shared.add_argument_group("warehouse").add_argument
    option("--root", required=True, help="folder of all tables, logs and checkpoints")
    option("--database", default=DATABASE)
    option("--table", default=EVENTS)
    option(
        "--iceberg-catalog",
        help="keep event tables in this Iceberg catalog, not in Parquet",
    )
    option(
        "--conf",
        dest="settings",
        help="Spark setting, such as spark.sql.extensions",
        **_KEY_VALUE_KWARGS
    )
    return shared


def _topic_options(required: bool) -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    option = shared.add_argument_group("topic").add_argument
    option(
        "--topic",
        required=required,
        help="kafka://<servers>/<name>, or a Parquet folder",
    )
    option(
        "--topic-option",
        dest="topic_options",
        help="such as maxOffsetsPerTrigger",
        **_KEY_VALUE_KWARGS
    )
    return shared


def _trigger_options() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "30 seconds"; else stop at the end',
    )
    return shared


def _output_options() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--output", help="new Parquet folder for the result; else show its start"
    )
    return shared


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
