"""Command-line interface for running streaming jobs, batch jobs and predefined plans."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from platerun import plans
from platerun.config import ConfigError, JobConfig
from platerun.jobs import commands
from platerun.jobs.backfill import backfill_from_topic
from platerun.jobs.publish import publish_orders
from platerun.jobs.recovery import apply_recovered
from platerun.outputs import PoisonMessageError
from platerun.session import build_session
from platerun.streaming.archive import TopicArchiver
from platerun.streaming.changelog import TotalsChangelog
from platerun.streaming.corrected_totals import CorrectedTotals
from platerun.streaming.day_close import DayClose
from platerun.streaming.ingest_health import IngestHealth
from platerun.streaming.live_map import LiveMap
from platerun.streaming.order_stream import OrderStream
from platerun.streaming.publisher import RequestPublisher
from platerun.streaming.sessions import CustomerSessions
from platerun.streaming.sliding_demand import SlidingDemand
from platerun.streaming.surge_alerts import SurgeAlerts

STREAMS = {
    "orders": OrderStream,
    "publish": RequestPublisher,
    "archive": TopicArchiver,
    "changelog": TotalsChangelog,
    "corrected-totals": CorrectedTotals,
    "day-close": DayClose,
    "ingest-health": IngestHealth,
    "live-map": LiveMap,
    "sessions": CustomerSessions,
    "sliding-demand": SlidingDemand,
    "surge-alerts": SurgeAlerts,
}

BATCH_JOBS = {
    "publish": publish_orders,
    "backfill": backfill_from_topic,
    "load-history": commands.load_stored_tables,
    "merge": commands.merge_topic,
    "rebuild-totals": commands.rebuild_totals,
    "rebuild-history": commands.rebuild_history,
    "backfill-index": commands.backfill_index,
    "repair-coordinates": commands.repair_coordinates,
    "replay-quarantine": commands.replay_quarantine,
    "apply-recovered": apply_recovered,
    "erase-lapsed": commands.erase_lapsed,
    "compact": commands.compact,
    "status": commands.print_status,
    "lag": commands.print_lag,
    "obsolete": commands.print_obsolete_folders,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("platerun").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (ConfigError, PoisonMessageError) as error:
        print(f"platerun: {error}", file=sys.stderr)
        return 1
    return 0


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    config = JobConfig.from_toml(arguments.config)
    STREAMS[arguments.name](_create_session(arguments), config).run(
        drain=arguments.drain
    )


def _run_batch_job(arguments: argparse.Namespace) -> None:
    config = JobConfig.from_toml(arguments.config)
    BATCH_JOBS[arguments.name](_create_session(arguments), config)


def _run_plan(arguments: argparse.Namespace) -> None:
    result = plans.catalog()[arguments.name](
        _create_session(arguments), arguments.input_dir
    )
    if arguments.output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(arguments.output)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(f"platerun {arguments.name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platerun", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        command: str, help_text: str, handler: Callable, choices: Mapping
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command,
            help=help_text,
            epilog=_format_choices(choices),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "name", choices=choices, metavar="name", help="one of those below"
        )
        subparser.set_defaults(run=handler)
        return subparser

    stream = add_command(
        "stream", "start or resume a streaming job", _run_streaming_job, STREAMS
    )
    batch = add_command(
        "batch", "run a batch job on the configured outputs", _run_batch_job, BATCH_JOBS
    )
    plan = add_command(
        "plan",
        "run a report or a trial job on input tables",
        _run_plan,
        plans.catalog(),
    )
    for job_parser in (stream, batch):
        job_parser.add_argument("--config", required=True, help="the job's TOML file")
    stream.add_argument(
        "--drain", action="store_true", help="stop when the topic is caught up"
    )
    plan.add_argument(
        "--input-dir", required=True, help="the folder of the input tables"
    )
    plan.add_argument(
        "--output", help="a new Parquet folder; without it, a preview is printed"
    )
    return parser


def _format_choices(choices: Mapping[str, object]) -> str:
    """Format each choice's name and the first line of its docstring as help text."""
    return "\n".join(
        f"  {name}\n      {inspect.getdoc(choice).splitlines()[0]}"
        for name, choice in choices.items()
    )
