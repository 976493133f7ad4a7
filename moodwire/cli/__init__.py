"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields

from pyspark.sql import SparkSession

from moodwire.cli import batch, streams
from moodwire.cli.options import add_option, duration
from moodwire.plans.lineage import remove_work_folders
from moodwire.session import build_session
from moodwire.streaming.runner import Run

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)

_log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "moodwire", description="Live-stream chat analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            add_option(subparser, parameter)
        if command in streams.COMMANDS:
            _add_stream_options(subparser)
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the job keeps its progress"
    )
    parser.add_argument(
        "--every",
        type=duration,
        help="batch interval, such as 30s; without it, catch up and stop",
    )
    parser.add_argument(
        "--source-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the Spark source, such as maxOffsetsPerTrigger=1000000",
    )


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in _STOP_SIGNALS
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _run_stream(spark: SparkSession, command: Callable, arguments: dict) -> None:
    run_config = Run(**{field.name: arguments.pop(field.name) for field in fields(Run)})
    source_options = dict(
        option.split("=", 1) for option in arguments.pop("source_option")
    )
    query = command(streams.Job(spark, run_config, source_options), **arguments)
    with _trap_stop_signals() as stop_event:
        while not query.awaitTermination(timeout=1):
            if stop_event.is_set():
                _log.info("stopping; start again with the same checkpoint to resume")
                query.stop()
                return


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion. An interrupted stream can be resumed from its checkpoint."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"moodwire {command.__name__}"
    )
    try:
        if command in streams.COMMANDS:
            _run_stream(spark, command, arguments)
        else:
            command(spark, **arguments)
    finally:
        remove_work_folders(spark)
