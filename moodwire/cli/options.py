"""Build command-line options from a command function's parameters."""

import argparse
import inspect
import re
from datetime import UTC, datetime, timedelta
from typing import Literal, get_args, get_origin

from moodwire.sources.topics import Topic, open_topic

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

# Help text by option name, shared across all commands.
_OPTION_HELP = {
    "calls_per_second": "most model calls that the whole job starts in a second",
    "calls_per_task": "model calls that each task keeps in flight",
    "data": "folder of landed tables",
    "dictionary": "emote dictionary",
    "endpoint": "chat-completion URL, whose key the executors read from MOODWIRE_API_KEY",
    "events": "landed chat events",
    "history": "message table, or plain Parquet of scored messages",
    "journal": "folder for each batch's verdicts and skipped files",
    "landed": "Parquet files to read instead of --source",
    "lexicon": "Parquet table of word, score and emotion",
    "patience": "how long a message is held back for its model reply",
    "quarantine": "folder for refused rows",
    "rejects": "folder for unusable rows",
    "requests": "landed HTTP requests",
    "responses": "landed replies",
    "source": "topic to read",
    "summaries": "folder of the expired messages' hourly summaries",
    "table": "folder of the table to keep",
    "target": "where the output goes",
    "threshold": "least confidence at which a local label is trusted",
    "watched": "Parquet table of watched channels",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``15m``, ``2h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 15m, 2h or 7d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_TYPE_PARSERS = {
    timedelta: (duration, "a duration such as 30s or 15m"),
    datetime: (instant, "an ISO time such as 2024-03-29T20:55"),
    Topic: (open_topic, "a folder, or kafka://host:port/name"),
}


def add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a ``--name`` option with the parameter's type, required if it has no default."""
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    kwargs: dict = {"required": True} if required else {"default": parameter.default}
    help_parts = (
        [] if required or not parameter.default else [f"default: {parameter.default}"]
    )
    if param_type is bool:
        kwargs["action"] = "store_true"
    elif get_origin(param_type) is Literal:
        kwargs["choices"] = get_args(param_type)
    elif get_origin(param_type) is tuple:
        kwargs["nargs"] = "+"
    else:
        param_type = next(iter(get_args(param_type)), param_type)
        kwargs["type"], format_hint = _TYPE_PARSERS.get(param_type, (param_type, None))
        help_parts.insert(0, format_hint)
    help_parts.insert(0, _OPTION_HELP.get(parameter.name))
    parser.add_argument(flag, help="; ".join(filter(None, help_parts)), **kwargs)
