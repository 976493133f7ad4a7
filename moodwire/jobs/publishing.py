"""Jobs that compute, store and return results for downstream jobs and users."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from moodwire.analytics import catalogue_changes, mood, reach, scoring_spend
from moodwire.operators.metrics import DASHBOARD_SPAN, dashboard_panels
from moodwire.operators.records import decode_records, decode_distinct_messages
from moodwire.operators.replies import build_scoring_requests
from moodwire.plans.lineage import materialize
from moodwire.schemas import MESSAGE, TOPIC_RECORD
from moodwire.scorers import Prompt
from moodwire.sources.partitioned import PartitionedTable
from moodwire.sources.releases import release


def decode_with_quarantine(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Decode and deduplicate records, copying corrupt ones to quarantine with their raw bytes."""
    raw_columns = {name: when(col("corrupt"), col(name)) for name in ("key", "value")}
    output_columns = [
        "message_id",
        *MESSAGE.names,
        "timestamp",
        "payload_time",
        "corrupt",
    ]
    decoded = (
        decode_records(records)
        .withColumns(raw_columns)
        .select(*output_columns, *raw_columns)
    )
    deduplicated = materialize(decoded.distinct())
    release(deduplicated.filter("corrupt").select(*TOPIC_RECORD.names), quarantine_path)
    return deduplicated.select(*output_columns)


def refilter_records(
    records: DataFrame, responses: DataFrame, output_path: str
) -> DataFrame:
    """Flag records against point-in-time catalogues, publish them all and return the flags.

    The release's ``kept=true`` partition can be read as an emote-free topic.
    """
    flagged = release(
        catalogue_changes.flag_emotes_as_of(records, responses),
        output_path,
        partition_by="kept",
    )
    return flagged.select("message_id", "catalogues", "emote_tokens", "kept")


def publish_catalogue_history(responses: DataFrame, output_path: str) -> DataFrame:
    """Publish the history of emote additions and removals for each catalogue."""
    return release(catalogue_changes.catalogue_history(responses), output_path)


def publish_scoring_requests(
    records: DataFrame, output_path: str, prompt: Prompt = Prompt()
) -> DataFrame:
    """Publish one JSON line with ``message_id`` and ``request`` for each non-blank message."""
    requests = build_scoring_requests(
        decode_distinct_messages(records, "content"), prompt
    )
    return release(requests, output_path, format="json")


def publish_retry_queue(
    records: DataFrame, responses: DataFrame, output_path: str
) -> DataFrame:
    """Publish the messages that still need a model call, replacing the previous queue."""
    return release(scoring_spend.unanswered_messages(records, responses), output_path)


def publish_snapshot(
    history: DataFrame,
    output_path: str,
    as_of: datetime,
    span: timedelta = DASHBOARD_SPAN,
) -> DataFrame:
    """Publish all six dashboard panels together, replacing the previous snapshot."""
    return release(dashboard_panels(history, as_of, span), output_path)


def update_rollup(history: DataFrame, path: str) -> DataFrame:
    """Overwrite the rollup partitions for the days in ``history``, which must be complete days."""
    return _overwrite_day_partitions(mood.rollup(history), path, "bucket_start")


def update_audience_sketches(history: DataFrame, path: str) -> DataFrame:
    """Write daily sketches and return all stored ones. ``history`` must contain complete days."""
    return _overwrite_day_partitions(reach.daily_sketches(history), path, "day_start")


def _overwrite_day_partitions(df: DataFrame, path: str, time_column: str) -> DataFrame:
    table = PartitionedTable(df.sparkSession, path, df.schema, time_column)
    table.overwrite(df)
    return table.read()
