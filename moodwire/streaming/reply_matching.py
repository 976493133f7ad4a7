"""Streaming join of messages and model replies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    sequence,
    struct,
)

from moodwire.functions.clock import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    millis_between,
    shift_timestamp,
    slot,
    slot_start,
)
from moodwire.functions.text import is_blank
from moodwire.operators.records import decode_records
from moodwire.operators.replies import REPLY_ORDER
from moodwire.plans.costly import ensure_min_partitions
from moodwire.plans.lineage import cached
from moodwire.sources.batches import Batch
from moodwire.sources.summaries import KeyedTable, SummaryTable
from moodwire.streaming.live_view import LiveView


def union_messages_and_replies(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Union raw records and successful replies into the input stream for ``ReplyMatches``."""
    messages = records.select("message_id", "timestamp", "value")
    replies = responses.filter(col("status") == 200).select("message_id", *REPLY_ORDER)
    return messages.unionByName(replies, allowMissingColumns=True)


def _drop_blank_messages(events: DataFrame) -> DataFrame:
    decoded = decode_records(events, ["content"])
    filtered = decoded.filter(isnotnull("response_id") | ~is_blank("content"))
    return filtered.select("message_id", "timestamp", *REPLY_ORDER)


class ReplyMatches(LiveView):
    """Each non-blank message with its first successful reply within ``patience``, or a timeout.

    A watermarked stream-stream join would drop rows when one stream lags far behind the other.
    Instead, both sides are persisted, and each batch reads only its own ids from nearby hours.
    """

    def __init__(
        self, spark: SparkSession, path: str, patience: timedelta = 2 * MINUTE
    ) -> None:
        self._patience = patience
        self._replies = SummaryTable(
            spark,
            f"{path}/replies",
            "message_id bigint, received_at timestamp, response_id bigint",
            fold=lambda df: df,
            time_column="received_at",
        )
        self._matches = KeyedTable(
            spark,
            f"{path}/matches",
            "message_id bigint, timestamp timestamp, response_id bigint, wait_ms bigint, "
            "timed_out boolean",
            keys=["message_id", "timestamp"],
            time_column="timestamp",
        )

    def absorb(self, df: DataFrame, batch: Batch) -> None:
        with cached(_drop_blank_messages(ensure_min_partitions(df))) as events:
            self._match(events, batch)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return matches and timeouts, excluding messages still awaiting a reply at ``as_of``.

        Without ``as_of``, the streams are treated as complete and all unanswered messages time out.
        """
        matches = self._matches.read()
        if as_of is not None:
            is_overdue = shift_timestamp("timestamp", self._patience) < as_of
            matches = matches.filter(~col("timed_out") | is_overdue)
        return matches.drop("timestamp")

    def _match(self, events: DataFrame, batch: Batch) -> None:
        key_cols = ["message_id", "timestamp"]
        event_time = coalesce("timestamp", "received_at")
        first_hour, last_hour = (
            slot(shift_timestamp(event_time, offset), HOUR)
            for offset in (-self._patience, self._patience)
        )
        hours = events.select(explode(sequence(first_hour, last_hour)).alias("hour"))
        hour_starts = hours.select(slot_start(col("hour"), HOUR))
        new_replies = events.dropna(subset=["response_id"])
        self._replies.upsert(new_replies, batch)

        affected = self._matches.read_at(
            hour_starts, among=new_replies.select("message_id")
        )
        replies = self._replies.read_at(hour_starts, among=events.select("message_id"))
        pending = (
            events.select(*key_cols)
            .dropna()
            .union(affected.select(*key_cols))
            .distinct()
        )
        within_timeout = micros_between("timestamp", "received_at").between(
            0, micros(self._patience)
        )
        candidates = pending.join(replies, "message_id").filter(within_timeout)
        matches = (
            candidates.select(*key_cols, struct(*REPLY_ORDER).alias("answer"))
            .unionByName(pending, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(F.min("answer").alias("answer"))
            .select(
                *key_cols,
                "answer.response_id",
                millis_between("timestamp", "answer.received_at").alias("wait_ms"),
                isnull("answer").alias("timed_out"),
            )
        )
        self._matches.upsert(matches, batch)
