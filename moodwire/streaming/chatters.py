"""Live views of chatter sessions, chatter profiles and audience size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    struct,
    when,
    window,
)

from moodwire.analytics.reach import chatter_sketch
from moodwire.functions.clock import (
    MINUTE,
    bucket_start,
    duration_gcd,
    to_interval_string,
    shift_timestamp,
)
from moodwire.functions.scores import (
    MOOD_TOTALS,
    mean_sentiment,
    mood_totals,
    sum_columns,
)
from moodwire.operators.metrics import DASHBOARD_SPAN
from moodwire.operators.records import is_new_message
from moodwire.plans.lineage import cached
from moodwire.plans.spans import aggregate_slot_spans, with_session
from moodwire.schemas import CHATTER_KEY
from moodwire.sources.batches import Batch
from moodwire.sources.periods import Period
from moodwire.sources.summaries import KeyedTable, SummaryTable
from moodwire.streaming.live_view import LiveView

_ROLES = ("is_subscriber", "is_mod", "is_vip")


def _mood_totals(messages: DataFrame) -> list[Column]:
    """Return ``mood_totals`` with corrections included in scores but not in the message count."""
    return [count_if(is_new_message(messages)).alias("messages"), *mood_totals()[1:]]


class ChatterSessions(LiveView):
    """Open and closed sessions per chatter and channel, split on inactivity longer than ``gap``.

    Each batch is merged with its chatters' stored sessions that end no more than ``gap`` before
    the chatter's earliest row in the batch, so a late row may extend a session or merge two.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = 10 * MINUTE
    ) -> None:
        self._gap = gap
        self._sessions = KeyedTable(
            spark,
            path,
            "channel string, chatter_name string, started_at timestamp, ended_at timestamp, "
            "messages bigint, scored bigint, sentiment_sum double",
            keys=[*CHATTER_KEY, "ended_at"],
            time_column="ended_at",
        )

    def read(self) -> DataFrame:
        sessions = self._sessions.read().withColumn("avg_sentiment", mean_sentiment())
        return sessions.drop("scored", "sentiment_sum")

    def absorb(self, rows: DataFrame, batch: Batch) -> None:
        spans = aggregate_slot_spans(
            rows.dropna(subset=CHATTER_KEY), CHATTER_KEY, self._gap, *_mood_totals(rows)
        )
        with cached(spans.drop("slot")) as new_spans:
            lookup_period = Period.of(
                new_spans, "started_at", margin=self._gap
            ).onwards()
            earliest_starts = new_spans.groupBy(*CHATTER_KEY).agg(
                F.min("started_at").alias("earliest")
            )
            existing_sessions = (
                self._sessions.read(lookup_period, among=new_spans.select(*CHATTER_KEY))
                .join(earliest_starts, list(CHATTER_KEY))
                .filter(shift_timestamp("ended_at", self._gap) >= col("earliest"))
                .drop("earliest")
            )
            merged_sessions = (
                with_session(
                    new_spans.unionByName(existing_sessions), CHATTER_KEY, self._gap
                )
                .groupBy(*CHATTER_KEY, col("session").alias("started_at"))
                .agg(F.max("ended_at").alias("ended_at"), *sum_columns(*MOOD_TOTALS))
            )
            self._sessions.upsert(merged_sessions, batch, replacing=existing_sessions)


def _merge_profiles(parts: DataFrame) -> DataFrame:
    latest_values = (F.max(column).alias(column) for column in ("last_seen", *_ROLES))
    first_seen = F.min("first_seen").alias("first_seen")
    return parts.groupBy(*CHATTER_KEY).agg(
        first_seen, *latest_values, *sum_columns(*MOOD_TOTALS)
    )


class ChatterProfiles(LiveView):
    """Activity, sentiment and current roles per chatter and channel.

    Each batch appends partial aggregates for its chatters without reading the stored profiles.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        role_type = "struct<timestamp: timestamp, message_id: bigint, flag: boolean>"
        schema = (
            "channel string, chatter_name string, first_seen timestamp, last_seen timestamp, "
            "messages bigint, scored bigint, sentiment_sum double, "
        ) + ", ".join(f"{role} {role_type}" for role in _ROLES)
        self._profiles = SummaryTable(spark, path, schema, _merge_profiles)

    def absorb(self, rows: DataFrame, batch: Batch) -> None:
        def latest_non_null_flag(role: str) -> Column:
            timestamped_flag = struct(
                "timestamp", "message_id", col(role).alias("flag")
            )
            return F.max(when(isnotnull(role), timestamped_flag)).alias(role)

        time_bounds = F.min("timestamp").alias("first_seen"), F.max("timestamp").alias(
            "last_seen"
        )
        by_chatter = rows.dropna(subset=CHATTER_KEY).groupBy(*CHATTER_KEY)
        partial_profiles = by_chatter.agg(
            *time_bounds, *_mood_totals(rows), *map(latest_non_null_flag, _ROLES)
        )
        self._profiles.upsert(partial_profiles, batch)

    def read(self) -> DataFrame:
        return self._profiles.read().select(
            *CHATTER_KEY,
            "first_seen",
            "last_seen",
            "messages",
            mean_sentiment().alias("avg_sentiment"),
            *(col(role)["flag"].alias(role) for role in _ROLES),
        )


def _union_sketches(windows: DataFrame) -> DataFrame:
    return windows.groupBy("channel", "window_end").agg(
        F.max("last_event_at").alias("last_event_at"),
        hll_union_agg("sketch").alias("sketch"),
    )


class LiveAudience(LiveView):
    """Approximate distinct chatter count per channel and sliding window of chat events.

    HLL sketch unions and max aggregates are idempotent, so redeliveries need no deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        span: timedelta = DASHBOARD_SPAN,
        every: timedelta = 5 * MINUTE,
    ) -> None:
        schema = "channel string, window_end timestamp, last_event_at timestamp, sketch binary"
        self._span, self._every = span, every
        self._windows = SummaryTable(spark, path, schema, _union_sketches, "window_end")

    def read(self) -> DataFrame:
        windows = self._windows.read().withColumn(
            "chatters", hll_sketch_estimate("sketch")
        )
        return windows.drop("sketch")

    def absorb(self, rows: DataFrame, batch: Batch) -> None:
        channel = col("channel.name").alias("channel")
        events = rows.select(channel, "author.display_name", "timestamp").dropna()
        pane = bucket_start("timestamp", duration_gcd(self._span, self._every)).alias(
            "pane"
        )
        windows = (
            events.groupBy("channel", pane)
            .agg(
                F.max("timestamp").alias("last_event_at"),
                chatter_sketch("display_name"),
            )
            .withColumn(
                "window",
                window(
                    "pane",
                    to_interval_string(self._span),
                    to_interval_string(self._every),
                ),
            )
            .withColumn("window_end", col("window.end"))
        )
        self._windows.upsert(_union_sketches(windows), batch)
