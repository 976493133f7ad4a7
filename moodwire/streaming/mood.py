"""Live mood gauges and alerts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    when,
)

from moodwire.functions.clock import MINUTE, bucket_start, micros, micros_between
from moodwire.functions.scores import sum_columns, valid_sentiment
from moodwire.plans.lineage import cached
from moodwire.sources.batches import Batch
from moodwire.sources.periods import Period
from moodwire.sources.summaries import KeyedTable, SummaryTable
from moodwire.streaming.live_view import LiveView

_MIN_MESSAGES_PER_MINUTE = 3
_ALERT_OPEN_PERCENT = 60
_ALERT_CLOSE_PERCENT = 30
# Alerts are partitioned by end time, so a batch can skip those that closed before it.
_OPEN_ALERT_END_TIME = datetime.max.replace(tzinfo=UTC)


def _select_scored_messages(df: DataFrame) -> DataFrame:
    valid_df = df.filter(isnotnull("channel") & valid_sentiment())
    return valid_df.select("channel", "timestamp", "sentiment")


class MoodGauges(LiveView):
    """Exponentially weighted mood per channel. A message's weight halves every ``half_life``."""

    def __init__(
        self, spark: SparkSession, path: str, half_life: timedelta = 15 * MINUTE
    ) -> None:
        schema = "channel string, last_seen timestamp, messages bigint, heat double, mood double"
        self._half_life = half_life
        self._gauges = SummaryTable(spark, path, schema, self._fold)

    def read(self) -> DataFrame:
        return self._gauges.read()

    def _fade(self, start: str, end: Column | str) -> Column:
        return F.pow(0.5, micros_between(start, end) / micros(self._half_life))

    def absorb(self, df: DataFrame, batch: Batch) -> None:
        # Compute weights relative to the bucket start to keep them between 1 and 2.
        weight = self._fade("timestamp", "anchor")
        partial_aggregates = (
            _select_scored_messages(df)
            .withColumn("anchor", bucket_start("timestamp", self._half_life))
            .groupBy("channel", "anchor")
            .agg(
                F.max("timestamp").alias("last_seen"),
                count("*").alias("messages"),
                (F.sum(weight) * self._fade("anchor", F.max("timestamp"))).alias(
                    "heat"
                ),
                (F.sum(weight * col("sentiment")) / F.sum(weight)).alias("mood"),
            )
        )
        self._gauges.upsert(self._fold(partial_aggregates), batch)

    def _fold(self, gauges: DataFrame) -> DataFrame:
        latest_time = F.max("last_seen").over(Window.partitionBy("channel"))
        return (
            gauges.withColumn(
                "heat", col("heat") * self._fade("last_seen", latest_time)
            )
            .groupBy("channel")
            .agg(
                F.max("last_seen").alias("last_seen"),
                F.sum("messages").alias("messages"),
                # The latest message has weight 1; clamp to correct rounding error from rescaling.
                greatest(F.sum("heat"), lit(1.0)).alias("heat"),
                (F.sum(col("heat") * col("mood")) / F.sum("heat")).alias("mood"),
            )
        )


def find_alerts(minute_counts: DataFrame) -> DataFrame:
    """Find alerts, which open at a minute with a high negative share and close at a low one."""
    scaled_negative = 100 * col("negative")
    messages = col("messages")
    closes_alert = scaled_negative <= _ALERT_CLOSE_PERCENT * messages
    opens_alert = scaled_negative >= _ALERT_OPEN_PERCENT * messages
    descending_window = Window.partitionBy("channel").orderBy(desc("minute"))
    alert_window = Window.partitionBy("channel", "closed_at")
    return (
        minute_counts.filter(messages >= _MIN_MESSAGES_PER_MINUTE)
        .withColumn(
            "closed_at",
            F.min(when(closes_alert, col("minute"))).over(descending_window),
        )
        .filter(~closes_alert)
        .withColumn(
            "opened_at", F.min(when(opens_alert, col("minute"))).over(alert_window)
        )
        .filter(col("minute") >= col("opened_at"))
        .groupBy("channel", "opened_at", "closed_at")
        .agg(count("*").alias("minutes"), F.sum("negative").alias("negative_messages"))
    )


class MoodAlerts(LiveView):
    """Intervals of negative sentiment in each channel.

    A batch recomputes each channel only from its earliest changed minute, or from the start of the
    alert open at that time. Late-arriving rows can therefore shift, merge or retract alerts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._minutes = SummaryTable(
            spark,
            f"{path}/minutes",
            "channel string, minute timestamp, messages bigint, negative bigint",
            fold=lambda df: df.groupBy("channel", "minute").agg(
                *sum_columns("messages", "negative")
            ),
            time_column="minute",
        )
        self._alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            "channel string, opened_at timestamp, closed_at timestamp, minutes bigint, "
            "negative_messages bigint, until timestamp",
            keys=["channel", "until"],
            time_column="until",
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("until")

    def absorb(self, df: DataFrame, batch: Batch) -> None:
        minute = bucket_start("timestamp", MINUTE).alias("minute")
        by_minute = _select_scored_messages(df).groupBy("channel", minute)
        negative_count = count_if(col("sentiment") < 0).alias("negative")
        with cached(
            by_minute.agg(count("*").alias("messages"), negative_count)
        ) as counts:
            self._minutes.upsert(counts, batch)
            self._rejudge(
                counts.groupBy("channel").agg(F.min("minute").alias("since")), batch
            )

    def _rejudge(self, changed_channels: DataFrame, batch: Batch) -> None:
        stale_alerts = _filter_since(self._alerts, "until", changed_channels)
        start_times = changed_channels.union(
            stale_alerts.select("channel", "opened_at")
        )
        recompute_from = start_times.groupBy("channel").agg(
            F.min("since").alias("since")
        )
        alerts = find_alerts(_filter_since(self._minutes, "minute", recompute_from))
        end_time = coalesce("closed_at", lit(_OPEN_ALERT_END_TIME))
        self._alerts.upsert(
            alerts.withColumn("until", end_time), batch, replacing=stale_alerts
        )


def _filter_since(
    table: SummaryTable, time_column: str, start_times: DataFrame
) -> DataFrame:
    """Return rows at or after each channel's ``since``, for channels in ``start_times`` only."""
    df = table.read(
        Period.of(start_times, "since").onwards(), among=start_times.select("channel")
    )
    return df.join(start_times, "channel").filter(col(time_column) >= col("since"))
