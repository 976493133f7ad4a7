"""Live dashboard metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_micros, when

from moodwire.functions.clock import bucket_start, duration_gcd, micros
from moodwire.functions.scores import mean_sentiment, sum_columns
from moodwire.operators.metrics import BUCKET_DURATION, DASHBOARD_SPAN
from moodwire.operators.records import is_new_message
from moodwire.operators.trailing import (
    ALLOWED_LATENESS,
    TOTAL_COLUMNS,
    compute_bucket_metrics,
    pane_totals,
    compute_window_metrics,
    windows_from_panes,
)
from moodwire.plans.lineage import cached
from moodwire.plans.ordered import with_preceding_aggregates
from moodwire.schemas import STORED_MESSAGE
from moodwire.sources.batches import (
    Batch,
    read_batches,
    read_previous_batch,
    write_batch,
)
from moodwire.sources.periods import Period
from moodwire.sources.summaries import SummaryTable
from moodwire.streaming.live_view import LiveView


class LiveDashboard(LiveView):
    """Per-channel metrics over sliding windows of duration ``span`` and slide interval ``every``.

    Open windows are visible immediately, and a late row updates every window containing it. The table
    stores panes (non-overlapping slices shared by windows), so a message changes one stored row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        span: timedelta = DASHBOARD_SPAN,
        every: timedelta = BUCKET_DURATION,
    ) -> None:
        total_fields = (
            f"{name} {'double' if name.endswith('_sum') else 'bigint'}"
            for name in TOTAL_COLUMNS
        )
        self._span, self._every = span, every
        self._panes = SummaryTable(
            spark,
            path,
            f"channel string, pane_start timestamp, {', '.join(total_fields)}",
            fold=lambda df: df.groupBy("channel", "pane_start").agg(
                *sum_columns(*TOTAL_COLUMNS)
            ),
            time_column="pane_start",
        )

    def absorb(self, df: DataFrame, batch: Batch) -> None:
        self._panes.upsert(
            pane_totals(df, duration_gcd(self._span, self._every)), batch
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Return all windows, or those ending in ``period``, scanning only the partitions needed."""
        scan_period = period and period.reaching_back(self._span)
        panes = self._panes.snapshot(scan_period) if scan_period else self._panes.read()
        metrics = compute_window_metrics(
            windows_from_panes(panes, self._span, self._every)
        )
        return metrics.filter(period.contains("window_end")) if period else metrics

    def refresh(self, as_of: datetime) -> DataFrame:
        """Return each channel's non-empty buckets, open or closed, starting in the span before ``as_of``.

        Each bucket is a stored pane. Only partitions overlapping the span are listed and scanned,
        and a batch being written concurrently is either fully visible or excluded.
        """
        return compute_bucket_metrics(
            self._panes.snapshot(Period.before(as_of, self._span))
        )


class OnTimeMetrics(LiveView):
    """Bucket metrics that exclude late rows, which are counted and stored separately.

    A row is late if one with a smaller ``message_id`` is more than ``allowed_lateness`` ahead of it
    in event time. A Spark watermark advances only between batches and drops late data; this rule is
    independent of batch boundaries, provided that batches arrive in id order. Corrections are
    inherently late and are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        totals = sum_columns("on_time", "late", "scored", "sentiment_sum")
        self._spark = spark
        self._lateness = allowed_lateness
        self._late_folder = f"{path}/late"
        self._clock_folder = f"{path}/clock"
        self._buckets = SummaryTable(
            spark,
            f"{path}/buckets",
            "channel string, bucket_start timestamp, on_time bigint, late bigint, scored bigint, "
            "sentiment_sum double",
            fold=lambda df: df.groupBy("channel", "bucket_start").agg(*totals),
            time_column="bucket_start",
        )

    def read(self) -> DataFrame:
        buckets = self._buckets.read().withColumn("avg_sentiment", mean_sentiment())
        return buckets.drop("scored", "sentiment_sum")

    def late_rows(self) -> DataFrame:
        """Return the late messages with all their columns."""
        return read_batches(self._spark, self._late_folder, STORED_MESSAGE)

    def absorb(self, df: DataFrame, batch: Batch) -> None:
        with cached(
            df.filter(is_new_message(df)).select(*STORED_MESSAGE.names)
        ) as messages:
            self._judge(messages, batch)

    def _judge(self, messages: DataFrame, batch: Batch) -> None:
        event_time = unix_micros("timestamp")
        state_df = read_previous_batch(
            self._spark, self._clock_folder, batch, "reached bigint"
        )
        previous_max_time = lit(state_df.agg(F.max("reached")).first()[0])
        is_late = greatest(
            "reached", previous_max_time, event_time
        ) > event_time + micros(self._lateness)
        projected_df = messages.select(
            "message_id", "channel", "timestamp", "sentiment"
        )
        running_max_df = with_preceding_aggregates(
            projected_df, [], ["message_id"], reached=(F.max, event_time)
        )
        with cached(
            running_max_df.withColumn("is_late", is_late).drop("reached")
        ) as flagged_df:
            late_df = messages.join(
                flagged_df.filter("is_late"), "message_id", "left_semi"
            )
            write_batch(late_df, self._late_folder, batch)
            self._buckets.upsert(_count_by_lateness(flagged_df), batch)
        max_event_time = greatest(F.max(event_time), previous_max_time).alias("reached")
        write_batch(messages.agg(max_event_time), self._clock_folder, batch)


def _count_by_lateness(flagged_df: DataFrame) -> DataFrame:
    is_late = col("is_late")
    on_time_sentiment = when(~is_late, col("sentiment"))
    return flagged_df.groupBy(
        "channel", bucket_start("timestamp", BUCKET_DURATION).alias("bucket_start")
    ).agg(
        count_if(~is_late).alias("on_time"),
        count_if(is_late).alias("late"),
        count(on_time_sentiment).alias("scored"),
        F.sum(on_time_sentiment).alias("sentiment_sum"),
    )
