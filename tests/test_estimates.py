"""Sketch and sample estimates match the exact results within their error bounds."""

import statistics
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, length, lit, timestamp_seconds

from moodwire.analytics import reach
from moodwire.analytics.mood import sentiment_quantiles
from moodwire.analytics.scoring_spend import budget_sample
from moodwire.queries import audience, get_reference_sql, ingest, mood, scoring
from moodwire.sources.landed import read_table
from tests.comparison import rows, run_sql
from tests.frames import START


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(result, data_dir, sql, *keys):
    """Pair each result row with the exact SQL row by key; both sides must have the same keys."""
    exact_by_key = {
        tuple(map(row.get, keys)): row for row in run_sql(data_dir, sql).to_pylist()
    }
    actual_rows = result.toArrow().to_pylist()
    assert len(actual_rows) == len(exact_by_key) > 0
    return [(row, exact_by_key.pop(tuple(map(row.get, keys)))) for row in actual_rows]


def assert_quantile(estimate, values, quantile, rank_tolerance):
    values = sorted(values)
    assert estimate in values
    assert bisect_left(values, estimate) <= (quantile + rank_tolerance) * len(values)
    assert bisect_right(values, estimate) >= (quantile - rank_tolerance) * len(values)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_sentiment_quantiles(spark, tables):
    sql = """
        SELECT channel, is_subscriber, list(sentiment) AS scores
        FROM message_history WHERE sentiment BETWEEN -1 AND 1 GROUP BY ALL"""
    result = mood.approx_sentiment_quantiles(spark, tables)
    for row, exact in pair_with_exact_rows(
        result, tables, sql, "channel", "is_subscriber"
    ):
        assert row["scored"] == len(exact["scores"])
        for percentile in (10, 50, 90):
            assert_quantile(
                row[f"p{percentile}"], exact["scores"], percentile / 100, 0.01
            )


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    scores = spark.range(0, 500_000, 1, 16).select(
        (col("id") / 500_000).alias("sentiment")
    )
    [(_, *estimates)] = rows(sentiment_quantiles(scores, by=[]))
    assert estimates == pytest.approx([0.1, 0.5, 0.9], abs=0.01)


def test_ingest_lag(spark, tables):
    sql = f"""
        SELECT date_trunc('hour', timestamp) AS hour_start,
            list(floor((epoch_us(timestamp) - epoch_us(payload_time)) * 0.001)::BIGINT) AS lags
        FROM ({get_reference_sql(ingest.decode_records)}) WHERE payload_time IS NOT NULL GROUP BY ALL"""
    for row, exact in pair_with_exact_rows(
        ingest.approx_ingest_lag(spark, tables), tables, sql, "hour_start"
    ):
        assert (row["messages"], row["max_lag_ms"]) == (
            len(exact["lags"]),
            max(exact["lags"]),
        )
        for percentile in (50, 95, 99):
            assert_quantile(
                row[f"p{percentile}_ms"], exact["lags"], percentile / 100, 0.005
            )


def test_daily_and_cumulative_audience(spark, tables):
    sql = """
        SELECT channel, timestamp::DATE AS day, count(*) AS messages,
            count(DISTINCT chatter_name) AS day_chatters,
            list_unique(flatten(list(list(chatter_name)) OVER days)) AS chatters_to_date
        FROM message_history WHERE channel IS NOT NULL AND chatter_name IS NOT NULL
        GROUP BY 1, 2 WINDOW days AS (PARTITION BY channel ORDER BY day)"""
    result = audience.approx_unique_chatters(spark, tables)
    for row, exact in pair_with_exact_rows(result, tables, sql, "channel", "day"):
        assert row == exact | {
            name: approx_count(exact[name]) for name in exact if "chatters" in name
        }


def test_daily_sketches_stay_small_and_merge_over_date_range(spark):
    day = col("id") % 3
    chatter = floor(col("id") / 3)
    history = spark.range(300_000).select(
        lit("c").alias("channel"),
        (chatter + 50_000 * day).cast("string").alias("chatter_name"),
        timestamp_seconds(START.timestamp() + 86_400 * day).alias("timestamp"),
    )
    sketches = reach.daily_sketches(history)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 10_000
    two_day_audience = reach.audience_between(
        sketches, date(2024, 3, 2), date(2024, 3, 3)
    )
    assert rows(two_day_audience) == [("c", approx_count(150_000))]


def test_live_audience(spark, tables):
    sql = """
        SELECT channel.name AS channel,
            time_bucket(INTERVAL 5 MINUTES, timestamp) + to_minutes(ahead) AS window_end,
            max(timestamp) AS last_event_at, count(DISTINCT author.display_name) AS chatters
        FROM (SELECT *, unnest([5, 10, 15]) AS ahead FROM chat_events) e
        WHERE e.channel.name IS NOT NULL AND author.display_name IS NOT NULL
            AND timestamp IS NOT NULL
        GROUP BY 1, 2"""
    result = audience.stream_approx_live_audience(spark, tables)
    for row, exact in pair_with_exact_rows(
        result, tables, sql, "channel", "window_end"
    ):
        assert row == exact | {"chatters": approx_count(exact["chatters"])}


def test_budget_sample_is_uniform_within_each_day(spark, sample_tables):
    sql = """
        SELECT channel, timestamp::DATE AS day,
            list(message_id ORDER BY message_id) AS ids,
            list(sentiment ORDER BY message_id) AS scores
        FROM message_history WHERE channel IS NOT NULL AND sentiment BETWEEN -1 AND 1
        GROUP BY ALL"""
    result = scoring.budget_sample_sentiment(spark, sample_tables)
    relative_ranks = []
    for row, exact in pair_with_exact_rows(
        result, sample_tables, sql, "channel", "day"
    ):
        scores, sample_ids = dict(zip(exact["ids"], exact["scores"])), row["sample_ids"]
        assert sample_ids == sorted(set(sample_ids))
        assert (row["messages"], row["sampled"]) == (len(scores), len(sample_ids))
        assert len(sample_ids) == min(50, len(scores))
        assert row["full_sentiment"] == pytest.approx(statistics.fmean(scores.values()))
        assert row["sample_sentiment"] == pytest.approx(
            statistics.fmean(map(scores.get, sample_ids))
        )
        assert row["sample_sentiment"] == pytest.approx(row["full_sentiment"], abs=0.3)
        if len(scores) > 100:
            relative_ranks += [
                exact["ids"].index(message_id) / len(scores)
                for message_id in sample_ids
            ]
    assert statistics.fmean(relative_ranks) == pytest.approx(0.5, abs=0.05)


def test_budget_sample_ignores_row_order(spark, odd_tables):
    history = read_table(spark, odd_tables, "message_history")
    shuffled = history.repartition(7).sortWithinPartitions(desc("sentiment"))
    assert rows(budget_sample(history), "sample_ids") == rows(
        budget_sample(shuffled), "sample_ids"
    )
