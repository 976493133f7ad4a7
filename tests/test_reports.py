"""Tests for operational reports, using small synthetic inputs and hand-computed results."""

import json
from datetime import date

from moodwire.analytics import audience, data_quality, health
from tests.frames import at, make_df, stored


def as_rows(report_df, *sort_columns):
    """Collect the report as sorted tuples with timezone-aware timestamps."""
    return [
        tuple(row.values())
        for row in report_df.orderBy(*sort_columns).toArrow().to_pylist()
    ]


def test_watchlist_audit(spark):
    watchlist_df = make_df(
        spark, "channel string", [("ann",), ("ann",), (" BOB",), ("cy",), (None,)]
    )
    channel_activity = [("ann", 1), ("ann", 5), ("Bob", 2), ("bob", 3)]
    events = [
        {"channel": {"name": name}, "timestamp": at(second)}
        for name, second in channel_activity
    ]
    report_df = health.audit_watchlist(
        watchlist_df, make_df(spark, "chat_events", events)
    )
    assert as_rows(report_df, "channel") == [
        (" BOB", "misspelt", None, "bob"),
        ("ann", "active", at(5), None),
        ("cy", "silent", None, None),
    ]


def test_catalogue_freshness(spark):
    valid_body = '{"data": []}'
    truncated_body = '{"data": ['
    responses = [
        (1, at(1), "c", "channel", 200, valid_body),
        (2, at(2), "c", "channel", 200, truncated_body),
        (3, at(3), "c", "global", 500, valid_body),
        (4, at(3), "c", "global", 200, valid_body),
        (5, at(9), "c", "lookup", 200, valid_body),
    ]
    report_df = health.catalogue_freshness(
        make_df(spark, "provider_responses", responses)
    )
    assert as_rows(report_df, "provider") == [
        ("c", "channel", 2, 1, at(2), at(1), True),
        ("c", "global", 2, 1, at(3), at(3), False),
    ]


def test_scoring_outages(spark):
    statuses = {
        0: [429, 429, None, 200],
        300: [500, 500, 500],
        600: [500, 500, 500, 200, 200, 200],
        900: [None, None, None],
        1500: [500, 500],
    }
    responses = [
        {"received_at": at(t), "status": status}
        for t in statuses
        for status in statuses[t]
    ]
    report_df = health.scoring_outages(make_df(spark, "model_responses", responses))
    assert as_rows(report_df, "started_at") == [
        (at(0), at(600), 7, 6, 2, 1),
        (at(900), at(1200), 3, 3, 0, 3),
    ]


def test_feed_delay(spark):
    def make_enriched_record(record_id, message_id, arrival_seconds, publish_seconds):
        value = json.dumps({"timestamp": at(arrival_seconds).isoformat()}).encode()
        return record_id, message_id, at(publish_seconds), value

    deliveries = [(1, 1, 0, 30), (2, 1, 0, 500), (3, 2, 10, 60), (4, None, 0, 9)]
    deliveries.append((5, 3, 3600, 3601))
    records_df = make_df(
        spark,
        "enriched_records",
        [make_enriched_record(*delivery) for delivery in deliveries],
    )
    assert as_rows(health.feed_delay(records_df), "hour_start") == [
        (at(0), 2, 40_000, 50_000, 1),
        (at(3600), 1, 1_000, 1_000, 0),
    ]


def test_stored_duplicates_report_includes_days_without_duplicates(spark):
    common_fields = {"chatter_name": "ann", "content": "gg"}
    messages = [stored(n, 0, sentiment=1.0, **common_fields) for n in (1, 2, 3)]
    messages += [
        stored(4, 1, sentiment=-1.0, **common_fields),
        stored(5, 86_400, sentiment=0.25, **common_fields),
    ]
    report_df = data_quality.count_stored_duplicates(
        make_df(spark, "message_history", messages)
    )
    assert as_rows(report_df, "day") == [
        ("c", date(2024, 3, 1), 4, 2, 0.5, 0.0),
        ("c", date(2024, 3, 2), 1, 0, 0.25, 0.25),
    ]


def test_channel_transitions_include_intermediate_channels(spark):
    visits = [(0, "a", False), (10, "b", True), (20, "c", None), (30, "c", False)]
    visits.append((1831, "a", False))
    messages = [
        stored(
            n,
            seconds,
            channel=channel,
            is_mod=is_mod,
            chatter_name="ann",
            sentiment=n / 4,
        )
        for n, (seconds, channel, is_mod) in enumerate(visits)
    ]
    report_df = audience.count_channel_transitions(
        make_df(spark, "message_history", messages)
    )
    assert as_rows(report_df, "from_channel") == [
        ("a", "b", 1, 1, 0.0, 0.25),
        ("b", "c", 1, 1, 0.25, 0.5),
    ]
