"""Tests for running streaming queries. All chat messages and malformed payloads are synthetic."""

import json
import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnull

from moodwire.operators.records import decode_scored_records
from moodwire.operators.scoring import TextScorer
from moodwire.operators.trailing import trailing_metrics
from moodwire.sources.batches import Batch, read_batches
from moodwire.sources.dictionary import read_dictionary_files
from moodwire.sources.landed import read_table, stream_table
from moodwire.sources.messages import load_messages, read_messages
from moodwire.sources.periods import Period
from moodwire.sources.topics import FolderTopic
from moodwire.streaming import emote_filter
from moodwire.streaming.catchup import catch_up_history
from moodwire.streaming.chatters import ChatterSessions
from moodwire.streaming.dashboard import LiveDashboard
from moodwire.streaming.emotes import LiveDictionary
from moodwire.streaming.enrichment import enrich_with_scorer
from moodwire.streaming.ingest import publish_requests
from moodwire.streaming.mood import MoodAlerts
from moodwire.streaming.redeliveries import RecordKey, deduplicate_batch
from moodwire.streaming.reply_matching import ReplyMatches, union_messages_and_replies
from moodwire.streaming.runner import Run
from moodwire.streaming.sinks import index_messages, write_messages, write_topic
from tests.comparison import rows
from tests.frames import at, make_df, record, stored
from tests.odd_tables import write_table


class StreamingJobHarness:
    """Manage the input tables, checkpoint and output topic of a streaming job in one folder."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder
        self.run = Run(self.path("checkpoint"))
        self.topic = FolderTopic(self.path("topic"))

    def path(self, name):
        return str(self._folder / name)

    def land(self, table_name, *new_rows):
        write_table(self._folder, table_name, [list(new_rows)])
        return stream_table(self._spark, self._folder, table_name)

    def feed(self, view, table_name, *new_rows):
        view.follow(self.land(table_name, *new_rows), self.run).awaitTermination()
        return view.read()


@pytest.fixture
def site(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_relay_publishes_all_eight_fields_and_quarantines_invalid_events(spark, site):
    base_event = {
        "channel": {"name": "c"},
        "timestamp": at(1.9),
        "author": {"is_mod": True},
    }
    overrides = [{}, {"author": None}, {"timestamp": None}, {"channel": {"name": "C"}}]
    events_df = site.land(
        "chat_events",
        *(
            {"event_id": n, **base_event, **override}
            for n, override in enumerate(overrides)
        ),
    )
    publish_requests(
        events_df, ["c"], site.topic, site.path("rejects"), site.run
    ).awaitTermination()

    [(value,)] = rows(site.topic.read(spark), "value")
    null_fields = dict.fromkeys(
        ["chatter_name", "is_broadcaster", "is_subscriber", "is_vip", "content"]
    )
    populated_fields = {
        "channel": "c",
        "timestamp": "01-03-2024 00:00:01",
        "is_mod": True,
    }
    assert json.loads(value) == populated_fields | null_fields
    rejected_df = read_batches(
        spark, site.path("rejects"), "event_id long, problem string"
    )
    assert rows(rejected_df) == [(1, "no_author"), (2, "no_timestamp")]


def test_running_filter_loads_new_dictionary_files_and_skips_truncated_ones(
    spark, site
):
    site.land("dictionary_files")
    query = emote_filter.filter_with_live_dictionary(
        site.land("chat_records", record(1, "Wave", 5)),
        lambda: read_table(spark, site.path(""), "dictionary_files"),
        site.topic,
        site.path("journal"),
        Run(site.run.checkpoint, every=timedelta(milliseconds=100)),
    )
    try:
        query.processAllAvailable()
        site.land(
            "dictionary_files",
            {"file_id": 1, "written_at": at(10), "body": '["Wave"]'},
            {"file_id": 2, "written_at": at(11), "body": '["Oth'},
        )
        site.land(
            "chat_records",
            record(2, "Wave", 12),
            record(3, "hi", 12),
            record(4, "Wave", 9),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    retained_df = emote_filter.read_verdicts(spark, site.path("journal"))
    assert rows(retained_df, "message_id", "file_id") == [(1, None), (3, 1), (4, None)]
    expected = [
        (n, record(n, text)["value"])
        for n, text in [(1, "Wave"), (3, "hi"), (4, "Wave")]
    ]
    assert rows(site.topic.read(spark), "message_id", "value") == expected
    assert rows(
        read_batches(spark, site.path("journal/skipped"), "file_id long", "json")
    ) == [(2,)]


def test_dictionary_truncated_in_place_falls_back_to_last_valid_version(
    spark, site, tmp_path
):
    (dictionary_path := tmp_path / "files" / "emotes.json").parent.mkdir()

    def run_filter(dictionary_json, seconds, *texts):
        dictionary_path.write_text(dictionary_json)
        os.utime(dictionary_path, (at(seconds).timestamp(),) * 2)
        input_rows = [
            record(seconds + n, text, seconds + 1) for n, text in enumerate(texts)
        ]
        emote_filter.filter_with_live_dictionary(
            site.land("chat_records", *input_rows),
            lambda: read_dictionary_files(spark, str(dictionary_path.parent)),
            site.topic,
            site.path("journal"),
            site.run,
        ).awaitTermination()
        return rows(site.topic.read(spark), "message_id")

    assert run_filter('["Wave"]', 0, "Wave", "Other") == [(1,)]
    assert run_filter('["Oth', 10, "Wave", "Other") == [(1,), (11,)]
    assert run_filter('["Other"]', 20, "Wave", "Other") == [(1,), (11,), (20,)]


def test_duplicates_are_dropped_regardless_of_lateness(spark, site):
    first_row = record(1, "hi")
    null_timestamp_row = record(2, "hi") | {"timestamp": None}
    future_rows = [record(3, "hi", 9e7)]
    late_rows = [first_row, null_timestamp_row, record(4, "hi")]
    for input_rows in ([first_row] * 50 + [null_timestamp_row], future_rows, late_rows):
        records_df = site.land("chat_records", *input_rows)
        write_topic(records_df, site.topic, site.run, RecordKey()).awaitTermination()
    assert rows(site.topic.read(spark), "message_id") == [(1,), (2,), (3,), (4,)]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, site, capsys):
    duplicates_df = make_df(spark, "chat_records", [record(1, "hot")] * 100)
    deduplicate_batch(
        duplicates_df, RecordKey(), site.path("ledger"), Batch("a", 0)
    ).explain()
    assert "partial_first" in capsys.readouterr().out.partition("Exchange")[2]


def list_stored_files(folder):
    return {path for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize("job", ["messages", "dashboard"])
def test_batch_write_size_does_not_grow_with_table_size(spark, site, tmp_path, job):
    bytes_written, files_before = [], set()
    for message_id in range(12):
        messages_df = site.land("message_history", stored(message_id, 30 * message_id))
        if job == "messages":
            write_messages(messages_df, site.path(job), site.run).awaitTermination()
        else:
            LiveDashboard(spark, site.path(job)).follow(
                messages_df, site.run
            ).awaitTermination()
        assert (files_after := list_stored_files(tmp_path / job)) > files_before
        bytes_written.append(
            sum(path.stat().st_size for path in files_after - files_before)
        )
        files_before = files_after
    assert max(bytes_written) < 1.02 * min(bytes_written)


def test_catch_up_appends_inserts_and_rewrites_only_updated_files(
    spark, site, tmp_path
):
    for base_id in (0, 1000):
        initial_df = make_df(
            spark, "message_history", [stored(base_id + n) for n in range(500)]
        )
        load_messages(initial_df.coalesce(1), site.path("table"))

    def upsert_and_count_written(record_id, message_id):
        files_before = list_stored_files(tmp_path / "table")
        value = b'{"timestamp": "2024-03-01T10:00:00Z"}'
        input_row = {"record_id": record_id, "message_id": message_id, "value": value}
        stream_df = site.land("enriched_records", input_row)
        catch_up_history(
            stream_df, site.path("table"), site.path("r"), site.run
        ).awaitTermination()
        new_files = (
            list_stored_files(tmp_path / "table" / "day=2024-03-01") - files_before
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in new_files
            if path.suffix == ".parquet"
        )

    assert [
        upsert_and_count_written(1, 5000),
        upsert_and_count_written(2, 5000),
        upsert_and_count_written(3, 7),
    ] == [1, 1, 500]
    assert read_messages(spark, site.path("table")).count() == 1001


def test_dashboard_period_filter_prunes_hour_partitions(spark, site):
    dashboard = LiveDashboard(spark, site.path("dashboard"))
    all_windows_df = site.feed(
        dashboard, "message_history", *(stored(n, 400 * n) for n in range(50))
    )
    period_df = dashboard.read(Period.between(at(7500), at(7500)))
    assert rows(period_df) == rows(all_windows_df.filter(col("window_end") == at(7500)))
    assert rows(period_df, "messages") == [(2,)]
    assert sorted(path.split("/")[-2][-3:] for path in period_df.inputFiles()) == [
        "T01",
        "T02",
    ]


def test_topic_outage_fails_job_and_restart_does_not_rescore(spark, site):
    class FailingTopic:
        def publish(self, records, batch):
            raise ConnectionError("the topic is down")

    def run_enrichment(scorer, topic):
        table_path = site.path("messages")
        strict_scorer = TextScorer(scorer, "raise")
        enrich_with_scorer(
            records_df, strict_scorer, table_path, topic, site.run
        ).awaitTermination()

    records_df = site.land("chat_records", *(record(n, f"line {n}") for n in range(20)))
    with pytest.raises(StreamingQueryException, match="the topic is down"):
        run_enrichment(lambda text: (random.uniform(-1, 1), "happy"), FailingTopic())
    run_enrichment({}.__getitem__, site.topic)

    published_rows = rows(
        decode_scored_records(site.topic.read(spark)), "message_id", "sentiment"
    )
    assert published_rows == rows(
        read_messages(spark, site.path("messages")), "message_id", "sentiment"
    )
    assert len(published_rows) == 20


def test_catch_up_moves_message_between_partitions_and_quarantines_invalid_records(
    spark, site
):
    def upsert(*records):
        input_rows = [
            dict(zip(("record_id", "message_id", "value"), fields))
            for fields in records
        ]
        stream_df = site.land("enriched_records", *input_rows)
        query = catch_up_history(
            stream_df, site.path("table"), site.path("rejects"), site.run
        )
        query.awaitTermination()
        return rows(
            read_messages(spark, site.path("table")), "message_id", "content", "origin"
        )

    old_payload = b'{"timestamp": "2024-03-01T10:00:00.000Z", "content": "first"}'
    new_payload = b'{"timestamp": "2024-03-09T10:00:00.000Z", "content": "moved"}'
    assert upsert(
        (1, 7, old_payload), (2, None, old_payload), (3, 7, b"{"), (4, 7, b"{}")
    ) == [(7, "first", "inserted")]
    assert (
        upsert((9, 7, new_payload))
        == upsert((8, 7, old_payload))
        == [(7, "moved", "inserted")]
    )
    rejected_df = read_batches(
        spark, site.path("rejects"), "record_id long, problem string"
    )
    assert rows(rejected_df) == [(2, "no_key"), (3, "unreadable"), (4, "no_timestamp")]


def test_late_row_merges_two_sessions_across_midnight(spark, site):
    sessions = ChatterSessions(spark, site.path("sessions"))
    initial_rows = [
        stored(1, -600, chatter_name="ann"),
        stored(2, 600, chatter_name="ann"),
    ]
    assert rows(site.feed(sessions, "message_history", *initial_rows), "messages") == [
        (1,),
        (1,),
    ]
    late_row = stored(3, 0, chatter_name="ann")
    assert rows(site.feed(sessions, "message_history", late_row), "messages") == [(3,)]


def test_late_rows_merge_and_retract_alerts(spark, site):
    alerts = MoodAlerts(spark, site.path("alerts"))

    def process_batch(*minute_specs):
        new_rows = [
            stored(0, 60 * minute, sentiment=score)
            for minute, count, score in minute_specs
            for _ in range(count)
        ]
        alerts_df = site.feed(alerts, "message_history", *new_rows)
        return rows(
            alerts_df.select("minutes", "negative_messages", isnull("closed_at"))
        )

    assert process_batch((0, 3, -1.0), (1, 3, 1.0), (2, 4, -1.0)) == [
        (1, 3, False),
        (1, 4, True),
    ]
    assert process_batch((1, 3, -1.0)) == [(3, 10, True)]
    assert process_batch((0, 20, 1.0), (2, 20, 1.0)) == []


def test_stale_response_does_not_repopulate_emptied_catalogue(spark, site):
    deployed_df = make_df(spark, "emote_dictionary", [(None, "global", "Old")])
    dictionary = LiveDictionary(spark, site.path("dictionary"), deployed_df)

    def apply_response(response_id, status, body):
        response = {
            "response_id": response_id,
            "fetched_at": at(response_id),
            "status": status,
            "body": body,
        }
        response |= {"channel": "c", "provider": "global"}
        return rows(
            site.feed(dictionary, "provider_responses", response), "name", "added"
        )

    assert apply_response(9, 500, '{"data": []}') == [("Old", False)]
    assert apply_response(5, 200, '{"data": []}') == []
    assert apply_response(4, 200, '{"data": [{"name": "Stale"}]}') == []


def test_pending_message_persists_across_restart(spark, site):
    def run_matching(records, replies):
        matches = ReplyMatches(spark, site.path("matches"))
        streams = site.land("chat_records", *records), site.land(
            "model_responses", *replies
        )
        matches.follow(
            union_messages_and_replies(*streams), site.run
        ).awaitTermination()
        return matches

    pending_matches = run_matching([record(1, "hi")], [])
    assert rows(pending_matches.read(as_of=at(120))) == []
    assert rows(pending_matches.read(as_of=at(121))) == [(1, None, None, True)]
    reply = {"response_id": 5, "message_id": 1, "received_at": at(120), "status": 200}
    assert rows(run_matching([], [reply]).read()) == [(1, 5, 120_000, False)]


def test_streaming_trailing_metrics_respect_watermark(spark, site):
    for seconds in (0, 1000, 1000, 1, 990):
        site.land("message_history", stored(0, seconds))
    messages_df = stream_table(
        spark, site.path(""), "message_history", maxFilesPerTrigger="1"
    )
    minute = timedelta(minutes=1)
    writer = trailing_metrics(messages_df, minute, minute).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", site.run.checkpoint)
    writer.start(
        format="memory", outputMode="update", queryName="live"
    ).awaitTermination()
    final_counts_df = spark.table("live").groupBy("window_end").max("messages")
    assert [count for _, count in rows(final_counts_df)] == [1, 3]


def test_index_documents_include_id_and_utc_timestamp(spark, site):
    messages_df = site.land("message_history", stored(7, 1.5, sentiment=0.5))
    index_messages(
        messages_df, site.path("index"), site.run, {}, format="json"
    ).awaitTermination()
    [(document,)] = rows(spark.read.text(site.path("index")))
    expected = stored(7, sentiment=0.5) | {"timestamp": "2024-03-01T00:00:01.500Z"}
    assert json.loads(document) == expected
