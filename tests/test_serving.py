"""Tests for jobs that read while other jobs write. All messages and responses are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moodwire.jobs.dictionary import refresh_dictionary
from moodwire.operators.scoring import StoredScorer
from moodwire.queries import emotes, scoring
from moodwire.session import scoped_settings
from moodwire.sources.batches import Batch
from moodwire.sources.dictionary import describe_releases, read_dictionary_files
from moodwire.sources.files import SharedPath
from moodwire.sources.periods import Period
from moodwire.sources.topics import FolderTopic, read_topic
from moodwire.streaming.dashboard import LiveDashboard
from moodwire.streaming.emote_filter import filter_with_live_dictionary, read_verdicts
from moodwire.streaming.runner import Run
from tests.comparison import rows
from tests.fake_model import fake_endpoint
from tests.frames import at, make_df, record, stored
from tests.odd_tables import write_table

HOUR, DAY = 3_600, 86_400


def test_refresh_never_reads_partial_batch(spark, tmp_path, monkeypatch):
    dashboard = LiveDashboard(spark, tmp_path)
    observed_counts = []
    batch_df = make_df(spark, "message_history", [stored(1, HOUR - 1), stored(2, HOUR)])
    original_move_to = SharedPath.move_to

    def move_and_refresh(path, target):
        if moved := original_move_to(path, target):
            observed_counts.append(
                [
                    count
                    for (count,) in rows(dashboard.refresh(at(HOUR + 30)), "messages")
                ]
            )
        return moved

    monkeypatch.setattr(SharedPath, "move_to", move_and_refresh)
    for batch_id in range(2):
        dashboard.absorb(batch_df, Batch("writer", batch_id))
    dashboard.compact(Period.between(at(0), at(DAY)))
    assert observed_counts == sorted(observed_counts)
    assert set(map(tuple, observed_counts)) == {(), (1, 1), (2, 2)}


def test_refresh_lists_and_reads_only_required_hour_partition(
    spark, tmp_path, monkeypatch
):
    dashboard = LiveDashboard(spark, tmp_path, timedelta(minutes=1))
    listed_paths = set()
    event_times = [0, DAY - 60.000001, DAY - 60, DAY - 31, DAY - 0.000001, DAY]
    history_df = make_df(
        spark,
        "message_history",
        [stored(*id_and_time) for id_and_time in enumerate(event_times)],
    )
    dashboard.absorb(history_df, Batch.one_off())
    original_children = SharedPath.children

    def spy_on_children(path, prefix):
        listed_paths.add(str(path).removeprefix(str(tmp_path)))
        return original_children(path, prefix)

    monkeypatch.setattr(SharedPath, "children", spy_on_children)
    result_df = dashboard.refresh(at(DAY))
    assert [count for _, count in rows(result_df, "bucket_start", "messages")] == [2, 1]
    assert listed_paths == {"/_pending", "/hour=2024-03-01T23"}
    assert all("hour=2024-03-01T23" in file for file in result_df.inputFiles())


def test_filter_uses_release_as_of_event_time_even_on_replay(
    spark, tmp_path, monkeypatch
):
    dictionary_path = f"{tmp_path}/names"
    journal_path = f"{tmp_path}/journal"
    output_topic = FolderTopic(f"{tmp_path}/kept")
    channels_df = make_df(spark, "watched_channels", [("c",)])

    def publish_release(day, name):
        response = (
            day,
            at(day * DAY - 1),
            "c",
            "global",
            200,
            json.dumps({"data": [{"name": name}]}),
        )
        late_response = (9, at(day * DAY), "c", "global", 500, None)
        responses_df = make_df(spark, "provider_responses", [response, late_response])
        refresh_dictionary(
            channels_df, responses_df, dictionary_path, as_of=at(day * DAY)
        )

    def run_filter():
        filter_with_live_dictionary(
            read_topic(spark, f"{tmp_path}/chat_records.parquet"),
            lambda: read_dictionary_files(spark, dictionary_path),
            output_topic,
            journal_path,
            Run(f"{tmp_path}/progress"),
        ).awaitTermination()

    def fail_publish(*_):
        raise OSError("the topic is down")

    publish_release(0, "Old")
    publish_release(1, "")
    messages = [(1, "Old", DAY), (2, "Old", DAY - 1), (3, "New", DAY - 1)]
    write_table(tmp_path, "chat_records", [[record(*message) for message in messages]])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is down"
    ):
        patch.setattr(FolderTopic, "publish", fail_publish)
        run_filter()
    publish_release(1, "Old")
    write_table(
        tmp_path, "chat_records", [[record(4, "Old", DAY), record(*messages[2])]]
    )
    run_filter()
    assert rows(output_topic.read(spark), "message_id") == [(1,), (3,)]
    assert rows(read_verdicts(spark, journal_path)) == [(1, 2), (3, 1)]
    assert rows(describe_releases(spark, dictionary_path), "release", "names") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_refresh_and_filter_handle_empty_tables(spark, tmp_path):
    for name in ("watched_channels", "provider_responses", "chat_records"):
        write_table(tmp_path, name, [[]])
    assert emotes.refresh_to_filter_job(spark, str(tmp_path)).isEmpty()


def test_stored_scorer_returns_latest_valid_score_or_null(spark):
    scores = [
        ("hi", 0.25, "sad"),
        ("hi", 0.5, "happy"),
        ("hi", 1.5, "sad"),
        ("hi", 0.0, "Sad"),
    ]
    history_df = make_df(
        spark,
        "message_id bigint, content string, sentiment float, emotion string",
        [
            (message_id, *score)
            for message_id, score in enumerate([*scores, (" ", 1.0, "happy")])
        ],
    )
    messages = list(enumerate(["hi", "hi", "Hi", " ", None]))
    scored_df = StoredScorer(history_df)(
        make_df(spark, "message_id bigint, content string", messages)
    )
    actual = [row[1:] for row in rows(scored_df, "message_id", "sentiment", "emotion")]
    assert actual == [(0.5, "happy")] * 2 + [(None, None)] + [(0.0, "neutral")] * 2


def test_end_to_end_job_calls_model_when_endpoint_is_set(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(scoring, "HttpEndpoint", fake_endpoint)
    with scoped_settings(spark, {scoring.ENDPOINT_SETTING: "https://model.invalid"}):
        messages_df = scoring.hosted_end_to_end_job(spark, odd_tables)
    assert rows(messages_df.select("unscored").distinct()) == [(False,)]
