"""Tests for batch job side effects. All rows and malformed payloads are synthetic."""

import json

from moodwire.jobs import history, publishing
from moodwire.jobs.dictionary import refresh_dictionary
from moodwire.sources.dictionary import read_emote_dictionary
from moodwire.sources.messages import load_messages
from moodwire.sources.releases import latest_release, read_release
from moodwire.sources.topics import FolderTopic
from tests.comparison import rows
from tests.frames import at, make_df, record, stored

SECONDS_PER_DAY = 86_400


def reply(response_id, channel, provider, entries, status=200):
    body = json.dumps({"data": entries})
    return (response_id, at(response_id), channel, provider, status, body)


def test_dictionary_refresh_supersedes_previous_release_and_reports_failures(
    spark, tmp_path
):
    watchlist_df = make_df(spark, "watched_channels", [("c",), ("c",), ("lost",)])
    responses = [
        reply(1, "c", "lookup", [{"id": "9"}]),
        reply(2, "c", "channel", [{"name": "b"}, {"name": "a"}]),
        reply(3, "c", "global", [{"name": "a"}]),
        reply(4, "lost", "lookup", []),
    ]
    first_release = refresh_dictionary(
        watchlist_df, make_df(spark, "provider_responses", responses), str(tmp_path)
    )
    responses.append(reply(5, "c", "channel", [{"name": "b"}], status=500))
    second_release = refresh_dictionary(
        watchlist_df, make_df(spark, "provider_responses", responses), str(tmp_path)
    )

    assert rows(spark.read.json(f"{first_release}/arrays")) == [("c", ["a", "b"])]
    assert rows(read_emote_dictionary(spark, str(tmp_path))) == [
        ("c", "a", "global", "9")
    ]
    assert rows(
        spark.read.json(f"{second_release}/problems"), "channel", "provider", "problem"
    ) == [
        ("c", "channel", "call_failed"),
        ("c", "third_party", "never_fetched"),
        ("lost", "channel", "lookup_not_found"),
        ("lost", "global", "never_fetched"),
        ("lost", "third_party", "lookup_not_found"),
    ]


def test_corrupt_records_are_quarantined_once_with_raw_bytes(spark, tmp_path):
    corrupt_record = {
        "message_id": 2,
        "key": b"k",
        "value": b'{"cut\xff',
        "timestamp": at(0),
    }
    records_df = make_df(
        spark, "chat_records", [record(1, "fine"), corrupt_record, corrupt_record]
    )
    assert publishing.decode_with_quarantine(records_df, tmp_path).count() == 2
    assert rows(read_release(spark, tmp_path), "message_id", "key", "value") == [
        (2, b"k", b'{"cut\xff')
    ]


def test_refiltered_records_are_readable_as_topic(spark, tmp_path):
    records = [record(1, "Wave", 4, channel="c"), record(2, "Wave", 5, channel="c")]
    responses_df = make_df(
        spark, "provider_responses", [reply(5, "c", "global", [{"name": "Wave"}])]
    )
    publishing.refilter_records(
        make_df(spark, "chat_records", records), responses_df, tmp_path
    )
    filtered_df = FolderTopic(f"{latest_release(spark, tmp_path)}/kept=true").read(
        spark
    )
    assert rows(filtered_df, "message_id", "value") == [(1, records[0]["value"])]


def test_purge_rewrites_only_files_containing_emote_messages(spark, tmp_path):
    clean_messages = [
        stored(1, 0, content="fine"),
        stored(2, SECONDS_PER_DAY, content=None, is_vip=True),
    ]
    emote_messages = [
        stored(3, SECONDS_PER_DAY, content="a Wave"),
        stored(4, 2 * SECONDS_PER_DAY, content="Wave"),
    ]
    table = load_messages(
        make_df(spark, "message_history", clean_messages + emote_messages), tmp_path
    )
    dictionary_df = make_df(spark, "emote_dictionary", [("c", "channel", "Wave")])
    clean_files = table.files(["day=2024-03-01"])

    history.purge_emote_messages(table, dictionary_df)
    assert rows(table.read()) == rows(make_df(spark, "message_history", clean_messages))
    assert table.files(["day=2024-03-01"]) == clean_files
    files = table.files(table.partitions())
    assert rows(history.purge_emote_messages(table, dictionary_df), "removed") == [
        (0,),
        (0,),
    ]
    assert table.files(table.partitions()) == files


def test_rescoring_quarantines_invalid_scores_and_ignores_stale_updates(
    spark, tmp_path
):
    messages = [
        stored(n, sentiment=0.0, emotion="neutral", content="kept") for n in (1, 2)
    ]
    table = load_messages(
        make_df(spark, "message_history", messages), tmp_path / "table"
    )
    older_score = (11, 1, at(1), "-1, sad")
    newer_score = (10, 1, at(2), "1, happy")
    scores = [
        older_score,
        newer_score,
        (12, 2, at(3), "2, happy"),
        (13, 9, at(3), "0, sad"),
    ]

    history.rescore_history(
        table, make_df(spark, "packed_scores", scores), tmp_path / "refused"
    )
    rejected_rows = rows(
        read_release(spark, tmp_path / "refused"), "score_id", "packed", "problem"
    )
    assert rejected_rows == [
        (12, "2, happy", "invalid"),
        (13, "0, sad", "unknown_message"),
    ]
    files = table.files(table.partitions())
    history.rescore_history(
        table, make_df(spark, "packed_scores", [older_score]), tmp_path / "refused"
    )
    assert table.files(table.partitions()) == files
    assert rows(table.read(), "message_id", "content", "emotion", "score_id") == [
        (1, "kept", "happy", 10),
        (2, "kept", "neutral", None),
    ]


def test_rollup_overwrites_only_days_present_in_input(spark, tmp_path):
    publishing.update_rollup(
        make_df(spark, "message_history", [stored(1), stored(2, SECONDS_PER_DAY)]),
        tmp_path,
    )
    updates_df = make_df(
        spark,
        "message_history",
        [stored(2, SECONDS_PER_DAY + 7200), stored(3, SECONDS_PER_DAY + 7200)],
    )
    hourly_df = publishing.update_rollup(updates_df, tmp_path).filter(
        "grain = 'hour' AND all_channels"
    )
    assert [count for _, count in rows(hourly_df, "bucket_start", "messages")] == [1, 2]


def test_compaction_preserves_rows_and_skips_latest_partition(spark, tmp_path):
    for message_id in (1, 2):
        messages = [stored(message_id, 0), stored(10 + message_id, SECONDS_PER_DAY)]
        table = load_messages(make_df(spark, "message_history", messages), tmp_path)
    rows_before = rows(table.read())
    history.compact_history(table)
    assert rows(table.read()) == rows_before
    assert [len(table.files([partition])) for partition in table.partitions()] == [1, 2]
