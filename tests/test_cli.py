"""End-to-end tests that chain CLI commands as they would run in a deployment."""

import json
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from moodwire.cli import main, streams
from moodwire.queries import all_queries, get_reference_sql, scoring
from moodwire.sources.messages import read_messages
from moodwire.sources.releases import read_release
from moodwire.sources.topics import FolderTopic
from moodwire.streaming.chatters import ChatterProfiles
from moodwire.streaming.dashboard import LiveDashboard
from moodwire.streaming.feed import read_feed
from moodwire.streaming.runner import Run
from tests.comparison import assert_same_table, rows, run_sql
from tests.fake_model import fake_endpoint, make_response_row
from tests.frames import at, record
from tests.odd_tables import write_table


@pytest.fixture
def run(spark, odd_tables, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``<name`` to a landing table and ``>name`` to a temp path."""
    monkeypatch.setattr(streams, "HttpEndpoint", fake_endpoint)

    def expand_arg(arg):
        if arg.startswith("<"):
            return str(Path(odd_tables, arg[1:] and f"{arg[1:]}.parquet"))
        return str(tmp_path / arg[1:]) if arg.startswith(">") else arg

    return lambda line: main([expand_arg(arg) for arg in line.split()])


def total(df):
    return df.groupBy().sum("messages").first()[0]


def test_chained_jobs_process_requests_through_to_dashboard(
    spark, run, odd_tables, tmp_path
):
    run(
        "gate --requests <ingest_requests --format parquet --target >raw --checkpoint >1"
    )
    run(
        "filter-emotes --source >raw --dictionary <emote_dictionary --target >free --checkpoint >2"
    )
    outputs = "--table >messages --target >scored"
    run(f"enrich-hosted --endpoint x --source >free {outputs} --checkpoint >3")
    run("feed --source >scored --folder >feed --zone Asia/Tokyo --checkpoint >4")
    run(
        "dashboard --source >scored --table >live --span 10m --refresh 5m --checkpoint >5"
    )
    run("track --view profiles --source >scored --table >profiles --checkpoint >6")
    run(
        "compact-view --view profiles --table >profiles --since 2024-01-01 --until 2025-01-01"
    )
    run(
        "snapshot --history >messages --target >panels --as-of 2025-01-01T00:00 --span 30000d"
    )

    expected = run_sql(odd_tables, get_reference_sql(scoring.chat_end_to_end_job))
    messages = read_messages(spark, tmp_path / "messages")
    assert rows(messages, "message_id") == sorted(
        zip(expected["request_id"].to_pylist())
    )
    assert read_feed(spark, str(tmp_path / "feed")).count() == len(expected)
    dashboard = LiveDashboard(
        spark, tmp_path / "live", timedelta(minutes=10), timedelta(minutes=5)
    )
    assert total(dashboard.read()) == 2 * len(expected)
    panels = read_release(spark, tmp_path / "panels")
    assert total(panels.filter("panel = 'activity'")) == len(expected)
    non_null_key_count = messages.dropna(subset=["channel", "chatter_name"]).count()
    assert (
        total(ChatterProfiles(spark, tmp_path / "profiles").read())
        == non_null_key_count
    )


def test_channel_switch_affects_only_later_messages(spark, run, tmp_path):
    response = {
        "response_id": 1,
        "fetched_at": at(0),
        "channel": "hot",
        "provider": "global",
    }
    response |= {"status": 200, "body": '{"data": [{"name": "Wave"}]}'}
    write_table(tmp_path, "provider_responses", [[response]])
    inputs = "--watched <watched_channels --responses >provider_responses.parquet"
    run(f"refresh-dictionary {inputs} --target >names")
    run("switch-channel --channel hot --dictionary >names --files >files")

    later_record = record(2, "Wave") | {
        "timestamp": datetime.now(UTC) + timedelta(hours=1)
    }
    write_table(tmp_path, "chat_records", [[record(1, "Wave"), later_record]])
    inputs = "--source >chat_records.parquet --dictionary-files >files"
    run(f"filter-live {inputs} --target >free --journal >j --checkpoint >1")
    assert rows(FolderTopic(str(tmp_path / "free")).read(spark), "message_id") == [(1,)]


@pytest.mark.parametrize("command", ["filter_live", "pipeline", "versioned_pipeline"])
def test_running_job_loads_new_dictionary_release(spark, run, tmp_path, command):
    def publish_dictionary(response_id, emote_name):
        response = {
            "response_id": response_id,
            "fetched_at": at(response_id),
            "channel": "hot",
            "status": 200,
        }
        response |= {
            "provider": "global",
            "body": json.dumps({"data": [{"name": emote_name}]}),
        }
        write_table(tmp_path, "provider_responses", [[response]])
        inputs = "--watched <watched_channels --responses >provider_responses.parquet"
        run(f"refresh-dictionary {inputs} --target >names")

    def write_input_batch(start_id):
        now = datetime.now(UTC)
        messages = list(enumerate(["Old", "New"], start_id))
        records = [record(*message) | {"timestamp": now} for message in messages]
        write_table(tmp_path, "chat_records", [records])
        payloads = [
            (n, json.dumps({"http": {"method": "POST"}, "content": t}))
            for n, t in messages
        ]
        requests = [
            {"request_id": n, "received_at": now, "payload": text}
            for n, text in payloads
        ]
        write_table(tmp_path, "ingest_requests", [requests])

    publish_dictionary(1, "Old")
    write_input_batch(10)
    context = streams.Job(
        spark, Run(str(tmp_path / "progress"), timedelta(milliseconds=100)), {}
    )
    dictionary_path = f"{tmp_path}/names"
    storage_path = f"{tmp_path}/other"
    target_topic = FolderTopic(f"{tmp_path}/kept")
    if command.endswith("pipeline"):
        requests_path = f"{tmp_path}/ingest_requests.parquet"
        options = {
            "endpoint": "x",
            "format": "parquet",
            "versioned": command != "pipeline",
        }
        query = streams.pipeline(
            context,
            requests_path,
            dictionary_path,
            storage_path,
            target_topic,
            **options,
        )
    else:
        source_topic = FolderTopic(f"{tmp_path}/chat_records.parquet")
        query = streams.filter_live(
            context, source_topic, dictionary_path, target_topic, storage_path
        )
    try:
        query.processAllAvailable()
        publish_dictionary(2, "New")
        write_input_batch(20)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(target_topic.read(spark), "message_id") == [(11,), (20,)]


def test_stored_scores_reach_dashboard_and_remain_in_history_after_expiry(
    spark, run, odd_tables, tmp_path
):
    inputs = "--requests <ingest_requests --format parquet --history <message_history"
    outputs = "--table >messages --target >scored --checkpoint >1"
    run(f"pipeline {inputs} --dictionary <dictionary_files --versioned {outputs}")
    run("dashboard --source >scored --table >live --checkpoint >2")
    run(
        "refresh-dashboard --table >live --target >buckets --as-of 2025-01-01 --span 30000d"
    )
    run("expire --table >messages --summaries >old --cut 2024-03-28")
    run("hourly-history --table >messages --summaries >old --target >hours")

    expected_count = len(
        run_sql(odd_tables, get_reference_sql(scoring.hosted_end_to_end_job))
    )
    assert total(read_release(spark, tmp_path / "buckets")) == expected_count
    assert total(read_release(spark, tmp_path / "hours")) == expected_count
    assert 0 < read_messages(spark, tmp_path / "messages").count() < expected_count


def test_emote_filter_reads_tracked_dictionary(spark, run, tmp_path):
    write_table(tmp_path, "provider_responses", [[]])
    write_table(tmp_path, "chat_records", [[record(1, "Wave"), record(2, "unlisted")]])
    inputs = "--responses >provider_responses.parquet --deployed <emote_dictionary"
    run(f"track-dictionary {inputs} --table >names --checkpoint >1")
    inputs = "--source >chat_records.parquet --dictionary >names"
    run(f"filter-emotes {inputs} --target >t --checkpoint >2")
    assert rows(FolderTopic(str(tmp_path / "t")).read(spark), "message_id") == [(2,)]


@pytest.mark.parametrize("patience, published", [("1h", 1), ("0s", 2)])
def test_every_consumer_applies_late_score_exactly_once(
    spark, run, tmp_path, patience, published
):
    def run_all_jobs():
        inputs = "--source >chat_records.parquet --responses >model_responses.parquet"
        outputs = "--table >table --target >scored"
        run(f"enrich {inputs} {outputs} --patience {patience} --checkpoint >1")
        run(
            "apply-replies --table >table --responses >model_responses.parquet --target >scored"
        )
        run("feed --source >scored --folder >feed --checkpoint >2")
        run("dashboard --source >scored --table >live --span 30s --checkpoint >3")
        run(
            "catch-up --source >scored --table >copy --rejects >rejects --checkpoint >4"
        )
        run("track --view profiles --source >scored --table >profiles --checkpoint >5")

    write_table(
        tmp_path, "chat_records", [[record(7, "nice", channel="c", chatter_name="ann")]]
    )
    for responses in ([], [make_response_row(1, 7, at(5), 0.5, "happy")]):
        write_table(tmp_path, "model_responses", [responses])
        run_all_jobs()
    assert FolderTopic(str(tmp_path / "scored")).read(spark).count() == published
    for table in ("table", "copy"):
        assert rows(
            read_messages(spark, tmp_path / table), "message_id", "sentiment"
        ) == [(7, 0.5)]
    assert rows(read_feed(spark, str(tmp_path / "feed")), "color") == [
        ("rgb(128,255,0)",)
    ]
    dashboard = LiveDashboard(spark, tmp_path / "live", timedelta(seconds=30)).read()
    metrics = rows(dashboard, "messages", "avg_sentiment", "happy", "other_emotion")
    assert metrics == [(1, 0.5, 1, 0)]
    profiles = ChatterProfiles(spark, tmp_path / "profiles").read()
    assert rows(profiles, "messages", "avg_sentiment") == [(1, 0.5)]


def test_late_and_on_time_responses_produce_same_table(
    spark, run, odd_tables, tmp_path
):
    write_table(tmp_path, "model_responses", [[]])
    inputs = "--source <chat_records --responses >model_responses.parquet --patience 0s"
    run(f"enrich {inputs} --table >messages --target >scored --checkpoint >1")
    run("apply-replies --table >messages --responses <model_responses --target >scored")
    expected = run_sql(odd_tables, get_reference_sql(scoring.enrichment_job))
    assert_same_table(read_messages(spark, tmp_path / "messages"), expected)


def test_maintenance_commands_share_the_message_table(spark, run, tmp_path):
    run("load --history <message_history --table >messages")
    inputs = "--watched <watched_channels --responses <provider_responses"
    run(f"refresh-dictionary {inputs} --target >names")
    run("purge --table >messages --dictionary >names --report >purged")
    run("rescore --table >messages --scores <packed_scores --quarantine >refused")
    run("compact --table >messages")
    for _ in range(2):
        run("republish --history >messages --target >scored")
    remaining = (
        read_release(spark, tmp_path / "purged").groupBy().sum("remaining").first()[0]
    )
    assert FolderTopic(str(tmp_path / "scored")).read(spark).count() == remaining


@pytest.mark.parametrize(
    "line",
    [
        "relay --events <chat_events --watched <watched_channels --target >out --rejects >r",
        "relay --events <chat_events --channels hot Hot --target >out --rejects >r",
        "filter-live --source <chat_records --dictionary-files <dictionary_files "
        "--target >out --journal >j",
        "pipeline --requests <ingest_requests --format parquet --dictionary <emote_dictionary "
        "--lexicon <sentiment_lexicon --table >t --target >out",
        "catch-up --landed <enriched_records --table >out --rejects >r",
        "track-audience --events <chat_events --table >out --source-option maxFilesPerTrigger=2",
        "track-emotes --source <chat_records --dictionary <emote_dictionary --table >out",
        "track-dictionary --responses <provider_responses --deployed <emote_dictionary "
        "--table >out",
        "match-replies --source <chat_records --responses <model_responses --table >out",
    ],
    ids=lambda line: line.split()[0],
)
def test_stream_command_writes_rows(run, tmp_path, line):
    run(f"{line} --checkpoint >progress")
    assert list((tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize(
    "line",
    [
        "summarize --history <message_history --rollup >out --sketches >s --since 2024-03-28T12:00",
        "request-scores --source <chat_records --target >out",
        "queue-retries --source <chat_records --responses <model_responses --target >out",
        "refilter --source <chat_records --responses <provider_responses --target >out",
        "query --name top_chatters --data < --target >out",
    ],
    ids=lambda line: line.split()[0],
)
def test_batch_command_writes_rows(run, tmp_path, line):
    run(line)
    assert list((tmp_path / "out").rglob("part-*"))


def test_router_uses_trained_model(run, tmp_path):
    run("train --model emotion --history <message_history --cut 2024-03-29 --target >m")
    run(
        "route --source <chat_records --models >m/model --labels >l --queue >out --checkpoint >1"
    )
    assert list((tmp_path / "out").rglob("*.json"))


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("query --name nothing --data <", "top_chatters: Each channel's ten"),
        ("feed --folder >f --checkpoint >1", "exactly one of --source, --landed"),
        (
            "pipeline --requests >a --dictionary >d --table >b --target >c --checkpoint >1",
            "--lexicon, --endpoint",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)


def test_documented_queries_match_available_queries():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` ", docs, re.MULTILINE)) == set(all_queries())
