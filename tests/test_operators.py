"""Tests for the message pipeline operators. All chat messages and payloads are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, translate, upper, when, window

from moodwire.operators import emotes, metrics, records, replies
from moodwire.operators.ingest import strip_transport_fields
from moodwire.operators.lexicon import score_with_lexicon
from moodwire.operators.trailing import trailing_metrics
from moodwire.plans import joins, lookup
from moodwire.queries import (
    all_queries,
    dashboard,
    get_reference_sql,
    history,
    ingest,
    scoring,
)
from moodwire.schemas import EMOTIONS, SCORED_MESSAGE, STORED_MESSAGE, TRANSPORT_FIELDS
from moodwire.sources.landed import read_table, stream_table
from tests.comparison import assert_same_table, rows, run_sql
from tests.frames import at, make_df, record, stored
from tests.odd_tables import write_table


def parse_json_exact(text):
    """Parse JSON, keeping numbers exact and distinct from booleans. Return None if invalid."""

    def parse_number(literal):
        return "number", Decimal(literal)

    try:
        return json.loads(text, parse_int=parse_number, parse_float=parse_number)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_ingest_publishes_post_payloads_without_transport_fields(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    expected = {}
    for row in run_sql(tables_dir, "FROM ingest_requests").to_pylist():
        match parse_json_exact(row["payload"]):
            case {"http": {"method": "POST"}} as payload:
                stripped_payload = {
                    name: item
                    for name, item in payload.items()
                    if name not in TRANSPORT_FIELDS
                }
                field_values = [
                    stripped_payload.get("channel"),
                    stripped_payload.get("content"),
                ]
                texts = [
                    str(item[1]) if isinstance(item, tuple) else item
                    for item in field_values
                ]
                expected[row["request_id"]] = (
                    row["received_at"],
                    stripped_payload,
                    sorted(stripped_payload),
                    *texts,
                )
    published_rows = ingest.ingest_gate_job(spark, tables_dir).toArrow().to_pylist()
    assert len(published_rows) == len(expected) > 0
    for request_id, timestamp, value, *field_values in map(dict.values, published_rows):
        assert (timestamp, parse_json_exact(value), *field_values) == expected[
            request_id
        ]


def test_strip_transport_fields_preserves_nested_keys_and_numeric_precision(
    spark, tmp_path
):
    retained_json = '"a":{"host":null,"url":[1]},"big":9007199254740993,"fine":0.12345678901234567890123}'
    payloads = [
        '{"host":{"ip":1,"ip":2},"@version":"1",' + retained_json,
        '{"cut',
        "[]",
        None,
    ]
    requests = [
        {"request_id": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    write_table(tmp_path, "ingest_requests", [requests])
    stripped = [
        payload for *_, payload in rows(ingest.strip_transport_fields(spark, tmp_path))
    ]
    assert [parse_json_exact(stripped[0]), *stripped[1:]] == [
        parse_json_exact("{" + retained_json),
        None,
        None,
        None,
    ]


def test_decode_uses_record_or_payload_timestamp_as_requested(spark):
    raw_df = make_df(
        spark, "chat_records", [record(1, "hi", 60, timestamp="01-03-2024 00:00:05")]
    )
    for time_source, seconds in (("record", 60), ("payload", 5)):
        decoded = records.decode_records(raw_df, time=time_source).toArrow()
        assert decoded["timestamp"].to_pylist() == [at(seconds)]


def test_invalid_utf8_marks_record_as_corrupt(spark):
    raw_df = make_df(
        spark, "chat_records", [{"message_id": 1, "value": b'{"content":"\xff"}'}]
    )
    assert rows(records.decode_records(raw_df), "content", "corrupt") == [(None, True)]


def test_encode_decode_round_trip_preserves_all_fields(spark, sample_tables):
    messages_df = read_table(spark, sample_tables, "message_history")
    decoded_df = records.decode_scored_records(
        history.encode_records(spark, sample_tables)
    )
    assert_same_table(decoded_df.select(*STORED_MESSAGE.names), messages_df.toArrow())


def test_republished_records_match_missing_rows(spark, odd_tables):
    missing_rows = run_sql(
        odd_tables, "FROM message_history ANTI JOIN enriched_records USING (message_id)"
    )
    expected = {row["message_id"]: row for row in missing_rows.to_pylist()}
    published_rows = history.republish_missing_records(spark, odd_tables).collect()
    assert len(published_rows) == len(expected)
    for message_id, payload_json, field_names, timestamp_text in published_rows:
        row, payload = expected[message_id], json.loads(payload_json)
        assert (
            list(payload)
            == field_names
            == [n for n in SCORED_MESSAGE.names if row[n] is not None]
        )
        expected_timestamp = (
            row["timestamp"].isoformat(timespec="milliseconds").replace("+00:00", "Z")
        )
        assert payload.pop("timestamp") == timestamp_text == expected_timestamp
        if "sentiment" in payload:
            np.testing.assert_equal(
                np.float32(payload.pop("sentiment")), row["sentiment"]
            )
        assert payload == {name: row[name] for name in payload}


def test_emote_names_match_whole_tokens_exactly(spark):
    dropped_texts = [
        "Wave",
        "nice Wave play",
        "thanks <3",
        "hmm :-\\",
        "a\x0bWave",
        ".*",
    ]
    retained_texts = [
        "wave",
        "Wave!",
        "Waves",
        "hi:)",
        "a Wave",
        "two words",
        "\U0001f600",
        " ",
        "",
        None,
    ]
    emote_names = ["Wave", ":)", "<3", ":-\\", ".*", "two words", "", None]
    dictionary_df = make_df(spark, "name string", [(name,) for name in emote_names])
    messages_df = make_df(
        spark,
        "message_id long, content string",
        list(enumerate(retained_texts + dropped_texts)),
    )
    filtered_df = emotes.drop_emote_messages(messages_df, dictionary_df)
    assert (
        rows(filtered_df)
        == rows(emotes.drop_emote_messages(filtered_df, dictionary_df))
        == list(enumerate(retained_texts))
    )
    assert emotes.drop_emote_messages(
        messages_df, dictionary_df.limit(0)
    ).count() == len(retained_texts + dropped_texts)


@pytest.mark.parametrize(
    "name", ["emote_filter_funnel", "emote_near_misses", "chat_end_to_end_job"]
)
def test_lookups_too_large_to_broadcast_match_reference_sql(
    spark, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(lookup, "INLINE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    query = all_queries()[name]
    assert_same_table(
        query(spark, odd_tables), run_sql(odd_tables, get_reference_sql(query))
    )


@pytest.mark.parametrize("inline_bytes", [lookup.INLINE_BYTES, 0])
def test_lookups_of_any_size_support_streams_and_rows_without_ids(
    spark, tmp_path, monkeypatch, inline_bytes
):
    monkeypatch.setattr(lookup, "INLINE_BYTES", inline_bytes)
    letters = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    word = when(col("id") == 0, "z" * 300).otherwise(letters)
    lexicon_columns = {"word": word, "score": lit(0.5), "emotion": lit("happy")}
    lexicon_df = spark.range(60_000).withColumns(lexicon_columns)
    dictionary_df = lexicon_df.select(upper("word").alias("name"))
    texts = ["z" * 300, "Z" * 300, "fjjjj fjjjj ok", "so FJJJJ", "ok", "ok", None]
    write_table(
        tmp_path, "message_history", [[stored(0, content=text) for text in texts]]
    )

    def filter_and_score(messages_df):
        filtered_df = emotes.drop_emote_messages(
            messages_df.select("content"), dictionary_df
        )
        return score_with_lexicon(filtered_df, lexicon_df).select("content", "matches")

    writer = filter_and_score(
        stream_table(spark, tmp_path, "message_history")
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    expected = [(None, 0), ("fjjjj fjjjj ok", 2), ("ok", 0), ("ok", 0), ("z" * 300, 1)]
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == expected
    assert (
        rows(filter_and_score(read_table(spark, tmp_path, "message_history")))
        == expected
    )


def test_strip_transport_fields_preserves_other_fields_verbatim(spark):
    retained_fields = [
        '"huge":1e400, "tiny" : 1e-400,"long":' + "1234567" * 7 + ',"zero":-0.00',
        '"n":{"k":1,"k":2,"http":[",",{"url":"}"}]}',
        r'"a":"\\",  "é":"\ud800\",\"url\":1", "Http":null',
        "",
    ]
    http_field = '"http":{"a":[1,2]}'
    escaped_url_field = r'"\u0075r\u006C" :1'
    payloads = [
        f" {{{','.join(filter(None, [http_field, fields, escaped_url_field]))}}}\n"
        for fields in retained_fields
    ]
    payloads += ["{ }", "[1]", '{"a":1}x', '{"a":', None]
    requests_df = make_df(spark, "n int, payload string", list(enumerate(payloads)))
    stripped_df = strip_transport_fields(requests_df)
    expected = [
        *(f"{{{fields}}}" for fields in retained_fields),
        "{ }",
        None,
        None,
        None,
        None,
    ]
    assert [payload for _, payload in rows(stripped_df)] == expected


def test_number_in_text_field_is_decoded_verbatim(spark):
    valid_literals = ["10000000.5", "0.0001", "1.50", "-0", "1e400", "9" * 43]
    all_literals = [*valid_literals, "01", "1."]
    payloads = [
        rf'{{"is_mod": 1, "c\u006Fntent" : {literal}}}'.encode()
        for literal in all_literals
    ]
    decoded_df = records.decode_records(
        make_df(spark, "n int, value binary", list(enumerate(payloads)))
    )
    assert [row[1] for row in rows(decoded_df, "n", "content")] == [
        *valid_literals,
        None,
        None,
    ]


def test_scoring_requests_share_system_prompt_and_preserve_content(spark, odd_tables):
    messages_df = records.decode_distinct_messages(
        read_table(spark, odd_tables, "chat_records"), "content"
    )
    content_by_id = {
        message_id: text
        for message_id, text in messages_df.collect()
        if text and text.strip()
    }
    requests = scoring.build_scoring_requests(spark, odd_tables).collect()
    system_prompts = set()
    assert len(requests) == len(content_by_id)
    for message_id, request_json, *field_values in requests:
        request = json.loads(request_json)
        system_message, user_message = request.pop("messages")
        assert request == {
            "model": "gpt-3.5-turbo",
            "max_tokens": 100,
            "temperature": 0,
        }
        assert (system_message["role"], user_message) == (
            "system",
            {"role": "user", "content": content_by_id[message_id]},
        )
        assert field_values == [*request.values(), content_by_id[message_id]]
        system_prompts.add(system_message["content"])
    [system_prompt] = system_prompts
    assert all(
        word in system_prompt
        for word in ("JSON", "sentiment", "-1", "emotion", *EMOTIONS)
    )


def test_invalid_scoring_responses_report_first_validation_error(spark):
    expected_errors = {
        '{"sentiment": "-1", "emotion": "sad", "note": 1}': None,
        '```json\n{"sentiment": 0, "emotion": "sad"}\n```': "not_json",
        '{"sentiment": 0, "emotion": "sad"} Hope this helps!': "not_json",
        '{"sentiment": null, "emotion": "bored"}': "missing_key",
        '{"sentiment": 1.00000001, "emotion": "bored"}': "bad_sentiment",
        '{"sentiment": true, "emotion": "sad"}': "bad_sentiment",
        '{"sentiment": 1e-7, "emotion": "Sad"}': "bad_emotion",
    }
    bodies = [
        json.dumps({"choices": [{"message": {"content": reply}}]})
        for reply in expected_errors
    ]
    responses = [
        {"response_id": n, "status": 200, "body": body} for n, body in enumerate(bodies)
    ]
    parsed_df = replies.parse_scoring_responses(
        make_df(spark, "model_responses", responses)
    )
    assert rows(parsed_df, "response_id", "score_error") == list(
        enumerate(expected_errors.values())
    )


def test_null_subscriber_flag_is_a_separate_group(spark):
    values = [(True, 1.0), (False, -0.5), (None, None)]
    messages = [
        stored(n, is_subscriber=flag, sentiment=s) for n, (flag, s) in enumerate(values)
    ]
    messages = make_df(spark, "message_history", messages)
    metric_columns = ("messages", "avg_sentiment")
    assert rows(metrics.sentiment_over_time(messages), *metric_columns) == [(3, 0.25)]
    assert rows(metrics.subscriber_sentiment(messages), *metric_columns) == [(1, 1.0)]
    assert rows(metrics.non_subscriber_sentiment(messages), *metric_columns) == [
        (1, -0.5)
    ]
    assert rows(metrics.subscriber_share(messages), "share") == [(1 / 3,)] * 3


@pytest.mark.parametrize(("span", "every"), [(100, 40), (60, 60)])
def test_pane_aggregation_matches_native_sliding_windows(
    spark, odd_tables, span, every
):
    messages_df = read_table(spark, odd_tables, "message_history")
    window_groups = messages_df.groupBy(
        "channel", window("timestamp", f"{span} seconds", f"{every} seconds")
    )
    result_df = trailing_metrics(
        messages_df, timedelta(seconds=span), timedelta(seconds=every)
    )
    expected = rows(window_groups.count(), "channel", "window.end", "count")
    assert rows(result_df, "channel", "window_end", "messages") == expected


def test_feed_replay_matches_live_feed_except_for_clock_column(spark, odd_tables):
    live_feed = run_sql(odd_tables, get_reference_sql(dashboard.live_feed_job))
    replay_df = dashboard.chat_feed(spark, odd_tables).distinct()
    assert_same_table(replay_df.drop("clock"), live_feed.drop_columns("clock"))
    for row in replay_df.toArrow().to_pylist():
        assert row["clock"] == (
            row["timestamp"] and row["timestamp"].strftime("%H:%M:%S")
        )
