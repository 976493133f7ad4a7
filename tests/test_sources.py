"""Tests for tables, releases, topics and dictionary files. Rows and corrupt files are synthetic."""

import json
from datetime import date

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from moodwire.schemas import STORED_MESSAGE
from moodwire.sources import topics
from moodwire.sources.batches import Batch
from moodwire.sources.dictionary import read_emote_dictionary
from moodwire.sources.files import SharedPath
from moodwire.sources.landed import read_ingest_log
from moodwire.sources.messages import (
    SchemaConflictError,
    ensure_message_table,
    load_messages,
    read_messages,
)
from moodwire.sources.partitioned import WriteConflictError
from moodwire.sources.periods import Period
from moodwire.sources.releases import new_release, read_release, release
from moodwire.sources.summaries import KeyedTable
from tests.comparison import rows
from tests.frames import at, make_df, record, stored

SECONDS_PER_DAY = 86_400


def history(spark, *ids_and_seconds):
    return make_df(
        spark, "message_history", [stored(*pair) for pair in ids_and_seconds]
    )


def read_stored_ids(spark, path, period=None):
    return [
        message_id
        for (message_id,) in rows(read_messages(spark, str(path), period), "message_id")
    ]


@pytest.mark.parametrize("in_catalogue", [True, False])
def test_schema_evolution_adds_columns_and_preserves_rows(
    spark, tmp_path, in_catalogue
):
    old_schema_df = history(spark, (1, 0)).drop("emotion")
    if in_catalogue:
        load_messages(old_schema_df, tmp_path)
    else:
        old_schema_df.write.parquet(str(tmp_path / "day=2024-03-01"))
        assert rows(read_messages(spark, tmp_path), "message_id", "emotion") == [
            (1, None)
        ]
    new_schema_df = make_df(
        spark, "message_history", [stored(1, emotion="x"), stored(2, emotion="sad")]
    )
    for _ in range(2):
        table = load_messages(new_schema_df, tmp_path)
        assert table.schema == STORED_MESSAGE
        assert rows(table.read(), "message_id", "emotion") == [(1, None), (2, "sad")]
        assert rows(spark.table(table.name).drop("day")) == rows(table.read())


def test_message_table_is_readable_without_this_library(spark, tmp_path):
    table = load_messages(
        history(spark, (1, 0), (2, SECONDS_PER_DAY)), tmp_path, name="chat_history"
    )
    table.write(
        history(spark, (3, SECONDS_PER_DAY)), replacing=table.files(["day=2024-03-02"])
    )
    expected = [(1, date(2024, 3, 1)), (3, date(2024, 3, 2))]
    assert rows(spark.sql("SELECT message_id, day FROM chat_history")) == expected
    assert rows(spark.read.parquet(str(tmp_path)), "message_id", "day") == expected
    parquet_scan = (
        f"read_parquet('{tmp_path}/day=*/*.parquet', hive_partitioning = true)"
    )
    with duckdb.connect() as connection:
        assert (
            sorted(
                connection.sql(f"SELECT message_id, day FROM {parquet_scan}").fetchall()
            )
            == expected
        )


def test_column_type_change_is_rejected_without_modifying_table(spark, tmp_path):
    table = load_messages(history(spark, (1, 0)), tmp_path)
    with pytest.raises(SchemaConflictError, match="timestamp"):
        ensure_message_table(
            spark, tmp_path, StructType.fromDDL("extra int, timestamp string")
        )
    with pytest.raises(SchemaConflictError, match="sentiment"):
        table.write(history(spark, (2, 0)).withColumn("sentiment", lit("high")))
    assert ensure_message_table(spark, tmp_path).schema == STORED_MESSAGE
    assert read_stored_ids(spark, tmp_path) == [1]


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = load_messages(history(spark, (1, 0), (2, SECONDS_PER_DAY)), tmp_path)
    failing_df = table.read().filter(assert_true(col("message_id") < 2).isNull())
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert read_stored_ids(spark, tmp_path) == [1, 2]


def test_period_filter_prunes_day_partitions(spark, tmp_path):
    load_messages(
        history(
            spark,
            (1, SECONDS_PER_DAY - 1),
            (2, SECONDS_PER_DAY),
            (3, SECONDS_PER_DAY + 9),
            (4, 2 * SECONDS_PER_DAY),
        ),
        tmp_path,
    )
    period = Period.between(at(SECONDS_PER_DAY), at(SECONDS_PER_DAY + 5))
    assert read_stored_ids(spark, tmp_path, period) == [2]
    assert all(
        "2024-03-02" in path
        for path in read_messages(spark, tmp_path, period).inputFiles()
    )
    assert read_stored_ids(
        spark, tmp_path, Period.from_day_of(at(SECONDS_PER_DAY + 5))
    ) == [2, 3, 4]


def test_rewrite_allows_concurrent_appends_but_conflicts_with_another_rewrite(
    spark, tmp_path
):
    append_writer = load_messages(
        history(spark, (1, 0), (2, SECONDS_PER_DAY)), tmp_path
    )
    first_writer, second_writer = (
        ensure_message_table(spark, tmp_path) for _ in range(2)
    )
    files = first_writer.files(["day=2024-03-02"])
    append_writer.write(history(spark, (3, SECONDS_PER_DAY)))
    first_writer.write(history(spark, (4, SECONDS_PER_DAY)), replacing=files)
    with pytest.raises(WriteConflictError):
        second_writer.write(history(spark, (5, SECONDS_PER_DAY)), replacing=files)
    append_writer.write(history(spark, (6, SECONDS_PER_DAY)))
    assert read_stored_ids(spark, tmp_path) == [1, 3, 4, 6]
    assert all((tmp_path / "_replaced" / file).exists() for file in files)


@pytest.mark.parametrize("moves", [1, 2, 3, 4, 5])
def test_interrupted_commit_is_completed_by_next_writer(
    spark, tmp_path, monkeypatch, moves
):
    table = load_messages(history(spark, (1, 0), (2, SECONDS_PER_DAY)), tmp_path)
    original_move_to = SharedPath.move_to
    remaining_moves = list(range(moves))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            SharedPath,
            "move_to",
            lambda *paths: (remaining_moves.pop(), original_move_to(*paths))[1],
        )
        table.overwrite(history(spark, (3, 0), (4, SECONDS_PER_DAY)))
    ensure_message_table(spark, tmp_path)
    assert read_stored_ids(spark, tmp_path) == [3, 4]


def test_only_one_concurrent_writer_creates_folder(spark, tmp_path, monkeypatch):
    original_exists = SharedPath.exists
    (tmp_path / "final").mkdir()
    (tmp_path / "final" / "winner").touch()
    # Simulate a race: the existence check runs just before the other writer's rename.
    monkeypatch.setattr(
        SharedPath,
        "exists",
        lambda p: original_exists(p) and not str(p).endswith("/final"),
    )
    with pytest.raises(FileExistsError), SharedPath(spark, tmp_path).staged(
        "final"
    ) as staging_dir:
        (staging_dir / "loser").write_text("")
    assert [path.name for path in tmp_path.rglob("*")] == ["final", "winner"]


def test_batches_are_deduplicated_per_stream(spark, tmp_path):
    for message_id, writer_id in enumerate(["a", "a", "b"]):
        ensure_message_table(spark, tmp_path).write(
            history(spark, (message_id, 0)), Batch(writer_id, 0)
        )
    assert read_stored_ids(spark, tmp_path) == [0, 2]


def test_keyed_table_updates_deletes_reinserts_and_compacts(spark, tmp_path):
    schema = "key string, value int, time timestamp"
    table = KeyedTable(spark, tmp_path, schema, ["key", "time"], "time")

    def upsert(batch_id, entries, replacing=None):
        updates_df = make_df(spark, schema, [(*entry, at(0)) for entry in entries])
        table.upsert(updates_df, Batch("a", batch_id), replacing)
        return rows(table.read(), "key", "value")

    assert rows(table.read()) == []
    upsert(0, [("a", 1), ("b", 1), ("c", 1), (None, 1)])
    assert upsert(1, [("a", 2)], replacing=table.read().dropna()) == [
        (None, 1),
        ("a", 2),
    ]
    assert upsert(2, [("b", 3), (None, 3)]) == [(None, 3), ("a", 2), ("b", 3)]
    table.compact(Period.between(at(0), at(0)))
    assert len(table.read().inputFiles()) == 1
    assert upsert(2, [("a", 9)]) == [(None, 3), ("a", 2), ("b", 3)]


def test_readers_see_previous_release_until_next_is_committed(spark, tmp_path):
    release(spark.range(1), tmp_path)
    with pytest.raises(TimeoutError), new_release(spark, tmp_path) as staging_dir:
        spark.range(5, 6).write.parquet(staging_dir)
        assert rows(read_release(spark, tmp_path)) == [(0,)]
        raise TimeoutError
    assert rows(read_release(spark, tmp_path)) == [(0,)]
    release(spark.range(7, 8), tmp_path)
    assert rows(read_release(spark, tmp_path)) == [(7,)]


def test_folder_topic_ignores_uncommitted_files(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path))
    topic.publish(make_df(spark, "chat_records", [record(1, "whole")]), Batch("a", 0))
    make_df(spark, "chat_records", [record(2, "half")]).write.parquet(
        str(tmp_path / "_draft-1")
    )
    assert rows(topic.read(spark), "message_id") == [(1,)]


def test_open_topic_parses_kafka_and_folder_uris():
    kafka_topic = topics.open_topic(
        "kafka://a.invalid:9092,b.invalid:9092/general?minPartitions=64"
    )
    servers = "a.invalid:9092,b.invalid:9092"
    assert kafka_topic == topics.KafkaTopic(servers, "general", {"minPartitions": "64"})
    assert topics.open_topic("hdfs:///topics/general") == topics.FolderTopic(
        "hdfs:///topics/general"
    )


def test_kafka_preserves_id_and_timestamp_and_derives_them_for_external_records(spark):
    records_df = make_df(
        spark, "chat_records", [record(7, "hi", 0.000123) | {"key": b"k"}]
    )
    broker_metadata = {"partition": lit(1), "offset": lit(5), "timestamp": lit(at(60))}
    kafka_df = topics.to_kafka_rows(records_df).withColumns(
        broker_metadata | {"topic": lit("general")}
    )
    columns = ["message_id", "key", "value", "timestamp"]
    assert rows(topics.from_kafka_rows(kafka_df)) == rows(records_df, *columns)
    headerless_df = kafka_df.withColumn("headers", F.slice("headers", 1, 0))
    combined_df = headerless_df.union(
        headerless_df.withColumns({"partition": lit(0), "offset": lit(0)})
    )
    external_df = topics.from_kafka_rows(combined_df).filter(col("timestamp") == at(60))
    [(first_id,), (second_id,)] = rows(external_df, "message_id")
    assert first_id + 2**48 + 5 == second_id < 0


@pytest.mark.parametrize(
    "position",
    ["partition int, offset bigint", "partition_no int, record_offset bigint"],
)
def test_external_folder_records_get_ids_from_topic_partition_and_offset(
    spark, tmp_path, position
):
    external_records = [("a", 0, 5), ("a", 0, 5), ("a", 0, 6), ("a", 1, 5), ("b", 0, 5)]
    make_df(spark, f"topic string, {position}", external_records).write.parquet(
        f"{tmp_path}/foreign"
    )
    topic = topics.FolderTopic(str(tmp_path))
    topic.publish(make_df(spark, "chat_records", [record(5, "hi")]), Batch.one_off())
    ids = rows(topic.read(spark).dropna(subset=["message_id"]), "message_id")
    assert (len(ids), len(set(ids)), ids[-1]) == (6, 5, (5,))


def test_dictionary_file_loads_completely_or_raises(spark, tmp_path):
    path = tmp_path / "emotes.json"
    path.write_text(json.dumps(["Wave", ":-\\", "Wave", "", None, 7], indent=4))
    assert rows(read_emote_dictionary(spark, str(path))) == [
        (None, ":-\\"),
        (None, "Wave"),
    ]
    for malformed_json in ('["Wave", ":-', ""):
        path.write_text(malformed_json)
        with pytest.raises(ValueError, match="not a complete JSON array"):
            read_emote_dictionary(spark, str(path))


def test_request_log_preserves_unknown_fields_and_skips_malformed_lines(
    spark, tmp_path
):
    payload = {"content": "hi", "trace": 2**53 + 1, "nested": {"a": [None]}}
    lines = [
        json.dumps(
            {
                "request_id": request_id,
                "received_at": "2024-03-01T00:00:00",
                "payload": variant,
            }
        )
        for request_id, variant in enumerate([payload, json.dumps(payload)])
    ]
    (tmp_path / "log.json").write_text("\n".join([*lines, '{"request_id": 3, "pay']))
    log_rows = read_ingest_log(spark, str(tmp_path)).toArrow().to_pylist()
    assert [(row["received_at"], json.loads(row["payload"])) for row in log_rows] == [
        (at(0), payload)
    ] * 2
