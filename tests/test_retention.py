"""Tests for rolling up expired messages into hourly summaries. All rows are synthetic."""

import itertools

import pytest

from moodwire.jobs.retention import apply_retention, expire_messages, hourly_history
from moodwire.sources.files import SharedPath
from moodwire.sources.messages import MessageTable, load_messages
from moodwire.sources.periods import Period
from tests.comparison import rows
from tests.frames import at, make_df, stored

HOUR, DAY = 3_600, 86_400
METRIC_COLUMNS = ("messages", "scored", "avg_sentiment", "remaining")


@pytest.fixture
def load(spark, tmp_path):
    def append_messages(*messages):
        input_df = make_df(spark, "message_history", list(messages)).coalesce(1)
        return load_messages(input_df, f"{tmp_path}/messages")

    return append_messages


@pytest.fixture
def summaries(tmp_path):
    return f"{tmp_path}/summaries"


def collect_hourly_metrics(history_df):
    return [row[1:] for row in rows(history_df, "hour_start", *METRIC_COLUMNS)]


def test_mid_hour_cutoff_splits_hour_between_summary_and_table(spark, load, summaries):
    table = load(
        stored(1, 0, sentiment=1.0, content="private", chatter_name="ann"),
        stored(2, 59.999999),
        stored(3, 60, sentiment=0.0, content="kept"),
    )
    retained_rows = rows(table.read().filter("message_id = 3"))
    expire_messages(table, summaries, at(60))
    assert (
        rows(table.read()) == rows(spark.table(table.name).drop("day")) == retained_rows
    )
    assert collect_hourly_metrics(hourly_history(table, summaries)) == [(3, 2, 0.5, 1)]
    summary_df = spark.read.parquet(summaries, recursiveFileLookup=True)
    assert not {"content", "chatter_name"} & set(summary_df.columns)


def test_retention_compacts_completed_days_and_is_idempotent(load, summaries, tmp_path):
    for base_id in (0, 10):
        table = load(*(stored(base_id + day, day * DAY) for day in range(3)))
    apply_retention(table, summaries, at(DAY))
    assert [len(table.files([partition])) for partition in table.partitions()] == [
        0,
        1,
        2,
    ]
    paths_before = set(tmp_path.rglob("*"))
    apply_retention(table, summaries, at(DAY))
    assert set(tmp_path.rglob("*")) == paths_before
    recent_df = hourly_history(table, summaries, Period.from_day_of(at(2 * DAY)))
    assert collect_hourly_metrics(recent_df) == [(2, 0, None, 2)]


def test_late_message_is_aggregated_into_expired_hour(spark, load, summaries, tmp_path):
    expire_messages(load(stored(1, sentiment=1.0)), summaries, at(DAY))
    table = load(stored(2, sentiment=0.5))
    assert collect_hourly_metrics(hourly_history(table, summaries)) == [(2, 2, 0.75, 1)]
    expire_messages(table, summaries, at(DAY))
    assert collect_hourly_metrics(hourly_history(table, summaries)) == [(2, 2, 0.75, 0)]
    assert (
        MessageTable(spark, f"{tmp_path}/messages", "unlisted")
        .read_as_stored()
        .isEmpty()
    )


@pytest.mark.parametrize("renames", range(6))
def test_crash_at_any_rename_causes_no_data_loss_or_duplicates(
    load, summaries, monkeypatch, renames
):
    table = load(stored(1, sentiment=0.5), stored(2, 2 * HOUR))
    original_move_to = SharedPath.move_to
    rename_counter = itertools.count()

    def move_or_crash(path, target):
        if next(rename_counter) == renames:
            raise SystemExit
        return original_move_to(path, target)

    monkeypatch.setattr(SharedPath, "move_to", move_or_crash)
    with pytest.raises(SystemExit):
        expire_messages(table, summaries, at(HOUR))
    assert rows(hourly_history(table, summaries), "messages") == [(1,), (1,)]
    expire_messages(table, summaries, at(HOUR))
    assert collect_hourly_metrics(hourly_history(table, summaries)) == [
        (1, 1, 0.5, 0),
        (1, 0, None, 1),
    ]
