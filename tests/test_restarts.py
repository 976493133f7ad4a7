"""Test that streaming jobs return the expected result across micro-batches and crash restarts."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from moodwire import queries
from moodwire.operators.records import encode_records
from moodwire.sources import landed
from moodwire.sources.files import SharedPath
from moodwire.sources.messages import read_messages
from moodwire.sources.topics import FolderTopic
from moodwire.streaming.dashboard import OnTimeMetrics
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import FILES_PER_TABLE

TWO_SINK_JOBS = [
    "enrichment_job",
    "hosted_model_enrichment_job",
    "chat_end_to_end_job",
    "hosted_end_to_end_job",
]
SINGLE_SINK_JOBS = [
    "listener_relay_job",
    "ingest_gate_job",
    "mirror_raw_topic",
    "emote_filter_job",
    "emote_filter_reload_job",
    "live_feed_job",
    "write_messages",
    "history_catchup_upsert",
    "dashboard_live_job",
    "dashboard_period_job",
    "stream_reply_matching",
    "stream_dictionary_upsert",
    "stream_chatter_sessions",
    "stream_chatter_profiles",
    "stream_mood_alerts",
    "stream_current_mood",
    "stream_trending_emotes",
    "stream_approx_live_audience",
]

CRASH_MESSAGE = "killed by the test"


@pytest.fixture
def run_with_crashes(spark, odd_tables, tmp_path, monkeypatch):
    """Run a query with one file per batch, crashing it after each commit in the second batch."""
    original_staged = SharedPath.staged
    checkpoint_dir = tmp_path / "checkpoint"

    @contextmanager
    def crash_after_commit(folder: SharedPath, name: str) -> Iterator[SharedPath]:
        with original_staged(folder, name) as staging_dir:
            yield staging_dir
        started, committed = (
            (checkpoint_dir / log / "1").exists() for log in ("offsets", "commits")
        )
        if started and not committed and spark.streams.active:
            raise RuntimeError(CRASH_MESSAGE)

    def run(name):
        query = queries.all_queries()[name]
        sql = queries.get_reference_sql(query)
        expected = (
            run_sql(odd_tables, sql) if sql else query(spark, odd_tables).toArrow()
        )
        monkeypatch.setattr(landed, "BATCH_BYTES_PER_TASK", 1)
        monkeypatch.setattr(SharedPath, "staged", crash_after_commit)
        for module in (queries, sys.modules[query.__module__]):
            monkeypatch.setattr(
                module, "work_folder", lambda _, label: str(tmp_path / label)
            )
        for crash_count in range(6):
            try:
                result_df = query(spark, odd_tables)
            except StreamingQueryException as error:
                assert CRASH_MESSAGE in str(error)
                continue
            assert crash_count > 0
            assert (checkpoint_dir / f"commits/{FILES_PER_TABLE - 1}").exists()
            assert_same_table(result_df, expected)
            return result_df
        pytest.fail("the job makes no progress between crashes")

    return run


@pytest.mark.parametrize("name", SINGLE_SINK_JOBS)
def test_processes_records_exactly_once(run_with_crashes, name):
    run_with_crashes(name)


@pytest.mark.parametrize("name", TWO_SINK_JOBS)
def test_writes_to_table_and_topic_exactly_once(
    spark, run_with_crashes, tmp_path, name
):
    run_with_crashes(name)
    stored_df = read_messages(spark, str(tmp_path / "messages"))
    published_df = FolderTopic(str(tmp_path / "enriched_chat")).read(spark)
    assert_same_table(published_df, encode_records(stored_df).toArrow())


def test_late_rows_are_stored_once(spark, run_with_crashes, tmp_path, monkeypatch):
    monkeypatch.setattr("moodwire.queries.dashboard._ALL_FILES_AT_ONCE", {})
    late_count = (
        run_with_crashes("stream_on_time_metrics").groupBy().sum("late").first()[0]
    )
    late_df = OnTimeMetrics(spark, str(tmp_path / "on-time")).late_rows()
    assert (
        late_df.count()
        == late_df.select("message_id").distinct().count()
        == late_count
        > 0
    )


@pytest.mark.parametrize("name", ["listener_relay_job", "history_catchup_upsert"])
def test_batch_is_recomputed_deterministically_after_cache_loss(
    spark, run_with_crashes, monkeypatch, name
):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    run_with_crashes(name)
