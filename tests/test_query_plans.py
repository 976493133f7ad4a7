"""Tests for physical plan properties that determine query performance on a large cluster."""

import contextlib
import io

import pytest

from moodwire.analytics import audience, data_quality, filter_effects, moments, mood
from moodwire.operators import metrics, replies
from moodwire.operators.emotes import drop_emote_messages
from moodwire.operators.records import decode_records
from moodwire.operators.trailing import window_totals
from moodwire.queries.dashboard import SNAPSHOT_AS_OF
from moodwire.sources.landed import read_table


@pytest.fixture
def table(spark, sample_tables):
    """Return a table reader that skips repartitioning, as on a cluster with enough input splits."""
    return lambda name: read_table(spark, sample_tables, name, spread=False)


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_operator_tree(df) -> str:
    return explain_plan(df).partition("\n\n")[0]


def test_emote_filter_avoids_shuffle_and_parses_once(table):
    messages_df = decode_records(table("chat_records"))
    filtered_df = drop_emote_messages(
        messages_df, table("emote_dictionary"), per_channel=True
    )
    assert "Exchange" not in get_operator_tree(filtered_df)
    assert (
        explain_plan(filtered_df).count("from_json(")
        == explain_plan(filtered_df).count("regexp_extract_all(")
        == 1
    )


def test_reports_on_raw_records_do_not_shuffle_text_columns(table):
    records_df = table("chat_records")
    dictionary_df = table("emote_dictionary")
    for report_df in (
        mood.daily_offline_sentiment(
            records_df, dictionary_df, table("sentiment_lexicon")
        ),
        filter_effects.filter_funnel(records_df, dictionary_df),
        filter_effects.filter_bias(records_df, dictionary_df, table("model_responses")),
    ):
        exchange_nodes = [
            node
            for node in explain_plan(report_df).split("\n\n")[1:]
            if ") Exchange\n" in node
        ]
        assert exchange_nodes
        assert not any(
            column in node
            for node in exchange_nodes
            for column in ("value#", "content#", "body#")
        )


def test_filters_on_parsed_replies_do_not_reparse_json(table):
    parsed_plan = explain_plan(
        replies.parse_scoring_responses(table("model_responses"))
    )
    filtered_plan = explain_plan(
        replies.get_latest_valid_replies(table("model_responses"))
    )
    assert filtered_plan.count("from_json(") == parsed_plan.count("from_json(") > 0


def test_snapshot_pushes_down_time_filter_and_prunes_content_column(table):
    plan = explain_plan(
        metrics.dashboard_panels(table("message_history"), SNAPSHOT_AS_OF)
    )
    assert (
        plan.count("GreaterThanOrEqual(timestamp") == plan.count("PushedFilters") == 1
    )
    assert "content" not in plan


def test_top_n_limit_is_applied_before_shuffle(table):
    assert (
        get_operator_tree(audience.top_chatters(table("message_history"))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_sliding_windows_explode_after_final_shuffle(table):
    operator_tree = get_operator_tree(window_totals(table("message_history")))
    assert operator_tree.index("Generate") < operator_tree.index("Exchange")


def test_order_and_range_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    table,
):
    history_df = table("message_history")
    for report_df in (
        mood.emotion_transitions(history_df),
        mood.gap_filled_series(history_df),
        mood.rollup(history_df),
        moments.summarize_broadcasts(history_df),
        moments.reactions_to_broadcaster(history_df),
        moments.find_chants(history_df),
        audience.subscription_changes(history_df),
        data_quality.offset_gaps(table("chat_records")),
    ):
        plan = explain_plan(report_df)
        assert not any(
            forbidden in plan
            for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        )
