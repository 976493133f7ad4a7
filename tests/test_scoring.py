"""Tests for caller-supplied and hosted scorers. The texts, URL and API key are synthetic."""

import http.client
import json
import time
from email.utils import formatdate
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from moodwire.operators.replies import build_scoring_requests
from moodwire.operators.scoring import TextScorer, score_messages
from moodwire.queries.scoring import hosted_model_enrichment_job
from moodwire.scorers import (
    API_KEY_ENV_VAR,
    HttpStatusError,
    HostedScorer,
    HttpEndpoint,
    ScorerUnusable,
)
from tests.comparison import rows
from tests.frames import make_df, record
from tests.odd_tables import write_table

URL = "https://model.invalid/v1/chat/completions"
MODEL_RESPONSE = {
    "choices": [{"message": {"content": '{"sentiment": "0.5", "emotion": "happy"}'}}]
}


def messages(spark, *texts):
    return make_df(spark, "message_id long, content string", list(enumerate(texts)))


@pytest.mark.parametrize("calls_per_task", [1, 4])
def test_failures_are_isolated_per_message(spark, calls_per_task):
    responses = {
        " ok ": (0.5, "happy"),
        "high": (1.5, "sad"),
        "nan": (float("nan"), "sad"),
    }
    responses |= {"label": (0, "Happy"), "none": None, "word": ("good", "sad")}
    messages_df = messages(spark, *responses, "unknown", " ok ")
    scored_df = score_messages(
        messages_df, responses.__getitem__, calls_per_task=calls_per_task
    )
    success = (0.5, "happy", "scored")
    failure = (None, None, "failed")
    assert [row[2:] for row in rows(scored_df)] == [success, *[failure] * 6, success]


def test_scorer_is_not_called_for_blank_text(spark):
    scored_df = score_messages(
        messages(spark, None, "", "\t \x1c"), {}.__getitem__, "raise"
    )
    assert (
        rows(scored_df, "sentiment", "emotion", "outcome")
        == [(0, "neutral", "blank")] * 3
    )


def test_invalid_score_fails_job_in_raise_mode(spark):
    with pytest.raises(PythonException, match="unusable answer"):
        score_messages(
            messages(spark, "hi"), lambda _: (2, "happy"), on_error="raise"
        ).collect()


def test_auth_error_fails_job_instead_of_each_message(spark):
    def raise_unauthorized(request):
        raise HttpStatusError(401)

    with pytest.raises(PythonException, match="ScorerUnusable"):
        score_messages(
            messages(spark, "hi"), HostedScorer(raise_unauthorized)
        ).collect()


def test_filtering_on_scores_does_not_reinvoke_scorer(spark):
    call_count = spark.sparkContext.accumulator(0)

    def counting_scorer(text):
        call_count.add(1)
        return 1, "happy"

    scored_df = score_messages(messages(spark, "a", "b", "c", " "), counting_scorer)
    assert (
        len(scored_df.filter("sentiment > 0 AND emotion = 'happy'").collect())
        == call_count.value
        == 3
    )


def test_scorer_is_called_once_per_distinct_text_in_batch(spark):
    call_count = spark.sparkContext.accumulator(0)

    def counting_scorer(text):
        call_count.add(1)
        return len(text) / 4, "happy"

    messages_df = messages(spark, *["gg"] * 300, "a", "a", None, " ").repartition(6)
    counts_df = (
        TextScorer(counting_scorer)(messages_df).groupBy("content", "sentiment").count()
    )
    assert rows(counts_df) == [
        (None, 0, 1),
        (" ", 0, 1),
        ("a", 0.25, 2),
        ("gg", 0.5, 300),
    ]
    assert call_count.value == 2


def test_rate_limit_applies_across_all_tasks(spark):
    start_time = time.time()
    scorer = TextScorer(
        lambda _: ((time.time() - start_time) / 1000, "sad"), "raise", 8, 20
    )
    call_times = rows(scorer(messages(spark, *map(str, range(44)))), "sentiment")
    assert 1000 * (call_times[-1][0] - call_times[0][0]) >= 1.99


def test_non_blank_text_is_unscored_without_endpoint(spark, tmp_path):
    write_table(tmp_path, "chat_records", [[record(1, "hi"), record(2, " ")]])
    result_df = hosted_model_enrichment_job(spark, tmp_path)
    assert rows(result_df, "emotion", "unscored") == [(None, True), ("neutral", False)]


@pytest.fixture
def network(monkeypatch):
    """Mock HTTPS to return or raise each failure queued in ``troubles``, then succeed."""
    mock_state = SimpleNamespace(troubles=[], hosts=[], calls=[], pauses=[])

    class FakeConnection:
        def __init__(self, host, timeout):
            mock_state.hosts.append(host)

        def request(self, method, target, body, headers):
            mock_state.calls.append(
                (method, target, json.loads(body), headers.get("Authorization"))
            )

        def getresponse(self):
            outcome = mock_state.troubles.pop(0) if mock_state.troubles else (200, {})
            if isinstance(outcome, Exception):
                raise outcome
            status, headers = outcome
            body = json.dumps(MODEL_RESPONSE)
            return SimpleNamespace(
                status=status, getheader=headers.get, read=body.encode
            )

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    fake_time = SimpleNamespace(sleep=mock_state.pauses.append, time=time.time)
    monkeypatch.setattr("moodwire.scorers.time", fake_time)
    return mock_state


@pytest.fixture
def hosted():
    return HostedScorer(HttpEndpoint(URL), retries=3, first_pause_seconds=0)


def test_live_call_sends_same_request_as_bulk_scoring(
    spark, network, hosted, monkeypatch
):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    assert hosted('so "gööd"') == (0.5, "happy")
    bulk_request = json.loads(
        build_scoring_requests(messages(spark, 'so "gööd"')).first()["request"]
    )
    assert network.calls == [
        ("POST", "/v1/chat/completions", bulk_request, "Bearer made-up-key")
    ]


def test_connection_is_reused_across_calls(network, hosted):
    assert len(list(map(hosted, "abc"))) == len(network.calls) == 3
    assert network.hosts == ["model.invalid"]


def test_respects_retry_after_header(network, hosted):
    retry_after_values = ["7", formatdate(time.time() + 60, usegmt=True), "soon"]
    network.troubles += [(429, {"Retry-After": value}) for value in retry_after_values]
    assert hosted("hi") == (0.5, "happy")
    assert network.pauses == pytest.approx([7, 60, 0], abs=2)


def test_retries_transient_errors_and_raises_after_max_retries(network, hosted):
    transient_errors = [(429, {}), (503, {}), TimeoutError()]
    network.troubles += transient_errors
    assert hosted("hi") == (0.5, "happy")
    network.troubles += [*transient_errors, http.client.BadStatusLine("")]
    with pytest.raises(ScorerUnusable, match="still unavailable"):
        hosted("hi")


@pytest.mark.parametrize(
    ("status", "error"), [(400, HttpStatusError), (403, ScorerUnusable)]
)
def test_permanent_errors_are_not_retried(network, hosted, status, error):
    network.troubles.append((status, {}))
    with pytest.raises(error):
        hosted("hi")
    assert len(network.calls) == 1
