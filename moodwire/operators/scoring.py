"""Scoring messages with a user-supplied function, such as a model client, or from stored scores."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, unhex

from moodwire.functions.scores import (
    neutral_scores_if_blank,
    valid_emotion,
    valid_sentiment,
)
from moodwire.plans.groups import latest_per_key
from moodwire.plans.joins import broadcast_if_small, salted_join
from moodwire.plans.lineage import materialize
from moodwire.schemas import EMOTIONS, NEUTRAL
from moodwire.scorers import ScorerUnusable

Scorer = Callable[[str], tuple[float, str]]

_Result = tuple[float | None, str | None, str]
_RESULT_TYPE = pa.struct(
    {"sentiment": pa.float32(), "emotion": pa.string(), "outcome": pa.string()}
)


def _score_text(text: str | None, scorer: Scorer, on_error: str) -> _Result:
    if not (text and text.strip()):
        return 0.0, NEUTRAL, "blank"
    try:
        sentiment, emotion = scorer(text)
        if not -1 <= float(sentiment) <= 1 or emotion not in EMOTIONS:
            raise ValueError(
                f"the scorer gave an unusable answer: {sentiment!r}, {emotion!r}"
            )
    except Exception as error:
        if on_error == "raise" or isinstance(error, ScorerUnusable):
            raise
        return None, None, "failed"
    return float(sentiment), emotion, "scored"


def score_messages(
    messages: DataFrame,
    scorer: Scorer,
    on_error: Literal["flag", "raise"] = "flag",
    calls_per_task: int = 1,
) -> DataFrame:
    """Add ``sentiment``, ``emotion`` and an ``outcome`` of scored, blank or failed.

    Blank text scores 0 and neutral without calling the scorer. An exception, a score outside
    [-1, 1] or an unknown label fails only that message, or the job if ``on_error`` is ``"raise"``.
    Duplicate texts within an Arrow batch share one call. For a network-bound scorer,
    ``calls_per_task`` sets the number of concurrent calls in each task.
    """
    if on_error not in ("flag", "raise"):
        raise ValueError(f"on_error must be 'flag' or 'raise', not {on_error!r}")

    @arrow_udf("sentiment float, emotion string, outcome string")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                encoded = batch.dictionary_encode(null_encoding="encode")
                texts = encoded.dictionary.to_pylist()
                results = map_fn(
                    lambda text: _score_text(text, scorer, on_error), texts
                )
                yield pa.array(list(results), _RESULT_TYPE).take(encoded.indices)

    # Mark the UDF nondeterministic, or Catalyst may duplicate it and repeat paid calls.
    scored_df = messages.withColumn("_score", score.asNondeterministic()("content"))
    fields = {name: col(f"_score.{name}") for name in _RESULT_TYPE.names}
    return scored_df.withColumns(fields).drop("_score")


@dataclass(frozen=True)
class TextScorer:
    """Wraps ``score_messages`` for paid scorers, making one call per distinct text in a batch.

    Calls are distributed evenly across the cluster's cores, with a combined rate limit of
    ``calls_per_second``. The messages are read more than once, so they should be cached.
    """

    scorer: Scorer
    on_error: Literal["flag", "raise"] = "flag"
    calls_per_task: int = 1
    calls_per_second: float | None = None

    def __call__(self, messages: DataFrame) -> DataFrame:
        num_tasks = messages.sparkSession.sparkContext.defaultParallelism
        scorer = self.scorer
        if self.calls_per_second:
            scorer = _RateLimitedScorer(scorer, num_tasks / self.calls_per_second)
        text = coalesce("content", lit(""))
        texts = (
            messages.select(text.alias("content"))
            .distinct()
            .repartition(num_tasks, "content")
        )
        scores = score_messages(texts, scorer, self.on_error, self.calls_per_task)
        digest = sha2(text, 256)
        scores_by_digest = scores.withColumn("_digest", digest).drop("content")
        keyed_df = messages.withColumn("_digest", digest)
        return salted_join(
            keyed_df, scores_by_digest, ["_digest"], spread_by="message_id"
        ).drop("_digest")


class StoredScorer:
    """Reuses the latest valid score for the same text from a history instead of calling a scorer.

    Blank text scores 0 and neutral, and unmatched text gets nulls. The history is reduced once,
    to a digest and two scores per text. The messages are read more than once, so they should be
    cached.
    """

    def __init__(self, history: DataFrame) -> None:
        valid_df = _with_digest(history.filter(valid_sentiment() & valid_emotion()))
        scores = valid_df.select("_digest", "message_id", "sentiment", "emotion")
        self._answers = materialize(
            latest_per_key(scores, ["_digest"], ["message_id"]).drop("message_id")
        )

    def __call__(self, messages: DataFrame) -> DataFrame:
        keyed_df = _with_digest(messages)
        # Broadcast a small batch's digests to avoid shuffling the stored scores.
        batch_digests = broadcast_if_small(keyed_df.select("_digest").distinct())
        matched_df = self._answers.join(batch_digests, "_digest", "left_semi")
        scored_df = salted_join(
            keyed_df, matched_df, ["_digest"], spread_by="message_id", how="left"
        )
        return scored_df.withColumns(neutral_scores_if_blank()).drop("_digest")


def _with_digest(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_digest", unhex(sha2("content", 256)))


class _RateLimitedScorer:
    """Starts scorer calls at least ``seconds`` apart, across all threads of one task."""

    def __init__(self, scorer: Scorer, seconds: float) -> None:
        self._scorer, self._seconds = scorer, seconds
        self._turn = threading.Lock()
        self._next_start = 0.0

    def __reduce__(self) -> tuple:
        return type(self), (self._scorer, self._seconds)

    def __call__(self, text: str) -> tuple[float, str]:
        with self._turn:
            time.sleep(max(self._next_start - time.monotonic(), 0))
            self._next_start = time.monotonic() + self._seconds
        return self._scorer(text)
