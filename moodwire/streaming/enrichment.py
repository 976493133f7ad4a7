"""Streaming chat scoring using landed model replies, a custom scorer or the lexicon."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from moodwire.functions.clock import MINUTE
from moodwire.operators.emotes import Dictionary, ReloadingMatcher
from moodwire.operators.ingest import keep_post_requests, requests_to_records
from moodwire.operators.records import decode_records
from moodwire.operators.replies import filter_replies_for_messages, score_with_replies
from moodwire.plans.costly import ensure_min_partitions
from moodwire.plans.lineage import cached
from moodwire.schemas import MESSAGE, STORED_MESSAGE, TABLES
from moodwire.sources.batches import Batch, read_previous_batch, write_batch
from moodwire.sources.landed import read_files
from moodwire.sources.messages import ensure_message_table
from moodwire.sources.periods import Period
from moodwire.sources.topics import Topic
from moodwire.streaming.emote_filter import VersionedFilter
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run, for_each_batch
from moodwire.streaming.sinks import write_scored_batch

AddScores = Callable[[DataFrame], DataFrame]

REPLY_TIMEOUT = 2 * MINUTE

_ENRICHED_MESSAGE = StructType(
    [*STORED_MESSAGE, StructField("unscored", BooleanType())]
)
_VERSIONED_MESSAGE = StructType(
    [*_ENRICHED_MESSAGE, StructField("file_id", LongType())]
)
_RECORD_COLUMNS = ("message_id", "value", "timestamp")


def _to_stored_messages(scored: DataFrame, *extra_cols: str) -> DataFrame:
    return scored.select(
        *STORED_MESSAGE.names, isnull("emotion").alias("unscored"), *extra_cols
    )


def _decode_accepted_requests(requests: DataFrame) -> DataFrame:
    records = requests_to_records(keep_post_requests(ensure_min_partitions(requests)))
    return decode_records(records, MESSAGE.names).drop("value")


def enrich_with_replies(
    records: DataFrame,
    responses_path: str,
    table_path: str,
    topic: Topic,
    config: Run,
    patience: timedelta = REPLY_TIMEOUT,
) -> StreamingQuery:
    """Enrich messages with the model replies that land at ``responses_path``.

    A message is buffered until a valid reply arrives. If the ``patience`` timeout expires first,
    the next batch stores it as ``unscored``, for ``jobs.history.apply_late_replies`` to correct.
    """
    spark = records.sparkSession
    pending_path = f"{config.checkpoint}/waiting"
    table = ensure_message_table(spark, table_path, _ENRICHED_MESSAGE)

    def read_responses(streaming: bool = False) -> DataFrame:
        return read_files(
            spark, responses_path, TABLES["model_responses"], streaming=streaming
        )

    def enrich_batch(df: DataFrame, batch: Batch) -> None:
        now = datetime.now(UTC)
        incoming = df.withColumn("held_since", lit(now))
        buffered = read_previous_batch(spark, pending_path, batch, incoming.schema)
        with cached(incoming.union(buffered)) as pending:
            scored = score_with_replies(
                decode_records(pending),
                filter_replies_for_messages(pending, read_responses()),
            )
            ready = scored.filter(
                isnotnull("emotion") | (col("held_since") <= now - patience)
            )
            stored = write_scored_batch(_to_stored_messages(ready), table, topic, batch)
            if patience:
                write_batch(
                    pending.join(stored, "message_id", "left_anti"), pending_path, batch
                )

    # Replies add no rows to the stream. They are included so that their arrival triggers a batch.
    reply_trigger = (
        read_responses(streaming=True).select("message_id").filter(lit(False))
    )
    stream = records.select(*_RECORD_COLUMNS).unionByName(
        reply_trigger, allowMissingColumns=True
    )
    return for_each_batch(stream, enrich_batch, config, RecordKey())


def enrich_with_scorer(
    records: DataFrame,
    add_scores: AddScores,
    table_path: str,
    topic: Topic,
    config: Run,
) -> StreamingQuery:
    """Score each record once, e.g. with a ``TextScorer``. Flag missing scores as ``unscored``."""
    table = ensure_message_table(records.sparkSession, table_path, _ENRICHED_MESSAGE)

    def enrich_batch(df: DataFrame, batch: Batch) -> None:
        with cached(decode_records(df).drop("value")) as messages:
            write_scored_batch(
                _to_stored_messages(add_scores(messages)), table, topic, batch
            )

    return for_each_batch(
        records.select(*_RECORD_COLUMNS), enrich_batch, config, RecordKey()
    )


def run_pipeline(
    requests: DataFrame,
    dictionary: Dictionary,
    add_scores: AddScores,
    table_path: str,
    topic: Topic,
    config: Run,
) -> StreamingQuery:
    """Run the full pipeline as one job: POST filter, emote filter, scoring and both sinks.

    ``dictionary`` may be a loader function, in which case each batch uses the latest version.
    ``add_scores`` adds ``sentiment`` and ``emotion``; pass a ``LexiconScorer``, a ``TextScorer``
    or a ``StoredScorer``.
    """
    table = ensure_message_table(requests.sparkSession, table_path, _ENRICHED_MESSAGE)
    matcher = ReloadingMatcher(dictionary)

    def process_batch(df: DataFrame, batch: Batch) -> None:
        with cached(matcher.current().drop(_decode_accepted_requests(df))) as filtered:
            write_scored_batch(
                _to_stored_messages(add_scores(filtered)), table, topic, batch
            )

    return for_each_batch(requests, process_batch, config)


def run_versioned_pipeline(
    requests: DataFrame,
    load_files: Callable[[], DataFrame],
    add_scores: AddScores,
    table_path: str,
    topic: Topic,
    config: Run,
) -> StreamingQuery:
    """Like ``run_pipeline``, but filter each request with the dictionary as of its arrival time.

    A backlog is therefore filtered as it would have been live. The ``file_id`` column records the
    dictionary version used.
    """
    table = ensure_message_table(requests.sparkSession, table_path, _VERSIONED_MESSAGE)
    emote_filter = VersionedFilter(load_files, f"{config.checkpoint}/dictionary")

    def process_batch(df: DataFrame, batch: Batch) -> None:
        period = Period.of(df, "received_at")
        with cached(
            emote_filter.drop(_decode_accepted_requests(df), period, batch)
        ) as filtered:
            write_scored_batch(
                _to_stored_messages(add_scores(filtered), "file_id"),
                table,
                topic,
                batch,
            )

    return for_each_batch(requests, process_batch, config)
