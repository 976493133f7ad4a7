"""Jobs that correct the stored message history. Only affected files are rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when
from pyspark.sql.types import StructType

from moodwire.functions.clock import utc_day
from moodwire.functions.scores import mean_sentiment, sum_columns
from moodwire.operators.emotes import EmoteMatcher
from moodwire.operators.records import encode_records
from moodwire.operators.replies import (
    SCORE_ORDER,
    validate_packed_scores,
    get_latest_valid_replies,
    get_latest_valid_scores,
    filter_replies_for_messages,
)
from moodwire.plans.lineage import cached, materialize
from moodwire.sources.batches import Batch
from moodwire.sources.messages import MessageTable
from moodwire.sources.partitioned import FILE_COLUMN
from moodwire.sources.releases import release
from moodwire.sources.topics import Topic

TARGET_FILE_BYTES = 128 << 20


def rescore_history(
    table: MessageTable, packed_scores: DataFrame, quarantine_path: str
) -> None:
    """Update each stored message with its latest valid score from a newer scorer.

    Rescored rows store their ``score_id`` and ``scored_at``, so older scores never overwrite newer
    ones. Invalid scores and scores for unknown messages are published to ``quarantine_path``.
    """
    table.ensure(StructType.fromDDL("score_id bigint, scored_at timestamp"))
    messages = table.read(located=True)
    problem = when(~col("valid"), "invalid").when(
        isnull("timestamp"), "unknown_message"
    )
    validated_scores = validate_packed_scores(packed_scores).join(
        messages.select("message_id", "timestamp"), "message_id", "left"
    )
    flagged_scores = validated_scores.select(
        *packed_scores.columns, problem.alias("problem")
    )
    release(flagged_scores.dropna(subset=["problem"]), quarantine_path)

    score_columns = [*SCORE_ORDER, "sentiment", "emotion"]
    rescored = (
        messages.withColumn("applied", struct(*SCORE_ORDER))
        .drop(*score_columns)
        .join(get_latest_valid_scores(packed_scores), "message_id")
        .filter(isnull("applied.score_id") | (struct(*SCORE_ORDER) > col("applied")))
        .drop("applied")
    )
    with cached(rescored):
        table.upsert(rescored)


def apply_late_replies(table: MessageTable, responses: DataFrame, topic: Topic) -> None:
    """Backfill scores for ``unscored`` messages from valid late-arriving replies.

    Updates are published as corrections, which consumers apply without double-counting messages.
    Publishing precedes the upsert, so a failure in between causes redelivery instead of data loss.
    """
    unscored = table.read(located=True).filter("unscored").drop("sentiment", "emotion")
    replies = get_latest_valid_replies(filter_replies_for_messages(unscored, responses))
    scored = materialize(
        unscored.join(replies, "message_id").withColumn("unscored", lit(False))
    )
    if not scored.isEmpty():
        topic.publish(encode_records(scored, corrections=True), Batch.one_off())
        table.upsert(scored)


def purge_emote_messages(table: MessageTable, dictionary: DataFrame) -> DataFrame:
    """Delete stored messages that contain an emote and return daily post-purge statistics."""
    matcher = EmoteMatcher(dictionary, "channel")
    has_emote = col("has_emote")
    sentiment = when(~has_emote, col("sentiment"))
    file_stats = materialize(
        matcher.flag(table.read(located=True))
        .groupBy("channel", utc_day("timestamp").alias("day"), FILE_COLUMN)
        .agg(
            count_if(has_emote).alias("removed"),
            count_if(~has_emote).alias("remaining"),
            count(sentiment).alias("scored"),
            F.sum(sentiment).alias("sentiment_sum"),
        )
    )
    affected_files = file_stats.filter("removed > 0").select(FILE_COLUMN).distinct()
    if files := [file for (file,) in affected_files.collect()]:
        table.write(matcher.drop(table.read(files)), replacing=files)
    return (
        file_stats.groupBy("channel", "day")
        .agg(*sum_columns("removed", "remaining", "scored", "sentiment_sum"))
        .select(
            "channel",
            "day",
            "removed",
            "remaining",
            mean_sentiment().alias("avg_sentiment"),
        )
    )


def republish_missing(history: DataFrame, published: DataFrame, topic: Topic) -> None:
    """Publish stored messages whose ``message_id`` is missing from ``published``."""
    missing = history.join(
        published.select("message_id").distinct(), "message_id", "left_anti"
    )
    topic.publish(encode_records(missing), Batch.one_off())


def compact_history(table: MessageTable) -> None:
    """Compact each day partition into files of about ``TARGET_FILE_BYTES``, split by ID range.

    A partition is rewritten only if that at least halves its file count, so a few late rows do not
    trigger a large rewrite. The latest partition is skipped, as a running stream still writes to it.
    """
    for partition in table.partitions()[:-1]:
        files = table.files([partition])
        target_file_count = table.size(partition) // TARGET_FILE_BYTES + 1
        if len(files) >= 2 * target_file_count:
            repartitioned = table.read(files).repartitionByRange(
                target_file_count, "message_id"
            )
            table.write(repartitioned, replacing=files)
