"""Configuring and starting micro-batch streaming jobs."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.clock import to_interval_string
from moodwire.session import scoped_settings
from moodwire.sources.batches import Batch
from moodwire.sources.files import SharedPath
from moodwire.streaming.redeliveries import RecordKey, deduplicate_batch

BatchHandler = Callable[[DataFrame, Batch], object]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming job.

    If ``every`` is set, the job triggers a batch at that interval until stopped. Otherwise, it
    processes all available data and terminates.
    """

    checkpoint: str
    every: timedelta | None = None


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    config: Run,
    dedup_key: RecordKey | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch. A failed batch is replayed on restart.

    If ``dedup_key`` is given, the handler receives only the first delivery of each record.
    """
    spark = stream.sparkSession
    query_id: Future[str] = Future()
    aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
    may_be_replay = SharedPath(spark, f"{config.checkpoint}/state").exists()

    def run_batch(df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        batch, start_time = Batch(query_id.result(), batch_id), time.monotonic()
        if may_be_replay:
            # Sinks skip batches they have already written, but a stateful stream only commits its
            # state if the batch is evaluated.
            df.write.save(format="noop", mode="append")
            may_be_replay = False
        # Stateful streams disable AQE, but the handler's joins rely on it to handle skew.
        with scoped_settings(df.sparkSession, aqe_settings):
            if dedup_key:
                df = deduplicate_batch(
                    df, dedup_key, f"{config.checkpoint}/delivered", batch
                )
            handler(df, batch)
        _log.info("batch %d done in %.1f s", batch_id, time.monotonic() - start_time)

    trigger = (
        {"processingTime": to_interval_string(config.every)}
        if config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=config.checkpoint)
    query_id.set_result(query.id)
    return query
