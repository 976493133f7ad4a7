"""Base class for materialized views that are updated incrementally from a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodwire.sources.batches import Batch
from moodwire.sources.periods import Period
from moodwire.sources.summaries import SummaryTable
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run, for_each_batch


class LiveView(ABC):
    """A materialized view, opened with ``(spark, path)``. Supports one writer and many readers."""

    def follow(
        self, stream: DataFrame, config: Run, dedup_key: RecordKey | None = None
    ) -> StreamingQuery:
        """Start updating the view from a stream, deduplicating by ``dedup_key`` if given."""
        return for_each_batch(stream, self.absorb, config, dedup_key)

    def compact(self, period: Period) -> None:
        """Compact the small files of a period that the stream no longer writes to."""
        for table in vars(self).values():
            if isinstance(table, SummaryTable):
                table.compact(period)

    @abstractmethod
    def absorb(self, df: DataFrame, batch: Batch) -> None:
        """Merge one micro-batch into the view. Must be idempotent on replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""
