"""Time ranges for partition pruning and filtering of table reads."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from moodwire.functions.clock import DAY, HOUR, micros, slot

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """An inclusive time range in epoch microseconds, open-ended if ``last`` is None."""

    first: int
    last: int | None = None

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "Period":
        """Create a period from two timezone-aware datetimes."""
        return cls(micros(start - _EPOCH), micros(end - _EPOCH))

    @classmethod
    def before(cls, end: datetime, duration: timedelta) -> "Period":
        """Create a period of length ``duration`` up to ``end``, exclusive."""
        return cls(micros(end - duration - _EPOCH), micros(end - _EPOCH) - 1)

    @classmethod
    def from_day_of(cls, timestamp: datetime) -> "Period":
        """Create an open-ended period from the start of the UTC day containing ``timestamp``."""
        return cls(micros((timestamp - _EPOCH) // DAY * DAY))

    @classmethod
    def of(
        cls, df: DataFrame, time_column: Column | str, margin: timedelta = timedelta()
    ) -> "Period":
        """Return the min-to-max range of ``time_column``, padded by ``margin`` at both ends."""
        start, end = df.agg(
            unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
        ).first()
        return cls((start or 0) - micros(margin), (end or 0) + micros(margin))

    def onwards(self) -> "Period":
        """Return an open-ended period with the same start."""
        return Period(self.first)

    def reaching_back(self, lookback: timedelta) -> "Period":
        """Return this period with its start moved back by ``lookback``."""
        return Period(self.first - micros(lookback), self.last)

    def is_within(self, max_duration: timedelta) -> bool:
        """Return whether the period ends at most ``max_duration`` after it starts."""
        return self.last is not None and self.last - self.first <= micros(max_duration)

    def slot_starts(self, width: timedelta) -> list[datetime]:
        """Return the start of each overlapping epoch-aligned slot. The period must be bounded."""
        slot_indices = range(
            self.first // micros(width), self.last // micros(width) + 1
        )
        return [_EPOCH + index * width for index in slot_indices]

    def overlaps(self, partition_value: str) -> bool:
        """Return whether the period overlaps a UTC day or hour, e.g. 2024-03-01 or 2024-03-01T05."""
        start = micros(
            datetime.fromisoformat(partition_value).replace(tzinfo=UTC) - _EPOCH
        )
        end = start + micros(HOUR if "T" in partition_value else DAY)
        return self.first < end and (self.last is None or start <= self.last)

    def contains(self, column: str) -> Column:
        """Build a range predicate on ``column`` that can be pushed down to Parquet scans."""
        lower_bound_filter = col(column) >= timestamp_micros(lit(self.first))
        if self.last is None:
            return lower_bound_filter
        return lower_bound_filter & (col(column) <= timestamp_micros(lit(self.last)))


def get_day_starts(df: DataFrame, time_column: Column | str) -> list[datetime]:
    """Return the start of each distinct UTC day in ``time_column``, in ascending order."""
    days = df.select(slot(time_column, DAY).alias("day")).dropna().distinct().collect()
    return sorted(_EPOCH + day * DAY for (day,) in days)
