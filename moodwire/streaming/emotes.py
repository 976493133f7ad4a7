"""Live views of trending emotes and the emote dictionary."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.clock import MINUTE, bucket_start
from moodwire.functions.scores import sum_columns
from moodwire.operators.catalogues import FETCH_ORDER, GLOBAL, get_valid_catalogues
from moodwire.operators.emotes import EmoteMatcher
from moodwire.operators.records import decode_records
from moodwire.plans.costly import ensure_min_partitions
from moodwire.plans.groups import latest_per_key, top_k
from moodwire.plans.lineage import cached
from moodwire.sources.batches import Batch
from moodwire.sources.dictionary import open_dictionary_table
from moodwire.sources.summaries import KeyedTable, SummaryTable
from moodwire.streaming.live_view import LiveView
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run

_WINDOW_KEY = ["channel", "window_start"]
_ENTRY_KEY = ["channel", "provider", "name"]


class TrendingEmotes(LiveView):
    """The ``top_n`` emotes in raw records per channel and window, ranked by message count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dictionary: DataFrame,
        window_size: timedelta = 15 * MINUTE,
        top_n: int = 3,
    ) -> None:
        self._dictionary = dictionary
        self._width = window_size
        self._top = top_n
        self._counts = SummaryTable(
            spark,
            f"{path}/counts",
            "channel string, window_start timestamp, name string, messages bigint",
            fold=lambda df: df.groupBy(*_WINDOW_KEY, "name").agg(
                *sum_columns("messages")
            ),
            time_column="window_start",
        )
        self._leaders = KeyedTable(
            spark,
            f"{path}/leaders",
            "channel string, window_start timestamp, place int, name string, messages bigint",
            keys=[*_WINDOW_KEY, "place"],
            time_column="window_start",
        )

    @cached_property
    def _matcher(self) -> EmoteMatcher:
        return EmoteMatcher(self._dictionary, "channel")

    def absorb(self, df: DataFrame, batch: Batch) -> None:
        messages = decode_records(df, ["channel", "content"]).dropna(subset=["channel"])
        counts = (
            self._matcher.occurrences(messages)
            .withColumn("window_start", bucket_start("timestamp", self._width))
            .groupBy(*_WINDOW_KEY, "name")
            .agg(count("*").alias("messages"))
        )
        with cached(counts):
            self._counts.upsert(counts, batch)
            updated = self._counts.read_at(
                counts.select("window_start"), counts.select(*_WINDOW_KEY)
            )
            top_emotes = top_k(
                updated, _WINDOW_KEY, [desc("messages"), "name"], self._top
            )
            self._leaders.upsert(top_emotes, batch)

    def read(self) -> DataFrame:
        return self._leaders.read()


def _with_catalogue_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key, since the global catalogue has a null channel."""
    return df.withColumn("catalogue", struct("channel", "provider"))


def _get_latest_catalogues(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per catalogue. Global responses share a null channel."""
    channel = when(col("provider") != GLOBAL, col("channel"))
    valid_df = _with_catalogue_key(
        get_valid_catalogues(responses).withColumn("channel", channel)
    )
    return latest_per_key(valid_df, ["catalogue"], FETCH_ORDER)


class LiveDictionary(LiveView):
    """The ``deployed`` dictionary, with each catalogue replaced by its latest valid response.

    Failed downloads are ignored. A replaced catalogue also stores a sentinel row with a null name,
    so that even an empty catalogue records its response and is not overwritten by an older one.
    """

    def __init__(self, spark: SparkSession, path: str, deployed: DataFrame) -> None:
        self._deployed = (
            deployed.filter(col("name") != "").select(*_ENTRY_KEY).distinct()
        )
        self._names = open_dictionary_table(spark, path)

    def absorb(self, df: DataFrame, batch: Batch) -> None:
        known = _with_catalogue_key(self._deployed).select(
            "catalogue", "name", lit(1).alias("known")
        )
        entries = (
            _get_latest_catalogues(ensure_min_partitions(df))
            .withColumn("name", explode(concat("names", array(lit(None)))))
            .join(known, ["catalogue", "name"], "left")
            .withColumn("added", isnull("known"))
        )
        # Write each catalogue to a single file so that readers never see a partial update.
        self._names.upsert(entries.repartition("catalogue"), batch)

    def follow(
        self, stream: DataFrame, config: Run, dedup_key: RecordKey | None = None
    ) -> StreamingQuery:
        default_columns = {
            "response_id": lit(None).cast("long"),
            "fetched_at": lit(None).cast("timestamp"),
            "added": lit(False),
        }
        self._names.upsert(
            self._deployed.withColumns(default_columns), Batch("deployed", 0)
        )
        return super().follow(stream, config, dedup_key)

    def read(self) -> DataFrame:
        return self._names.read().dropna(subset=["name"]).drop("fetched_at")
