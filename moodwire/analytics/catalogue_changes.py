"""Emote catalogue change history and point-in-time emote filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lead,
    lit,
    posexplode,
    size,
    struct,
    transform,
    zeroifnull,
)

from moodwire.functions.text import tokens
from moodwire.operators.catalogues import (
    CHANNEL,
    FETCH_ORDER,
    THIRD_PARTY,
    extract_third_party_emotes,
    get_valid_catalogues,
)
from moodwire.operators.records import decode_distinct_messages
from moodwire.plans.graphs import connected_components
from moodwire.plans.joins import broadcast_if_small, salted_join
from moodwire.plans.lineage import materialize
from moodwire.plans.ordered import with_preceding_aggregates

_CATALOGUE_KEYS = ["channel", "provider"]


def catalogue_history(responses: DataFrame) -> DataFrame:
    """Return each name's validity intervals in each channel's own and third-party catalogues."""
    channel_responses = responses.filter(col("provider").isin(CHANNEL, THIRD_PARTY))
    return _listing_intervals(materialize(get_valid_catalogues(channel_responses)))


def _listing_intervals(catalogues: DataFrame) -> DataFrame:
    """Build the intervals during which each name is listed, from valid catalogue snapshots.

    Each snapshot is diffed against the previous one as an array, so only the changes are exploded.
    """

    def to_change_events(names: Column, is_added: bool) -> Column:
        flag = lit(is_added).alias("entered")
        return transform(names, lambda name: struct(name.alias("name"), flag))

    snapshots = with_preceding_aggregates(
        catalogues,
        _CATALOGUE_KEYS,
        FETCH_ORDER,
        previous=(F.max, struct(*FETCH_ORDER, "names")),
        position=(F.sum, lit(1)),
    ).fillna({"position": 0})
    previous_names = coalesce("previous.names", array().cast("array<string>"))
    change_events = concat(
        to_change_events(array_except("names", previous_names), is_added=True),
        to_change_events(array_except(previous_names, "names"), is_added=False),
    )
    # Materialize first, because AQE cannot split a skewed key in a join with an aggregate.
    snapshot_counts = materialize(catalogues.groupBy(*_CATALOGUE_KEYS).count())
    name_window = Window.partitionBy(*_CATALOGUE_KEYS, "name").orderBy("position")
    return (
        snapshots.select(
            *_CATALOGUE_KEYS, *FETCH_ORDER, "position", inline(change_events)
        )
        .withColumn("exit", lead(struct("fetched_at", "position")).over(name_window))
        .filter("entered")
        .join(snapshot_counts, _CATALOGUE_KEYS)
        .select(
            *_CATALOGUE_KEYS,
            "name",
            col("response_id").alias("first_response_id"),
            col("fetched_at").alias("valid_from"),
            col("exit.fetched_at").alias("valid_to"),
            (coalesce("exit.position", "count") - col("position")).alias("responses"),
        )
    )


def flag_emotes_as_of(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Flag emotes in each record using its channel's catalogues as of the record timestamp.

    Adds the number of active ``catalogues``, the number of ``emote_tokens`` and a ``kept`` flag.
    Tokens are joined to their name's validity intervals, so the matching cost is independent of
    catalogue size.
    """
    catalogues = materialize(get_valid_catalogues(responses))
    ts = col("timestamp")
    intervals = _listing_intervals(catalogues).select(
        "channel", "name", "valid_from", "valid_to"
    )
    first_fetches = catalogues.groupBy(*_CATALOGUE_KEYS).agg(
        F.min("fetched_at").alias("first")
    )
    first_fetches = first_fetches.groupBy("channel").agg(
        collect_list("first").alias("firsts")
    )
    messages = decode_distinct_messages(
        records, "key", "value", "timestamp", "channel", "content"
    )
    emote_counts = (
        messages.select("*", posexplode(tokens("content")).alias("position", "name"))
        .join(broadcast_if_small(materialize(intervals)), ["channel", "name"])
        .filter((ts >= col("valid_from")) & ~(ts >= col("valid_to")).eqNullSafe(True))
        .groupBy("message_id")
        .agg(size(collect_set("position")).alias("emote_tokens"))
    )
    active_count = size(
        F.filter(coalesce("firsts", array()), lambda fetch_ts: fetch_ts <= ts)
    )
    return (
        messages.join(emote_counts, "message_id", "left")
        .join(broadcast_if_small(materialize(first_fetches)), "channel", "left")
        .withColumns(
            {"catalogues": active_count, "emote_tokens": zeroifnull("emote_tokens")}
        )
        .select("message_id", "key", "value", "timestamp", "catalogues", "emote_tokens")
        .withColumn("kept", col("emote_tokens") == 0)
    )


def group_emote_aliases(responses: DataFrame) -> DataFrame:
    """Group third-party emote names that are directly or transitively linked by a shared image."""
    entries = extract_third_party_emotes(responses).filter(col("emote_id") != "")
    aliases = materialize(entries.select("emote_id", "name").distinct())
    # Link each name to its image's minimum name to connect them without generating all pairs.
    images = aliases.groupBy("emote_id").agg(F.min("name").alias("first_name"))
    edges = materialize(salted_join(aliases, images, ["emote_id"], spread_by="name"))
    components = connected_components(edges.select("name", "first_name").toDF("a", "b"))
    members = (
        edges.groupBy("name")
        .agg(count_if(col("name") == col("first_name")).alias("images"))
        .join(components.toDF("name", "family"), "name", "left")
        .withColumn("family", coalesce("family", "name"))
    )
    families = members.groupBy("family").agg(
        count("*").alias("family_names"), F.sum("images").alias("family_images")
    )
    return salted_join(members, families, ["family"], spread_by="name").select(
        "name", "family", "family_names", "family_images"
    )
