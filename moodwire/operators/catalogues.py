"""Build a per-channel emote dictionary from raw provider API responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, get, posexplode, size, when

from moodwire.functions.payloads import parse_list
from moodwire.plans.costly import with_column_once
from moodwire.plans.groups import latest_per_key

LOOKUP = "lookup"
CHANNEL = "channel"
GLOBAL = "global"
THIRD_PARTY = "third_party"
CATALOGUE_PROVIDERS = (CHANNEL, GLOBAL, THIRD_PARTY)

FETCH_ORDER = ("fetched_at", "response_id")

_ENTRY_SCHEMA = "struct<id: string, name: string>"


def with_entries(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``entries`` (emotes or users).

    ``entries`` is null unless the response has status 200 and contains an entry list.
    """
    entries = when(
        col("provider") == THIRD_PARTY,
        parse_list(col("body"), "emote_set.emotes", _ENTRY_SCHEMA),
    ).otherwise(parse_list(col("body"), "data", _ENTRY_SCHEMA))
    parsed = with_column_once(responses, "entries", when(col("status") == 200, entries))
    return parsed.drop("body")


def _parse_catalogues(responses: DataFrame) -> DataFrame:
    catalogues = responses.filter(col("provider").isin(*CATALOGUE_PROVIDERS))
    return with_entries(catalogues).dropna(subset=["entries"])


def get_valid_catalogues(responses: DataFrame) -> DataFrame:
    """Return valid catalogues, including empty ones, with their distinct non-empty ``names``."""
    names = array_distinct(F.filter("entries.name", lambda name: name != ""))
    valid_catalogues = _parse_catalogues(responses)
    return valid_catalogues.select(
        "channel", "provider", *FETCH_ORDER, names.alias("names")
    )


def extract_catalogue_emotes(responses: DataFrame) -> DataFrame:
    """Explode valid catalogues into one row per named entry, with its ``position`` in the list."""
    return (
        _parse_catalogues(responses)
        .select("*", posexplode("entries").alias("position", "entry"))
        .filter(col("entry.name") != "")
        .select(
            "response_id",
            "position",
            "channel",
            "provider",
            col("entry.id").alias("emote_id"),
            "entry.name",
        )
    )


def extract_platform_emotes(responses: DataFrame) -> DataFrame:
    """Extract emotes from the platform's own channel and global catalogues."""
    return extract_catalogue_emotes(
        responses.filter(col("provider").isin(CHANNEL, GLOBAL))
    )


def extract_third_party_emotes(responses: DataFrame) -> DataFrame:
    """Extract emotes from the third-party catalogues."""
    return extract_catalogue_emotes(responses.filter(col("provider") == THIRD_PARTY))


def build_emote_dictionary(*catalogues: DataFrame) -> DataFrame:
    """Deduplicate emotes by channel and name, keeping the alphabetically first provider."""
    entries = (
        catalogue.select("channel", "name", "provider") for catalogue in catalogues
    )
    emotes = reduce(DataFrame.unionByName, entries).filter(col("name") != "")
    return emotes.groupBy("channel", "name").agg(F.min("provider").alias("provider"))


def resolve_channel_ids(channels: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each channel's platform id from its latest lookup, reporting errors in ``status``."""
    lookups = latest_per_key(
        responses.filter(col("provider") == LOOKUP), ["channel"], FETCH_ORDER
    )
    channel_id = get("entries", 0)["id"]
    status = (
        when(channel_id.isNotNull(), "ok")
        .when(size("entries") == 0, "not_found")
        .when(col("status") == 401, "auth_error")
        .otherwise("api_error")
    )
    return (
        channels.select("channel")
        .dropna()
        .distinct()
        .join(with_entries(lookups), "channel", "left")
        .select("channel", channel_id.alias("channel_id"), status.alias("status"))
    )
