"""Job that rebuilds the emote dictionary for all watched channels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, isnull, lit, when

from moodwire.operators import catalogues
from moodwire.plans.groups import latest_per_key
from moodwire.plans.lineage import cached
from moodwire.sources.dictionary import write_emote_dictionary


def refresh_dictionary(
    channels: DataFrame, responses: DataFrame, path: str, as_of: datetime | None = None
) -> str:
    """Publish a dictionary built from each channel's latest responses and return its directory.

    Failed requests never fall back to older responses. A channel with an unknown ID gets only its
    global catalogue. Skipped catalogues are listed in the release's ``problems``. If ``as_of`` is
    set, only responses fetched before it are used, and the release is effective from that time.
    """
    if as_of:
        responses = responses.filter(col("fetched_at") < as_of)
    with cached(_latest_catalogues(channels, responses)) as channel_catalogues:
        entries = channel_catalogues.filter(isnull("problem")).withColumn(
            "name", explode("entries.name")
        )
        channel_ids = channel_catalogues.filter(
            col("provider") == catalogues.GLOBAL
        ).select("channel", "channel_id")
        dictionary = catalogues.build_emote_dictionary(entries).join(
            channel_ids, "channel"
        )
        problems = channel_catalogues.dropna(subset=["problem"]).select(
            "channel", "provider", "problem"
        )
        return write_emote_dictionary(dictionary, path, problems, as_of)


def _latest_catalogues(channels: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per channel and provider, with the latest ``entries`` or a ``problem``."""
    channel_providers = (
        catalogues.resolve_channel_ids(channels, responses)
        .withColumnRenamed("status", "lookup")
        .withColumn("provider", explode(lit(list(catalogues.CATALOGUE_PROVIDERS))))
    )
    catalogue_responses = responses.filter(
        col("provider").isin(*catalogues.CATALOGUE_PROVIDERS)
    )
    channel_responses = catalogue_responses.join(channels, "channel", "left_semi")
    latest_responses = latest_per_key(
        channel_responses, ["channel", "provider"], catalogues.FETCH_ORDER
    )
    is_missing_id = (col("provider") != catalogues.GLOBAL) & isnull("channel_id")
    problem = (
        when(is_missing_id, concat(lit("lookup_"), "lookup"))
        .when(isnull("response_id"), "never_fetched")
        .when(~col("status").eqNullSafe(200), "call_failed")
        .when(isnull("entries"), "no_readable_list")
    )
    channel_catalogues = channel_providers.join(
        catalogues.with_entries(latest_responses), ["channel", "provider"], "left"
    )
    return channel_catalogues.select(
        "channel", "channel_id", "provider", "entries", problem.alias("problem")
    )
