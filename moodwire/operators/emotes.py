"""Detect emotes in messages and filter out the messages that contain them."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    size,
    substring_index,
    transform,
    xxhash64,
)

from moodwire.functions.payloads import json_strings
from moodwire.functions.text import tokens
from moodwire.plans.lookup import Lookup

Dictionary = DataFrame | Callable[[], DataFrame]

_log = logging.getLogger(__name__)


def scoped_key(name: Column | str, scope: Column | str) -> Column:
    """Build a composite lookup key from a name and scope. A null scope yields just the name.

    Tokens never contain spaces, so the space separator is unambiguous.
    """
    return concat_ws(" ", name, scope)


def _names_from_scoped_keys(keys_col: str) -> Column:
    """Extract the distinct names from an array of scoped keys."""
    return array_distinct(transform(keys_col, lambda key: substring_index(key, " ", 1)))


def filter_matchable_names(dictionary: DataFrame) -> DataFrame:
    """Keep dictionary rows whose name can match a token: non-empty and without whitespace."""
    return dictionary.filter(col("name").rlike(r"\A\S+\z"))


class EmoteMatcher:
    """Match whole message tokens against an emote dictionary, exactly and case-sensitively."""

    def __init__(self, dictionary: DataFrame, scope: str | None = None) -> None:
        """Build the lookups. Without ``scope``, every ``name`` applies to all messages.

        Otherwise ``scope`` is a column in both the dictionary and the messages, usually
        ``channel``. A name applies to messages with the same scope, or to all if its scope is null.
        """
        names = filter_matchable_names(dictionary)
        self._scope = scope
        self._names = Lookup(names, "name")
        self._scoped_names = Lookup(names, scoped_key("name", scope)) if scope else None

    def _with_listed_keys(self, messages: DataFrame, output_col: str) -> DataFrame:
        matched = self._names.attach(messages, tokens("content"), output_col)
        if not self._scope:
            return matched
        # Few tokens match a name in any scope, so run the scoped lookup only on those.
        keys = transform(
            output_col, lambda name: array(name, scoped_key(name, self._scope))
        )
        return self._scoped_names.attach(matched, flatten(keys), output_col)

    def tag(self, messages: DataFrame, output_col: str = "emotes") -> DataFrame:
        """Add an array of the distinct emotes in each message's ``content``."""
        return self._with_listed_keys(messages, output_col).withColumn(
            output_col, _names_from_scoped_keys(output_col)
        )

    def occurrences(self, messages: DataFrame) -> DataFrame:
        """Return one row per distinct emote ``name`` in each message."""
        matched = self._with_listed_keys(messages, "name")
        return matched.withColumn("name", explode(_names_from_scoped_keys("name")))

    def flag(self, messages: DataFrame, output_col: str = "has_emote") -> DataFrame:
        """Add a boolean column indicating whether each message contains an emote."""
        return self._with_listed_keys(messages, output_col).withColumn(
            output_col, size(output_col) > 0
        )

    def drop(self, messages: DataFrame) -> DataFrame:
        """Drop messages that contain an emote. Messages with null content are kept."""
        return (
            self.flag(messages, "_has_emote")
            .filter(~col("_has_emote"))
            .drop("_has_emote")
        )


class MatcherCache:
    """Cache the most recent matcher until the dictionary's content changes."""

    def __init__(self, scope: str | None = None) -> None:
        self._scope = scope
        self._checksum = self._matcher = None

    def matcher_for(self, dictionary: DataFrame) -> EmoteMatcher:
        """Return the dictionary's matcher, rebuilding it only if the checksum has changed."""
        row_hash = xxhash64(scoped_key("name", self._scope) if self._scope else "name")
        checksum = dictionary.agg(
            count("*"), F.sum(row_hash.cast("decimal(38)"))
        ).first()
        if checksum != self._checksum:
            self._checksum, self._matcher = checksum, EmoteMatcher(
                dictionary, self._scope
            )
        return self._matcher


class ReloadingMatcher:
    """Provide a matcher for a static dictionary, or for one reloaded on demand by a callable."""

    def __init__(self, dictionary: Dictionary, scope: str | None = None) -> None:
        self._load = None if isinstance(dictionary, DataFrame) else dictionary
        self._cache = MatcherCache(scope)
        if self._load:
            self._matcher = self._cache.matcher_for(self._load())
        else:
            self._matcher = EmoteMatcher(dictionary, scope)

    def current(self) -> EmoteMatcher:
        """Return the latest matcher, or the previous one if the dictionary is partially written."""
        try:
            if self._load:
                self._matcher = self._cache.matcher_for(self._load())
        except ValueError as error:
            _log.warning("keeping the last good dictionary: %s", error)
        return self._matcher


def drop_emote_messages(
    messages: DataFrame, dictionary: DataFrame, per_channel: bool = False
) -> DataFrame:
    """Drop messages that contain an emote, since a language model cannot infer their sentiment.

    With ``per_channel``, each message is matched only against its channel's emotes and global ones.
    """
    return EmoteMatcher(dictionary, "channel" if per_channel else None).drop(messages)


def parse_dictionary_files(files: DataFrame) -> DataFrame:
    """Parse each snapshot of the flat dictionary file into ``names``; null if partially written."""
    return files.select(
        "file_id", "written_at", json_strings(col("body")).alias("names")
    )


def get_latest_dictionary_names(files: DataFrame) -> DataFrame:
    """Return one row per ``name`` in the latest complete dictionary file, or no rows if none."""
    complete_files = parse_dictionary_files(files).dropna(subset=["names"])
    latest_file = complete_files.orderBy(desc("written_at"), desc("file_id")).limit(1)
    return latest_file.select(explode("names").alias("name"))
