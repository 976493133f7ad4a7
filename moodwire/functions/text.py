"""Tokenization and normalization of chat text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    rlike,
    rtrim,
    substr,
    translate,
)

_END_PUNCTUATION = ".,!?"


def _all_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def tokens(content: Column | str) -> Column:
    """Split text on ASCII whitespace without normalizing it. Null input yields an empty array."""
    return _all_matches(content, r"\S+")


def words(content: Column | str) -> Column:
    """Extract runs of Unicode letters from lowercased text. Null input yields an empty array."""
    return _all_matches(lower(content), r"\p{L}+")


def is_blank(content: Column | str) -> Column:
    """Check whether text is null, empty or all whitespace, as defined by Python's ``str.strip``."""
    non_whitespace = lit(r"[^\p{IsWhite_Space}\x1C-\x1F]")
    return ~rlike(coalesce(content, lit("")), non_whitespace)


def addressed_name(content: Column | str) -> Column:
    """Return the lowercased name from a leading ``@name`` mention, or null if there is none."""
    mention = regexp_substr(content, lit(r"\A@[\p{L}0-9_]+"))
    return lower(substr(mention, lit(2)))


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_token(token: Column | str) -> Column:
    """Lowercase a token's ASCII letters and strip trailing sentence punctuation."""
    return rtrim(_ascii_lower(token), lit(_END_PUNCTUATION))


def loose_tokens(content: Column | str) -> Column:
    """Return the text's tokens, normalized as in ``normalize_token``, omitting empty results."""
    return _all_matches(_ascii_lower(content), rf"(?<!\S)\S*[^\s{_END_PUNCTUATION}]")
