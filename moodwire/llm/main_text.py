"""Extract the main text of web pages by finding the maximum-scoring token subsequence.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation", 2009. Labelled pages are used to estimate the probability p that each kind of token
is part of the content. A word scores p (positive) and a tag scores log p (negative). A single
linear scan then finds the contiguous span with the highest total.

Training is weakly supervised: labels come from the pages that have article markup. The markup is
not a feature, so all pages share the same learned probabilities. When present, it shifts each
probability towards 1 or 0 by a bounded amount, which enough words or tags can outweigh.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from moodwire.llm.columns import to_valid_utf8
from moodwire.llm.html_tokens import Token, tokenize
from moodwire.llm.tasks import Batches, iter_rows, map_batches, map_values

Feature = tuple[bool, str]

TRAINING_PAGES = 20_000

# Prior probability of being content, for a tag and a word respectively.
_PRIORS = (0.05, 0.9)
# Assumed probability that article markup labels a token correctly.
_ARTICLE_MARKUP_CONFIDENCE = 0.95
# Tags used within prose. Unlike layout tags, their prior carries almost no penalty.
_PROSE_TAGS = frozenset(
    "abbr b blockquote cite code em h1 h2 h3 h4 h5 h6 i mark p pre q s small strong sub sup "
    "u".split()
)
_PROSE_TAG_PRIOR = 0.9
_LINK_WORD_PRIOR = 0.1
_PRIOR_TOKENS = 10
_FEATURE_COUNT_SCHEMA = pa.schema(
    {
        "is_word": pa.bool_(),
        "kind": pa.string(),
        "in_content": pa.int64(),
        "seen": pa.int64(),
    }
)


class TokenWeights:
    """Token scoring model based on the content and total counts of each ``(is_word, kind)``."""

    def __init__(self, counts: Mapping[Feature, tuple[int, int]]) -> None:
        self._counts = dict(counts)

    def score(self, token: Token) -> float:
        """Return a positive score for words, a negative score for tags and zero for whitespace."""
        is_word, kind = feature = _token_feature(token)
        prior = _PRIORS[is_word]
        if kind in (("a",) if is_word else _PROSE_TAGS):
            prior = _LINK_WORD_PRIOR if is_word else _PROSE_TAG_PRIOR
        content_count, total_count = self._counts.get(feature, (0, 0))
        probability = (content_count + _PRIOR_TOKENS * prior) / (
            total_count + _PRIOR_TOKENS
        )
        if token.zone != "unmarked":
            probability += _ARTICLE_MARKUP_CONFIDENCE * (
                (token.zone == "inside") - probability
            )
        return token.words * probability if is_word else math.log(probability)


def learn_weights(
    pages: DataFrame, training_pages: int = TRAINING_PAGES
) -> TokenWeights:
    """Fit token weights on a hash-based sample of about ``training_pages`` distinct pages.

    Pages without article markup are ignored. If no page has any, the weights equal their priors.
    """
    num_buckets = -(-pages.count() // training_pages) or 1
    sample_df = pages.select(to_valid_utf8("html").alias("html")).filter(
        xxhash64("html") % num_buckets == 0
    )
    counts_df = map_batches(
        sample_df.distinct(), _count_features, _FEATURE_COUNT_SCHEMA
    )
    totals_df = counts_df.groupBy("is_word", "kind").sum()
    return TokenWeights({row[:2]: row[2:] for row in totals_df.collect()})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace ``text`` with the main text of ``html``, or an empty string if it has none.

    Whitespace within a block is collapsed to one space, and blocks are separated by a blank line.
    Null pages are treated as empty. Pages may be of any length, truncated or incorrectly nested.
    If spans tie, the first is used. Preserves all rows, including duplicates, with no shuffle.
    """
    spark = pages.sparkSession
    html = to_valid_utf8("html")
    text = map_values(spark, lambda page: main_text(page, weights), pa.string(), html)
    return pages.withColumn("text", text)


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring span."""
    tokens = tokenize(html)
    start, stop = max_sum_subarray(map(weights.score, tokens))
    while 0 < start < stop and not tokens[start - 1].breaks_block:
        start -= 1
    while start < stop < len(tokens) and not tokens[stop].breaks_block:
        stop += 1
    runs = groupby(tokens[start:stop], lambda token: token.breaks_block)
    blocks = (
        " ".join("".join(token.text or "" for token in run).split()) for _, run in runs
    )
    return "\n\n".join(filter(None, blocks))


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return ``(start, stop)`` of the maximum-sum subarray, or ``(0, 0)`` if no sum is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    current_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, stop
        elif current_sum > best_sum:
            best_sum, best_span = current_sum, (start, stop)
    return best_span


def _token_feature(token: Token) -> Feature:
    return token.text is not None, token.kind


def _label_tokens(tokens: Sequence[Token]) -> Iterator[tuple[Feature, int, bool]]:
    """Yield ``(feature, weight, label)`` for each token of a page with article markup.

    ``article`` and ``main`` tags are counted as ``div``, which delimits content on other pages.
    """
    for token in tokens:
        if token.zone != "unmarked":
            is_word, kind = _token_feature(token)
            is_article = kind in ("article", "main")
            in_content = token.zone == "inside" and (is_word or not is_article)
            yield (is_word, "div" if is_article else kind), (
                token.words if is_word else 1
            ), in_content


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    content_counts, totals = Counter(), Counter()
    for page in iter_rows(batches):
        for feature, weight, label in _label_tokens(tokenize(page["html"])):
            content_counts[feature] += weight * label
            totals[feature] += weight
    rows = [
        dict(zip(_FEATURE_COUNT_SCHEMA.names, (*key, content_counts[key], totals[key])))
        for key in totals
    ]
    yield pa.RecordBatch.from_pylist(rows, _FEATURE_COUNT_SCHEMA)
