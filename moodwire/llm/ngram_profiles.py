"""Character n-gram profiles and the out-of-place distance between them.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994. An n-gram is one to three
characters of a lowercased word padded with a space on each side. Its code points, 21 bits each,
are packed into one integer.
"""

import sys
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

UNDETERMINED = "und"

NgramCounts = tuple[np.ndarray, np.ndarray]

_CODE_POINT_BITS = 21
_BLANK = ord(" ")
_CHARS_PER_STEP = 1 << 18
_IS_LETTER = np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def count_ngrams(text: str) -> NgramCounts:
    """Return the sorted n-gram codes of a text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = _IS_LETTER[code_points]
    # Collapse each run of non-letters into a single space.
    chars = np.where(is_letter, code_points, _BLANK)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    ngram_counts = _count_chunk_ngrams(chars, 0)
    for start in range(_CHARS_PER_STEP, len(chars), _CHARS_PER_STEP):
        ngram_counts = merge_counts([ngram_counts, _count_chunk_ngrams(chars, start)])
    return ngram_counts


def _count_chunk_ngrams(chars: np.ndarray, start: int) -> NgramCounts:
    """Count the n-grams that start in one chunk. Chunking limits memory use on long texts."""
    unigrams = chars[start : start + _CHARS_PER_STEP + 2].astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = (bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:])[
        unigrams[1:-1] != _BLANK
    ]
    unigrams = unigrams[:_CHARS_PER_STEP]
    bigrams = bigrams[:_CHARS_PER_STEP]
    ngrams = np.concatenate([unigrams[unigrams != _BLANK], bigrams, trigrams])
    return np.unique(ngrams, return_counts=True)


def merge_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    """Sum one or more ``count_ngrams`` results."""
    codes, counts = map(np.concatenate, zip(*partial_counts))
    codes, inverse = np.unique(codes, return_inverse=True)
    return codes, np.bincount(inverse, counts).astype(np.int64)


class LanguageProfiles:
    """The top n-gram codes of each language, in descending order of frequency.

    A text is profiled by its top ``text_size`` n-grams. Its distance to a language is the sum of
    their rank differences, with a penalty of ``size`` for each n-gram missing from that language.
    """

    def __init__(
        self, rankings: Mapping[str, Sequence[int]], size: int, text_size: int
    ) -> None:
        self.languages = sorted(rankings)
        self._ranked = [
            np.array(rankings[language], np.int64) for language in self.languages
        ]
        self._size = size
        self._text_size = min(text_size, size)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted known codes and their rank matrix. An extra last row covers unknown codes."""
        codes = np.unique(np.concatenate(self._ranked))
        ranks = np.full((len(codes) + 1, len(self.languages)), 2 * self._size, np.int32)
        for column, ranked_codes in enumerate(self._ranked):
            ranks[np.searchsorted(codes, ranked_codes), column] = np.arange(
                len(ranked_codes)
            )
        return codes, ranks

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its similarity, from 0 (no overlap) to 1 (same ranks)."""
        codes, counts = count_ngrams(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        known_codes, ranks = self._table
        top_codes = codes[np.argsort(-counts, kind="stable")[: self._text_size]]
        rows = np.searchsorted(known_codes, top_codes)
        rows[known_codes.take(rows, mode="clip") != top_codes] = len(known_codes)
        rank_diffs = np.abs(ranks[rows] - np.arange(len(rows))[:, None])
        distances = np.minimum(rank_diffs, self._size).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - float(distances[nearest]) / (
            self._size * len(rows)
        )
