"""Tokenise a batch of texts, encoding each distinct word only once.

Byte-level tokenizers end a pre-token after every run of letters and before every run of
whitespace, with no lookbehind. Splitting text at these boundaries yields words made of one or more
complete pre-tokens, so the token ids are unchanged.
"""

import string
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token ids are packed into bytes as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_DELIMITERS = frozenset(string.whitespace + string.punctuation + string.digits)

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 32
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


def _byte_membership_mask(content: bytes, members: Iterable[int]) -> np.ndarray:
    return np.frombuffer(
        content.translate(np.isin(np.arange(256), [*members]).tobytes()), bool
    )


class WordCache:
    """Split texts into words and cache the token ids of short words, up to a fixed cache size.

    Splits occur only before a character in ``delimiters``. ``encode_words`` takes a list of words
    and returns the packed token ids of each.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        delimiters: frozenset[str] = WORD_DELIMITERS,
    ) -> None:
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}
        self._breaks = delimiters

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        words, text_starts = self._cut(texts.cast(pa.large_string()))
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self.look_up(distinct_words), pa.large_binary())
        ids_by_text = pa.LargeListArray.from_arrays(
            text_starts, packed.take(dict_array.indices)
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))

    def look_up(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word or pre-token, encoding any cache misses."""
        cached = list(map(self._known.get, words))
        misses = [word for word, ids in zip(words, cached) if ids is None]
        encoded = self._encode_words(misses)
        cacheable = (
            pair
            for pair in zip(misses, encoded)
            if len(pair[0]) <= _MAX_CACHED_WORD_CHARS
        )
        self._known.update(islice(cacheable, _MAX_CACHED_WORDS - len(self._known)))
        encoded_iter = iter(encoded)
        return [next(encoded_iter) if ids is None else ids for ids in cached]

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Return all words as a zero-copy view, along with the index of each text's first word."""
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        buffer = buffer[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        data = buffer.to_pybytes()
        may_end_unicode_space = np.roll(
            _byte_membership_mask(data, _UNICODE_SPACE_BYTES), 1
        )
        ends_non_space = (
            _byte_membership_mask(data, range(0x80, 0xC0)) & ~may_end_unicode_space
        )
        ends_non_space |= _byte_membership_mask(data, range(0x21, 0x7F))
        is_space = _byte_membership_mask(
            data, map(ord, self._breaks.intersection(string.whitespace))
        )
        is_letter = _byte_membership_mask(data, string.ascii_letters.encode())
        is_delimiter = _byte_membership_mask(data, map(ord, self._breaks))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_letter[:-1] & is_delimiter[1:]) | (
            ends_non_space[:-1] & is_space[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), buffer
        )
        return words, np.searchsorted(boundaries, offsets)
