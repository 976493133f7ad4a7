"""Byte-level BPE vocabulary with pre-tokenisation, encoding and decoding.

Token ids are packed into bytes as little-endian unsigned 32-bit integers.
"""

import base64
import sys
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from moodwire.llm.word_cache import TOKEN_ID_DTYPE, WordCache

# The pre-tokenisation pattern that byte-level BPE rank files are trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of characters after a match that can affect where it ends.
LOOKAHEAD = 2


def _stand_ins() -> dict[str, str]:
    """Return substitutions for characters that ``regex`` and tiktoken classify differently.

    The libraries use different Unicode versions, so a new letter in one is unassigned in the other.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    substitutions = {}
    for category, placeholder in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
        matcher = tiktoken.Encoding(
            "classes", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(bytes(matcher.encode_ordinary(all_chars)).decode())
        regex_chars = set("".join(regex.findall(category, all_chars)))
        substitutions |= dict.fromkeys(
            regex_chars - tiktoken_chars, "?"
        ) | dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return substitutions


class BytePairVocabulary:
    """A BPE vocabulary loaded from a ``.tiktoken`` rank file, without special tokens."""

    def __init__(self, ranks_path: str) -> None:
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        self._ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self._pattern = regex.compile(SPLIT_PATTERN)
        substitutions = _stand_ins()
        self._disputed = frozenset(substitutions)
        self._stand_ins = str.maketrans(substitutions)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """An encoder that applies BPE merges to its entire input as a single pre-token."""
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    def pieces(self, text: str) -> list[str]:
        """Split the text into pre-tokens that concatenate back to the original."""
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._pattern.findall(text)
        bounds = self.boundaries(text.translate(self._stand_ins))
        return [text[start:stop] for start, stop in pairwise(bounds)]

    def boundaries(self, text: str) -> list[int]:
        """Return the start offset of each pre-token, followed by the length of the text."""
        return list(accumulate(map(len, self.pieces(text)), initial=0))

    def encode(self, pieces: list[str]) -> bytes:
        """Apply BPE merges to each pre-token in rank order and return the packed ids."""
        return b"".join(self._cache.look_up(pieces))

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenise and encode a batch of chunks, splitting repeated words only once."""
        return self._cache.encode(chunks)

    def decode(self, packed_ids: bytes) -> bytes:
        """Decode packed ids to raw bytes. Raise ``IndexError`` for an out-of-vocabulary id."""
        tokens = self._tokens.take(np.frombuffer(packed_ids, TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encode_piece = self._merger.encode_ordinary
        ids = []
        offsets = [0]
        for word in words:
            for piece in self.pieces(word):
                ids += encode_piece(piece)
            offsets.append(len(ids) * TOKEN_ID_DTYPE.itemsize)
        packed_ids = np.array(ids, TOKEN_ID_DTYPE).tobytes()
        return [packed_ids[start:stop] for start, stop in pairwise(offsets)]
