"""Tokenise batches of text using a ``tokenizers`` definition file."""

import json
import os
import string
from functools import cached_property
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from moodwire.llm.word_cache import WORD_DELIMITERS, TOKEN_ID_DTYPE, WordCache

_WORDS_PER_CALL = 100


def _splits_after_letters(config: dict) -> bool:
    """Return whether the tokenizer splits after each run of letters and leaves text unmodified."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    boundary_flags = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token[flag] for token in config["added_tokens"] for flag in boundary_flags
        )
    )


class WordTokenizer:
    """Produce the same ids as ``tokenizers`` does for full texts, without adding special tokens.

    Byte-level tokenizers encode only the words missing from the worker's cache. Other tokenizers
    receive the texts unsplit. With ``special_as_text``, special token strings are encoded as
    plain text.
    """

    def __init__(self, tokenizer_path: str, special_as_text: bool = False) -> None:
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        reserved = "".join(token["content"] for token in config["added_tokens"])
        self._breaks = (
            WORD_DELIMITERS - set(reserved)
            if _splits_after_letters(config)
            else frozenset()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        return self._cache.encode(texts)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, self._breaks)

    @cached_property
    def _library(self) -> Tokenizer:
        # Each task has one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level tokens use one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        added_tokens = self._library.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _ids(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, concatenating those that keep their token boundaries to halve the cost."""
        spaces = self._breaks.intersection(string.whitespace)
        joinable = [word[0] in spaces and not word[-1].isspace() for word in words]
        batched_ids = iter(
            self._encode_together(list(compress(words, joinable)))
            if any(joinable)
            else []
        )
        return [
            (
                next(batched_ids)
                if is_joinable
                else np.array(self._ids(word), TOKEN_ID_DTYPE).tobytes()
            )
            for word, is_joinable in zip(words, joinable)
        ]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        joined_texts = (
            "".join(words[start : start + _WORDS_PER_CALL]) for start in batch_starts
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, joined_texts)), TOKEN_ID_DTYPE
        )
        word_ends = np.fromiter(map(len, map(str.encode, words)), np.int64).cumsum()
        stops = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_ends, side="right"
        )
        packed = ids.tobytes()
        return [
            packed[a:b]
            for a, b in pairwise([0, *(stops * TOKEN_ID_DTYPE.itemsize).tolist()])
        ]
