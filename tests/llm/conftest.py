"""Fixtures for vocabularies and the reference tokenizers whose token ids they must match."""

import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from moodwire.llm.byte_pairs import SPLIT_PATTERN, BytePairVocabulary
from moodwire.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> BytePairVocabulary:
    return BytePairVocabulary(tokenizer_file(RANKS_FILE))


@pytest.fixture(scope="session")
def tiktoken_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_file(RANKS_FILE)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
