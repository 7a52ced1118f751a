"""Token counts and token ids from a byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import tiktoken
from pyspark.sql import Column

from riskloom.llm.texts import map_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that these vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tokens never span a word and the whitespace after it, so text can safely be chunked there.
_CHUNK_PATTERN = re.compile(
    r".{1,20000}(?:\Z|(?<=\S)(?=[ \t\r\n]))|.{20000}", re.DOTALL
)


class Tokenizer:
    """BPE tokenizer for a `.tiktoken` rank file, by default `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`.

    The file is read once on the driver and serialised with the tasks. Null text is treated as
    empty, and special token strings are encoded as ordinary text. A token boundary is forced after
    20,000 characters without a word boundary, because the encoder stalls on extremely long words.
    """

    def __init__(self, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._rank_file = vocab_path.read_bytes()

    @property
    def free_id(self) -> int:
        """The first token id after the vocabulary, used for padding."""
        return max(map(int, self._rank_file.split()[1::2])) + 1

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text."""
        return map_text(
            lambda value: sum(map(len, self._encode(value))), text, "bigint"
        )

    def ids(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids."""
        return map_text(
            lambda value: list(chain(*self._encode(value))), text, "array<int>"
        )

    def _encode(self, text: str) -> Iterator[list[int]]:
        return (
            self._encoding.encode_ordinary(chunk[0])
            for chunk in _CHUNK_PATTERN.finditer(text)
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        fields = self._rank_file.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
