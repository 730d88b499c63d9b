"""A byte-level BPE vocabulary in tiktoken's rank format, serialized to executors with the job."""

from __future__ import annotations

import os
from base64 import b64decode
from pathlib import Path

from tiktoken import Encoding

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The GPT-2 pre-tokenization pattern. Tokens never cross pre-token boundaries. Long whitespace runs are
# consumed in chunks, which gives the same matches but keeps a million spaces from overflowing tiktoken's stack.
PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1024}(?=\s\s))*\s+(?!\S)|\s+"


class Vocabulary:
    """BPE ranks loaded from the local file ``path``, which defaults to :data:`DEFAULT_FILE` in ``TOKENIZER_DIR``."""

    def __init__(self, path: str | os.PathLike | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a .tiktoken file, or set TOKENIZER_DIR")
        self._content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        self._encoding: Encoding | None = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_encoding": None}

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, treating special token strings as ordinary text."""
        if self._encoding is None:
            ranks = {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, self._content.splitlines())
            }
            self._encoding = Encoding(
                "ranks",
                pat_str=PRE_TOKEN_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        return len(self._encoding.encode_ordinary(text))
