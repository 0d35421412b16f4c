"""A byte-level BPE tokenizer that travels with the tasks."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Takes a text as one piece.
WHOLE = r"(?s).+"
# White space as the pattern sees it. The splitter fails on runs of about a million.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@dataclass(frozen=True)
class Tokenizer:
    """The content of a rank file. Ids from ``size`` on are free for marks; no text ever encodes to them."""

    ranks: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Read a rank file on the driver; by default RANK_FILE in the folder that TOKENIZER_DIR names."""
        return cls(Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).read_bytes())

    @property
    def encoding(self) -> tiktoken.Encoding:
        return load(self.ranks)

    @property
    def size(self) -> int:
        return self.encoding.max_token_value + 1

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. Strings of special tokens are plain text."""
        return [self.encode_text(text) for text in texts]

    def encode_text(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # A run is one piece, but for its last blank if more text follows, which belongs to that text.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at: run.start()])
            ids += load(self.ranks, WHOLE).encode_ordinary(text[run.start(): end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:]) if at else self.encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode_bytes(ids).decode()


@lru_cache(maxsize=4)
def load(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
