"""Tokenizers that encode each distinct word once and remember its ids."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from cratedigger.llm.tokenizer import PATTERN

# White space as Unicode defines it. Byte-level vocabularies never merge what follows a word's end with the word.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BYTE_LEVEL_WORD = f"[{WHITE}]+[^{WHITE}]*"
# No piece goes on after a blank that follows a word, so blanks and the word behind them are encoded on their own.
PIECE_WORD = " +[^ ]*"
MOST_WORDS = 150_000
LONG_WORD = 10_000


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file, which travels with the tasks: a byte-level BPE in JSON or a model of pieces."""

    content: bytes
    pieces: bool

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a file on the driver; ``folder`` is by default the one that TOKENIZER_DIR names."""
        return cls((Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes(), name.endswith(".model"))

    @property
    def coder(self) -> WordCoder:
        """The coder of this worker process, with the words it has met so far."""
        return load(self)


class WordCoder(dict):
    """Encodes texts word by word. Maps a word to its place; the ids of place p are ``ids[starts[p]:starts[p + 1]]``.

    A word whose pieces don't spell it is marked in ``faulty``. After MOST_WORDS words the coder starts anew.
    """

    def __init__(self, pattern: str, encode: Callable[[list[str]], list[list[int]]], spelling: list[bytes]):
        self.find, self.encode, self.spelling = re.compile(pattern).findall, encode, spelling
        self.sizes = np.array([len(piece) for piece in spelling])
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.starts, self.faulty = array("i"), array("q", [0]), array("b")

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in one array, the texts' bounds among them, and whether the pieces spell each text."""
        if len(self) > MOST_WORDS:
            self.forget()
        words = [self.find(text) for text in texts]
        bounds = np.cumsum([0, *map(len, words)])
        places = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, bounds[-1])
        for word, ids in zip(self.new, self.encode(self.new), strict=True):
            self.ids.extend(ids)
            self.starts.append(len(self.ids))
            self.faulty.append(b"".join([self.spelling[i] for i in ids]) != word.encode())
        self.new = []
        starts = np.array(self.starts)
        counts = np.diff(starts)[places]
        ends = np.cumsum(counts)
        ids = np.array(self.ids)[np.arange(counts.sum()) + np.repeat(starts[places] - ends + counts, counts)]
        faults = np.concatenate([[0], np.cumsum(np.array(self.faulty)[places])])[bounds]
        return ids, np.concatenate([[0], ends])[bounds], np.diff(faults) == 0


@lru_cache(maxsize=2)
def load(file: TokenizerFile) -> WordCoder:
    if file.pieces:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        names = [model.id_to_piece(i) for i in range(len(model))]
        spelling = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                    for i, name in enumerate(names)]
        blank = [model.piece_to_id("▁")]
        # The model puts a blank before each text itself, but not before an empty one.
        return WordCoder(PIECE_WORD, lambda words: [
            ids or blank for ids in model.encode([word[1:] for word in words], num_threads=1)], spelling)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole = tokenizers.Tokenizer.from_buffer(file.content)
    whole.encode_special_tokens = True
    spelling = [b""] * whole.get_vocab_size()
    signs = byte_signs()
    for name, i in whole.get_vocab(with_added_tokens=False).items():
        spelling[i] = bytes(signs[sign] for sign in name) if set(name) <= signs.keys() else name.encode()
    special = {i for i, token in whole.get_added_tokens_decoder().items() if token.special}
    # Ids follow the order of merges, so they serve as ranks. This encoder is four times as fast, but fails on very long runs of blanks.
    quick = tiktoken.Encoding("words", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        piece: i for i, piece in enumerate(spelling) if i not in special})

    def encode(words: list[str]) -> list[list[int]]:
        return [quick.encode_ordinary(word) if len(word) < LONG_WORD else whole.encode(word, add_special_tokens=False).ids
                for word in words]

    return WordCoder(BYTE_LEVEL_WORD, encode, spelling)


def byte_signs() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
