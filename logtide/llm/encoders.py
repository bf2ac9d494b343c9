"""Text to token ids inside a task, fast enough for whole corpora.

The public vocabularies never merge over the start of white space, so a text's
ids are those of its words, each with the white space before it.  Words seen
before are looked up.  A new word is cut into pieces by the vocabulary's own
pattern and the tokenizer library's model merges each piece; words with rare
characters go through the whole tokenizer, which is about three times slower.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

#: What the vocabularies take for white space: Unicode's White_Space property.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_WORDS = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")

#: How the vocabularies cut text before merging, as their publishers state it.
WORD_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words of Latin-1 text that hold no special token and no control character but line ends and tabs.
PLAIN_WORD = re.compile(r"(?:(?!<\|)[\t\n\r -~\xa1-\xff])*")

#: Bounds of the memory for words, some 100 MB; longer words are encoded each time.
KNOWN_WORDS = 500_000
KNOWN_LENGTH = 40


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def bare_words(text: str) -> list[str]:
    """Words for a vocabulary that drops white space."""
    return text.replace("\n", " ").split(" ")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files of byte-level encodings."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class Encoder(dict):
    """Word to the bytes of its ids under one vocabulary; fills itself."""

    def __init__(self, path: str, cut: Callable[[str], list[str]], split: str, lower: bool):
        super().__init__()
        self.tokenizer, self.cut, self.lower = Tokenizer.from_file(path), cut, lower
        self.merge, self.pieces, self.alphabet = self.tokenizer.model.tokenize, regex.compile(split).findall, byte_alphabet()

    def __missing__(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            pieces = self.pieces(word.lower() if self.lower else word)
            if len(pieces) > 1:
                ids = b"".join([self[piece] for piece in pieces])
            else:
                shown = "".join(pieces).encode().decode("latin-1").translate(self.alphabet)
                ids = array("I", [token.id for token in self.merge(shown)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.cut(text))), dtype=np.uint32)


@lru_cache(maxsize=2)
def word_encoder(folder: str) -> Encoder:
    """This worker's encoder of the lower-casing vocabulary; kept between tasks."""
    return Encoder(os.path.join(folder, WORD_BPE), bare_words, WORD_BPE_SPLIT, lower=True)


@lru_cache(maxsize=2)
def byte_encoder(folder: str) -> Encoder:
    """This worker's encoder of the byte-level vocabulary; kept between tasks."""
    return Encoder(os.path.join(folder, BYTE_BPE), SPACED_WORDS.findall, BYTE_BPE_SPLIT, lower=False)
