"""Fast encoders for jobs that only count tokens.

Both public vocabularies are byte-pair encodings whose ids rise in merge
order, so one compiled merger serves them.  It is several times faster than
the tokenizer library, which still encodes the rare texts that the fast way
does not cover.  Ids are the same either way.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from logtide.llm.encoders import BYTE_BPE_SPLIT, WORD_BPE, byte_alphabet

BYTE_RANKS = "byte_bpe_50k.tiktoken"

END_OF_TEXT = {"<|endoftext|>": 50256}


class WordMerger:
    """Ids of the lower-casing vocabulary, whose words end in a marked token (``</w>``).

    White space is dropped by this vocabulary, so a space can stand for the
    word-end mark: every word goes to the merger followed by one space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = {shown: byte for byte, shown in byte_alphabet().items()}
        ranks = {}
        for token, number in vocabulary.items():
            if not token.startswith("<|"):
                word = token.removesuffix("</w>")
                ranks[bytes(alphabet[c] for c in word) + b" " * (word != token)] = number
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_file(path)
        latin = [chr(c) for c in range(256)]
        self.blanks = [c for c in latin[:0x1C] + latin[0x21:] if c.isspace()]
        marks = "".join(re.escape(c) for c in latin if regex.match(r"[^\s\p{L}\p{N}]", c) or "\x1c" <= c <= "\x1f")
        numbers = "".join(c for c in latin if regex.match(r"\p{N}", c))
        self.apart = re.compile(f"[{marks}]+|[{numbers}]")

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        try:
            text.encode("latin-1")
            plain = "'" not in text and "<|" not in text
        except UnicodeEncodeError:
            plain = False
        if not plain:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        for blank in self.blanks:
            text = text.replace(blank, " ")
        return self.merger.encode_to_numpy(self.apart.sub(r" \g<0> ", text.lower()) + " ")


class ByteMerger:
    """Ids of the byte-level vocabulary."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.merger = tiktoken.Encoding("bytes", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        return self.merger.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def word_merger(folder: str) -> WordMerger:
    """This worker's encoder of the lower-casing vocabulary; kept between tasks."""
    return WordMerger(os.path.join(folder, WORD_BPE))


@lru_cache(maxsize=2)
def byte_merger(folder: str) -> ByteMerger:
    """This worker's encoder of the byte-level vocabulary; kept between tasks."""
    return ByteMerger(os.path.join(folder, BYTE_RANKS))
