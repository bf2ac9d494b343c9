"""Encoding word by word, and the fast mergers, give exactly the ids of the public tokenizers on whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logtide.llm import encoders, mergers

FOLDER = os.environ["TOKENIZER_DIR"]
#: Characters on which cutting rules differ; made up, not words of any language.
ODD = st.text(alphabet=" '\n\t\x0b\x00\x1c\x1f\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000\ufeff\u0301aAbstredllvem09²ªµß.,!İΣςéÉ<|>漢", max_size=60)
#: Made-up words of Latin-1 characters only.
LATIN = st.text(alphabet=" '\n\tabcdelmrstvABLTéÉßµ\xad÷²½09.,!$<>", max_size=60)


@pytest.mark.parametrize(
    ("make", "file"),
    [
        (encoders.word_encoder, "word_bpe_49k.json"),
        (encoders.byte_encoder, "byte_bpe_50k.json"),
        (mergers.word_merger, "word_bpe_49k.json"),
        (mergers.byte_merger, "byte_bpe_50k.json"),
    ],
)
def test_same_ids_as_the_tokenizer(make, file):
    plain, own = Tokenizer.from_file(os.path.join(FOLDER, file)), make(FOLDER)

    @settings(max_examples=1500, deadline=None, database=None)
    @given(ODD | LATIN)
    def same(text):
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids

    same()
    for text in ("", " ", "  ", "a   b", "a\n  b", "x <|endoftext|> y", "It's  THE end's\n\n next ", "word " * 2000):
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
