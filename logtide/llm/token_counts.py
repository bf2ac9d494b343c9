"""Number of token ids in each text, for the jobs that budget or report them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from logtide.llm.encoders import tokenizer_folder
from logtide.llm.mergers import byte_merger, word_merger

ENCODERS = {"byte_bpe_50k": byte_merger, "word_bpe_49k": word_merger}


def token_counter(version: str = "byte_bpe_50k", tokenizers: str | None = None):
    """A column function from text to its number of ids under the vocabulary ``version``; null counts as empty."""
    make, folder = ENCODERS[version], tokenizer_folder(tokenizers)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = make(folder)
        return pd.Series([len(encoder.encode(text or "")) for text in texts], dtype="int64")

    return count
