"""The corpus pipeline: resuming after a stop, real sequences, and odd corpora."""

from __future__ import annotations

import os

import numpy as np
import pytest
from corpus import DOC_SCHEMA, documents
from tokenizers import Tokenizer

import corpus_pipeline
from logtide.llm import packing


def store(spark, folder, docs, labels):
    """A tables folder with the documents and labels of a test."""
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stopped_run_goes_on_and_gives_sequences(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame(documents(), DOC_SCHEMA)
    clean = spark.createDataFrame([(i, 0) for i in range(100, 110)], "doc_id long, toxic int")
    tables, run = store(spark, tmp_path / "tables", docs, clean), str(tmp_path / "run")
    stages, calls = corpus_pipeline.STAGES, []

    def counted(name, stage, fails):
        def of_stage(*args):
            calls.append(name)
            if fails:
                raise RuntimeError("made-up failure")
            return stage(*args)

        return name, of_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(name, stage, name == "mixing") for name, stage in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, run)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(name, stage, False) for name, stage in stages])
    packed = corpus_pipeline.run(spark, tables, run)
    assert calls == ["toxicity", "exact dedup", "near dedup", "mixing", "mixing", "packing"]

    texts = {doc_id: text for doc_id, text, *_ in documents()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences = {row.sequence_id: np.frombuffer(row.ids, dtype="<u4") for row in packing.build_sequences(packed).collect()}
    pieces = packed.collect()
    assert len({row.doc_id for row in pieces}) > 40
    for row in pieces:
        whole = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert sequences[row.sequence_id][row.offset : row.offset + row.length].tolist() == whole[row.start : row.start + row.length]


def test_empty_corpus_gives_no_sequences(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert corpus_pipeline.run(spark, store(spark, tmp_path, spark.createDataFrame([], DOC_SCHEMA), labels)).isEmpty()
