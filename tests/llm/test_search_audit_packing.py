"""Ranked search, source audit and best-fit packing against plain versions on small made-up corpora."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import DOC_SCHEMA, documents, prose
from tokenizers import Tokenizer

from logtide.llm import best_fit, ranked_search, source_audit

SMALL = {c: c + 32 for c in range(65, 91)}


def terms_of(text, pattern):
    return re.findall(pattern, (text or "").translate(SMALL))


def odd_documents():
    """The shared corpus with very long terms, terms of 8 and 16 bytes, and texts that touch without a separator."""
    long_word = "x" * 3000
    extra = ["abcdefgh abcdefghi", "abcdefghijklmnop abcdefghijklmnopq", f"{long_word} {long_word}a {long_word}", "É" * 8, "é1é2", "end", "start"]
    return documents() + [(1000 + i, text, "en", "a", None) for i, text in enumerate(extra)]


def plain_search(docs, queries, top=ranked_search.TOP):
    cut = [(doc_id, Counter(terms_of(text, ranked_search.TERM))) for doc_id, text, *_ in docs if doc_id is not None]
    n, total = sum(1 for _, c in cut if c), sum(sum(c.values()) for _, c in cut)
    df = Counter(term for _, c in cut for term in c)
    out = []
    for item_id, text in queries:
        asked = [t for t in terms_of(text, ranked_search.TERM) if t in df]
        scored = []
        for doc_id, counts in cut:
            m = 75 + (25 * sum(counts.values()) * n) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 12 * m)) for t in asked if counts[t])
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return Counter(out)


def test_search_equals_scoring_every_document(spark):
    docs = odd_documents()
    queries = [(1, "Amber basin cedar amber"), (2, "abcdefghijklmnop É1 漢字"), (3, None), (4, "unheardof"), (5, prose(3, 200)), (5, "end"), (None, "one two"), (7, "x" * 3000)]
    index = ranked_search.index_documents(spark.createDataFrame(docs, DOC_SCHEMA).repartition(3))
    found = ranked_search.search(index, spark.createDataFrame(queries, "item_id int, text string"))
    assert Counter(map(tuple, found.collect())) == plain_search(docs, queries)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], DOC_SCHEMA)
    queries = spark.createDataFrame([(1, "amber")], "item_id int, text string")
    assert ranked_search.search(ranked_search.index_documents(none), queries).isEmpty()
    some = ranked_search.index_documents(spark.createDataFrame(documents(), DOC_SCHEMA))
    assert ranked_search.search(some, queries.limit(0)).isEmpty()


def test_skipping_keeps_the_best(spark):
    """Random lists, short and long, with many equal scores: the same best documents as summing everything."""
    draw = np.random.default_rng(5)
    for _ in range(200):
        size = int(draw.integers(30, 6000))
        query = []
        for _ in range(int(draw.integers(1, 12))):
            docs = np.flatnonzero(draw.random(size) < draw.choice([0.002, 0.03, 0.4, 0.9]))
            if len(docs):
                scores = draw.integers(0, draw.choice([2, 50, 1000]), len(docs))
                query.append((ranked_search.Postings(docs, scores, int(scores.max())), int(draw.integers(1, 3))))
        sums = np.zeros(size, dtype=np.int64)
        for postings, times in query:
            sums[postings.docs] += postings.scores * times
        doc_ids = draw.permutation(size)
        want = sorted((-sums[at], doc_ids[at]) for at in np.flatnonzero(sums))[:20]
        places, scores = ranked_search.best_documents(query, doc_ids)
        assert sorted(zip(-scores, doc_ids[places])) == want


def plain_audit(docs, least=3, top=200):
    groups, df = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in docs:
        terms = terms_of(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        groups[lang or "", source or ""].update(terms)
        df[lang or ""].update(set(terms))
    out = []
    for lang, found in df.items():
        kept = [t for t, n in found.items() if n >= least]
        counts = {source: counter for (of, source), counter in groups.items() if of == lang}
        counts[None] = sum(counts.values(), Counter())
        total = {source: sum(c[t] for t in kept) + len(kept) for source, c in counts.items()}
        share = {source: {t: 1 + 10**9 * (c[t] + 1) // total[source] for t in kept} for source, c in counts.items()}
        for source in counts:
            if source is None:
                continue
            p, usual = share[source], share[None]
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in share.items() if other not in (None, source)]
            own = [(-((p[t] - usual[t]) ** 2 // usual[t]), t) for t in kept if counts[source][t] and p[t] > usual[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return Counter(out)


def test_audit_equals_plain_counts(spark):
    docs = odd_documents() + [(2000, None, "xx", "a", None), (2001, "lone", "xx", "b", None)]
    found = source_audit.audit_sources(spark.createDataFrame(docs, DOC_SCHEMA).repartition(3))
    got = found.select("lang", "source", "part", "item", "value", "rank")
    assert Counter(map(tuple, got.collect())) == plain_audit(docs)
    assert source_audit.audit_sources(spark.createDataFrame([], DOC_SCHEMA)).isEmpty()


def test_shares_of_very_large_counts():
    counts, total = np.array([0, 10**11, 7 * 10**14]), np.int64(8 * 10**14 + 1)
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(total) for c in counts]


@pytest.mark.parametrize("groups", [1, 7, 40])
def test_every_piece_lies_in_one_sequence(spark, groups, monkeypatch):
    monkeypatch.setattr(best_fit, "FAN_IN", 3)
    docs = documents() + [(5000 + i, prose(i, random.Random(i).randint(1, 900)), "en", "a", None) for i in range(300)]
    folder = os.environ["TOKENIZER_DIR"]
    rows = best_fit.pack_whole(spark.createDataFrame(docs, DOC_SCHEMA).repartition(groups), folder).collect()
    plain = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    want = Counter()
    for doc_id, text, *_ in docs:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            cut = ids[start : start + 2048].tobytes()
            want[doc_id, piece, start, len(cut) // 4, cut, zlib.crc32(cut)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids), r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    tokens = sum(row.length for row in rows)
    assert len(sequences) <= 1.05 * tokens / 2048 + 1


def test_packing_of_nothing(spark):
    assert best_fit.pack_whole(spark.createDataFrame([], DOC_SCHEMA)).isEmpty()
