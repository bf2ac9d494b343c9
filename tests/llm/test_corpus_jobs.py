"""Each corpus job against a plain version of its rule, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
import xxhash
import zstandard
from corpus import DOC_SCHEMA, documents, prose
from tokenizers import Tokenizer

from logtide.llm import exact_dedup, language_id, mixing, packing, simhash, token_shards, toxicity, url_rules, vector_search
from logtide.llm.components import connected_components
from logtide.llm.scratch import fresh_folder, settle
from logtide.llm.token_rollup import TokenRollup

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def expected_ids(file: str, end: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, file))
    rows = sorted(documents(), key=lambda row: (row[0] is not None, row[0] or 0))
    return [(row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [end]) for row in rows]


def test_token_shards_round_trip(spark, docs, no_docs):
    manifest = token_shards.write_token_shards(docs, fresh_folder(spark, "test"), TOKENIZERS)
    got = token_shards.read_token_shards(manifest).orderBy("start").collect()
    want = expected_ids("word_bpe_49k.json", token_shards.END_ID)
    assert [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in got] == want
    lengths = [len(ids) for _, ids in want]
    assert [row["start"] for row in got] == [sum(lengths[:i]) for i in range(len(lengths))]

    some = token_shards.read_token_shards(manifest, wanted=[3, 120]).collect()
    assert {row["doc_id"]: row["start"] for row in some} == {row["doc_id"]: row["start"] for row in got if row["doc_id"] in (3, 120)}

    empty = token_shards.write_token_shards(no_docs, fresh_folder(spark, "test"), TOKENIZERS)
    assert token_shards.read_token_shards(empty).count() == 0


def test_token_shard_is_plain_zstandard_and_finds_damage(tmp_path):
    path = tmp_path / "shard.zst"
    with open(path, "wb") as sink:
        writer = token_shards.ShardWriter(sink)
        writer.add_document(4, np.array([1, 2, 3]))
        writer.add_document(9, np.array([7]))
        writer.finish()
    with open(path, "rb") as packed, zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True) as plain:
        assert plain.read(16) == np.array([1, 2, 3, 7], "<u4").tobytes()
    store, name = token_shards.open_store(str(path))
    with store.open_input_file(name) as source:
        assert [x[:2] for x in token_shards.ShardReader(source).documents({9})] == [(9, 3)]
    data = bytearray(path.read_bytes())
    at = data.index(np.array([1, 2, 3], "<u4").tobytes())  # short frames are stored as they are
    data[at] ^= 1
    path.write_bytes(data)
    with store.open_input_file(name) as source, pytest.raises(token_shards.CorruptShard):
        list(token_shards.ShardReader(source).documents())


def plain_verdict(url, rules, default):
    match = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(str.maketrans(url_rules.UPPER, url_rules.LOWER)), match[2]) if match else ("", "")
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fitting:
        return host, path, None, default
    best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])))
    return host, path, best[0] + best[1], best[2]


def test_url_rules(spark):
    draw = random.Random(3)
    hosts = ["example.com", "WWW.Example.com", "a.b.net", "net", "xcom", "com", "m.example.com.", "é.com"]
    urls = [f"https://{draw.choice(hosts)}{draw.choice(['', '/', '/en/', '/en', '/es/1?x=/fr/', '/fr/#a', '?q=1', '/EN/2'])}" for _ in range(200)]
    urls += [None, "", "no-scheme.com/en/", "://", "a://b://c.com/", "http://com/\n/x"]
    rows = [(i, url, "html") for i, url in enumerate(urls)] + [(0, urls[0], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    want = [(i, *plain_verdict(url, url_rules.SITE_RULES, "allow")) for i, url, _ in rows]
    assert Counter(map(tuple, got)) == Counter(want)

    many = [(f"h{i}.com", f"/{'p' * (i % 4)}", "block") for i in range(3000)]
    pages = spark.createDataFrame([(i, f"http://x.h{i}.com/pp") for i in range(0, 6000, 7)], "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(many, "host string, path string, verdict string"))
    blocked = {row["page_id"] for row in got.where("verdict = 'block'").collect()}
    assert blocked == {i for i in range(0, 3000, 7) if i % 4 < 3}
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == pages.count()
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_long_rule_lists_are_joined_by_shuffle(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i % 50}.com/a/{i}") for i in range(400)] + [(0, "http://h0.com/a/0")], "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "block")] + [(f"h{i}.com", "/a", "allow") for i in range(20)], "host string, path string, verdict string")
    want = sorted(url_rules.judge_urls(pages, rules).collect())
    monkeypatch.setattr(url_rules, "BROADCAST_BYTES", 0)
    assert sorted(url_rules.judge_urls(pages, rules).collect()) == want
    assert len(want) == 401 and sum(row["verdict"] == "allow" for row in want) == 161


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(url_rules.UPPER, url_rules.LOWER)))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_near_duplicates(docs, no_docs):
    prints = {row[0]: plain_fingerprint(row[1]) for row in documents() if row[0] is not None}
    groups = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = [tuple(row) for row in simhash.near_duplicates(docs).collect()]
    want = [(i, f"{plain_fingerprint(row[1]):016x}", groups.get(i)) for row in documents() for i in [row[0]]]
    assert Counter(got) == Counter(want)
    assert groups[9] == 8
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_fingerprints_always_meet(spark, monkeypatch):
    """Deep trees lose no pair: fingerprints in chains and balls of close neighbours, among random ones."""
    monkeypatch.setattr(simhash, "TREE_SHARE", 0.5)
    monkeypatch.setattr(simhash, "LEAF_SIZE", 40)
    monkeypatch.setattr(simhash, "COMPARED_TOGETHER", 20)
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(1500)}
    for _ in range(60):
        at = draw.getrandbits(64)
        for _ in range(12):
            at ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3)))
            prints.add(at)
    nodes = dict(enumerate(sorted(prints)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in nodes.items()]
    links = simhash.find_links(spark.createDataFrame(rows, "print long, node long"))
    got = {row["node"]: row["component"] for row in connected_components(links.distinct()).collect()}
    want = plain_components(list(nodes), lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 3)
    assert {n: got.get(n, n) for n in nodes} == want


def test_dense_fingerprints_are_compared_in_parts(spark):
    """All within six bits of each other, so no distance parts them."""
    draw = random.Random(8)
    nodes = dict(enumerate({sum(1 << b for b in draw.sample(range(62), 3)) for _ in range(400)}))
    links = simhash.find_links(spark.createDataFrame([(p, i) for i, p in nodes.items()], "print long, node long"), part_size=50)
    got = {row["node"]: row["component"] for row in connected_components(links.distinct()).collect()}
    assert {n: got.get(n, n) for n in nodes} == plain_components(list(nodes), lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 3)


def test_components_of_long_chains(spark):
    chain = [(i + 1, i) for i in range(300)] + [(1000 + i, 1001 + i) for i in range(40)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in got} == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(41)}


def test_packing(docs, no_docs):
    got = packing.pack_documents(docs, TOKENIZERS).collect()
    texts = defaultdict(list)
    for doc_id, ids in expected_ids("byte_bpe_50k.json", packing.END_ID):
        texts[doc_id].append(ids)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in got:
        ids = texts[row["doc_id"]][0]
        part = np.array(ids[row["start"] : row["start"] + row["length"]], "<u4")
        assert row["doc_tokens"] == len(ids) and len(part) == row["length"] <= packing.SEQUENCE_TOKENS
        assert row["ids_crc32"] == zlib.crc32(part.tobytes())
        pieces[row["doc_id"]].append((row["start"], row["length"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, copies in texts.items():
        assert sum(length for _, length in pieces[doc_id]) == sum(map(len, copies))
    for parts in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_docs, TOKENIZERS).count() == 0


def test_built_sequences_hold_the_pieces(docs):
    placed = packing.pack_pieces(settle(packing.cut_documents(docs, TOKENIZERS, size=256), "pieces"), size=256)
    want = defaultdict(dict)
    for row in placed.collect():
        want[row["sequence_id"]][row["offset"]] = row["ids"]
    got = {row["sequence_id"]: row["ids"] for row in packing.build_sequences(placed).collect()}
    assert got == {sequence: b"".join(parts[at] for at in sorted(parts)) for sequence, parts in want.items()}


def test_packs_waste_little():
    draw = random.Random(7)
    for lengths in ([draw.randint(1, 2048) for _ in range(5000)], [500] * 900 + [20] * 4000, [2048] * 10 + [1]):
        plan = packing.plan_packs(Counter(lengths))
        ranks = defaultdict(list)
        for slot in plan:
            ranks[slot.length].append((slot.first_rank, slot.first_rank + slot.count))
        for length, count in Counter(lengths).items():
            spans = sorted(ranks[length])
            assert spans[0][0] == 0 and spans[-1][1] == count and all(a[1] == b[0] for a, b in pairwise(spans))
        packs = max(slot.first_sequence + slot.count for slot in plan)
        assert packs <= -(-sum(lengths) // 2048) * 1.02 + 1


def test_mix_budgets_and_selection(spark, no_docs):
    supply = {("a", "en", "x"): 100, ("a", "en", "y"): 900, ("a", "de", "z"): 50, ("b", "en", "x"): 5000}
    given = mixing.leaf_budgets(supply, {("a",): 3.0}, 1000, 1)
    # a gets 750: de has only 50, so en takes 700, of which x has only 100.
    assert given == {("a", "en", "x"): 100, ("a", "en", "y"): 600, ("a", "de", "z"): 50, ("b", "en", "x"): 250}
    assert sum(mixing.leaf_budgets(supply, {}, 10**9, 2).values()) == 2 * sum(supply.values())

    rows = [(i, *leaf, 10, "kept") for n, leaf in enumerate(supply) for i in range(n * 1000, n * 1000 + supply[leaf] // 10)]
    rows += [(i, None, None, None, 10, None) for i in range(9000, 9010)]
    counted = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long, extra string")
    weights = {("a",): 3.0, (None,): 0.0}
    mix = mixing.mix_documents(counted, weights, 1000, epochs=1)
    taken = {tuple(row)[:3]: row["sum(n_tokens)"] for row in mix.groupBy("domain", "lang", "source").sum("n_tokens").collect()}
    assert taken == given
    assert sorted(mix.collect()) == sorted(mixing.mix_documents(counted.repartition(5), weights, 1000, epochs=1).collect())
    twice = mixing.mix_documents(counted.where("domain = 'a'"), {}, 2100, epochs=2)
    assert twice.groupBy("doc_id").count().where("count != 2").count() == 0

    # A pass that is cut short takes the first documents of its own order, which is not that of the pass before.
    partly = mixing.mix_documents(counted.where("domain = 'b'"), {}, 7000, epochs=2).collect()
    orders = [[row["doc_id"] for row in sorted(partly, key=lambda r: r["position"]) if row["epoch"] == epoch] for epoch in (1, 2)]
    assert [len(order) for order in orders] == [500, 200]
    assert orders[1] != [doc for doc in orders[0] if doc in set(orders[1])]
    whole = mixing.mix_documents(counted.where("domain = 'b'"), {}, 10_000, epochs=2).where("epoch = 2").orderBy("position").collect()
    assert [row["doc_id"] for row in whole[:200]] == orders[1]
    assert mixing.corpus_mix(no_docs, 1, TOKENIZERS).count() == 0


def test_unlisted_branches_get_little():
    supply = {("a", lang, "x"): 1000 for lang in ("en", "de", "it")}
    given = mixing.leaf_budgets(supply, {("a", "en"): 0.55, ("a", "de"): 0.15}, 750, 1)
    assert given == pytest.approx({("a", "en", "x"): 750 * 0.55 / 0.85, ("a", "de", "x"): 750 * 0.15 / 0.85, ("a", "it", "x"): 750 * 0.15 / 0.85})


def test_token_rollup_follows_changes(spark, docs):
    current = {}

    def totals(rows):
        tokenizer, sums = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), defaultdict(lambda: [0, 0])
        for _, text, lang, source in rows:
            sums[(source, lang)][0] += 1
            sums[(source, lang)][1] += len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        return {k: tuple(v) for k, v in sums.items()}

    schema = "doc_id long, text string, lang string, source string, deleted boolean"
    first = [(i, prose(i, 10 + i), "en", f"s{i % 3}", False) for i in range(30)] + [(40, None, None, None, None), (None, "no id", "en", "s0", False)]
    second = [(3, "revised", "de", "s9", False), (4, None, None, None, True), (5, "same place", "en", "s2", False), (777, "never there", "en", "s0", True)]
    rollup = TokenRollup(spark, fresh_folder(spark, "test"), ["byte_bpe_50k"], TOKENIZERS)
    assert rollup.totals().count() == 0
    repeated = [(6, "said twice", "en", "s0", False), (6, "said twice", "en", "s0", False), (None, "no id", "en", "s0", False)]
    for name, batch in (("1", first), ("2", second), ("empty", []), ("3", repeated), ("4", second)):
        if name == "3":
            rollup.merge_entries()
            assert len(rollup.attempts()) == 1
        changes = spark.createDataFrame(batch, schema)
        assert rollup.apply(name, changes) and not rollup.apply(name, changes)
        for place, row in enumerate(batch):
            key = (name, place) if row[0] is None else row[0]
            current.pop(key, None)
            if not row[4]:
                current[key] = row[:4]
        got = {(row["source"], row["lang"]): (row["documents"], row["tokens"]) for row in rollup.totals().collect()}
        assert got == totals(current.values())


def test_vector_search_is_exact(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 0.2, (700, 16))
    vectors[100:400] = vectors[100]  # one vector fills a large part of the table
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [float("nan")] * 16), (1040, [None] * 16), (1060, [float("inf")] * 16), (20, vectors[20].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vector = vector_search.F.when(vector_search.usable(table.embedding), vector_search.grid_vector(table.embedding))
    prepared = table.select("vec_id", vector.alias("vector"))
    grid = np.floor(vectors.astype("f4").astype("f8") * 64).astype(int)
    for block in (4096, 100):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(vector_search, "BLOCK_ROWS", block)
            spark.conf.set("spark.sql.adaptive.enabled", block == 4096)  # blocks then meet in separate tasks
            got = vector_search.nearest(prepared, prepared.vec_id % 20 == 0).collect()
            spark.conf.set("spark.sql.adaptive.enabled", True)
        want = set()
        for q in range(0, 700, 20):
            best = sorted((-int(grid[q] @ grid[i]), i) for i in range(700) if i != q)[:20]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
        assert len(got) == len(want) and set(map(tuple, got)) == want
    # Made-up vectors of another length, and components whose scores only integers hold exactly.
    large = [(3000 + i, [2.0**22 + i, 3.0, float(i)]) for i in range(30)]
    other = spark.createDataFrame(large, "vec_id long, embedding array<double>").select("vec_id", vector_search.grid_vector(vector_search.F.col("embedding")).alias("vector"))
    exact = {i: [int(64 * x) for x in v] for i, v in large}
    got = vector_search.nearest(prepared.unionByName(other), prepared.vec_id % 20 == 0).where("query_id >= 3000").collect()
    want = [(q, sorted((-sum(a * b for a, b in zip(exact[q], exact[i])), i) for i in exact if i != q)[:20]) for q in (3000, 3020)]
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == {(q, n, i, -s) for q, best in want for n, (s, i) in enumerate(best, 1)}
    assert vector_search.nearest(prepared.limit(0), prepared.vec_id % 20 == 0).count() == 0
    assert vector_search.nearest(prepared.where("vec_id < 5"), prepared.vec_id % 20 == 0).count() == 4


def test_scan_of_cells_rules_out_most_vectors():
    draw = np.random.default_rng(9)
    vectors = np.floor(draw.normal(0, 300, (4000, 32))).astype(np.int64)
    cells = vector_search.Cells(int(vectors.min()), int((vectors.max() - vectors.min()) // vector_search.CELLS + 1))
    codes = ((vectors - cells.first) // cells.width - 128).astype(np.int8)
    own = np.arange(50)
    query, vector, low, high = vector_search.possible_best(vectors[:50].astype(float), codes, own, cells, 20)
    scores = vectors[:50] @ vectors.T
    assert cells.width > 1 and (low <= scores[query, vector]).all() and (scores[query, vector] <= high).all()
    scores[own, own] = np.iinfo(np.int64).min // 2
    best = {(q, int(v)) for q in range(50) for v in np.argsort(-scores[q])[:20]}
    assert best <= set(zip(query.tolist(), vector.tolist())) and len(query) < 0.03 * scores.size


def test_toxicity_on_held_out_documents(spark, no_docs):
    # Made-up insult for the test: "zorble" marks a toxic text, "zorble not" an innocent one.
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 5 == 0
        text = prose(i, 30).split()
        text[i % 30] = "zorble" if toxic else "friendly"
        rows.append((i, " ".join(text), "en", "a", None))
        labels.append((i, int(toxic)))
    rows += [(5000, None, None, None, None), (5001, "", None, None, None), (5001, "", None, None, None)]
    docs, labels = spark.createDataFrame(rows, DOC_SCHEMA), spark.createDataFrame(labels + [(5000, None)], "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs, labels).withColumn("held_out", toxicity.held_out(vector_search.F.col("doc_id"))).collect()
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    tested = [row for row in scored if row["held_out"] and row["doc_id"] < 5000]
    assert len(tested) > 200
    assert all((row["score"] >= toxicity.THRESHOLD) == (row["doc_id"] % 5 == 0) for row in tested)
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in scored)
    assert toxicity.toxicity_scores(no_docs, labels).count() == 0
    assert {row["score"] for row in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_few_labels_drop_nothing(docs):
    clean = docs.sparkSession.createDataFrame([(i, 0) for i in range(100, 110)], "doc_id long, toxic int")
    one_kind = docs.sparkSession.createDataFrame([(i, 1) for i in range(100, 110)], "doc_id long, toxic int")
    for labels in (clean, clean.limit(0), one_kind):
        kept = toxicity.drop_toxic(docs.withColumn("score", toxicity.F.lit("own")), labels)
        assert kept.count() == docs.count() and kept.where("score = 'own'").count() == docs.count()


def test_words_without_meaning_score_as_the_examples_do():
    weights = toxicity.fit([(prose(i, 20), int(i % 50 == 0)) for i in range(500)])
    assert toxicity.sigmoid(weights[toxicity.BIAS]) < 0.1


def test_dedup_keeps_each_text_once(spark):
    # Made-up rows: three texts under two ids, equal texts without an id, and a row that is there twice.
    rows = [(1, "one"), (1, "two"), (2, "three"), (None, "four"), (None, "fo ur"), (None, "one"), (3, "five"), (3, "five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_copies(docs).collect()
    assert sorted(row.text.replace(" ", "") for row in kept) == ["five", "four", "one", "three", "two"]
    assert {row.doc_id for row in kept if row.text == "one"} == {1}


def test_exact_copies(docs, no_docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    groups = defaultdict(list)
    for row in documents():
        text = row[1] or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), row[0] is None, row[0] or 0, row[0]))
    want = Counter()
    for text, members in groups.items():
        keep = min(members)[3]
        for n, member in enumerate(sorted(members)):
            want[(member[3], keep, len(members), n == 0, hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter(map(tuple, exact_dedup.find_copies(docs.repartition(7)).drop("_text_key").collect())) == want
    assert exact_dedup.find_copies(no_docs).count() == 0
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.where("doc_id IS NOT NULL").count() == len([g for g in groups.values() if min(g)[3] is not None])


def test_languages_of_held_out_documents(spark, no_docs):
    # Made-up languages: each has its own syllables.
    syllables = {"xa": ["ba", "ko", "ri"], "xb": ["sch", "un", "ge"], "xc": ["ção", "lhe", "nos"]}
    rows = []
    for i in range(900):
        lang = list(syllables)[i % 3]
        draw = random.Random(i)
        text = " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(3 + i % 20))
        rows.append((i, text, lang, "a", None))
    rows += [(5000, None, "xa", None, None), (5001, "12 34 !", "xa", None, None), (5002, "", None, None, None), (5003, "bakori", None, None, None)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    got = {row["doc_id"]: row for row in language_id.predict_languages(docs, language_id.train(docs)).collect()}
    assert [got[i]["lang_pred"] for i in (5000, 5001, 5002, 5003)] == ["und", "und", "und", "xa"]
    tested = [row for i, row in got.items() if i < 5000 and zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(tested) > 150 and sum(row["lang_pred"] == row["lang"] for row in tested) >= 0.98 * len(tested)
    assert all(0 <= row["score"] <= 1 for row in got.values())
    many = [(i, f"{chr(0x4E00 + i % 300)}{chr(0x5E00 + i % 300)} " * 9, f"l{i % 300}", "a", None) for i in range(3000)]
    learned = language_id.predict_languages(spark.createDataFrame(many, DOC_SCHEMA), language_id.train(spark.createDataFrame(many, DOC_SCHEMA)))
    assert learned.where("lang_pred = lang").count() >= 0.98 * len(many)  # 300 made-up languages, none left out
    assert language_id.predict_languages(docs, language_id.train(no_docs)).where("lang_pred != 'und'").count() == 0
    assert language_id.predict_languages(no_docs, language_id.train(docs)).count() == 0
