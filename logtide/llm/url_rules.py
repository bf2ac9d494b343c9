"""Allow and block lists of web addresses, applied to any number of urls.

A rule is a host and the beginning of a path.  It fits its host and all
subdomains when the url's path starts with the rule's; of several the longest
decides.  Every rule that could fit a url is one of a few (host suffix, path
prefix) keys.  A blocked Bloom filter of the listed keys drops nearly all of
them inside the scan, and an exact join checks the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: host, path, verdict
SITE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The filter is an array of 64-bit blocks; a key sets four bits of one block.
RULES_PER_BLOCK = 4
BITS_PER_KEY = 4
MIN_BLOCKS = 64
#: 1 MB: the filter travels with every task, so it stops growing here; more rules then mean more exact checks.
MAX_BLOCKS = 1 << 17
#: Rule lists with at most this much text go to every task; longer ones are joined by shuffle.
BROADCAST_BYTES = 8 << 20
#: In the shuffle each rule is there this many times, so that one that fits most urls is shared by tasks.
COPIES_OF_RULES = 32


def url_host(url: Column) -> Column:
    """Host of ``url``, A-Z lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of ``url`` without query and fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def key_block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 32), F.lit(blocks)).cast("int")


def key_bits(key: Column) -> Column:
    """The bits that a key sets within its block."""
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return bits


def blocked_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of all rule keys: an array of ``blocks`` 64-bit words."""
    key = F.xxhash64("rule_host", "rule_path")
    set_bits = rules.groupBy(key_block(key, blocks).cast("long").alias("id")).agg(F.bit_or(key_bits(key)).alias("word"))
    words = rules.sparkSession.range(blocks).join(set_bits, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
    return words.agg(ordered.getField("word").alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """page_id, url, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict.  Where no rule fits, ``rule`` is
    null and the verdict is ``default``.  Null urls have an empty host and
    path.  Of rules of equal length the one with the longer host decides; a
    rule listed with both verdicts blocks.  Repeated rows give repeated
    results, other columns are left out, and an empty rule list is fine.
    Urls that the filter clears are judged where they are read.
    """
    listed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("listed"))
    )
    # Path lengths are few, whatever the number of rules: at most the longest path's.
    text_bytes = F.sum(F.octet_length("rule_host") + F.octet_length("rule_path") + F.lit(32))
    facts = listed.agg(F.count(F.lit(1)).alias("n"), text_bytes.alias("bytes"), F.collect_set(F.length("rule_path")).alias("lengths")).first()
    blocks = MIN_BLOCKS
    while blocks < min(MAX_BLOCKS, facts["n"] / RULES_PER_BLOCK):
        blocks *= 2

    words = blocked_filter(listed, blocks).scalar()
    lengths = F.array(*map(F.lit, sorted(facts["lengths"]))).cast("array<int>")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))

    def keys_of(suffix: Column) -> Column:
        fitting = F.filter(lengths, lambda n: n <= F.length("path"))
        return F.transform(fitting, lambda n: F.struct(suffix.alias("rule_host"), F.substring("path", F.lit(1), n).alias("rule_path")))

    def maybe_listed(rule: Column) -> Column:
        key = F.xxhash64(rule["rule_host"], rule["rule_path"])
        bits = key_bits(key)
        return F.get(F.col("words"), key_block(key, blocks)).bitwiseAND(bits) == bits

    def with_hits(urls: DataFrame) -> DataFrame:
        parts = urls.select("*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), words.alias("words"))
        return parts.withColumn("hits", F.filter(F.flatten(F.transform(suffixes, keys_of)), maybe_listed)).drop("words")

    found = with_hits(pages.select("page_id", "url"))
    cleared = found.where(F.size("hits") == 0).select(
        "page_id", "url", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")
    )
    # Equal rows are judged once and repeated at the end.
    urls = found.where(F.size("hits") > 0).groupBy("page_id", "url").agg(F.count(F.lit(1)).alias("copies"))
    hits = with_hits(urls).select("page_id", "url", "copies", "host", "path", F.explode("hits").alias("hit")).select(
        "page_id", "url", "copies", "host", "path", "hit.*"
    )
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.when(F.col("listed").isNotNull(), F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"), rule.alias("rule"), "listed")))
    checked = (
        with_verdicts(hits, listed, facts["bytes"] or 0)
        .groupBy("page_id", "url", "copies", "host", "path")
        .agg(best.alias("best"))
        .select(
            "page_id", "url", "host", "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.listed", F.lit(default)).alias("verdict"),
            F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
        )
        .drop("copy")
    )
    return cleared.unionByName(checked)


def with_verdicts(hits: DataFrame, listed: DataFrame, text_bytes: int) -> DataFrame:
    """``hits`` with the verdict ``listed`` of their rule, null where the filter was wrong."""
    if text_bytes <= BROADCAST_BYTES:
        return hits.join(F.broadcast(listed), ["rule_host", "rule_path"], "left")
    copies = listed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES_OF_RULES - 1))))
    spread = hits.withColumn("copy", F.pmod(F.xxhash64("page_id", "url"), F.lit(COPIES_OF_RULES)).cast("int"))
    return spread.join(copies, ["rule_host", "rule_path", "copy"], "left")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may stay in the corpus by its address."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = judge_urls(read_table(spark, folder, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts in DuckDB by trying every rule on every url, over the table ``pages``.
PAGE_URL_VERDICTS_SQL = rf"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, SITE_RULES))}),
parts AS (
    SELECT page_id, coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1)), '') AS host,
        coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), best AS (
    SELECT page_id, max((length(rule_host || rule_path), rule_host || rule_path, r.verdict)) AS rule
    FROM parts JOIN rules r ON ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY page_id
)
SELECT p.page_id, host, path, rule[2] AS rule, coalesce(rule[3], '{ALLOW}') AS verdict FROM parts p LEFT JOIN best USING (page_id)
"""
