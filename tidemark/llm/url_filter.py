"""Judge URLs by a list of host and path rules: a blocked Bloom filter first, then an exact join.

Each URL yields the keys under which a rule could list it: its host and every parent
domain, each with the path prefixes of the lengths that rules have. The filter drops nearly
all keys without a rule; only URLs with a possible hit are joined with the exact list.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import bind, lower_ascii

#: 64-bit blocks at most (1 MB). A longer list fills them further, and the exact join drops more false hits.
MAX_BLOCKS = 1 << 17
KEYS_PER_BLOCK = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path behind it; both empty without one."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return lower_ascii(part("://([^/?#]*)")), part("://[^/?#]*([^?#]*)")


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(blocks)).cast("int")


def _mask(hashed: Column) -> Column:
    """Four bits of a 64-bit block, by four groups of six bits of the hash."""
    def bit(group: int) -> Column:
        place = F.shiftrightunsigned(hashed, 6 * group).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def bloom_blocks(keys: DataFrame, key: str) -> list[int]:
    """A blocked Bloom filter of the keys: each sets four bits in one 64-bit block."""
    n, blocks = keys.count(), 1
    while blocks * KEYS_PER_BLOCK < n and blocks < MAX_BLOCKS:
        blocks *= 2
    hashed = keys.select(F.xxhash64(key).alias("h"))
    out = [0] * blocks
    for block, bits in hashed.groupBy(_block(F.col("h"), blocks)).agg(F.bit_or(_mask(F.col("h")))).collect():
        out[block] = bits
    return out


def may_be_listed(key: Column, blocks: list[int]) -> Column:
    """False only for keys that are certainly not in the filter."""
    table = F.from_json(F.lit(json.dumps(blocks)), "array<bigint>")
    return bind(F.xxhash64(key), lambda h: bind(_mask(h), lambda mask: (
        F.get(table, _block(h, len(blocks))).bitwiseAND(mask) == mask)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``, kept as struct ``row``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; the longest fitting rule wins,
    and of two as long the one with the longer host. A URL without a rule, also a null one,
    gets ``default`` and a null rule. Repeated URLs and rules change nothing.
    """
    listed = rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
                          F.col("verdict").alias("rule_verdict")).where("rule_host is not null").withColumn(
                              "key", F.concat("rule_host", "rule_path"))
    listed = listed.groupBy("key").agg(F.min("rule_host").alias("rule_host"), F.min("rule_verdict").alias("rule_verdict"))
    shape = rules.agg(F.array_sort(F.collect_set(F.char_length(F.coalesce("path", F.lit(""))))).alias("lengths"),
                      F.max(F.size(F.split("host", r"\."))).alias("labels")).first()
    blocks = bloom_blocks(listed, "key")

    host, path = host_and_path(F.col(url))

    def parents(labels: Column) -> Column:
        """The host and its parent domains that have no more labels than the longest listed host."""
        n = F.size(labels)
        first = F.greatest(F.lit(1), n - (shape["labels"] or 1) + 1)
        return F.transform(F.sequence(first, n), lambda k: F.array_join(F.slice(labels, k, n), "."))

    lengths = F.array(*map(F.lit, shape["lengths"])) if shape["lengths"] else F.array().cast("array<int>")
    prefixes = F.transform(F.filter(lengths, lambda k: k <= F.char_length("path")), lambda k: F.substring("path", F.lit(1), k))
    keys = F.flatten(F.transform(bind(F.split("host", r"\."), parents),
                                 lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    hits = (pages.where(F.col(url).isNotNull()).select(F.col(url).alias("hit_url")).distinct()
            .withColumns({"host": host_and_path(F.col("hit_url"))[0], "path": host_and_path(F.col("hit_url"))[1]})
            .select("hit_url", F.explode(F.filter(keys, lambda k: may_be_listed(k, blocks))).alias("key")))
    rank = F.struct(F.char_length("key"), F.char_length("rule_host"), "key")
    found = hits.join(listed, "key").groupBy("hit_url").agg(
        F.max_by("key", rank).alias("rule"), F.max_by("rule_verdict", rank).alias("rule_verdict"))

    rows = pages.select(F.struct("*").alias("row"), F.col(url).alias("page_url"), host.alias("host"), path.alias("path"))
    return rows.join(found, F.col("page_url") == F.col("hit_url"), "left").select(
        "row", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))
