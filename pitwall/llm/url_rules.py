"""Judging web addresses by a list of rules, with Bloom filters instead of a join.

A rule names a host and a path (``example.net/en/``).  It fits an address if the host is the rule's or one
below it, and the path starts with the rule's; of the rules that fit, the longest decides.  So an address has
few keys that could be rules: its host's endings with its path's beginnings, in the lengths that rules have.

Whether a key is on the list is asked of a cascade of Bloom filters.  The first holds the listed keys, the second
those keys of the corpus that the first takes for listed by mistake, the third the listed ones that the second
mistakes, and so on until no mistake is left.  For every key of the corpus the answer is exact.  The filters are a few
bytes a rule, and every task gets them whole: judging moves no rows at all, and building moves only keys.

Defined results: an address that is null or has no ``://`` has an empty host and path and fits no rule; repeated
rows are judged alike; an empty list leaves every address to the default; an empty table gives an empty result.
Rules that are null anywhere are left out.  If a key is listed both ways, it blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (rule, verdict) for the job over a table of pages.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Share of foreign keys that one filter takes for its own.
MISTAKES = 1 / 1024
#: A filter never grows beyond 128 MB, which is enough for some seventy million rules.
MAX_BITS = 1 << 30


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


@dataclass(frozen=True)
class BloomFilter:
    """A row with the filter's bits in words of 64, and how to look a key up in them."""

    words: DataFrame
    bits: int
    hashes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, seed: int, mistakes: float = MISTAKES) -> BloomFilter:
        bits = 64 * math.ceil(max(1, keys.count() * math.log2(1 / mistakes) / math.log(2)) / 64)
        if bits > MAX_BITS:
            raise ValueError(f"the filter needs {bits} bits and may have {MAX_BITS}; divide the list of rules")
        empty = cls(keys, bits, math.ceil(math.log2(1 / mistakes)), seed)
        ones = (keys.select(F.explode(empty._places(F.col("key"))).alias("bit"))
                .groupBy(F.shiftright("bit", 6).alias("id"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("word")))
        words = (keys.sparkSession.range(bits // 64).join(ones, "id", "left")
                 .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias("all"))
                 .select(F.col("all.word").alias("words")).checkpoint())
        return cls(words, bits, empty.hashes, seed)

    def _places(self, key: Column) -> Column:
        """The key's bits: steps of one hash from another."""
        start, step = (F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), F.lit(i), key), 33) for i in (0, 1))
        return F.transform(F.sequence(F.lit(0), F.lit(self.hashes - 1)), lambda i: (start + i * step) % self.bits)

    def holds(self, key: Column, words: Column) -> Column:
        """True for every key of the filter, and for few others; ``words`` is the column that has its bits."""
        return F.forall(self._places(key), lambda bit: F.getbit(
            F.get(words, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1)


@dataclass(frozen=True)
class Cascade:
    """Bloom filters that together tell exactly which keys of a corpus are listed."""

    filters: list[BloomFilter]

    @classmethod
    def of(cls, listed: DataFrame, corpus_keys: DataFrame, mistakes: float = MISTAKES) -> Cascade:
        """Both tables have one row a ``key``."""
        listed = listed.checkpoint()
        filters = [BloomFilter.of(listed, 0, mistakes)]
        mine, others = listed, _held(corpus_keys, filters[0]).join(listed, "key", "left_anti").checkpoint()
        while not others.isEmpty():
            filters.append(BloomFilter.of(others, len(filters), mistakes))
            mine, others = others, _held(mine, filters[-1]).checkpoint()
        return cls(filters)

    def with_words(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the filters' bits; each column is read once and reaches the tasks as a constant."""
        return rows.withColumns({f"{name}{i}": f.words.scalar() for i, f in enumerate(self.filters)})

    def holds(self, key: Column, name: str) -> Column:
        """A key is listed if the first filter that misses it holds keys that aren't."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for i in reversed(range(len(self.filters))):
            answer = F.when(~self.filters[i].holds(key, F.col(f"{name}{i}")), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def _held(keys: DataFrame, by: BloomFilter) -> DataFrame:
    return keys.withColumn("words", by.words.scalar()).where(by.holds(F.col("key"), F.col("words"))).select("key")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per page its host and path, the rule that decides (null if none fits) and the verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); a page that fits none gets ``default``.
    """
    rules = rules.dropna().select(ascii_lower(F.col("host")).alias("host"), "path", "verdict")
    sizes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters")).distinct()
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", possible_keys([(r.labels, r.letters) for r in sizes.collect()]))
    corpus_keys = keyed.select(F.explode("keys").alias("key")).distinct().checkpoint()
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict")).checkpoint()
    known = Cascade.of(listed.select("key"), corpus_keys)
    blocks = Cascade.of(listed.where("verdict = 'block'").select("key"), corpus_keys)
    fits = F.filter("keys", lambda key: known.holds(key, "known"))
    longest = F.array_max(F.transform(fits, lambda key: F.struct(F.length(key).alias("letters"), key.alias("key"))))["key"]
    ruled = blocks.with_words(known.with_words(keyed, "known").select("page_id", "host", "path", longest.alias("rule")),
                              "blocks")
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(blocks.holds(F.col("rule"), "blocks"), "block")
    return ruled.select("page_id", "host", "path", "rule", verdict.otherwise("allow").alias("verdict"))


def possible_keys(sizes: Iterable[tuple[int, int]]) -> Column:
    """The keys of an address that could be rules, for rules of these numbers of host labels and path letters."""
    labels = F.size(F.split("host", r"\."))
    keys = [F.when((labels >= n) & (F.length("path") >= m) & (F.col("host") != ""),
                   F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m))) for n, m in sizes]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every address of ``pages`` by :data:`RULES`."""
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    rules = spark.createDataFrame(RULES, "rule string, verdict string").select(host.alias("host"), path.alias("path"), "verdict")
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
