"""Judges URLs by block and allow rules, held in cascades of Bloom filters that are exact for the corpus."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.common import settled
from deanery.llm.spans import let

BLOCK_RULES = ("net/", "example.com/de/")
ALLOW_RULES = ("example.net/en/", "org/fr/")
#: Words in host names that put a host on the block list where no rule fits, by category.
BLOCKED_HOST_WORDS = {
    "advertising": "ad ads adserver adservers adclick adclicks advert adverts popunder popunders popup popups track tracker trackers tracking",
    "adult": "adult adults camgirls erotic erotica escort escorts hentai nude nudes porn porno sex sexy xxx",
    "betting": "bet bets betting blackjack bookmaker bookmakers casino casinos gambling jackpot jackpots lottery poker roulette slots sportsbook",
    "pharmacy": "cialis levitra meds pharmacy pharmacies pill pills rx tramadol viagra xanax",
    "spam": "backlinks clickbait clickfarm linkfarm malware phishing scam scams spam spammer spammers warez",
}
#: Words that stand next to those in joined names, as in "bestonlinecasino".
JOINED_WORDS = "best big buy cheap club discount easy fast free hot live lucky my new online order real royal shop site sites store top web win world"
#: Filters go to every task up to this size; a longer list is joined instead.
MAX_BITS = 1 << 26


class BloomCascade:
    """Exact membership of ``listed`` among the keys of ``universe`` (both: key string), with no join.

    The first filter holds the listed keys. Each further filter holds the keys of the other side that the
    one before lets through by mistake, until none is left. So the first filter that rejects a key tells
    its side. The false-positive rate follows the share of listed keys, which keeps the filters' size in
    proportion to ``listed``. They go to every task, so a list that needs over ``MAX_BITS`` does not ``fit`` and has none.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        inside = settled(listed.select("key").distinct())
        outside = universe.select("key").distinct().join(inside, "key", "left_anti")
        n, others = inside.count(), outside.count()
        self.hashes = max(4, math.ceil(math.log2(max(others, 1) / max(n, 1) + 1)))
        self.levels: list[tuple[int, Column]] = []
        self.fits = self.bits_for(n) <= MAX_BITS
        while n and self.fits:
            bits = self.bits_for(n)
            level = len(self.levels)
            places = inside.select(F.explode(F.array(*self.places(F.col("key"), level, bits))).alias("at"))
            words = {r["word"]: r["bits"] for r in places.groupBy(F.expr("at DIV 64").alias("word")).agg(
                F.bit_or(F.expr("shiftleft(1L, CAST(at % 64 AS int))")).alias("bits")).collect()}
            values = ",".join(str(words.get(i, 0)) for i in range(bits // 64))
            self.levels.append((bits, F.split(F.lit(values), ",").cast("array<bigint>")))
            inside, outside = settled(outside.where(self.passes(F.col("key"), level))), inside
            n = inside.count()

    def bits_for(self, n: int) -> int:
        return 64 * math.ceil((1.5 * self.hashes * n + 64) / 64)

    def places(self, key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(self.hashes)]

    def passes(self, key: Column, level: int) -> Column:
        bits, words = self.levels[level]
        held = F.lit(True)
        for at in self.places(key, level, bits):
            held &= F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
        return held

    def holds(self, key: Column) -> Column:
        """Whether ``key``, which must be of the universe, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is missing or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """The rules that would fit: each ending of the host up to ``labels`` long with each of the path's first folders."""
    endings = let(F.split(host, r"\."), lambda parts: F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), ".")))
    starts = let(F.split(path, "/"), lambda parts: F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(folders))),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>")))
    return let(starts, lambda s: F.flatten(F.transform(endings, lambda e: F.transform(s, lambda p: F.concat(e, p)))))


def judge(pages: DataFrame, block: tuple[str, ...], allow: tuple[str, ...], blocked_hosts: DataFrame) -> DataFrame:
    """``pages`` (host, path and any other columns) with ``rule`` and ``verdict``.

    A rule is a host and a path that ends in a slash; it fits its host and all subdomains where the
    URL's path starts with the rule's. The longest fitting rule decides. Where none fits, rule is null
    and the URL is blocked if its host is one of ``blocked_hosts`` (key).
    """
    spark, rules = pages.sparkSession, (*block, *allow)
    labels = max(r.split("/")[0].count(".") + 1 for r in rules)
    keys = rule_keys(F.col("host"), F.col("path"), labels, max(r.count("/") for r in rules))
    universe = settled(pages.select(F.explode(keys).alias("key")).distinct())
    blocked, allowed = (BloomCascade(spark.createDataFrame([(r,) for r in some], "key string"), universe)
                        for some in (block, allow))
    hosts = BloomCascade(blocked_hosts, pages.select(F.col("host").alias("key")))
    fitting = F.filter(keys, lambda k: blocked.holds(k) | allowed.holds(k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    found, listed = pages.withColumn("rule", longest), hosts.holds(F.col("host"))
    if not hosts.fits:
        known = blocked_hosts.select(F.col("key").alias("_key"), F.lit(True).alias("_listed")).distinct()
        found, listed = found.join(known, F.col("host") == F.col("_key"), "left"), F.col("_listed").isNotNull()
    listed = F.when(F.col("rule").isNotNull(), blocked.holds(F.col("rule"))).otherwise(listed)
    return found.select(*pages.columns, "rule", F.when(listed, "block").otherwise("allow").alias("verdict"))


def has_blocked_word(host: Column) -> Column:
    """Whether a part of ``host`` is a word of ``BLOCKED_HOST_WORDS``, or one joined with others, ``JOINED_WORDS`` or numbers.

    A part with any other letters does not count, so "uploads" and "alphabets" are no hits.
    """
    words = "|".join(" ".join(BLOCKED_HOST_WORDS.values()).split())
    beside = rf"(?:{words}|{'|'.join(JOINED_WORDS.split())}|[0-9]++){{0,4}}"
    return F.rlike(host, F.lit(rf"(?:^|[.-]){beside}(?:{words}){beside}(?:[.-]|$)"))


def url_verdicts(spark: SparkSession, folder: str, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether it is allowed or blocked.

    Hosts of the table ``blocked_hosts`` (key: lower case) are blocked besides those with a blocked word.
    """
    host, path = url_parts(F.col("url"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", host.alias("host"), path.alias("path"))
    hosts = pages.select(F.col("host").alias("key")).distinct()
    listed = hosts.where(has_blocked_word(F.col("key")))
    if blocked_hosts is not None:
        listed = listed.unionByName(hosts.join(blocked_hosts.select("key"), "key", "left_semi"))
    return judge(pages, BLOCK_RULES, ALLOW_RULES, listed)
