"""URL filter: exact rule lookup for every page through a cascade of Bloom filters.

A rule such as ``example.com/en/`` fits a host with all its subdomains and every path below. Each URL
has a few keys that a rule could have. To look them up without a join, the listed keys go into a
Bloom filter; keys of the corpus that pass it by mistake go into a second one, listed keys that pass
that one by mistake into a third, and so on until nobody is mistaken. As the false positives are
taken from all keys of the corpus, lookups are exact for every page. The first filter lets about as
many keys pass by mistake as are listed, so the cascade's size follows the list, not the corpus.

Everything runs as DataFrame expressions. Null URLs and URLs without ``://`` have an empty host and
path, and no rule fits them.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.stages import stored

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
LISTED = 1_000_000  # keys of a cascade, about; longer lists are split over several
SPLIT_SEED = -1

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_RULE = r"^[^/?#]+/([^?#]*/)?\z"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add `host`, in lower case, and `path`, replacing columns of these names."""
    part = [F.coalesce(F.regexp_extract(F.col(url), _PARTS, group), F.lit("")) for group in (1, 2)]
    host = F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": part[1]})


def possible_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every rule of at most so many host labels and folders that would fit a URL."""
    names = F.split(host, r"\.")
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    paths = F.transform(F.sequence(F.lit(1), F.least(slashes, F.lit(folders))),
                        lambda n: F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda name: F.transform(paths, lambda folder: F.concat(name, folder))))
    return F.when((host != "") & (slashes > 0), keys).otherwise(F.array().cast("array<string>"))


@dataclass
class BloomFilter:
    """Bits in words of 64, and how to test a key for them."""

    words: Column
    bits: int
    hashes: int
    seed: int

    @staticmethod
    def positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(seed + i)), F.lit(bits)) for i in range(hashes)]

    def may_hold(self, key: Column) -> Column:
        found = F.lit(True)
        for place in self.positions(key, self.bits, self.hashes, self.seed):
            word = F.get(self.words, F.floor(place / 64).cast("int"))
            found = found & (F.call_function("getbit", word, (place % 64).cast("int")) == 1)
        return found


def bloom_filter(keys: DataFrame, count: int, error: float, seed: int) -> BloomFilter:
    """A filter of `count` keys that other keys pass with about the chance `error`."""
    hashes = max(1, round(-math.log2(error)))
    bits = max(64, math.ceil(count * hashes / math.log(2)))
    places = keys.select(F.explode(F.array(*BloomFilter.positions(F.col("key"), bits, hashes, seed))).alias("place"))
    word = F.floor(F.col("place") / 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    words = {row.word: row.bits for row in places.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect()}
    written = ",".join(str(words.get(i, 0)) for i in range(math.ceil(bits / 64)))
    return BloomFilter(F.split(F.lit(written), ",").cast("array<long>"), bits, hashes, seed)


@dataclass
class Cascade:
    """Filters that alternately hold listed and mistaken keys."""

    filters: list[BloomFilter]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: exact, and without a join."""
        listed = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            listed = F.when(self.filters[level].may_hold(key), listed).otherwise(F.lit(level % 2 == 1))
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade of the distinct `listed` keys that is right for every key of `universe`; both have `key`."""
    holds, count = listed, listed.count()
    if not count:
        return Cascade([])
    size = universe.count()
    filters = [bloom_filter(holds, count, min(0.5, count / max(size, 1)), 0)]
    others = universe.where(filters[0].may_hold(F.col("key"))).distinct().join(F.broadcast(listed), "key", "left_anti")
    others = stored(others, "mistaken-keys")
    while count := others.count():
        filters.append(bloom_filter(others, count, 0.5, 100 * len(filters)))
        holds, others = others, holds.where(filters[-1].may_hold(F.col("key")))
    return Cascade(filters)


@dataclass
class SplitCascade:
    """Cascades that share a long list; the hash of a key says which of them has it."""

    parts: list[Cascade]

    def holds(self, key: Column) -> Column:
        held = self.parts[0].holds(key)
        for i, part in enumerate(self.parts[1:], 1):
            held = F.when(_part_of(key, len(self.parts)) == i, part.holds(key)).otherwise(held)
        return held


def _part_of(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(SPLIT_SEED)), F.lit(parts))


def build_split_cascade(listed: DataFrame, universe: DataFrame) -> SplitCascade:
    """As build_cascade, for a list of any length."""
    parts = math.ceil(listed.count() / LISTED)
    if parts <= 1:
        return SplitCascade([build_cascade(listed, universe)])
    own = [_part_of(F.col("key"), parts) == i for i in range(parts)]
    return SplitCascade([build_cascade(listed.where(part), universe.where(part)) for part in own])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each page, replacing columns of these names.

    `rules` has (action, rule), each rule once; a rule is a host, a slash, and folders that end in a
    slash. The longest rule that fits decides; of equally long ones, the one with the longer host. A
    page that no rule fits has a null rule and is allowed, as it is on no list.
    """
    if wrong := [row.rule for row in rules.where(~F.coalesce("rule", F.lit("")).rlike(_RULE)).select("rule").take(5)]:
        raise ValueError(f"not a host and folders that end in a slash: {wrong}")
    listed = rules.select(F.col("rule").alias("key"), "action").distinct()
    depth = listed.agg(F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))),
                       F.max(F.size(F.split("key", "/")) - 1)).first()
    parted = with_url_parts(pages, url)
    keys = possible_keys(F.col("host"), F.col("path"), depth[0] or 1, depth[1] or 1)
    universe = parted.select(F.explode(keys).alias("key"))
    known = build_split_cascade(listed.select("key"), universe)
    blocked = build_split_cascade(listed.where(F.col("action") == BLOCK).select("key"), listed.select("key"))
    fitting = F.transform(F.filter(keys, known.holds), lambda key: F.struct(F.length(key), F.instr(key, "/"), key.alias("rule")))
    judged = parted.withColumn("rule", F.array_max(fitting)["rule"])
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.holds(F.col("rule")), BLOCK).otherwise(ALLOW))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(RULES, "action string, rule string")
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
