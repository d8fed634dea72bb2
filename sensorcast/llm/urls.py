"""URL filters: path rules and a Bloom filter cascade over listed domains.

A cascade holds exact membership in little space: level 1 is a Bloom filter
of the listed keys, level 2 one of the unlisted keys that level 1 wrongly
accepts, level 3 one of the listed keys that level 2 wrongly accepts, and so
on until no mistake is left among all keys of the corpus.  Pages are then
judged by probing bits, without a join against the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored

# (verdict, host, path prefix); a rule fits its host and every subdomain.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Domains whose pages are unwanted under any path.
LISTED_DOMAINS = ["spam-farm.example.org", "spam-farm.example.com", "spam-farm.example.net",
                  "cheap-pills.example.com", "cheap-pills.example.org", "cheap-pills.example.net"]

HASHES = 4
BITS_PER_KEY = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def domains(host: Column) -> Column:
    """The host and every domain above it: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, "\\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct<verdict, rule>``; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    choice = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, domain, prefix in reversed(longest_first):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + prefix).alias("rule"))).otherwise(choice)
    return choice


def _positions(key: Column, level: int, n_words: int) -> Column:
    """Bit positions of a key in one level's filter of ``n_words`` 64-bit words."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(64 * n_words)) for k in range(HASHES)])


def _filter_words(keys: DataFrame, level: int, n_words: int) -> list[int]:
    """The Bloom filter of ``keys``: its 64-bit words, in order."""
    bits = keys.select(F.explode(_positions(F.col("key"), level, n_words)).alias("bit"))
    found = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))).alias("mask"))
    filled = dict(found.collect())
    return [filled.get(i, 0) for i in range(n_words)]


def _accepts(key: Column, level: int, filter_words: list[int]) -> Column:
    """Whether one level's filter accepts the key."""
    table = F.lit(filter_words).cast("array<bigint>")
    return F.forall(_positions(key, level, len(filter_words)), lambda bit: F.getbit(
        F.get(table, F.floor(bit / 64).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1)


def build_cascade(listed: DataFrame, universe: DataFrame, max_keys: int = 1_000_000) -> list[list[int]]:
    """Filters, level by level, that tell listed keys from all others of ``universe``.

    Both tables have one column ``key``; only listed keys that occur in
    ``universe`` matter.  The filters travel to every task, so a list whose
    first level would exceed ``max_keys`` keys is refused: split the keys by
    hash and build one cascade for each part.
    """
    listed, universe = listed.select("key").distinct(), universe.select("key").distinct()
    inside = stored(listed.join(universe, "key", "left_semi"), "cascade-listed")
    outside = stored(universe.join(listed, "key", "left_anti"), "cascade-others")
    levels: list[list[int]] = []
    n_keys = inside.count()
    while n_keys:
        if n_keys > max_keys:
            raise ValueError(f"{n_keys} keys are too many for one cascade; split them by hash")
        level = len(levels)
        # A power of two of words, so that sizes are stable.
        n_words = max(1, 1 << max(0, (n_keys * BITS_PER_KEY - 1).bit_length() - 6))
        levels.append(_filter_words(inside, level, n_words))
        mistaken = outside.where(_accepts(F.col("key"), level, levels[-1]))
        inside, outside = stored(mistaken, "cascade-level"), inside
        n_keys = inside.count()
    return levels


def in_cascade(key: Column, levels: list[list[int]]) -> Column:
    """Exact membership of any key of the cascade's universe.

    The first level that rejects the key decides: odd levels hold listed keys
    and even levels hold others, so a rejection means the opposite.
    """
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(_accepts(key, level, levels[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides.  Without one, a page is blocked if its
    host or a domain above it is listed (``listed`` has a column ``key``).
    Null urls and those without ``://`` have an empty host and path, fit no
    rule and are allowed.  Repeated rows give repeated results.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                          path_of(F.col(url_col)).alias("path"))
    hosts = parsed.select("host").distinct()
    universe = hosts.select(F.explode(domains(F.col("host"))).alias("key"))
    levels = build_cascade(listed, universe)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    is_listed = F.exists(domains(F.col("host")), lambda d: in_cascade(d, levels))
    return parsed.withColumn("match", rule).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), F.when(is_listed, "block").otherwise("allow")).alias("verdict"))
