"""URL rules as cascades of Bloom filters: exact for every key the corpus can ask for, and applied without joins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.storage import stored

HASHES = 6

# Verdict, host and path of the site rules.
SITE_RULES = "VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')"

# What page_verdicts returns, in DuckDB's SQL.
PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, rhost, rpath) AS (VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
                                             ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
rest AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS r FROM pages),
parts AS (SELECT page_id, translate(regexp_extract(r, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                 regexp_extract(r, '^[^/?#]*([^?#]*)', 1) AS path FROM rest)
SELECT page_id, host, path, arg_max(rhost || rpath, length(rhost || rpath)) AS rule,
       coalesce(arg_max(verdict, length(rhost || rpath)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = rhost OR ends_with(host, '.' || rhost)) AND starts_with(path, rpath)
GROUP BY page_id, host, path
"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What stands between the host and the next ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that would fit the URL, as host and path in one string: its host or a parent domain, with a beginning of its path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(path)),
                             lambda n: F.left(path, n))
    return F.flatten(F.transform(domains, lambda d: F.transform(beginnings, lambda p: F.concat(d, p))))


def positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def bloom_filter(keys: DataFrame, level: int, others: int) -> tuple[int, Column]:
    """Size in bits, and the words, of a filter of ``keys`` that lets about as many of ``others`` further keys pass as it has keys."""
    count = max(1, keys.count())
    bits = 64 * math.ceil(count * (HASHES + 1.5 * math.log2(2 + others / count)) * 1.5 / 64)
    places = keys.select(F.explode(F.array(*positions(F.col("key"), level, bits))).alias("at"))
    words = dict(places.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))"))).collect())
    listed = ",".join(str(words.get(i, 0)) for i in range(bits // 64))
    return bits, F.split(F.lit(listed), ",").cast("array<bigint>")


def passes(key: Column, level: int, bloom: tuple[int, Column]) -> Column:
    bits, words = bloom
    test = F.lit(True)
    for at in positions(key, level, bits):
        test = test & (F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1)
    return test


def cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[int, Column]]:
    """Filters that together tell the ``listed`` keys from all others of the ``universe``.

    The first filter has the listed keys, the second the other keys that pass the first, the
    third the listed keys that pass the second, and so on until none passes. Only the filters,
    whose size follows the number of listed keys, come to the driver.
    """
    levels = [bloom_filter(listed, 0, universe.count())]
    inside = listed
    outside = stored(universe.where(passes(F.col("key"), 0, levels[0])).join(listed, "key", "left_anti").distinct(), "passing")
    while not outside.isEmpty():
        levels.append(bloom_filter(outside, len(levels), inside.count()))
        inside, outside = outside, stored(inside.where(passes(F.col("key"), len(levels) - 1, levels[-1])), "passing")
    return levels


def is_listed(key: Column, levels: list[tuple[int, Column]]) -> Column:
    """Whether the key is one of those that the cascade lists."""
    found = F.lit(False)
    for level in reversed(range(len(levels))):
        found = passes(key, level, levels[level]) & ~found
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict in place of any of these names.

    ``rules`` has the columns verdict (allow or block), host and path. A rule fits its host and
    all subdomains where the URL's path starts with the rule's. The longest fitting rule
    decides; a rule that both allows and blocks, blocks. Without a fitting rule, ``rule`` is null and the
    verdict is ``otherwise``. A null URL, or one without ``://``, has an empty host and path.
    """
    split = pages.withColumns({"host": url_host(pages[url_column]), "path": url_path(pages[url_column])})
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().orderBy(F.length("path")).collect()]
    asked = rule_keys(F.col("host"), F.col("path"), lengths)
    universe = split.select("host", "path").select(F.explode(asked).alias("key"))
    blocks, allows = (cascade(rules.where(F.col("verdict") == v).select(F.concat("host", "path").alias("key")).distinct(), universe)
                      for v in ("block", "allow"))
    fitting = F.filter(asked, lambda key: is_listed(key, blocks) | is_listed(key, allows))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))
    return split.withColumn("rule", longest["key"]).withColumn("verdict", F.when(F.col("rule").isNull(), otherwise).when(
        is_listed(F.col("rule"), blocks), "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the site rules on every page under ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.sql(f"SELECT * FROM ({SITE_RULES}) AS rules(verdict, host, path)")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
