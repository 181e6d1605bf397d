"""Allow and block lists of sites, answered from a Bloom filter cascade.

A list holds keys such as ``example.net/en/``: a host, which stands for its
subdomains too, and a folder of its pages. A url is judged by the longest key
that fits it.

A Bloom filter alone takes some unlisted keys for listed ones. Here the keys
that can ever be asked for are known: those of the urls at hand. So a second
filter holds the keys that the first one lets through wrongly, a third one the
listed keys that the second one would reject, and so on until nothing is left
over. Every key of these urls then gets its exact answer, without a join of the
urls with the list.

The first filter is sized so that about as many keys pass wrongly as are
listed. All filters together thus take some bits for each listed key and twofold
growth of the urls, never a share of the urls, and travel inside the plan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import checkpointed

BLOCK, ALLOW = "block", "allow"

# Keys and what they say of the pages below them.
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))

# Bits of one row of ``bitmap_construct_agg``, and the most bytes that one filter may add to a plan.
_BITMAP_BITS = 8 * 4096
LARGEST_FILTER = 64 << 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, shapes: Iterable[tuple[int, int]]) -> Column:
    """The keys that would fit a url, longest first; a shape is a key's number of host labels and of slashes.

    Only shapes that the list has are built, so a url of many labels and folders has few keys.
    """
    slashes = F.size(F.split(path, "/")) - 1
    keys = [
        F.when(slashes >= depth, F.concat(F.substring_index(host, ".", -labels), F.substring_index(path, "/", depth), F.lit("/")))
        for labels, depth in shapes
    ]
    found = F.array_distinct(F.filter(F.array(*keys), lambda key: key.isNotNull()))
    by_length = F.array_sort(F.transform(found, lambda key: F.struct((-F.length(key)).alias("size"), key.alias("key"))))
    return F.transform(by_length, lambda pair: pair["key"])


def _positions(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


class Cascade:
    """Filters that part the keys of a known universe into listed and unlisted ones.

    ``listed`` and ``others`` hold one column ``key``. ``others`` may hold listed
    keys and repeated ones. Only the keys that pass the first filter are
    shuffled; these are about as many as are listed.
    """

    def __init__(self, listed: DataFrame, others: DataFrame):
        self.levels: list[tuple[bytes, int, int]] = []
        inside = checkpointed(listed.select("key").distinct())
        n_inside = inside.count()
        n_others = others.agg(F.approx_count_distinct("key")).first()[0]
        self._add(inside, n_inside, min(0.5, max(1, n_inside) / max(1, n_others)))
        outside = others.where(self._holds(F.col("key"), 0)).select("key").distinct()
        outside = checkpointed(outside.join(inside, "key", "left_anti"))
        while n_outside := outside.count():
            self._add(outside, n_outside, 0.5)
            passed = checkpointed(inside.where(self._holds(F.col("key"), len(self.levels) - 1)))
            inside, outside = outside, passed

    def _add(self, keys: DataFrame, n_keys: int, error: float) -> None:
        """One more filter over ``keys``, with this share of wrong answers for other keys."""
        bits = max(64, math.ceil(-n_keys * math.log(error) / math.log(2) ** 2))
        hashes = max(1, round(-math.log2(error)))
        if bits > 8 * LARGEST_FILTER:
            raise ValueError(f"a filter of {n_keys} keys takes {bits // 8} bytes; split the list, at most {LARGEST_FILTER} fit")
        level = len(self.levels)
        set_bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits, hashes))).alias("bit"))
        # Bitmaps count their rows from 1 and their bits from 0.
        rows = (
            set_bits.select((F.col("bit") + 1).alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
            .collect()
        )
        found = {row["row"]: bytes(row["bitmap"]) for row in rows}
        empty = bytes(_BITMAP_BITS // 8)
        table = b"".join(found.get(i + 1, empty) for i in range(-(-bits // _BITMAP_BITS)))
        self.levels.append((table[: -(-bits // 8)], bits, hashes))

    def _holds(self, key: Column, level: int) -> Column:
        table, bits, hashes = self.levels[level]

        def is_set(position: Column) -> Column:
            byte = F.substring(F.lit(table), (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(position, F.lit(8)).cast("int")) == 1

        tests = [is_set(position) for position in _positions(key, level, bits, hashes)]
        holds = tests[0]
        for test in tests[1:]:
            holds = holds & test
        return holds

    def contains(self, key: Column) -> Column:
        """True if a key of the universe is listed: the first filter that lacks it decides."""
        last = len(self.levels)
        answer = F.lit(last % 2 == 1)
        for level in reversed(range(last)):
            answer = F.when(self._holds(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds ``key, action``; a key is a host, a slash and any folders,
    each ended by a slash. ``rule`` is the longest key that fits the url, null
    if none does. ``verdict`` is its action; unlisted urls are allowed. Null
    urls and those without ``://`` have an empty host and path, which no key
    fits. Repeated rows are judged alike and all kept; columns of these four
    names are replaced. A key that is both blocked and allowed is blocked.
    """
    slash = F.instr("key", "/")
    rules = rules.select("key", "action", F.expr("substring(key, 1, instr(key, '/') - 1)").alias("host"))
    if rules.where((slash < 2) | ~F.col("key").endswith("/") | F.col("key").isNull()).limit(1).count():
        raise ValueError("a rule is a host and folders that end in a slash, like example.net/en/")
    labels = F.size(F.split("host", r"\.")).alias("labels")
    depth = (F.size(F.split("key", "/")) - 1).alias("depth")
    shapes = [tuple(row) for row in rules.select(labels, depth).distinct().collect()]
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    keys = candidate_keys(F.col("host"), F.col("path"), sorted(shapes))
    listed = Cascade(rules, judged.select(F.explode(keys).alias("key")))
    blocked = Cascade(rules.where(F.col("action") == BLOCK), rules)
    rule = F.get(F.filter(keys, listed.contains), F.lit(0))
    verdict = F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.withColumn("rule", rule).withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` under ``RULES``."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(list(RULES), "key string, action string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
