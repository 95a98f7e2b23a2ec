"""Judge URLs by rules and by an exact block list kept as a cascade of Bloom filters.

The first filter holds the listed hosts. The other hosts that it lets through by
mistake go into a second filter, the listed ones that this one matches go into a
third, and so on until nothing is matched by mistake. Because the cascade is
built over every host that occurs, its answers for them are exact, and pages are
judged by a few bit tests where they lie, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules as (verdict, host and path). A host stands for its subdomains too; the longest rule that fits wins.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

BITS_PER_KEY = 10
HASHES = 7
#: Filters travel to the tasks up to this size; a longer list is matched by a join.
FILTER_BYTES = 64 << 20


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null URL or one without '://'."""
    at = F.locate("://", url)
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _places(key: Column, level: int, size: int) -> Column:
    """The bits of a key in the filter of a level."""
    first, step = (F.pmod(F.xxhash64(key, F.lit(2 * level + k)), F.lit(size)) for k in (0, 1))
    return F.array(*((first + k * step) % size for k in range(HASHES)))


def _encode(keys: DataFrame, level: int, size: int) -> np.ndarray:
    """A Bloom filter as words of 64 bits, put together before it reaches the driver."""
    rows = (keys.select(F.explode(_places(F.col("key"), level, size)).alias("bit"))
            .groupBy(F.floor(F.col("bit") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas())
    words = np.zeros(-(-size // 64), np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words


def _holds(keys: DataFrame, words: np.ndarray, level: int, size: int) -> Column:
    shared = keys.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def test(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for places in batches:
            bit = np.stack(places.to_numpy()) if len(places) else np.zeros((0, HASHES), np.int64)
            yield pd.Series(((shared.value[bit >> 6] >> (bit & 63)) & 1).all(1))

    return test(_places(F.col("key"), level, size))


def build_cascade(universe: DataFrame) -> list[tuple[np.ndarray, int]]:
    """Filters for ``key, listed``, one row for each key that can be asked for."""
    members = universe.where("listed").select("key").checkpoint()
    others = universe.where("not listed").select("key").checkpoint()
    levels = []
    while count := members.count():
        size = 64 * -(-count * BITS_PER_KEY // 64)
        levels.append((_encode(members, len(levels), size), size))
        mistaken = others.where(_holds(others, levels[-1][0], len(levels) - 1, size)).checkpoint()
        members, others = mistaken, members
    return levels


def in_cascade(df: DataFrame, levels: Sequence[tuple[np.ndarray, int]]) -> Column:
    """Whether ``key`` is listed: the first filter that lacks it decides, by whose turn it was."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        words, size = levels[level]
        answer = F.when(_holds(df, words, level, size), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               keep: Sequence[str] = ("page_id",), url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` ('allow' or 'block') to every page.

    Where no rule fits, ``rule`` is null and a page is blocked if its host is in ``blocked``,
    a block list of any length with a column ``host``. Its names count whatever their case
    and however often they occur; nulls and hosts without pages change nothing.
    """
    host, path = split_url(F.col(f"`{url}`"))
    kept = [c for c in keep if c.lower() not in ("host", "path", "rule", "verdict", "key")]
    parsed = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    parsed = parsed.select("*", rule.alias("rule"), verdict.alias("verdict"), F.col("host").alias("key"))
    listed = blocked.select(F.lower("host").alias("key"), F.lit(True).alias("listed")).distinct()
    universe = (parsed.select("key").distinct().join(listed, "key", "left")
                .select("key", F.coalesce("listed", F.lit(False)).alias("listed")).checkpoint())
    if universe.where("listed").count() * BITS_PER_KEY <= 8 * FILTER_BYTES:
        found = in_cascade(parsed, build_cascade(universe))
    else:
        parsed = parsed.join(universe, "key")
        found = F.col("listed")
    method = F.when(found, F.lit("block")).otherwise(F.lit("allow"))
    return parsed.select(*(F.col(f"`{c}`") for c in kept), "host", "path", "rule",
                         F.coalesce("verdict", method).alias("verdict"))
