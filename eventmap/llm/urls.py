"""Allow and block web pages by URL: a few host rules, then a long list of URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name a visitor's origin, not a page.
TRACKING = "^(utm_[a-z]+|ref|gclid|fbclid)="


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page: no scheme, ``www.``, default port,
    trailing slash, fragment or tracking parameters; parameters in order.
    Null where there is no host."""
    site = F.regexp_replace(host(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(site != "", F.concat(site, F.regexp_replace(path(url), "/+$", ""),
                                       F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _block_and_mask(name: Column, blocks: int, bits: int = 6) -> list[Column]:
    """A name's place in the Bloom filter: one 64-bit block, and its bits there."""
    chosen = F.xxhash64(name, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(bits):
        bit = F.shiftrightunsigned(chosen, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return [F.pmod(F.xxhash64(name), F.lit(blocks)).alias("__block"), mask.alias("__mask")]


def mark_listed(pages: DataFrame, listed: DataFrame, url: str = "url", blocks: int = 1 << 18) -> DataFrame:
    """Add ``listed``: whether the page's canonical URL is that of a row of ``listed``.

    A blocked Bloom filter of the list, a table of at most ``blocks`` 64-bit
    blocks whatever the length of the list, goes to every task and clears most
    pages where they are read.  Only possible hits are shuffled, to an exact join
    that removes the false positives; a longer list sends more pages there but
    changes no result.  About ``10 * blocks`` bytes hold ``6 * blocks`` URLs well.

    Null URLs and those without a host are never listed.  Repeated pages stay;
    repeated and null entries of the list count once and not at all.
    """
    names = listed.select(canonical(F.col("url")).alias("__listed")).where("__listed is not null").distinct()
    bloom = (names.select(*_block_and_mask(F.col("__listed"), blocks))
             .groupBy("__block").agg(F.bit_or("__mask").alias("__bits")))
    own = pages.drop("listed").withColumn("__name", canonical(F.col(url)))
    tested = own.select("*", *_block_and_mask(F.col("__name"), blocks)).join(F.broadcast(bloom), "__block", "left")
    possible = F.col("__name").isNotNull() & F.coalesce(
        F.col("__bits").bitwiseAND(F.col("__mask")) == F.col("__mask"), F.lit(False))
    columns = own.columns[:-1]
    cleared = tested.where(~possible).select(*columns, F.lit(False).alias("listed"))
    hits = tested.where(possible).join(names, F.col("__name") == F.col("__listed"), "left") \
                 .select(*columns, F.col("__listed").isNotNull().alias("listed"))
    return cleared.unionByName(hits)


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    The longest rule that fits decides, and its name is given; without one,
    pages on the list are blocked and the rest allowed.
    """
    found = mark_listed(pages.withColumnRenamed("listed", "__own"), listed, url).withColumns({"__host": host(F.col(url)), "__path": path(F.col(url))})
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("__host") == r.host) | F.col("__host").endswith("." + r.host)) & F.col("__path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    kept = [F.col("__own").alias(c) if c == "listed" else F.col(f"`{c}`")
            for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return found.select(*kept, F.col("__host").alias("host"), F.col("__path").alias("path"), rule.alias("rule"),
                        F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
