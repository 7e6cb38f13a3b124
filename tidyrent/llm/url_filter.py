"""Judge page URLs by prefix rules and by a large list of blocked URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only track visits.
TRACKING = r"^(utm_[^=]*|ref|gclid|fbclid)(=.*)?$"
# The filter keeps about this many bits for a listed URL and sets HASHES of
# the 64 bits of the URL's block.
BITS_PER_URL, HASHES = 12, 5


@dataclass(frozen=True)
class Rule:
    """What to do with the URLs of a host, its subdomains and a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def _after_scheme(url: Column) -> Column:
    """What follows the first '://'; empty for null or without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """The text from '://' up to '/', '?', '#' or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The text after the host up to '?', '#' or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page: without scheme, default port,
    closing slash, fragment and tracking parameters, the others sorted."""
    host = F.regexp_replace(host_of(url), r":(80|443)\z", "")
    path = F.regexp_replace(path_of(url), r"/+\z", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _bits(url: Column) -> Column:
    """The bits that a URL sets in its block."""
    spread = F.xxhash64(url, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(HASHES):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def blocked_bloom(listed: DataFrame) -> tuple[DataFrame, int]:
    """The filter of a table of distinct URLs: rows (block, word), and the
    number of blocks. A block is one 64-bit word, so a look-up reads one row."""
    blocks = max(1, listed.count() * BITS_PER_URL // 64)
    words = listed.groupBy(F.pmod(F.xxhash64("url"), F.lit(blocks)).alias("block")).agg(
        F.bit_or(_bits(F.col("url"))).alias("word"))
    return store(words, "url-bloom"), blocks


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add host, path, rule, listed and verdict to every page.

    The longest rule that fits decides; a rule fits its host and all
    subdomains where the URL's path starts with the rule's. Pages without a
    rule are blocked if their canonical URL is among those of `listed` (column
    url), else allowed. A blocked Bloom filter passes pages that may be listed
    to an exact join, so that few pages are shuffled; the join removes false
    hits. Null URLs have an empty host and path, fit no rule and are never
    listed. Rows and other columns stay; input columns with the added names
    are replaced.
    """
    host, path, url = F.col("host"), F.col("path"), F.col("url")
    judged = add_results(pages, {"host": host_of(url), "path": path_of(url), "_page": canonical(url)})
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, F.lit(rule.name)).otherwise(name), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    judged = add_results(judged, {"rule": name, "verdict": verdict})

    exact = store(listed.filter(url.isNotNull()).select(canonical(url).alias("url")).filter(url != "").distinct(), "listed-urls")
    words, blocks = blocked_bloom(exact)
    looked_up = judged.withColumn("_block", F.pmod(F.xxhash64("_page"), F.lit(blocks))).join(
        words.select(F.col("block").alias("_b"), F.col("word").alias("_word")), F.col("_block") == F.col("_b"), "left")
    mask = _bits(F.col("_page"))
    looked_up = looked_up.withColumn(
        "_maybe", F.coalesce(F.col("_word").bitwiseAND(mask) == mask, F.lit(False))).drop("_block", "_b", "_word")
    maybe = looked_up.filter("_maybe").join(
        exact.select(F.col("url").alias("_url")), F.col("_page") == F.col("_url"), "left")
    never = looked_up.filter(~F.col("_maybe")).withColumn("_url", F.lit(None).cast("string"))
    both = maybe.unionByName(never)
    hit = F.col("_url").isNotNull()
    return add_results(both, {
        "listed": hit,
        "verdict": F.coalesce("verdict", F.when(hit, F.lit("block")).otherwise(F.lit("allow"))),
    }).drop("_page", "_maybe", "_url")
