"""URL verdicts from pattern rules, each indexed by its rarest literal word.

A rule can only match a URL that holds all of the rule's whole words, so it is filed under
the one that occurs in the fewest URLs; one without a word of ASCII letters or digits is
filed under the empty word, which every URL gets. The words of a URL fetch the candidate rules, and
only those run their regular expression. All steps are DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.batches import free_name, name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Verdict for a host, all its subdomains, and the paths that start as the rule's does: ``example.com/en/``."""

    site: str
    verdict: str


@dataclass(frozen=True)
class HostWords:
    """Blocks hosts that hold these words side by side, as in ``casino-win`` or ``www.casino.win``."""

    words: tuple[str, ...]


SITES = (
    SiteRule("com/", "allow"),
    SiteRule("example.com/en/", "block"),
    SiteRule("www.example.com/en/", "allow"),
    SiteRule("net/es/", "block"),
    SiteRule("net/fr/", "block"),
)

#: Host names of gambling, adult, advertising and tracking sites.
UNWANTED_HOSTS = tuple(HostWords(tuple(x.split())) for x in (
    "casino", "free bets", "sports betting", "online poker", "slots", "jackpot",
    "porn", "xxx", "sex cams",
    "ads", "adserver", "doubleclick", "track", "tracker", "tracking", "clickbank",
))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + F.lit(1), F.length(rest)), r"\A[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.translate(str.maketrans(UPPER, LOWER)))


def _row(rule: SiteRule | HostWords) -> tuple:
    """Rule text, verdict, strength, expression over ``host`` + newline + ``path``, and words a match must hold."""
    quote = lambda x: re.sub(r"([^0-9A-Za-z\x80-\U0010FFFF])", r"\\\1", x)
    if isinstance(rule, HostWords):
        return None, "block", -1, r"\A(?:[^\n]*[^a-z0-9\n])?" + "[._-]".join(map(quote, rule.words)) + r"(?![a-z0-9])[^\n]*\n", list(rule.words)
    host, slash, path = rule.site.partition("/")
    whole = _words(host) + _words(path[:len(path) - len(re.search("[0-9A-Za-z]*$", path)[0])])  # the last may go on in the URL
    return rule.site, rule.verdict, len(rule.site), rf"\A(?:[^\n]*\.)?{quote(host)}\n{quote(slash + path)}", whole


def _table(spark: SparkSession, rules: Sequence[SiteRule | HostWords]) -> DataFrame:
    """The given rules as rows; they come from the caller's code, so their number is bounded."""
    names = ("rule", "verdict", "strength", "expression", "words")
    rows = [F.struct(*[(F.array(*map(F.lit, v or [""])) if n == "words" else F.lit(v).cast("int" if n == "strength" else "string")).alias(n)
                       for n, v in zip(names, _row(r))]) for r in dict.fromkeys(rules)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[SiteRule | HostWords] = SITES + UNWANTED_HOSTS) -> DataFrame:
    """Each row with its URL's ``host`` and ``path``, the longest fitting site ``rule`` or null, and the ``verdict``.

    Where no site rule fits, a URL is blocked if its host holds unwanted words and allowed
    otherwise. Null URLs and text without ``://`` have an empty host and path and are allowed
    unless a rule fits them. Input columns named like a result column give way to it.
    """
    spark = pages.sparkSession
    pages = pages.select(*[name(c) for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}])
    host, path = url_parts(name(url_col).cast("string"))
    whole = F.concat(F.col("host"), F.lit("\n"), F.col("path"))
    tokens = F.array_union(F.array(F.lit("")), F.split(F.translate(whole, UPPER, LOWER), "[^a-z0-9]+"))
    urls = pages.select(host.alias("host"), path.alias("path")).distinct()
    found = urls.select("host", "path", F.explode(tokens).alias("word"))

    table = _table(spark, rules)
    listed = table.select("*", F.explode("words").alias("word"))
    frequency = found.join(F.broadcast(listed.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("n"))
    index = (listed.join(frequency, "word", "left")
             .groupBy("expression")
             .agg(F.min_by(F.struct("rule", "verdict", "strength", "word"), F.struct(F.coalesce("n", F.lit(0)), "word")).alias("r"))
             .select("expression", "r.*"))
    best = (found.join(F.broadcast(index), "word")
            .where(F.rlike(whole, F.col("expression")))
            .groupBy("host", "path").agg(F.max(F.struct("strength", "rule", "verdict")).alias("best"))
            .select(F.col("host").alias("h"), F.col("path").alias("p"), "best"))
    return (pages.withColumns({"host": host, "path": path})
            .join(best, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left")
            .select(*[name(c) for c in pages.columns], "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdict for the address of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).drop("url")
