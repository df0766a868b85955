"""Filter pages by host: explicit rules first, then the host's reputation.

A host's reputation is how often its labelled pages turned out bad. Most hosts have few labels, so
their share is shrunk towards that of their registered domain, which is shrunk towards its
suffix, and that towards all pages. At each level the strength of the shrinkage is estimated from
how much the members differ beyond chance (a beta-binomial model). A host is blocked only when
even the lower bound of its share lies above what is accepted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.session import cut_lineage


# Common suffixes of several labels under which sites are registered.
SUFFIXES = (
    "co.uk", "org.uk", "me.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "edu.au", "gov.au", "co.nz", "org.nz", "co.za",
    "org.za", "com.br", "org.br", "gov.br", "com.ar", "com.mx", "com.co", "com.pe", "com.tr", "com.cn", "org.cn", "com.hk", "com.tw",
    "com.sg", "com.my", "co.jp", "or.jp", "ne.jp", "ac.jp", "co.kr", "or.kr", "co.in", "co.id", "co.th", "co.il", "com.ua", "com.pl",
)


@dataclass(frozen=True)
class UrlRule:
    """``target`` is a host, a slash and the start of a path: ``example.org/news``. The rule covers
    the host and its subdomains; ``allow`` lets pages pass, else it blocks them."""
    allow: bool
    target: str


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """``target`` of the longest rule that fits, else null."""
    fits = [F.when(F.concat(F.lit("."), host).endswith("." + name) & path.startswith("/" + start), F.lit(rule.target))
            for rule in sorted(rules, key=lambda r: (-len(r.target), r.target))
            for name, _, start in [rule.target.partition("/")]]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def domain_and_suffix(host: Column | str, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """A host's registered domain, and the suffix below it: the longest of ``suffixes`` that fits, else the last label."""
    last = lambda n: F.substring_index(host, ".", -n)
    domain, suffix = last(2), last(1)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        listed = last(n).isin([s for s in suffixes if s.count(".") + 1 == n])
        domain, suffix = F.when(listed, last(n + 1)).otherwise(domain), F.when(listed, last(n)).otherwise(suffix)
    return domain, suffix


def _strength(level: DataFrame) -> float:
    """How many pages the prior share ``prior`` is worth to rows with ``bad`` of ``n`` pages.

    With prior strength k the variance of ``bad`` is n p (1-p) (1 + (n-1) / (k+1)); k comes from
    matching the sum of squared deviations, within 1 to 10,000 pages.
    """
    chance = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    excess, spread = level.agg(F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - chance),
                               F.sum(chance * (F.col("n") - 1))).first()
    overlap = max(excess / spread, 1e-4) if spread else 1e-4
    return max(1.0, 1 / overlap - 1)


def _with_prior(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Give each member the posterior share of its group without the member's own pages as ``prior``."""
    strength = _strength(groups)
    others = groups.select(key, F.col("n").alias("_n"), F.col("bad").alias("_bad"), F.col("prior").alias("_prior"))
    return (members.join(others, key)
            .withColumn("prior", (F.col("_bad") - F.col("bad") + strength * F.col("_prior")) / (F.col("_n") - F.col("n") + strength))
            .drop("_n", "_bad", "_prior"))


def host_reputation(outcomes: DataFrame, bound_sd: float = 1.645, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Per ``host`` of ``outcomes`` (host, bad: boolean, or null without a label): labelled pages ``n``,
    ``bad`` ones, the posterior ``bad_share``, its lower bound (``bound_sd`` standard deviations
    below) and ``overall``, the bad share of all labelled pages.

    The suffix is the one of ``suffixes`` that a host ends in, else its last label; the registered domain
    has one label more.
    """
    domain, suffix = domain_and_suffix("host", suffixes)
    hosts = cut_lineage(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if(F.col("bad")).alias("bad"))
                        .withColumn("domain", domain).withColumn("suffix", suffix))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    n, bad = hosts.agg(*sums).first()
    overall = F.lit(((bad or 0) + 1) / ((n or 0) + 2))  # between 0 and 1 even when all pages agree
    suffixes = hosts.groupBy("suffix").agg(*sums).withColumn("prior", overall)
    domains = _with_prior(hosts.groupBy("domain", "suffix").agg(*sums), suffixes, "suffix")
    judged = _with_prior(hosts, domains, "domain")
    strength = _strength(judged)
    a = F.col("bad") + strength * F.col("prior")
    b = F.col("n") - F.col("bad") + strength * (1 - F.col("prior"))
    share, deviation = a / (a + b), F.sqrt(a * b / (a + b + 1)) / (a + b)
    return judged.select("host", "n", "bad", share.alias("bad_share"), (share - bound_sd * deviation).alias("lower_bound"),
                         overall.alias("overall"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[UrlRule], suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): ``page_id``, ``host``, ``path``, ``rule`` (the
    longest that fits, or null), ``verdict`` (``allow`` or ``block``), ``bad_share`` and ``lower_bound``.

    ``outcomes`` has (page_id, bad) for the labelled pages. Without a rule, a page is blocked when
    its host's lower bound exceeds the bad share of all labelled pages. A null url, or one without
    ``://``, has an empty host and path; all such pages share one reputation. With no labels at all
    nothing is blocked but by rules. Repeated rows get equal verdicts, and a page with several
    outcomes is bad if one of them is. Other columns of both tables are ignored. ``suffixes`` are those of
    several labels, like ``co.uk``, under which sites are registered.
    """
    known = outcomes.select("page_id", "bad").where("page_id IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    parts = cut_lineage(pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")))
    reputation = host_reputation(parts.join(known, "page_id", "left").select("host", "bad"), suffixes=suffixes)
    blocking = [r.target for r in rules if not r.allow]
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking)).otherwise(F.col("lower_bound") > F.col("overall"))
    return (parts.join(reputation, "host").withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"),
                    "bad_share", "lower_bound"))
