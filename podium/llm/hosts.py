"""URL filters by host reputation, under a few fixed rules.

How bad a host's pages are is estimated from labelled pages.  A host with few
of them borrows from its registered domain, the domain from its suffix, and the
suffix from all pages: at each level the estimate from above enters as a
beta-binomial prior, whose strength is fitted to how much the groups differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import settled

#: Verdict and ``host/path`` prefix; the longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Endings under which names are registered one label further down: a general label under a country's.
TWO_LABEL_SUFFIX = r"(^|\.)(ac|co|com|edu|gob|gov|go|ltd|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"
#: A host is blocked when its share of bad pages is above this with 95 % certainty.
MOST_BAD = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without port."""
    name = F.regexp_replace(host, r"(:\d*|\.)+$", "")
    labels = F.split(name, r"\.")
    suffix_labels = F.when(name.rlike(TWO_LABEL_SUFFIX), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(F.reverse(labels), 1, n), ".")
    return last(suffix_labels + 1), last(suffix_labels)


def reputations(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(host, bad_share, bound)`` for every host of ``pages(page_id, host)``.

    ``outcomes(page_id, bad)`` labels some pages 0 or 1; other labels count as
    none.  ``bound`` is the lower 95 % limit of the host's share of bad pages.
    """
    labelled = outcomes.where("bad in (0, 1)").groupBy("page_id").agg(F.max("bad").alias("bad"))
    domain, suffix = _levels(F.col("host"))
    hosts = settled(
        pages.join(labelled, "page_id", "left").groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 0.5) / ((total or 0) + 1)

    def shrunk(groups: DataFrame) -> tuple[Column, Column]:
        """Both parameters of the groups' posterior, given the share estimated ``above`` each."""
        strength = _prior_strength(groups)
        above = F.col("above")
        return above * strength + F.col("bad"), (1 - above) * strength + F.col("n") - F.col("bad")

    suffixes = suffixes.withColumn("above", F.lit(overall))
    a, b = shrunk(suffixes)
    domains = domains.join(suffixes.select("suffix", (a / (a + b)).alias("above")), "suffix")
    a, b = shrunk(domains)
    hosts = hosts.join(domains.select("suffix", "domain", (a / (a + b)).alias("above")), ["suffix", "domain"])
    a, b = shrunk(hosts)
    mean, weight = a / (a + b), a + b
    bound = mean - 1.645 * F.sqrt(mean * (1 - mean) / (weight + 1))
    return hosts.select("host", mean.alias("bad_share"), F.greatest(bound, F.lit(0.0)).alias("bound"))


def _prior_strength(groups: DataFrame) -> float:
    """Pseudo-pages a prior is worth: from how far groups stray from the shares above them beyond chance.

    If pages of a group are correlated by r, the squared gap between its bad
    pages and those expected is unit * n * (1 + (n - 1) * r) on average, where
    unit is the variance of one page.  A prior of strength s means r = 1 / (s + 1).
    """
    n, above = F.col("n"), F.col("above")
    unit = above * (1 - above)
    gap, chance, excess = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - n * above, 2) / n), F.sum(unit), F.sum(unit * (n - 1))).first()
    if not excess:
        return 10.0
    return 1 / min(max((gap - chance) / excess, 1e-3), 0.5) - 1


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES,
               most_bad: float = MOST_BAD) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share)`` per row of ``pages(page_id, url)``.

    The longest rule that fits gives the verdict, else the host's reputation
    does.  A null url, or one without ``://``, has an empty host and path and
    is judged with others like it.  An empty ``outcomes`` blocks nothing by
    reputation.
    """
    parts = pages.select("page_id", host_of().alias("host"), path_of().alias("path"))
    known = settled(reputations(parts, outcomes), "reputations")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")]
    by_host = F.when(F.col("bound") > most_bad, "block").otherwise("allow")
    return parts.join(known, "host").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_share")
