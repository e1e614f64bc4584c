"""Web host reputation by empirical Bayes, and verdicts on page addresses.

Labelled pages give each host a count of bad outcomes. A host's rate is shrunk towards its
registered domain's, that towards its suffix's, and that towards the rate of all pages, each by a
beta-binomial prior whose strength is estimated from how much the level's rates vary. A page is
blocked when the lower bound of its host's posterior rate exceeds the rate of all pages by a
factor in odds, so hosts with little evidence pass unless their domain or suffix speaks against them.
Written rules come first.

Null addresses and those without ``://`` have an empty host and path; they share the empty host's
reputation. Hosts without labelled pages take their domain's, suffix's or the overall rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A blocked host's odds of a bad page surely exceed the odds over all pages this many times.
BAD_FACTOR = 2.0
#: Second-level labels under which countries register names, as in ``co.uk``.
SHARED_SECOND = r"(?:ac|co|com|edu|gov|mil|ne|net|or|org)"
DEVIATIONS = 1.645
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0
LEVELS = ("host", "domain", "suffix")


def address_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (lower-cased in A-Z, with port if any) and path of an address; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def domain_of(host: Column) -> Column:
    """The registered domain of a host: its suffix and the label before it."""
    return F.when(_has_shared_second(host), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def suffix_of(host: Column) -> Column:
    """The last label of a host, or the last two where a country registers names under the second."""
    return F.when(_has_shared_second(host), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def _has_shared_second(host: Column) -> Column:
    return host.rlike(rf"\.{SHARED_SECOND}\.[a-z]{{2}}$")


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), or null.

    A rule is a host, then a path from its first slash. It fits that host and its subdomains where
    the page's path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        at, _, start = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(rates: DataFrame) -> float:
    """Prior strength of a level by moments: high where children hardly vary beyond chance."""
    usable = rates.where("n > 1")
    spread = F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
    chance = F.col("prior") * (1 - F.col("prior"))
    got = usable.agg(F.sum(spread), F.sum(chance), F.sum((F.col("n") - 1) * chance)).first()
    if not got[2]:
        return MOST_STRENGTH
    correlation = (got[0] - got[1]) / got[2]
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, 1 / correlation - 1 if correlation > 0 else MOST_STRENGTH))


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior of the bad rate of every host, domain and suffix with labelled pages.

    ``outcomes`` has (host, bad) per labelled page, ``bad`` boolean; null outcomes are ignored.
    Returns for each level a table (level's name, rate, bound); key ``all`` holds the overall one.
    """
    hosts = written(
        outcomes.where("bad IS NOT NULL").groupBy("host").agg(
            F.count("*").cast("double").alias("n"), F.sum(F.col("bad").cast("double")).alias("bad")
        ).withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))),
        "host-outcomes")
    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    rate = ((total[0] or 0.0) + 1) / ((total[1] or 0.0) + 2)
    out = {"all": rate}
    upper = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] if above is None else [level, above]
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            counts = counts.withColumn("prior", F.lit(rate))
        else:
            counts = counts.join(upper.select(above, F.col("rate").alias("prior")), above)
        counts = written(counts, f"{level}-rates")
        s = _strength(counts)
        a, b = F.col("bad") + s * F.col("prior"), F.col("n") - F.col("bad") + s * (1 - F.col("prior"))
        mean = a / (a + b)
        upper = written(counts.select(
            level, mean.alias("rate"), (mean - DEVIATIONS * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("bound")), f"{level}-posterior")
        out[level] = upper
    return out


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", bad_factor: float = BAD_FACTOR
) -> DataFrame:
    """Add host, path, rule, verdict, bad_rate and bad_bound to every page.

    ``rules`` lists (verdict, host and path); the longest that fits decides. Else the posterior
    bound of the nearest level with labelled pages does, by ``bad_factor`` times the overall odds. Columns of these names are replaced.
    """
    host, path = address_parts(url_col)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "bad_rate", "bad_bound")]
    out = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    known = host_reputation(outcomes)
    rates, bounds = [], []
    for level, key in zip(LEVELS, (F.col("host"), domain_of(F.col("host")), suffix_of(F.col("host")))):
        side = known[level].select(F.col(level).alias(f"{level}_key"), F.col("rate").alias(f"{level}_rate"), F.col("bound").alias(f"{level}_bound"))
        out = out.join(side, key == F.col(f"{level}_key"), "left")
        rates.append(F.col(f"{level}_rate"))
        bounds.append(F.col(f"{level}_bound"))
    found = rule_for(F.col("host"), F.col("path"), rules)
    bound = F.coalesce(*bounds, F.lit(0.0))
    odds = bad_factor * known["all"] / (1 - known["all"])
    limit = odds / (1 + odds)
    return out.select(
        "page.*", "host", "path", found["rule"].alias("rule"),
        F.coalesce(found["verdict"], F.when(bound > limit, "block").otherwise("allow")).alias("verdict"),
        F.coalesce(*rates, F.lit(known["all"])).alias("bad_rate"), bound.alias("bad_bound"))
