"""URL filtering by rules and, where no rule fits, by the reputation of the host."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import work_dir

#: Weight of a prior in observations: its bounds, and what is used where data cannot tell.
LEAST_STRENGTH, MOST_STRENGTH, DEFAULT_STRENGTH = 1.0, 1000.0, 10.0


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``(verdict, "host/path")`` rules that fits, as a struct of ``rule, verdict``; else null.

    A rule fits its host and all subdomains where the path starts with its own."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def prior_strength(groups: DataFrame) -> float:
    """How many observations the prior over ``groups`` (rows of ``n`` trials, ``k`` hits) is worth.

    Moment estimate of a beta-binomial: the more the groups' rates differ beyond
    chance, the weaker the prior."""
    n, k, m, squares = groups.where("n > 0").agg(F.sum("n"), F.sum("k"), F.count("n"), F.sum(F.col("n") * F.col("n") * 1.0)).first()
    if not n or m < 2 or k in (0, n):
        return DEFAULT_STRENGTH
    rate = k / n
    spread = groups.where("n > 0").agg(F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - rate, 2))).first()[0]
    chance = rate * (1 - rate)
    within = (spread / chance - (m - 1)) / max(n - squares / n - (m - 1), 1e-9)
    return MOST_STRENGTH if within <= 0 else min(max(1 / within - 1, LEAST_STRENGTH), MOST_STRENGTH)


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, labelled, block_rate, block_bound`` from rows of ``host, blocked`` (boolean, null: not labelled).

    Each level shrinks towards the one above it: host to registered domain (the
    last two labels) to suffix (the last label) to all pages. ``block_bound`` is
    the lower bound of the host's posterior block rate, ``z`` deviations below
    its mean."""
    count = [F.count("blocked").alias("n"), F.count(F.when(F.col("blocked"), 1)).alias("k")]
    hosts = outcomes.groupBy("host").agg(*count)
    labels = F.split("host", r"\.")
    hosts = hosts.withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))
    hosts = hosts.withColumn("suffix", F.element_at(labels, -1)).checkpoint()
    sums = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums).checkpoint()
    suffixes = domains.groupBy("suffix").agg(*sums).checkpoint()
    n, k = suffixes.agg(F.sum("n"), F.sum("k")).first()
    rate = (k + 0.5) / (n + 1) if n else 0.5

    def shrunk(prior: Column | float, strength: float) -> Column:
        return (F.col("k") + prior * strength) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", shrunk(rate, prior_strength(suffixes)).alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("suffix_rate"), prior_strength(domains)).alias("domain_rate"))
    strength = prior_strength(hosts)
    mean = shrunk(F.col("domain_rate"), strength)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return hosts.join(domains, "domain").select(
        "host", F.col("n").alias("labelled"), mean.alias("block_rate"), F.greatest(mean - z * deviation, F.lit(0.0)).alias("block_bound")
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url", limit: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, labelled, block_rate, block_bound`` for every row of ``pages``.

    The longest fitting rule decides. The outcomes of pages with a rule are the
    labels from which hosts get their reputation; a page without a rule is
    blocked when its host's posterior block rate exceeds ``limit`` even at its
    lower bound. A null url or one without ``://`` has an empty host and path
    and is judged by the reputation of the empty host. Repeated rows stay; an
    empty table gives an empty result."""
    work_dir(pages.sparkSession)
    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(judged.select("host", (F.col("found.verdict") == "block").alias("blocked"))).checkpoint()
    method = F.when(F.col("block_bound") > limit, "block").otherwise("allow")
    return judged.join(reputation, "host").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", method).alias("verdict"),
        "labelled", "block_rate", "block_bound",
    )
