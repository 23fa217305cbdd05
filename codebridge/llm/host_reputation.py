"""Judging urls by rules and by the reputation of their host.

Labelled pages say how often a host serves bad pages. Most hosts have few, so
their share is shrunk: a host's prior is its registered domain's estimate, the
domain's is that of its suffix, and the suffix's is the share among all pages.
How strongly each level holds on to its prior follows from how much groups
differ beyond chance (beta-binomial, fitted by moments). A host is blocked
once the lower bound of its posterior share of bad pages passes a limit.

Pages are counted by host before anything is shuffled, so a host that serves a
third of all pages costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebridge.llm.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Second-level names under which registries sell domains, as in co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """Text after ``://`` up to a slash, question mark, hash or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffix(host: Column) -> Column:
    """The part of a host under which domains are registered: ``com``, ``co.uk``."""
    labels = "|".join(REGISTRY_LABELS)
    return F.regexp_extract(host, rf"((?:(?<=\.)(?:{labels})\.[a-z]{{2}}|[^.:]+))(?::\d*)?$", 1)


def registered_domain(host: Column) -> Column:
    """The suffix and one label before it; the host itself if it has no more."""
    labels = "|".join(REGISTRY_LABELS)
    return F.regexp_extract(host, rf"((?:[^.]+\.)?(?:(?<=\.)(?:{labels})\.[a-z]{{2}}|[^.:]+))(?::\d*)?$", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null.

    ``rules`` is a short hand-kept list of (verdict, ``host/path``). A rule
    fits its host and all subdomains where the url's path starts with its own.
    """
    fitting = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _strength(groups: DataFrame) -> float:
    """How many pages a prior is worth, from how far groups (``n, bad, prior``) stray from it."""
    chance = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - chance).alias("beyond"),
        F.sum(chance * (F.col("n") - 1)).alias("scale"),
    ).first()
    alike = (row["beyond"] or 0.0) / (row["scale"] or 1.0)
    return 1 / min(max(alike, 0.001), 0.5) - 1


def _shrink(groups: DataFrame) -> DataFrame:
    """Replace ``prior`` by the posterior's parameters ``a, b`` and its mean ``share``."""
    strength = _strength(groups)
    a = F.col("bad") + strength * F.col("prior")
    b = F.col("n") - F.col("bad") + strength * (1 - F.col("prior"))
    return groups.select("*", a.alias("a"), b.alias("b"), (a / (a + b)).alias("share")).drop("prior")


def host_reputations(pages: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, n, bad, share, least_share`` for every host of ``pages`` (``url, bad``).

    ``bad`` is true, false or, for a page without a label, null. ``share`` is
    the posterior mean of the host's share of bad pages and ``least_share`` its
    lower bound, ``z`` standard deviations down on the log-odds scale. A host
    without labels gets its domain's estimate. Without any label, a
    twentieth of all pages is taken to be bad.
    """
    counts = (F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    hosts = stage(pages.groupBy(url_host(F.col("url")).alias("host")).agg(*counts), "hosts")
    hosts = hosts.withColumns({"suffix": host_suffix(F.col("host")), "domain": registered_domain(F.col("host"))})
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = hosts.agg(*sums).first()
    everywhere = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 10)
    suffixes = _shrink(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(everywhere)))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    domains = _shrink(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    # Staged, so that adaptive execution can split a domain with very many hosts.
    priors = stage(domains.select("suffix", "domain", F.col("share").alias("prior")), "domain-reputations")
    judged = _shrink(hosts.join(priors, ["suffix", "domain"]))
    odds = F.log(F.col("a") / F.col("b")) - z * F.sqrt(1 / F.col("a") + 1 / F.col("b"))
    return judged.select("host", "n", "bad", "share", (1 / (1 + F.exp(-odds))).alias("least_share"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], most_bad: float = 0.25) -> DataFrame:
    """Add ``host, path, rule, verdict, share, least_share`` to every row of ``pages`` (``url, bad``).

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule,
    else ``block`` where the host's ``least_share`` exceeds ``most_bad``. A
    null url or one without ``://`` has an empty host and path, and such pages
    are judged together. Columns of these names in ``pages`` are replaced;
    others are kept, repeated rows too.
    """
    made = ("host", "path", "rule", "verdict", "share", "least_share")
    reputations = stage(host_reputations(pages).select("host", "share", "least_share"), "host-reputations")
    parts = pages.drop(*made).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = parts.join(reputations, "host").withColumn("verdict", fitting_rule(F.col("host"), F.col("path"), rules))
    earned = F.when(F.col("least_share") > most_bad, "block").otherwise("allow")
    ruled = ruled.withColumns({"rule": F.col("verdict.rule"), "verdict": F.coalesce("verdict.verdict", earned)})
    return ruled.select(*pages.drop(*made).columns, *made)
