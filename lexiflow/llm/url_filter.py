"""URL verdicts from host rules, and from the reputation of hosts without one.

A host's share of bad pages is estimated from its labelled pages and shrunk
towards its registered domain's share, which is shrunk towards its suffix's,
which is shrunk towards that of all pages.  Each step is a beta prior whose
strength comes from how much the groups of that level differ (method of
moments).  A host is blocked when the lower bound of its posterior is high.

Pages are counted per host before anything is joined, so a host with a third
of all pages is one row from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.columns import free_name
from lexiflow.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BAD_SHARE = 0.3
BOUND_DEVIATIONS = 1.64  # one-sided 95 per cent
STRENGTHS = (1.0, 1000.0)  # least and greatest strength of a prior, in pages
# Countries register names below their own code, or below a general label in front of it, as in co.uk.
SUFFIX = r"(?:(?:ac|co|com|edu|go|gob|gouv|gov|ltd|mil|ne|net|or|org|plc|sch)\.[a-z]{2}|[^.]*)"
ADDRESS = r"^[0-9.]+$|^\["


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _name(host: Column) -> Column:
    return F.regexp_replace(host, ":[0-9]*$", "")


def host_suffix(host: Column) -> Column:
    """What names are registered below, such as ``com`` or ``co.uk``; empty for an IP address."""
    return F.when(_name(host).rlike(ADDRESS), "").otherwise(F.regexp_extract(_name(host), rf"(?:^|\.)({SUFFIX})$", 1))


def registered_domain(host: Column) -> Column:
    """The host's suffix and the label before it; an IP address stays whole, a port does not."""
    return F.when(_name(host).rlike(ADDRESS), _name(host)).otherwise(
        F.regexp_extract(_name(host), rf"(?:^|(?<=\.))(?:[^.]+\.)?{SUFFIX}$", 0))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    ``rules`` is a short list kept by people; it becomes part of the plan.
    """
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    return rule


def _shrunk(groups: DataFrame, prior: str) -> DataFrame:
    """``groups`` of ``n`` pages, ``bad`` of them bad, with the posterior's ``alpha`` and ``beta``.

    ``prior`` names the column with the share expected of each group.
    """
    share = F.sum("bad") / F.sum("n")
    size, squares, total = F.count("*"), F.sum(F.col("n") * F.col("n")), F.sum("n")
    moments = groups.where("n > 0").agg(
        share.alias("share"), (size - 1).alias("free"), (total - squares / total).alias("spread"),
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col(prior), 2) / F.col("n")).alias("distance")).first()
    strength = STRENGTHS[1]
    if moments.share and moments.share < 1 and moments.spread > moments.free > 0:
        alike = (moments.distance / (moments.share * (1 - moments.share)) - moments.free) / (moments.spread - moments.free)
        strength = min(max(1 / alike - 1, STRENGTHS[0]), STRENGTHS[1]) if alike > 0 else STRENGTHS[1]
    return groups.withColumns({"alpha": F.col("bad") + strength * F.col(prior),
                               "beta": F.col("n") - F.col("bad") + strength * (1 - F.col(prior))})


def host_reputations(pages: DataFrame, host_col: str = "host", bad_col: str = "bad") -> DataFrame:
    """``host, n, bad, share, bound``: labelled pages, and the posterior's mean and lower bound.

    ``bad`` is true or false for a labelled page and null for others.  Every
    host of ``pages`` gets a row, with or without labels; a null host has none.
    Without any labels the share is a half and the bound 0.
    """
    hosts = materialize(
        pages.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
            F.count(bad_col).alias("n"), F.count_if(F.col(bad_col)).alias("bad"))
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}), "hosts")
    labelled = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (labelled.bad + 0.5) / (labelled.n + 1) if labelled.n else 0.5
    mean = (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("expected")
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = materialize(_shrunk(suffixes.withColumn("expected", F.lit(overall)), "expected").select("suffix", mean), "host-priors")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    prior = materialize(_shrunk(domains.join(suffixes, "suffix"), "expected").select("domain", mean), "host-priors")
    total, share = F.col("alpha") + F.col("beta"), F.col("alpha") / (F.col("alpha") + F.col("beta"))
    deviation = F.sqrt(share * (1 - share) / (total + 1))
    return _shrunk(hosts.join(prior, "domain"), "expected").select(
        "host", "n", "bad", share.alias("share"),
        F.when(F.lit(bool(labelled.n)), F.greatest(F.lit(0.0), share - BOUND_DEVIATIONS * deviation)).otherwise(0.0).alias("bound"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", bad_col: str = "bad",
               max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages; ``rules`` maps ``host/path`` to block or allow.

    A page with a rule gets the rule's verdict.  Others are blocked when the
    bound of their host's share of bad pages is over ``max_bad_share``.  A null
    URL or one without ``://`` has an empty host and path, and such pages share
    one reputation.  All rows are kept; columns of those names are replaced.
    """
    url = F.col(url_col)
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocks = free_name(pages, "blocks")
    blocked = materialize(host_reputations(pages, bad_col=bad_col).where(F.col("bound") > max_bad_share)
                          .select("host", F.lit("block").alias(blocks)), "blocked-hosts")
    verdicts = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)) if rules else F.lit(None)
    by_rule = F.get(F.filter(F.map_entries(verdicts), lambda e: e["key"] == F.col("rule")), F.lit(0))["value"] if rules \
        else F.lit(None).cast("string")
    return (pages.drop("verdict").join(blocked, "host", "left")
            .withColumn("verdict", F.coalesce(by_rule, blocks, F.lit("allow"))).drop(blocks))
