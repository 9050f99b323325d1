"""Allowing or blocking urls by rules and by the reputation of their host.

Reputation is the share of good pages among a host's labelled pages. Few
labels say little, so shares are shrunk by beta-binomial priors: a suffix
towards the overall share, a registered domain towards its suffix, a host
towards its domain. How strongly each level shrinks is estimated from how much
shares at that level really differ (empirical Bayes). A host is blocked when
even the upper bound of its share's posterior is below ``least_good``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.sources.store import durable

#: Public suffixes of two labels, a kind of owner under a country; every other suffix is a host's last label.
TWO_LABEL_SUFFIXES = r"^(ac|co|com|edu|go|gob|gouv|gov|mil|ne|net|or|org)\.[a-z]{2}$"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffix(host: Column, two_labels: str = TWO_LABEL_SUFFIXES) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.rlike(two_labels), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column, two_labels: str = TWO_LABEL_SUFFIXES) -> Column:
    """A host's suffix and the label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.rlike(two_labels), F.substring_index(host, ".", -3)).otherwise(two)


def _shrink(level: DataFrame) -> DataFrame:
    """Add ``strength``, ``mean`` and the posterior's parameters to rows of good, pages and the prior mean ``prior``.

    The prior counts as ``strength`` pages. It follows from the correlation of
    outcomes within a group, which the excess of squared deviations over
    binomial noise estimates.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("good") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * noise
    room = F.col("pages") * (F.col("pages") - 1) * noise
    row = level.agg(F.sum(excess).alias("excess"), F.sum(room).alias("room")).first()
    correlation = min(0.99, max(0.001, row["excess"] / row["room"])) if row["room"] else 0.1
    strength = 1 / correlation - 1
    return level.withColumn("mean", (F.col("good") + F.col("prior") * strength) / (F.col("pages") + strength)).withColumn(
        "weight", F.col("pages") + F.lit(strength)
    )


def host_reputation(outcomes: DataFrame, z: float = 2.0, two_labels: str = TWO_LABEL_SUFFIXES) -> DataFrame:
    """(host, pages, mean, lower, upper) from labelled pages (host, good).

    ``mean`` is the posterior mean share of good pages, ``lower`` and ``upper``
    lie ``z`` posterior standard deviations from it. Rows without a label or
    host say nothing. ``two_labels`` is a pattern of the suffixes of two labels.
    """
    hosts = outcomes.where("good is not null and host is not null").groupBy("host").agg(
        F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("pages")
    )
    hosts = durable(hosts.withColumn("domain", registered_domain(F.col("host"), two_labels)).withColumn("suffix", host_suffix(F.col("host"), two_labels)))
    total = ["good", "pages"]
    domains = hosts.groupBy("suffix", "domain").agg(*[F.sum(c).alias(c) for c in total])
    suffixes = domains.groupBy("suffix").agg(*[F.sum(c).alias(c) for c in total])
    everything = hosts.agg(*[F.sum(c).alias(c) for c in total]).first()
    overall = ((everything["good"] or 0) + 1) / ((everything["pages"] or 0) + 2)
    suffixes = _shrink(suffixes.withColumn("prior", F.lit(overall)))
    domains = _shrink(domains.join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"))
    hosts = _shrink(hosts.join(domains.select("suffix", "domain", F.col("mean").alias("prior")), ["suffix", "domain"]))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1)) * z
    return hosts.select("host", "pages", "mean", (F.col("mean") - spread).alias("lower"), (F.col("mean") + spread).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_good: float = 0.3, two_labels: str = TWO_LABEL_SUFFIXES) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url): the longest fitting rule's, else the host's reputation's.

    Hosts without labelled pages are allowed. A null url, or one without
    ``://``, has an empty host and path, fits no rule and is allowed. Repeated
    rows are judged alike. Only page_id and url are read.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = [
        F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    reputation = durable(host_reputation(outcomes, two_labels=two_labels))
    by_reputation = F.when(F.col("upper") < least_good, F.lit("block")).otherwise(F.lit("allow"))
    return (
        judged.withColumn("fit", F.coalesce(*fitting, none))
        .join(reputation, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.rule").alias("rule"),
            F.coalesce(F.col("fit.verdict"), by_reputation).alias("verdict"),
            F.col("mean").alias("reputation"),
        )
    )
