"""Host reputation against the same estimates made host by host, and odd page tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobsight.llm import url_filter

# Host, suffix and registered domain.
HOSTS = [
    ("shop.one.co.nz", "co.nz", "one.co.nz"), ("one.co.nz", "co.nz", "one.co.nz"), ("two.co.nz", "co.nz", "two.co.nz"), ("a.b.c.com", "com", "c.com"),
    ("c.com", "com", "c.com"), ("d.com", "com", "d.com"), ("x.github.io", "io", "github.io"), ("localhost", "localhost", "localhost"), ("co.nz", "co.nz", "co.nz"),
]


def test_suffixes_and_domains(spark):
    host = F.col("host")
    rows = spark.createDataFrame([(h,) for h, _, _ in HOSTS], "host string")
    got = rows.select("host", url_filter.host_suffix(host), url_filter.registered_domain(host)).collect()
    assert sorted(map(tuple, got)) == sorted(HOSTS)
    own = rows.where("host = 'x.github.io'").select(url_filter.registered_domain(host, r"^github\.io$"))
    assert own.first()[0] == "x.github.io"


def _shrunk(groups, prior):
    """(posterior mean, weight) of each group of [good, pages], given its prior mean."""
    noise = {g: prior[g] * (1 - prior[g]) for g in groups}
    excess = sum((good - n * prior[g]) ** 2 - n * noise[g] for g, (good, n) in groups.items())
    room = sum(n * (n - 1) * noise[g] for g, (_, n) in groups.items())
    strength = 1 / min(0.99, max(0.001, excess / room)) - 1
    return {g: ((good + prior[g] * strength) / (n + strength), n + strength) for g, (good, n) in groups.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_posteriors(spark, seed):
    draw = random.Random(seed)
    share = {h: draw.random() for h, _, _ in HOSTS}
    pages = [(h, draw.random() < share[h]) for h, _, _ in HOSTS for _ in range(draw.randrange(1, 40))]
    levels = [defaultdict(lambda: [0, 0]) for _ in range(3)]
    above = {h: (h, domain, suffix) for h, suffix, domain in HOSTS}
    for h, good in pages:
        for level, name in zip(levels, above[h]):
            level[name][0] += good
            level[name][1] += 1
    hosts, domains, suffixes = levels
    overall = (sum(good for _, good in pages) + 1) / (len(pages) + 2)
    by_suffix = _shrunk(suffixes, dict.fromkeys(suffixes, overall))
    by_domain = _shrunk(domains, {domain: by_suffix[suffix][0] for _, domain, suffix in above.values()})
    by_host = _shrunk(hosts, {h: by_domain[domain][0] for h, domain, _ in above.values()})
    unlabelled = [("c.com", None), (None, True)]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(pages + unlabelled, "host string, good boolean")).collect()}
    assert set(got) == set(hosts)
    for h, (mean, weight) in by_host.items():
        spread = 2 * (mean * (1 - mean) / (weight + 1)) ** 0.5
        assert (got[h].mean, got[h].lower, got[h].upper) == pytest.approx((mean, mean - spread, mean + spread))


def test_no_pages_and_repeated_pages(spark):
    outcomes = spark.createDataFrame([("bad.net", False)] * 60 + [("good.net", True)] * 60, "host string, good boolean")
    pages = spark.createDataFrame([(1, "http://bad.net/"), (1, "http://bad.net/"), (2, "http://good.net/")], "page_id long, url string")
    got = url_filter.judge_urls(pages, outcomes, [url_filter.Rule("allow", "org")])
    assert sorted((r.page_id, r.verdict) for r in got.collect()) == [(1, "block"), (1, "block"), (2, "allow")]
    assert url_filter.judge_urls(pages.limit(0), outcomes, [url_filter.Rule("allow", "org")]).count() == 0
