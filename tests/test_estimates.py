"""Estimates stay within their error bounds of the exact values; links equal a brute-force union-find."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jobsight.plans import estimates, linking
from jobsight.plans.common import job_master
from jobsight.plans.sql import expected_sql
from tests.conftest import data_dir, duck, spark_rows, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_companies(spark, folder):
    root = data_dir(folder)
    est = estimates.approx_distinct_companies(spark, root).first()["estimate"]
    exact = sql_rows(root, expected_sql("approx_distinct_companies"))[1][0][0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_postings_per_company(spark, folder):
    root = data_dir(folder)
    got = {r.company: r.estimate for r in estimates.approx_distinct_postings(spark, root).collect()}
    exact = dict(duck(root).execute("SELECT company, count(DISTINCT job_id) FROM postings_staged GROUP BY company").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == 0) if v == 0 else abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_titles(spark, folder):
    root = data_dir(folder)
    got = {r.job_title: r.est_jobs for r in estimates.approx_top_titles(spark, root).collect()}
    con = duck(root)
    master = expected_sql("job_master")
    n = con.execute(f"SELECT count(*) FROM ({master})").fetchone()[0]
    exact = dict(con.execute(f"SELECT job_title, count(*) FROM ({master}) GROUP BY job_title").fetchall())
    for title, c in exact.items():
        if c >= 0.01 * n:
            assert title in got and abs(got[title] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert title not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_quantiles(spark, folder):
    root = data_dir(folder)
    got = {r.q: r.age for r in estimates.approx_age_quantiles(spark, root).collect()}
    ages = sorted(a for (a,) in duck(root).execute(f"SELECT job_total_days FROM ({expected_sql('job_master')}) WHERE job_total_days IS NOT NULL").fetchall())
    for q in (0.5, 0.9, 0.99):
        exact = ages[math.ceil(q * len(ages)) - 1]
        assert abs(got[q] - exact) <= max(1, 0.02 * abs(exact))


def test_sample_is_stratified_and_repeatable(spark):
    root = data_dir("sf0.1")
    sample = estimates.sample_postings_by_type(spark, root)
    master = job_master(spark, root)
    per_type = {r.job_type: r["count"] for r in master.groupBy("job_type").count().collect()}
    drawn = {r.job_type: r["count"] for r in sample.groupBy("job_type").count().collect()}
    for t, n in per_type.items():
        assert abs(drawn.get(t, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert spark_rows(sample) == spark_rows(estimates.sample_postings_by_type(spark, root))
    assert sample.select("job_post_id").distinct().count() == sample.count()
    assert set(spark_rows(sample)) <= set(spark_rows(master))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_posted(spark, folder):
    root = data_dir(folder)
    df = linking.cross_posted_jobs(spark, root)
    cols, want = sql_rows(root, expected_sql("cross_posted_jobs"))
    assert df.columns == cols and spark_rows(df) == want


def _brute_force_links(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for job, comp, title, place, desc in rows:
        keys = []
        if desc is not None and len(desc) >= 200:
            keys.append(("d", desc))
        if comp is not None and title is not None and place is not None:
            keys.append(("t", comp, title, place))
        for k in keys:
            if k in owner:
                parent[find(job)] = find(owner[k])
            else:
                owner[k] = job
            find(job)
    groups = {}
    for job in parent:
        groups.setdefault(find(job), []).append(job)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            out += [(m, min(members), len(members)) for m in members]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_related_postings(spark, folder):
    root = data_dir(folder)
    got = sorted(tuple(r) for r in linking.link_related_postings(spark, root).collect())
    master = job_master(spark, root).join(linking.winning_descriptions(spark, root), "job_post_id", "left")
    rows = master.select("job_post_id", "job_cmp_name", "job_title", "job_place", "description").collect()
    assert got == _brute_force_links([tuple(r) for r in rows])


def test_kmeans_clusters(spark):
    root = data_dir("sf0.01")
    out = linking.cluster_postings_kmeans(spark, root)
    master = job_master(spark, root)
    assert out.count() == master.count()
    assert out.select("job_post_id").distinct().count() == master.count()
    ks = {r.cluster for r in out.select("cluster").distinct().collect()}
    assert ks <= set(range(8)) and len(ks) >= 2
    # Postings with identical features land in the same cluster.
    jobs = master.join(out.drop("job_title"), "job_post_id")
    spread = jobs.groupBy("job_title", "job_type", "job_seniority_level", "job_function", "job_country").agg(
        F.countDistinct("cluster").alias("k")
    )
    assert spread.where(F.col("k") > 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_related_postings_sql(spark, folder):
    root = data_dir(folder)
    df = linking.link_related_postings(spark, root)
    cols, want = sql_rows(root, expected_sql("link_related_postings"))
    assert df.columns == cols and spark_rows(df) == want
