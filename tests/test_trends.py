"""Title families and employer timelines against hand-made rows and a plain-Python recount."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsight.operators.trends import title_family
from jobsight.plans import trends
from jobsight.plans.common import job_master, staging
from tests.conftest import data_dir


def test_title_family_examples(spark):
    titles = [
        ("Senior Software Engineer - Hybrid", "software engineer"),
        ("Software Engineer (Contract)", "software engineer"),
        ("Lead Software Engineer, Platform", "software engineer"),
        ("Software Engineer II", "software engineer"),
        ("Sr. Data Analyst", "data analyst"),
        ("Staff Cloud Engineer - 12 Month Contract", "cloud engineer"),
        ("  QA Analyst  ", "qa analyst"),
        ("Senior", "senior"),
        (None, None),
    ]
    df = spark.createDataFrame(titles, "t string, want string")
    got = [(r.t, r.f) for r in df.select("t", title_family("t").alias("f")).collect()]
    assert got == [(t, w) for t, w in titles]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_families_sum_to_master(spark, folder):
    root = data_dir(folder)
    fams = trends.title_family_counts(spark, root)
    assert fams.agg(F.sum("jobs")).first()[0] == job_master(spark, root).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_matches_recount(spark, folder):
    root = data_dir(folder)
    got = {(r.job_cmp_name, r.day): (r.started, r.ended, r.listed) for r in trends.employer_activity_timeline(spark, root).collect()}
    owner = {r.job_post_id: r.job_cmp_name for r in job_master(spark, root).select("job_post_id", "job_cmp_name").collect()}
    spans = {}
    for r in staging(spark, root).where(F.col("job_id").isNotNull()).select("job_id", "snapshot_stamp").collect():
        d = dt.date(int(r.snapshot_stamp[:4]), int(r.snapshot_stamp[4:6]), int(r.snapshot_stamp[6:8]))
        lo, hi = spans.get(r.job_id, (d, d))
        spans[r.job_id] = (min(lo, d), max(hi, d))
    want = {}
    for job, (lo, hi) in spans.items():
        c = owner[job]
        want.setdefault((c, lo), [0, 0])[0] += 1
        want.setdefault((c, hi), [0, 0])[1] += 1
    for (c, day), (s, e) in want.items():
        listed = sum(1 for j, (lo, hi) in spans.items() if owner[j] == c and lo <= day <= hi)
        assert got[(c, day)] == (s, e, listed)
    assert len(got) == len(want)
