"""Stated pay and rival employers: equal to their SQL, and to plain versions over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from jobsight.operators import rivals
from jobsight.operators.pay import pay_by_title, pay_range
from jobsight.plans import trends
from jobsight.plans.sql import expected_sql
from jobsight.schemas import STAGING_SCHEMA
from tests.conftest import data_dir, spark_rows, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["pay_by_title", "employer_rivals"])
def test_matches_expected_sql(spark, folder, name):
    root = data_dir(folder)
    got = getattr(trends, name)(spark, root)
    cols, want = sql_rows(root, expected_sql(name))
    assert got.columns == cols
    assert spark_rows(got) == want


def test_pay_ranges(spark):
    # Made-up descriptions.
    cases = {
        "Salary: $85,000 - $110,000 per year.": (85000, 110000, "year"),
        "pay $ 20.50 TO 31 / HOUR, or $1 - $2 per year": (20.5, 31, "hour"),
        "$85.5K–$1,100k a year": (85500, 1100000, "year"),
        "$5 - $10 - $20 per hour": (10, 20, "hour"),
        "$1,00 - $200 per year": None,
        "$1 - $1,2345 per year": None,
        "$100 000 - $200 000 per year": None,
        "$50 per hour": None,
        "50 - 60 per hour": None,
        "$40 - $50 per month": None,
        "$" + "1" * 100_000 + ",000" * 100_000 + " " * 100_000: None,
        "": None,
        None: None,
    }
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", pay_range("t").alias("pay")).collect()
    assert {r.t: tuple(r.pay) for r in got} == {t: pay or (None, None, None) for t, pay in cases.items()}


def test_medians_of_latest_sightings(spark):
    text = "$%d - $%d per hour"
    sightings = [("a", text % (10, 20)), ("a", text % (30, 40)), ("b", text % (20, 90)), ("c", text % (1, 2)), ("c", None), (None, text % (5, 6))]
    loaded = {"title": "T", "snapshot_stamp": "", "loaded_at": dt.datetime(2022, 5, 1)}
    rows = [loaded | {"ingest_seq": i, "job_id": job, "description": d} for i, (job, d) in enumerate(sightings)]
    table = spark.createDataFrame([tuple(r.get(c) for c in STAGING_SCHEMA.fieldNames()) for r in rows], STAGING_SCHEMA)
    assert [tuple(r) for r in pay_by_title(table).collect()] == [(None, "T", "hour", 2, 25.0, 65.0)]
    assert pay_by_title(table.limit(0)).count() == 0


def _rivals(jobs, k):
    """Every pair of employers, compared market by market."""
    held = defaultdict(Counter)
    for employer, *market in jobs:
        held[employer][tuple(market)] += 1
    out = []
    for a in held:
        shared = {b: sum(n for market, n in held[a].items() if market in held[b]) for b in held if b != a}
        best = sorted((-n, held[b].total(), b) for b, n in shared.items() if n)[:k]
        out += [(a, rank, b, -n, total) for rank, (n, total, b) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_rivals_in_crowded_markets(spark, monkeypatch, seed):
    """Some markets hold nearly every employer, and are paired in several stripes."""
    monkeypatch.setattr(rivals, "_STRIPE", 7)
    rng = random.Random(seed)
    jobs = [(f"e{int(60 * rng.random() ** 2)}", f"t{int(5 * rng.random() ** 2)}", f"p{int(4 * rng.random() ** 3)}") for _ in range(400)]
    jobs += [(f"small{i}", "t0", "p0") for i in range(40)]
    table = spark.createDataFrame(jobs, "job_cmp_name string, job_title string, job_place string")
    assert spark_rows(rivals.employer_rivals(table, 5)) == _rivals(jobs, 5)


def test_spelling_does_not_part_rivals(spark):
    jobs = [("Acme", "Data  Engineer", "Montréal"), (" ACME　", "data engineer ", "MONTRÉAL"), ("Bolt", "DATA ENGINEER", "montréal")]
    jobs += [("None", "data engineer", "montréal"), ("Bolt", None, "montréal"), ("Cog", "data engineer", " ")]
    table = spark.createDataFrame(jobs, "job_cmp_name string, job_title string, job_place string")
    assert spark_rows(rivals.employer_rivals(table)) == [("acme", 1, "bolt", 2, 1), ("bolt", 1, "acme", 1, 2)]
    assert rivals.employer_rivals(table.limit(0)).count() == 0


def test_markets_of_one_employer_are_left_out(spark):
    """They pair nobody, but their jobs count as jobs of the rival. Repeated jobs count each, those without a name never."""
    jobs = [("a", "t", "p")] * 2 + [("b", "t", "p"), ("c", "u", "p")] + [("b", "lonely", "p")] * 3 + [(None, "u", "p"), ("c", None, "p"), ("c", "t", None)]
    table = spark.createDataFrame(jobs, "job_cmp_name string, job_title string, job_place string")
    employers, members = rivals.market_members(table)
    assert spark_rows(employers.select("employer", "rival_jobs")) == [("a", 2), ("b", 4), ("c", 1)]
    assert spark_rows(members.select("market", "size", "jobs")) == [(1, 2, 1), (1, 2, 2)]
    assert spark_rows(rivals.employer_rivals(table)) == [("a", 1, "b", 2, 4), ("b", 1, "a", 1, 2)]


def test_two_employers_are_paired_once(spark):
    """All share two markets, and a third is the largest of each: three pairs, listed both ways."""
    jobs = [(e, t, "p") for e in "abc" for t in "tu"] + [(e, "v", "p") for e in "abcd"]
    table = spark.createDataFrame(jobs, "job_cmp_name string, job_title string, job_place string")
    pairs = rivals._sharing_several(rivals._with_largest(rivals.market_members(table)[1]))
    assert spark_rows(pairs.drop("id", "rival")) == [(3,)] * 6
    assert spark_rows(rivals.employer_rivals(table)) == _rivals(jobs, 20)
