"""Golden cases on a small hand-made staging table, plus invariants and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsight.operators import masters as M
from jobsight.operators import reports as R
from jobsight.operators import search as SR
from jobsight.operators import summaries as S
from jobsight.schemas import STAGING_SCHEMA

AS_OF = "2022-07-01"

# Made-up staged sightings: (ingest_seq, job_id, title, company, location, date, type, level, place, function).
# Row 8's level is one space; row 11 repeats row 3 exactly.
ROWS = [
    (1, "101", "Data Engineer", "Acme", "Canada", "2022-06-20", "Full-time", "Entry level", "Toronto, ON", "Engineering"),
    (2, "102", "Data Engineer", "Acme", "Canada", "2022-04-03", "Full-time", None, "Toronto, ON", "Engineering"),
    (3, "103", "QA Engineer", "Birch", "Canada", "2022-04-02", "Internship", "Internship", "Montréal, QC", None),
    (4, "104", "Cloud Engineer", "Birch", "Canada", "2022-04-01", None, "Associate", "Vancouver, BC", "IT"),
    (5, "101", "Senior Data Engineer", "Acme", "Canada", "2022-06-25", "Full-time", "Mid-Senior level", "Toronto, ON", "Engineering"),
    (6, None, "Systems Analyst", "Cedar", "Canada", "2022-06-01", "Full-time", "Associate", "Ottawa, ON", "Analyst"),
    (7, "105", "Network Engineer", None, "Canada", None, "Contract", "not_set", None, "IT"),
    (8, "106", "data engineer", "acme", "Canada", "3 days ago", "Full-time", " ", "Toronto, ON", "Engineering"),
    (9, "107", "Software Engineer", "Dune", "United States", "2022-07-05", "Full-time", "Entry level", "Austin, TX", "Engineering"),
    (10, "108", "Data Engineer", "Acme", "Canada", "2021-04-15", "Full-time", "Entry level", "Toronto, ON", "Engineering"),
    (11, "103", "QA Engineer", "Birch", "Canada", "2022-04-02", "Internship", "Internship", "Montréal, QC", None),
]

# The scraper's six keywords; one carries a trailing space.
KEYWORDS = ["Software Engineer", "Data Engineer", "Cloud Engineer", "QA Engineer ", "Systems Analyst", "Network Engineer"]


@pytest.fixture(scope="module")
def staged(spark):
    full = [
        (s, j, t, c, loc, d, f"https://jobs.example.com/{s}", "text", et, lv, pl, fn, "20220701_000000000000", dt.datetime(2022, 7, 1))
        for (s, j, t, c, loc, d, et, lv, pl, fn) in ROWS
    ]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("legacy", [False, True])
def test_golden_job_master(staged, legacy):
    master = _by_key(M.build_job_master(staged, AS_OF, legacy), "job_post_id")
    want = {
        "101": (5, "Full-time", "Mid-Senior level", "Engineering", 6, "Y"),
        "102": (2, "Full-time", "Others", "Engineering", 89, "Y"),
        "103": (11, "Internship", "Internship", "Others", 90, "N"),
        "104": (4, "Others", "Associate", "IT", 91, "N"),
        "105": (7, "Contract", "not_set", "IT", None, "Y"),
        "106": (8, "Full-time", " ", "Engineering", None, "Y"),
        "107": (9, "Full-time", "Entry level", "Engineering", -4, "Y"),
        "108": (10, "Full-time", "Entry level", "Engineering", 442, "N"),
    }
    assert set(master) == set(want)
    for key, (jid, typ, level, function, days, flag) in want.items():
        r = master[key]
        expected_function = level if legacy else function
        assert (r.job_id, r.job_type, r.job_seniority_level, r.job_function, r.job_total_days, r.job_active_flag) == (
            jid, typ, level, expected_function, days, flag
        )
        assert r.current_date == dt.date(2022, 7, 1)


def test_golden_summaries(staged):
    master = M.build_job_master(staged, AS_OF)
    top = [(r.job_cmp_name, r.job_count) for r in R.top_companies(S.jobs_by_company(master)).orderBy("rank").collect()]
    assert top == [("Acme", 3), ("Birch", 2), ("Dune", 1), ("acme", 1), (None, 1)]
    places = {r.job_place: r.job_count for r in S.jobs_by_place(master).collect()}
    assert places == {"Toronto, ON": 4, "Austin, TX": 1, "Montréal, QC": 1, "Vancouver, BC": 1, None: 1}
    titles = {r.job_title: r.job_count for r in S.jobs_by_title(master).collect()}
    assert len(titles) == 7 and titles["Data Engineer"] == 2
    types = {r.job_type: r.job_count for r in S.jobs_by_type(master).collect()}
    assert types == {"Full-time": 5, "Contract": 1, "Internship": 1, "Others": 1}
    levels = {r.job_seniority_level: r.job_count for r in S.jobs_by_seniority(master).collect()}
    assert len(levels) == 7 and levels["Entry level"] == 2
    tp = {(r.job_type, r.job_place): r.job_count for r in S.jobs_by_type_and_place(master).collect()}
    assert len(tp) == 5 and tp[("Full-time", "Toronto, ON")] == 4
    ts = {(r.job_type, r.job_seniority_level): r.job_count for r in S.jobs_by_type_and_seniority(master).collect()}
    assert len(ts) == 7 and ts[("Full-time", "Entry level")] == 2
    monthly = {(r.job_cmp_name, r.month): r.month_posting for r in S.monthly_postings(master).collect()}
    assert monthly == {("Acme", 4): 2, ("Acme", 6): 1, ("Birch", 4): 2, ("Dune", 7): 1, ("acme", None): 1, (None, None): 1}
    assert S.jobs_in_month(master, 4).first().jobs == 4
    assert S.jobs_in_month(master, 4, 2022).first().jobs == 3
    assert R.total_jobs(master).first().total_jobs == 8


def test_golden_companies_and_transactions(staged):
    assert M.build_company_master(staged).count() == 5
    assert M.build_company_master_legacy(staged).count() == 11
    ids = {r.cmp_name: r.cmp_id for r in M.build_company_master(staged).collect()}
    assert ids == {"Acme": 1, "Birch": 2, "Cedar": 3, "acme": 4, "Dune": 5}
    counts = M.transaction_counts(staged).first()
    assert (counts.inserts, counts.updates) == (6, 4)


def test_golden_search(spark, staged):
    fixed = SR.filter_postings(staged, AS_OF, keyword=None, locations=("Canada",), types=("Full-time", "Internship"), within_days=30)
    keyed = [r.ingest_seq for r in fixed.collect() if any(k.strip().lower() in r.title.lower() for k in KEYWORDS)]
    assert sorted(keyed) == [1, 5, 6]
    searches = spark.createDataFrame(
        [(i, k, "Canada", ["Full-time", "Internship"], 30, 1, None, None) for i, k in enumerate(KEYWORDS)],
        "search_id long, keyword string, location string, job_types array<string>, within_days int, max_results int, "
        "company_names array<string>, levels array<string>",
    )
    matches = SR.match_searches(staged, searches, AS_OF)
    assert sorted(r.ingest_seq for r in matches.collect()) == [1, 5, 6]
    newest = SR.recent_per_search(matches, searches)
    assert sorted(r.ingest_seq for r in newest.collect()) == [5, 6]


def test_summary_invariants(spark):
    from jobsight.sources.tables import read_staging
    from tests.conftest import data_dir

    master = M.build_job_master(read_staging(spark, data_dir("odd")), "2022-12-31").cache()
    total = master.count()
    for keys in S.SUMMARY_KEYS.values():
        assert S.count_by(master, *keys).agg(F.sum("job_count")).first()[0] == total
    by_type = {r.job_type: r.job_count for r in S.jobs_by_type(master).collect()}
    for two in (S.jobs_by_type_and_place(master), S.jobs_by_type_and_seniority(master)):
        rolled = {r.job_type: r.n for r in two.groupBy("job_type").agg(F.sum("job_count").alias("n")).collect()}
        assert rolled == by_type
    master.unpersist()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_never_funnel_rows(spark):
    from jobsight.sources.tables import read_staging
    from tests.conftest import data_dir

    staged = read_staging(spark, data_dir("sf0.01"))
    master = M.build_job_master(staged, "2022-12-31")
    plan = _plan(master)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # A single-partition exchange may only gather the per-partition row counts
    # (one row per partition), never posting-level rows.
    lines = plan.splitlines()
    gathers = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert gathers
    for i in gathers:
        assert "HashAggregate(keys=[_part" in lines[i + 1]
    # Reports without job ids do not number staged rows at all.
    summaries = _plan(S.all_summaries(M.build_job_facts(staged, "2022-12-31")))
    assert "PythonUDF" not in summaries and "rangepartitioning" not in summaries and "SinglePartition" not in summaries


def test_master_json_records(spark, staged):
    import json

    master = M.build_job_master(staged, AS_OF)
    docs = {r.job_post_id: json.loads(r.json) for r in R.master_json_records(master).collect()}
    rows = {r.job_post_id: r.asDict() for r in master.collect()}
    assert set(docs) == set(rows)
    epoch = dt.date(1970, 1, 1)
    for key, row in rows.items():
        doc = docs[key]
        assert list(doc) == list(row)
        for col, value in row.items():
            if isinstance(value, dt.date):
                assert doc[col] == (value - epoch).days * 86_400_000
            else:
                assert doc[col] == value
    assert docs["105"]["job_total_days"] is None and "job_cmp_name" in docs["105"]


def test_empty_staging_gives_typed_empty_tables(spark, scratch):
    import os

    from jobsight.schemas import JOB_MASTER_SCHEMA
    from jobsight.sources.store import TableStore

    empty = spark.createDataFrame([], STAGING_SCHEMA)
    master = M.build_job_master(empty, AS_OF)
    assert master.count() == 0 and master.schema.fieldNames() == JOB_MASTER_SCHEMA.fieldNames()
    assert S.all_summaries(master).count() == 0
    assert R.total_jobs(master).first().total_jobs == 0
    assert S.jobs_in_month(master).first().jobs == 0
    assert M.build_company_master(empty).count() == 0
    assert R.total_companies(M.build_company_master(empty)).first().total_companies == 0
    counts = M.transaction_counts(empty).first()
    assert (counts.inserts, counts.updates) == (0, 0)
    store = TableStore(spark, os.path.join(scratch, "empty-store"))
    stored = store.replace("job_master", master)
    assert stored.count() == 0 and stored.schema.fieldNames() == JOB_MASTER_SCHEMA.fieldNames()


def test_same_file_loaded_twice(spark):
    from jobsight.schemas import SCRAPED_COLUMNS
    from jobsight.sources.snapshots import load_snapshot_files

    header = ",".join(SCRAPED_COLUMNS) + "\r\n"
    # A made-up snapshot with two postings.
    body = header + "1,Dev,Acme,Canada,2022-06-20,x,d,Full-time,Associate,Toronto,IT\r\n" + "2,QA,Birch,Canada,2022-06-21,y,e,Internship,,Ottawa,\r\n"
    once = spark.createDataFrame([("data_20220701_000000000000.csv", dt.datetime(2022, 7, 1), body)], "file_name string, written_at timestamp, content string")
    twice = once.unionByName(once.withColumn("file_name", F.lit("data_20220702_000000000000.csv")).withColumn("written_at", F.lit(dt.datetime(2022, 7, 2))))
    one = load_snapshot_files(once, 0)
    two = load_snapshot_files(twice, 0)
    assert two.count() == 2 * one.count() == 4
    counts = M.transaction_counts(two).first()
    assert (counts.inserts, counts.updates) == (0, 4)
    from tests.conftest import spark_rows

    def summary(rows):
        return spark_rows(S.all_summaries(M.build_job_facts(rows, AS_OF)))

    assert summary(one) == summary(two)


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_scans_are_pruned_and_filtered(spark):
    from jobsight.sources.tables import read_staging
    from tests.conftest import data_dir

    staged = read_staging(spark, data_dir("sf0.01"))
    fixed = _formatted(SR.filter_postings(staged, AS_OF))
    assert "EqualTo(location,Canada)" in fixed and "In(employment_type, [Full-time,Internship])" in fixed
    master = _formatted(M.build_job_master(staged, AS_OF))
    read_schemas = [line for line in master.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("description" not in line for line in read_schemas)
