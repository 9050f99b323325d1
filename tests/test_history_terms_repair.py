"""Dashboard history, description terms, staging repair and ad hoc SQL against brute force over the input tables."""

from __future__ import annotations

import calendar
import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobsight.operators.history import dashboard_history
from jobsight.operators.repair import repair_staging, resolve_relative_date
from jobsight.operators.terms import text_terms
from jobsight.plans import dashboard, masters, questions, staging, trends
from jobsight.plans.sql import expected_sql
from jobsight.schemas import NA_TOKENS, SCRAPED_COLUMNS, STAGING_SCHEMA
from jobsight.sources.tables import read_staging, sql_over_tables
from tests.conftest import data_dir, normalized, spark_rows, sql_rows

FOLDERS = ["sf0.01", "odd"]

# The characters with the Unicode property White_Space.
WHITE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard_history(spark, folder):
    root = data_dir(folder)
    got = dashboard.backfill_dashboard_history(spark, root)
    cols, want = sql_rows(root, expected_sql("backfill_dashboard_history"))
    assert got.columns == cols
    assert spark_rows(got) == want
    days = got.orderBy("day").collect()
    for before, after in zip(days, days[1:]):
        assert after.day - before.day == dt.timedelta(days=1)
        assert after.total_companies >= before.total_companies and after.total_jobs >= before.total_jobs
    last = (days[-1].total_companies, days[-1].total_jobs, days[-1].jobs_in_month)
    assert last == tuple(job(spark, root).first()[0] for job in (masters.total_companies, masters.total_jobs, dashboard.jobs_in_month))


def test_history_of_nothing_and_late_numbers(spark):
    assert dashboard_history(spark.createDataFrame([], STAGING_SCHEMA)).count() == 0
    # Made up: a lower number is loaded on a later day, which changes nothing.
    day = lambda n: dt.datetime(2022, 4, n, 23, 59, tzinfo=dt.timezone.utc)
    rows = [(5, "a", "x", "2022-04-01", day(1)), (3, "a", "y", "2022-05-01", day(3)), (9, "a", None, "2021-04-01", day(4))]
    table = spark.createDataFrame(rows, "ingest_seq long, job_id string, company string, date string, loaded_at timestamp")
    got = [tuple(r)[1:] for r in dashboard_history(table).orderBy("day").collect()]
    assert got == [(1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 1), (2, 1, 1, 0)]


def _terms(text):
    kept = lambda ch: unicodedata.category(ch)[0] in "LMN" or ch in "+#"
    out = set()
    for piece in re.split(f"[{WHITE}]+", text.lower()):
        inside = [i for i, ch in enumerate(piece) if kept(ch)]
        if inside:
            out.add(piece[inside[0] : inside[-1] + 1])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_terms_by_function(spark, folder):
    root = data_dir(folder)
    latest = {}
    for r in read_staging(spark, root).orderBy("ingest_seq").collect():
        if r.job_id is not None:
            latest[r.job_id] = r
    jobs = [(r.job_function if r.job_function is not None else "Others", _terms(r.description)) for r in latest.values() if r.description is not None]
    functions, terms = Counter(f for f, _ in jobs), Counter(t for _, ts in jobs for t in ts)
    counts = Counter((f, t) for f, ts in jobs for t in ts)
    want = [(f, t, n, functions[f], n / functions[f] / (terms[t] / len(jobs))) for (f, t), n in counts.items()]
    got = trends.description_terms_by_function(spark, root)
    assert got.columns == ["job_function", "term", "jobs", "function_jobs", "lift"]
    assert spark_rows(got) == normalized(want)


def test_terms_of_a_text(spark):
    texts = ["C++, C#; (c++) node.js! Résumé\u3000#1 -- 'x' ... ÉTÉ", "", " ", "\u0301a\u2003b\u00a0c", "!" * 10_000 + "a" * 10_000]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text_terms("t").alias("terms")).collect()
    assert set(got[0].terms) == {"c++", "c#", "node.js", "résumé", "#1", "x", "été"}
    assert all(set(r.terms) == _terms(r.t) for r in got)


def _repaired(rows):
    """The repair rules, row by row."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["ingest_seq"]):
        r = dict(r)
        for c in ("title", "company", "place"):
            r[c] = r[c] and unicodedata.normalize("NFC", r[c]).strip(WHITE)
        for c in SCRAPED_COLUMNS:
            r[c] = None if r[c] in NA_TOKENS else r[c]
        if r["job_id"] and re.fullmatch(r"[0-9]+\.0", r["job_id"]):
            r["job_id"] = r["job_id"][:-2]
        day = dt.datetime.strptime(r["snapshot_stamp"][:8], "%Y%m%d").date()
        m = re.fullmatch(r"([0-9]{1,3}) (day|week|month)s? ago", r["date"] or "", re.IGNORECASE)
        if (r["date"] or "").lower() == "just now":
            r["date"] = day.isoformat()
        elif m and m[2].lower() == "month":
            year, month = divmod(day.year * 12 + day.month - 1 - int(m[1]), 12)
            r["date"] = dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])).isoformat()
        elif m:
            r["date"] = (day - dt.timedelta(days=int(m[1]) * (7 if m[2].lower() == "week" else 1))).isoformat()
        key = tuple(r[c] for c in (*SCRAPED_COLUMNS, "snapshot_stamp"))
        if key not in seen:
            seen.add(key)
            out.append(tuple(r[c] for c in STAGING_SCHEMA.fieldNames()))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair(spark, folder):
    root = data_dir(folder)
    before = read_staging(spark, root)
    rows = [r.asDict() for r in before.collect()]
    got = staging.repair_staging(spark, root)
    assert got.columns == STAGING_SCHEMA.fieldNames()
    assert spark_rows(got) == normalized(_repaired(rows))
    assert got.count() < len(rows)
    assert spark_rows(repair_staging(got)) == spark_rows(got)
    assert spark_rows(read_staging(spark, root)) == normalized(tuple(r.values()) for r in rows)


def test_relative_dates(spark):
    # Made-up texts around the ones that the job board shows.
    cases = {
        "Just now": "2022-03-31", "1 day ago": "2022-03-30", "2 WEEKS ago": "2022-03-17", "1 month ago": "2022-02-28", "13 months ago": "2021-02-28",
        "Reposted 5 days ago": "Reposted 5 days ago", "30+ days ago": "30+ days ago", "1000 days ago": "1000 days ago", "5 days ago\n": "5 days ago\n", None: None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    got = rows.select("t", resolve_relative_date("t", F.lit(dt.date(2022, 3, 31))).alias("date")).collect()
    assert {r.t: r.date for r in got} == cases


@pytest.mark.parametrize("folder", FOLDERS)
def test_default_question(spark, folder):
    root = data_dir(folder)
    got = questions.sql_over_tables(spark, root)
    cols, want = sql_rows(root, expected_sql("sql_over_tables"))
    assert got.columns == cols
    assert spark_rows(got) == want
    assert got.count() == masters.total_companies(spark, root).first()[0]


def test_every_table_answers_by_name(spark):
    root = data_dir("odd")
    tables = questions.table_definitions(spark, root)
    assert len(tables) == 11
    union = " UNION ALL ".join(f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in tables)
    counts = {r.name: r.n for r in questions.sql_over_tables(spark, root, f"{union} -- all of them").collect()}
    assert counts == {name: table().count() for name, table in tables.items()}


def test_names_hold_for_one_query(spark):
    one, two = (spark.createDataFrame([(n,)], "v int") for n in (1, 2))
    spark.createDataFrame([(0,)], "v int").createOrReplaceTempView("things")
    first = sql_over_tables(spark, "WITH more AS (SELECT v + 10 AS v FROM Things) SELECT v FROM more ORDER BY v;", things=one)
    second = sql_over_tables(spark, "SELECT v FROM `things`", things=two, unused=lambda: pytest.fail("built without need"))
    assert [r.v for r in first.collect()] == [11] and [r.v for r in second.collect()] == [2]
    assert spark.sql("SELECT v FROM things").first().v == 0
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("things")] == ["things"]
    assert sql_over_tables(spark, "VALUES (7)").first()[0] == 7
    spark.catalog.dropTempView("things")
