"""Search jobs equal their SQL statements and brute-force versions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from jobsight.operators import search as S
from jobsight.operators.relevance import search_by_relevance
from jobsight.plans import search
from jobsight.schemas import STAGING_SCHEMA
from jobsight.sources.tables import read_search_terms, read_staging
from tests.conftest import data_dir, spark_rows

CASES = [
    (search.filter_postings, "filter_postings"),
    (search.match_searches, "match_searches"),
    (search.recent_per_search, "recent_per_search"),
    (search.search_overlap, "search_overlap"),
    (search.matches_per_search_and_type, "matches_per_search_and_type"),
    (search.keyword_trend_by_month, "keyword_trend_by_month"),
    (search.search_jobs_by_relevance, "search_jobs_by_relevance"),
]


def test_keyword_join_equals_brute_force(spark):
    root = data_dir("odd")
    rows, terms = read_staging(spark, root), read_search_terms(spark, root)
    # Made-up short and empty keywords exercise stretches under three characters.
    short = [(100000, " QA "), (100001, "e"), (100002, " ")]
    searches = terms.select("search_id", "keyword").union(spark.createDataFrame(short, "search_id long, keyword string"))
    titles = [(r.ingest_seq, r.title.lower()) for r in rows.where("title is not null").select("ingest_seq", "title").collect()]
    want = [(seq, s.search_id) for s in searches.collect() for seq, title in titles if s.keyword.strip(" ").lower() in title]
    got = S.keyword_matches(rows.select("ingest_seq", "title"), searches, "title").select("ingest_seq", "search_id")
    assert spark_rows(got) == sorted(want)


def test_newest_matches_of_a_search_with_a_high_limit(spark):
    """One search matches all rows; dates tie, and some do not parse."""
    day = F.concat(F.lit("2022-06-"), F.lpad((F.col("id") % 40).cast("string"), 2, "0"))
    matches = spark.range(5000).select(F.lit(7).alias("search_id"), F.col("id").alias("ingest_seq"), day.alias("date"), F.lit(1500).alias("max_results"))
    got = S.recent_per_search(matches, matches.select("max_results").distinct()).orderBy("rank").collect()
    newest = sorted(range(5000), key=lambda i: (i % 40 if 1 <= i % 40 <= 30 else 0, i), reverse=True)
    assert [(r["rank"], r["ingest_seq"]) for r in got] == list(enumerate(newest[:1500], 1))


def test_relevance_of_made_up_jobs(spark):
    """Repeats and short texts score higher; conditions and older sightings leave jobs out."""
    job = {"title": "Nurse", "employment_type": "Full-time", "snapshot_stamp": "", "loaded_at": dt.datetime(2022, 5, 1)}
    sightings = [
        {"job_id": "once", "description": "C++ and more words than the other texts"},
        {"job_id": "often", "description": "c++, C++; (C++)"},
        {"job_id": "part", "description": "C++", "employment_type": "Part-time"},
        {"job_id": "past", "description": "C++"},
        {"job_id": "past", "description": None},
        {"job_id": "tie", "description": "c++, C++; (C++)"},
        {"job_id": None, "description": "C++"},
    ]
    rows = [tuple((job | {"ingest_seq": i} | s).get(c) for c in STAGING_SCHEMA.fieldNames()) for i, s in enumerate(sightings)]
    table = spark.createDataFrame(rows, STAGING_SCHEMA)
    conditions = "search_id long, keyword string, location string, job_types array<string>, within_days int, max_results int, company_names array<string>, levels array<string>"
    searches = [(1, "C++ c++", None, ["Full-time"], None, 9, None, None), (2, "c++", None, ["Full-time"], None, 1, None, None), (3, " - ", None, ["Full-time"], None, 9, None, None)]
    searches = spark.createDataFrame(searches, conditions)
    got = search_by_relevance(table, searches).orderBy("search_id", "rank").collect()
    assert [(r.search_id, r["rank"], r.job_post_id) for r in got] == [(1, 1, "often"), (1, 2, "tie"), (1, 3, "once"), (2, 1, "often")]
    # Five jobs, four of them with the term; 'often' has it 3 times among 4 terms.
    lengths = [9, 4, 2, 1, 4]
    want = math.log(1 + 1.5 / 4.5) * 2.2 * 3 / (3 + 1.2 * (0.25 + 0.75 * 4 / (sum(lengths) / 5)))
    assert got[0].score == pytest.approx(want)
    assert search_by_relevance(table.limit(0), searches).count() == 0


def test_rare_characters_leave_few_candidates(spark):
    """Made up: many titles share a keyword's first characters, few its rarest ones."""
    titles = [f"Data {w} {i}" for i in range(50) for w in ("Analyst", "Entry", "Steward")] + ["Data Engineer", "big data ENGINEER", "Engineer", "Ox"]
    searches = spark.createDataFrame([(1, " Data Engineer"), (2, "data steward 4"), (3, "data zebra"), (4, "ox")], "search_id long, keyword string")
    table = spark.createDataFrame([(t,) for t in titles], "title string")
    pairs = {(r.title, r.search_id) for r in S.keyword_candidates(table, searches).collect()}
    words = {r.search_id: r.keyword.strip().lower() for r in searches.collect()}
    found = {(t, i) for t in titles for i, word in words.items() if word in t.lower()}
    by_first = {(t, i) for t in titles for i, word in words.items() if word[:3] in t.lower()}
    assert found <= pairs
    assert len(pairs) < len(by_first) / 4
    assert S.keyword_candidates(table, searches.limit(0)).count() == 0


def test_relevance_sends_no_texts_to_all_tasks(spark, tmp_path):
    """Texts compress to small files but have many terms: more than may be sent to every task here."""
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.concat(F.lit("word"), i.cast("string"))))
    job = {"ingest_seq": F.col("id"), "job_id": F.col("id").cast("string"), "employment_type": F.lit("Full-time"), "description": words}
    columns = [job.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA]
    spark.range(2000).select(*columns).write.parquet(str(tmp_path / "postings"))
    search = "1L search_id, 'word7' keyword, string(null) location, array('Full-time') job_types, int(null) within_days, 3 max_results, cast(null as array<string>) company_names, cast(null as array<string>) levels"
    spark.sql(f"select {search}").write.parquet(str(tmp_path / "searches"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        got = search_by_relevance(spark.read.parquet(str(tmp_path / "postings")), spark.read.parquet(str(tmp_path / "searches"))).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted((r["rank"], r.job_post_id) for r in got) == [(1, "0"), (2, "1"), (3, "10")]
