"""Search jobs: the scraper's fixed search and the saved searches, run over staging and the job master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import relevance
from jobsight.operators import search as S
from jobsight.plans.common import REPORT_AS_OF, job_facts, search_terms, staging


def filter_postings(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Staged rows matching the scraper's settings: Canada, full-time or internship, past 30 days."""
    rows = S.filter_postings(staging(spark, root), as_of)
    return rows.select("ingest_seq", "job_id", "title", "company", "date", "employment_type")


def matches(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return S.match_searches(staging(spark, root), search_terms(spark, root), as_of)


def match_searches(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """One row per (saved search, matching staged row)."""
    return matches(spark, root, as_of).select("search_id", "ingest_seq")


def recent_per_search(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The newest matches of each saved search up to its result limit."""
    return S.recent_per_search(matches(spark, root, as_of), search_terms(spark, root))


def search_overlap(spark: SparkSession, root: str) -> DataFrame:
    return S.search_overlap(job_facts(spark, root, "job_post_id", "job_title"), search_terms(spark, root))


def matches_per_search_and_type(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return S.matches_per_search_and_type(matches(spark, root, as_of))


def keyword_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    return S.keyword_trend_by_month(job_facts(spark, root, "job_title", "job_date_posted"), search_terms(spark, root))


def search_jobs_by_relevance(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The jobs whose title and description fit each saved search's keyword best."""
    return relevance.search_by_relevance(staging(spark, root), search_terms(spark, root), as_of)
