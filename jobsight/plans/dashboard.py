"""Summary and dashboard jobs over the job master.

The seven stored summaries, the posting-dates table and the dashboard panel
table are written through the ``TableStore``; the ranked lists and trend
reports are returned as DataFrames for the caller to write or show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import reports as R
from jobsight.operators.history import dashboard_history
from jobsight.operators import summaries as S
from jobsight.operators.masters import company_names
from jobsight.plans.common import job_facts, staging, store
from jobsight.sources.store import durable


def _stored_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    rows = S.count_by(job_facts(spark, root, *S.SUMMARY_KEYS[name]), *S.SUMMARY_KEYS[name])
    return store(spark, root).replace(S.SUMMARY_TABLES[name], rows)


def jobs_by_company(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, "jobs_by_company")


def jobs_by_place(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, "jobs_by_place")


def jobs_by_title(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, "jobs_by_title")


def jobs_by_type(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, "jobs_by_type")


def jobs_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, "jobs_by_seniority")


def jobs_by_type_and_place(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, "jobs_by_type_and_place")


def jobs_by_type_and_seniority(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, "jobs_by_type_and_seniority")


def store_summaries(spark: SparkSession, root: str, long: DataFrame) -> dict[str, DataFrame]:
    """Write the seven summary tables out of the long table; returns them by table name.

    ``long`` is read once for each table, so pass one that is stored or checkpointed.
    """
    st = store(spark, root)
    return {S.SUMMARY_TABLES[n]: st.replace(S.SUMMARY_TABLES[n], S.summary_rows(long, n)) for n in S.SUMMARY_KEYS}


def all_summaries(spark: SparkSession, root: str) -> DataFrame:
    """All seven summaries from one aggregate; stores each as its own table."""
    keys = sorted({key for keys in S.SUMMARY_KEYS.values() for key in keys})
    long = durable(S.all_summaries(job_facts(spark, root, *keys)))
    store_summaries(spark, root, long)
    return store(spark, root).replace("all_summaries", long)


def posting_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed posting date and employer per job, stored as the job_posting_in_month table."""
    return store(spark, root).replace("job_posting_in_month", S.posting_dates(job_facts(spark, root, "job_date_posted", "job_cmp_name")))


def jobs_in_month(spark: SparkSession, root: str, month: int = 4, year: int | None = None) -> DataFrame:
    return S.jobs_in_month(job_facts(spark, root, "job_date_posted"), month, year)


def monthly_postings(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_postings(job_facts(spark, root, "job_date_posted", "job_cmp_name"))


def monthly_postings_by_year(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_postings_by_year(job_facts(spark, root, "job_date_posted", "job_cmp_name"))


def type_seniority_matrix(spark: SparkSession, root: str) -> DataFrame:
    return S.type_seniority_matrix(job_facts(spark, root, "job_type", "job_seniority_level"))


def active_jobs_by_company(spark: SparkSession, root: str) -> DataFrame:
    return S.active_jobs_by_company(job_facts(spark, root, "job_cmp_name", "job_active_flag"))


def job_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    return S.job_age_buckets(job_facts(spark, root, "job_total_days"))


def title_share_by_place(spark: SparkSession, root: str) -> DataFrame:
    return S.title_share_by_place(job_facts(spark, root, "job_place", "job_title"))


def company_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return S.company_monthly_growth(job_facts(spark, root, "job_date_posted", "job_cmp_name"))


def top_companies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return R.top_companies(S.jobs_by_company(job_facts(spark, root, "job_cmp_name")), k)


def top_titles(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return R.top_titles(S.jobs_by_title(job_facts(spark, root, "job_title")), k)


def top_places(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return R.top_places(S.jobs_by_place(job_facts(spark, root, "job_place")), k)


def ranked_job_types(spark: SparkSession, root: str) -> DataFrame:
    return R.ranked_job_types(S.jobs_by_type(job_facts(spark, root, "job_type")))


def ranked_seniority(spark: SparkSession, root: str) -> DataFrame:
    return R.ranked_seniority(S.jobs_by_seniority(job_facts(spark, root, "job_seniority_level")))


def dashboard_panels(spark: SparkSession, root: str, month: int = 4, year: int | None = None) -> DataFrame:
    """Every dashboard figure and list as one (panel, rank, label, value) table, stored for the page.

    The master is checkpointed first: eight panels read it, and the
    checkpoint keeps them from rebuilding it eight times.
    """
    shown = ("job_cmp_name", "job_title", "job_place", "job_type", "job_seniority_level", "job_date_posted")
    master = durable(job_facts(spark, root, *shown))
    panels = R.dashboard_panels(master, company_names(staging(spark, root)), month, year)
    return store(spark, root).replace("dashboard_panels", panels)


def backfill_dashboard_history(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's totals as of every past day, stored, since each refresh overwrites the day before."""
    return store(spark, root).replace("dashboard_history", dashboard_history(staging(spark, root)))
