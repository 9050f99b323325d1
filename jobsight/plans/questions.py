"""Ad hoc SQL over staging and the tables derived from it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import summaries as S
from jobsight.plans.common import company_master, job_facts, job_master, staging
from jobsight.sources import tables

#: How many jobs each known employer has now. Jobs are counted before the employers are joined.
JOBS_PER_EMPLOYER = """
SELECT cmp_id, cmp_name, coalesce(job_count, 0) AS job_count
FROM company_master LEFT JOIN company_job_count_summary ON job_cmp_name = cmp_name
"""


def _summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    keys = S.SUMMARY_KEYS[name]
    return S.count_by(job_facts(spark, root, *keys), *keys)


def table_definitions(spark: SparkSession, root: str) -> dict[str, Callable[[], DataFrame]]:
    """Every table that a question can name, each as a function that defines it over the staging table in ``root``."""
    return {
        "postings_staged": partial(staging, spark, root),
        "job_master": partial(job_master, spark, root),
        "company_master": partial(company_master, spark, root),
        "job_posting_in_month": lambda: S.posting_dates(job_facts(spark, root, "job_date_posted", "job_cmp_name")),
        **{table: partial(_summary, spark, root, name) for name, table in S.SUMMARY_TABLES.items()},
    }


def sql_over_tables(spark: SparkSession, root: str, statement: str = JOBS_PER_EMPLOYER) -> DataFrame:
    """The result of any SQL query over staging and the ten tables derived from it, by their names."""
    return tables.sql_over_tables(spark, statement, **table_definitions(spark, root))
