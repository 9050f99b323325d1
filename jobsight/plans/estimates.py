"""Estimate jobs: distinct counts, frequent titles, age quantiles and a review sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import estimates as E
from jobsight.plans.common import job_facts, job_master, staging


def approx_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_distinct_companies(staging(spark, root))


def approx_distinct_postings(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_distinct_postings(staging(spark, root))


def approx_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_top_titles(job_facts(spark, root, "job_title"))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_age_quantiles(job_facts(spark, root, "job_total_days"))


def sample_postings_by_type(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 20221231) -> DataFrame:
    """About ``fraction`` of the master's jobs, drawn independently, for manual review."""
    return E.sample_jobs(job_master(spark, root), fraction, seed)
