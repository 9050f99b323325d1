"""Trend jobs: title families and employer activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import pay, rivals, terms
from jobsight.operators import trends as T
from jobsight.plans.common import job_facts, staging


def title_family_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.title_family_counts(job_facts(spark, root, "job_title"))


def employer_activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    return T.employer_activity_timeline(job_facts(spark, root, "job_post_id", "job_cmp_name"), staging(spark, root))


def description_terms_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Terms of job descriptions per business function, with how typical of the function each is."""
    return terms.terms_by_function(terms.latest_descriptions(staging(spark, root)))


def pay_by_title(spark: SparkSession, root: str) -> DataFrame:
    """The pay that job descriptions state, per country and title."""
    return pay.pay_by_title(staging(spark, root))


def employer_rivals(spark: SparkSession, root: str) -> DataFrame:
    """For each employer, those that advertise the same titles in the same places."""
    return rivals.employer_rivals(job_facts(spark, root, "job_cmp_name", "job_title", "job_place"))
