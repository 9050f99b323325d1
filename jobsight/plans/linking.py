"""Jobs behind the same vacancy, and clusters of similar postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators import clustering as C
from jobsight.operators import linking as L
from jobsight.operators.masters import latest_per_key
from jobsight.plans.common import job_facts, staging


def winning_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """(job_post_id, description) of each job's latest sighting."""
    latest = latest_per_key(staging(spark, root), ("ingest_seq", "job_id", "description"))
    return latest.select(F.col("job_id").alias("job_post_id"), "description")


def cross_posted_jobs(spark: SparkSession, root: str) -> DataFrame:
    return L.cross_posted_jobs(job_facts(spark, root, "job_post_id", "job_cmp_name", "job_title", "job_place"))


def link_related_postings(spark: SparkSession, root: str) -> DataFrame:
    return L.link_related_postings(job_facts(spark, root, "job_post_id", "job_cmp_name", "job_title", "job_place"), winning_descriptions(spark, root))


def cluster_postings_kmeans(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Every job of the master with its k-means cluster."""
    return C.cluster_postings(job_facts(spark, root, *C.JOB_COLUMNS), k)
