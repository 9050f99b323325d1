"""Master-table jobs: build, store and inspect the job and company masters.

Each function takes the session and the folder holding the input tables.
Jobs that maintain a stored table write it through the ``TableStore`` (a new
version, switched to after the write) and return the stored rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import masters as M
from jobsight.operators import reports as R
from jobsight.plans.common import REPORT_AS_OF, company_master, job_facts, job_master, staging, store
from jobsight.schemas import COMPANY_MASTER_SCHEMA, JOB_MASTER_SCHEMA

log = logging.getLogger(__name__)


def build_job_master(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rebuild and replace the stored job master; record the insert/update counts of the run."""
    st = store(spark, root)
    counts = st.replace("job_master_transactions", M.transaction_counts(staging(spark, root)))
    row = counts.first()
    log.info("job master: %s inserts, %s updates", row["inserts"], row["updates"])
    return st.replace("job_master", job_master(spark, root, as_of)).select(*JOB_MASTER_SCHEMA.fieldNames())


def build_job_master_legacy(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The job master as the original job built it: job_function carries the filled level."""
    return store(spark, root).replace("job_master", job_master(spark, root, as_of, legacy=True))


def build_company_master(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and replace the stored company master: one row per distinct employer name."""
    return store(spark, root).replace("company_master", company_master(spark, root)).select(
        *COMPANY_MASTER_SCHEMA.fieldNames()
    )


def build_company_master_legacy(spark: SparkSession, root: str) -> DataFrame:
    """One company row per staged row, appended to the stored table on every run (no key check)."""
    rows = M.build_company_master_legacy(staging(spark, root))
    st = store(spark, root)
    batch = st.append("company_master_legacy", rows)
    return spark.read.schema(COMPANY_MASTER_SCHEMA).parquet(f"{batch}/rows")


def transaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sightings whose key occurs once (inserts) and those whose key repeats (updates)."""
    return M.transaction_counts(staging(spark, root))


def sightings_per_posting(spark: SparkSession, root: str) -> DataFrame:
    """Staged sightings per non-null posting key."""
    return M.key_counts(staging(spark, root))


def total_jobs(spark: SparkSession, root: str) -> DataFrame:
    return R.total_jobs(job_facts(spark, root, "job_post_id"))


def total_companies(spark: SparkSession, root: str) -> DataFrame:
    return R.total_companies(M.company_names(staging(spark, root)))


def preview_master(spark: SparkSession, root: str) -> DataFrame:
    """The first hundred job master rows in id order."""
    return R.preview_master(job_master(spark, root))


def normalize_level_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Job master levels with placeholders mapped to 'Others', as (job_post_id, job_seniority_level)."""
    return R.normalize_level_sentinels(job_facts(spark, root, "job_post_id", "job_seniority_level"))


def master_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Each job master row as the JSON document the store receives."""
    return R.master_json_records(job_master(spark, root))
