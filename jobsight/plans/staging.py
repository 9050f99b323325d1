"""Staging checks and profiles, run over the whole staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators import repair
from jobsight.operators import staging as Q
from jobsight.plans.common import staging, store
from jobsight.schemas import STAGING_SCHEMA


def staging_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.staging_quality_report(staging(spark, root))


def quarantine_invalid_postings(spark: SparkSession, root: str) -> DataFrame:
    """Reason per staged row; valid rows go to a clean table, the rest to a quarantine table."""
    flagged = Q.quarantine_invalid_postings(staging(spark, root))
    st = store(spark, root)
    st.replace("staging_clean", flagged.where(F.col("reason").isNull()).select(*STAGING_SCHEMA.fieldNames()))
    st.replace("staging_quarantine", flagged.where(F.col("reason").isNotNull()))
    return flagged.select("ingest_seq", "reason")


def exact_duplicate_sightings(spark: SparkSession, root: str) -> DataFrame:
    return Q.exact_duplicate_sightings(staging(spark, root))


def conflicting_sightings(spark: SparkSession, root: str) -> DataFrame:
    return Q.conflicting_sightings(staging(spark, root))


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return Q.company_name_variants(staging(spark, root))


def snapshot_load_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.snapshot_load_report(staging(spark, root))


def description_lengths(spark: SparkSession, root: str) -> DataFrame:
    return Q.description_lengths(staging(spark, root))


def posting_lifespans(spark: SparkSession, root: str) -> DataFrame:
    return Q.posting_lifespans(staging(spark, root))


def daily_new_postings(spark: SparkSession, root: str) -> DataFrame:
    return Q.daily_new_postings(staging(spark, root))


def posting_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge all of staging into the stored posting history and return the merged history.

    A history already in the store covers the staged rows up to its highest
    first_ingest_seq; only later rows are merged in. The merged table is
    written as a new version, so the history being read is never overwritten.
    """
    st = store(spark, root)
    rows = staging(spark, root)
    history = st.read("posting_history") if st.exists("posting_history") else None
    if history is not None:
        covered = history.agg(F.max("first_ingest_seq")).first()[0]
        if covered is not None:
            rows = rows.where(F.col("ingest_seq") > F.lit(covered))
    return st.replace("posting_history", Q.merge_history(history, rows))


def repair_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging without repeated loads, float-form ids and relative dates, stored as a table beside it."""
    return store(spark, root).replace("staging_repaired", repair.repair_staging(staging(spark, root)))
