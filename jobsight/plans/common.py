"""Shared inputs of the report jobs: the staging table and the masters derived from it."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators.masters import build_company_master, build_job_facts, build_job_master
from jobsight.sources.store import TableStore
from jobsight.sources.tables import read_search_terms, read_snapshot_files, read_staging

# Reports are pinned to an as-of date so that a rerun over the same staging
# gives the same ages and flags; pass ``as_of=None`` to use today's date.
REPORT_AS_OF = _dt.date(2022, 12, 31)


def staging(spark: SparkSession, root: str) -> DataFrame:
    return read_staging(spark, root)


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_search_terms(spark, root)


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot_files(spark, root)


def job_master(spark: SparkSession, root: str, as_of=REPORT_AS_OF, legacy: bool = False) -> DataFrame:
    return build_job_master(read_staging(spark, root), as_of, legacy)


def job_facts(spark: SparkSession, root: str, *columns: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The named columns of the job master (all but job_id by default), for reports that do not show its ids."""
    return build_job_facts(read_staging(spark, root), as_of, columns=columns or None)


def company_master(spark: SparkSession, root: str) -> DataFrame:
    return build_company_master(read_staging(spark, root))


def store(spark: SparkSession, root: str) -> TableStore:
    """The stored tables maintained from the input tables in ``root``.

    Each input folder gets its own namespace in the session's store, so state
    kept between runs (histories, loaded-file records) never mixes sources.
    """
    base = TableStore.for_session(spark)
    name = root.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return TableStore(spark, f"{base.root}/{name}-{digest}", base.fmt)
