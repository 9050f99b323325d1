"""Job master and company master from staged sightings.

The job master holds one row per non-null posting key: the key's latest
sighting (highest ``ingest_seq``), renamed, with missing type, level and
function filled, the run date, the posting's age in days and an active flag.
Its ``job_id`` is the winning row's 1-based position among *all* staged rows
in load order, so ids have gaps where older sightings and null keys were.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.dates import active_flag, posting_age, run_date
from jobsight.functions.text import fill_others
from jobsight.operators.ordering import number_rows
from jobsight.schemas import (
    COMPANY_ATTRIBUTE_COLUMNS,
    JOB_MASTER_COLUMNS,
    MASTER_RENAMES,
)

# Staging columns the job master needs; description is never read.
_MASTER_SOURCE_COLUMNS = (
    "ingest_seq",
    "job_id",
    "title",
    "company",
    "location",
    "date",
    "link",
    "employment_type",
    "seniority_level",
    "place",
    "job_function",
)


def row_positions(staging: DataFrame, out_col: str = "position") -> DataFrame:
    """(ingest_seq, position): every staged row's 1-based place in load order."""
    return number_rows(staging.select("ingest_seq"), [F.col("ingest_seq")], out_col)


def key_counts(staging: DataFrame, key: str = "job_id") -> DataFrame:
    """Staged rows per non-null key, as (job_post_id, count_records)."""
    return (
        staging.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count_records"))
        .select(F.col(key).alias("job_post_id"), "count_records")
    )


def latest_per_key(staging: DataFrame, columns: tuple[str, ...] = _MASTER_SOURCE_COLUMNS, key: str = "job_id") -> DataFrame:
    """The latest sighting of each non-null key, plus how many sightings the key has.

    A grouped ``max_by`` is a partial aggregate: each map task sorts its rows
    and keeps one per key before the shuffle, so a key holding a large share
    of all sightings still reaches its reducer as a handful of rows.
    """
    others = [c for c in columns if c != key]
    return (
        staging.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*[F.col(c) for c in others]), F.col("ingest_seq")).alias("_w"),
            F.count(F.lit(1)).alias("count_records"),
        )
        .select(key, "_w.*", "count_records")
    )


def _derived_columns(as_of: _dt.date | str | None, legacy: bool) -> dict[str, tuple[str | None, Column]]:
    """Each master column but the position: the staging column it needs, and how it follows from it."""
    level = fill_others("seniority_level")
    age = posting_age("date", as_of)
    columns = {dst: (src, F.col(src)) for src, dst in MASTER_RENAMES}
    return columns | {
        "job_seniority_level": ("seniority_level", level),
        "job_function": ("seniority_level", level) if legacy else ("job_function", fill_others("job_function")),
        "job_type": ("employment_type", fill_others("employment_type")),
        "current_date": (None, run_date(as_of)),
        "job_total_days": ("date", age),
        "job_active_flag": ("date", active_flag(age)),
    }


def enrich_jobs(rows: DataFrame, as_of: _dt.date | str | None = None, legacy: bool = False) -> DataFrame:
    """Staged-shape rows to job master columns.

    ``rows`` has the staging columns and, for the full master, ``position``
    (which becomes job_id); without it the result has every master column
    but job_id. With ``legacy`` the function column is overwritten by the
    filled level, as the original job did; otherwise a missing function is
    filled with 'Others'.
    """
    derived = _derived_columns(as_of, legacy)
    ids = {"job_id": F.col("position").cast("long")} if "position" in rows.columns else {}
    columns = ids | {name: column for name, (_, column) in derived.items()}
    return rows.select(*[columns[c].alias(c) for c in JOB_MASTER_COLUMNS if c in columns])


def build_job_facts(
    staging: DataFrame, as_of: _dt.date | str | None = None, legacy: bool = False, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """The job master without job_id: one keyed aggregate, no numbering of staged rows.

    Reports that never show the id (counts, rankings, trends) use this and
    skip the load-order numbering of all staged rows entirely. With
    ``columns``, only those master columns are built, and only the staging
    columns behind them are read and shuffled.
    """
    derived = _derived_columns(as_of, legacy)
    columns = columns or tuple(c for c in JOB_MASTER_COLUMNS if c in derived)
    sources = {"ingest_seq", "job_id", *(derived[c][0] for c in columns)} - {None}
    winners = latest_per_key(staging, tuple(sorted(sources))).drop("count_records")
    return winners.select(*[derived[c][1].alias(c) for c in columns])


def build_job_master(staging: DataFrame, as_of: _dt.date | str | None = None, legacy: bool = False) -> DataFrame:
    """One enriched row per non-null posting key, latest sighting wins."""
    return position_jobs(staging, staging, as_of, legacy)


def position_jobs(
    sightings: DataFrame, loaded: DataFrame, as_of: _dt.date | str | None = None, legacy: bool = False
) -> DataFrame:
    """The job master from ``sightings`` that hold each key's latest, with positions among all rows of ``loaded``."""
    winners = latest_per_key(sightings).drop("count_records")
    return enrich_jobs(winners.join(row_positions(loaded), "ingest_seq"), as_of, legacy)


def transaction_counts(staging: DataFrame) -> DataFrame:
    """Rows whose key occurs once (inserts) and rows whose key repeats (updates)."""
    counts = key_counts(staging)
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("count_records") == 1, F.col("count_records"))), F.lit(0)).cast("long").alias("inserts"),
        F.coalesce(F.sum(F.when(F.col("count_records") > 1, F.col("count_records"))), F.lit(0)).cast("long").alias("updates"),
    )


def _null_attributes():
    return [F.lit(None).cast("string").alias(c) for c in COMPANY_ATTRIBUTE_COLUMNS]


def build_company_master(staging: DataFrame) -> DataFrame:
    """One row per distinct non-null company text, numbered by its first appearance."""
    firsts = (
        staging.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.min("ingest_seq").alias("first_seq"))
    )
    numbered = number_rows(firsts, [F.col("first_seq")], "cmp_id")
    return numbered.select(F.col("cmp_id"), F.col("company").alias("cmp_name"), *_null_attributes())


def company_names(staging: DataFrame) -> DataFrame:
    """The distinct non-null company texts, without numbers."""
    return staging.select("company").where(F.col("company").isNotNull()).distinct()


def build_company_master_legacy(staging: DataFrame) -> DataFrame:
    """One company row per staged row, numbered in load order, as the original job wrote them."""
    numbered = number_rows(staging.select("ingest_seq", "company"), [F.col("ingest_seq")], "cmp_id")
    return numbered.select(F.col("cmp_id"), F.col("company").alias("cmp_name"), *_null_attributes())


def refresh_ages(master: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Recompute run date, age and active flag of every job; ages move with the clock."""
    age = posting_age("job_date_posted", as_of)
    return (
        master.withColumn("current_date", run_date(as_of))
        .withColumn("job_total_days", age)
        .withColumn("job_active_flag", active_flag("job_total_days"))
        .select(*JOB_MASTER_COLUMNS)
    )


def upsert_job_master(
    master: DataFrame, batch: DataFrame, covered_rows: int, as_of: _dt.date | str | None = None, legacy: bool = False
) -> DataFrame:
    """Merge newly staged rows into a job master built over the first ``covered_rows`` staged rows.

    Every row of ``batch`` was loaded after the rows the master covers, so a
    key's latest sighting in the batch replaces its master row, a new key's
    job_id is ``covered_rows`` plus its position in the batch, keys absent
    from the batch keep their row, and every job's age is recomputed. The
    result equals ``build_job_master`` over old plus new staging.
    """
    winners = latest_per_key(batch).drop("count_records")
    positions = row_positions(batch).withColumn("position", F.col("position") + F.lit(covered_rows))
    fresh = enrich_jobs(winners.join(positions, "ingest_seq"), as_of, legacy)
    kept = master.join(fresh.select("job_post_id"), "job_post_id", "left_anti")
    return refresh_ages(kept, as_of).unionByName(fresh)
