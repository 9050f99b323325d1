"""Profiles and checks of the staging table: quality, duplicates, conflicts, load timing, lifespans.

Distinct counts are written as two aggregates, first on (group, value) and
then on the group: the first step is partially aggregated on the map side,
so a group holding a large share of the rows (one employer, one posting key)
is reduced to its distinct values before anything is shuffled, and no group
is ever collected into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.dates import parse_posting_date, snapshot_day, snapshot_time
from jobsight.functions.text import code_points, is_blank, is_na_token, normalize_name
from jobsight.operators.ordering import lag_within_key, number_rows
from jobsight.schemas import SCRAPED_COLUMNS, TRACKED_COLUMNS


def _count_where(cond: Column, weight: Column | None = None) -> Column:
    w = weight if weight is not None else F.lit(1)
    return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")


def _digest(value: Column) -> Column:
    """A 256-bit digest in place of a long text."""
    return F.unhex(F.sha2(value, 256))


def staging_quality_report(staging: DataFrame) -> DataFrame:
    """Per scraped column: rows, nulls, blanks, missing-value tokens, distinct texts, unparseable dates.

    Everything but the distinct texts is counted in one aggregate of a row per
    task. For the distinct texts, digests are shuffled and not the texts.
    """
    cells = []
    for i, c in enumerate(SCRAPED_COLUMNS):
        v = F.col(c)
        bad_date = v.isNotNull() & parse_posting_date(v).isNull() if c == "date" else F.lit(False)
        counted = {"nulls": v.isNull(), "blanks": is_blank(v), "na_tokens": is_na_token(v), "bad_dates": bad_date}
        cells.append(F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), *[_count_where(x).alias(n) for n, x in counted.items()]))
    counts = staging.agg(F.array(*cells).alias("_c")).select(F.explode("_c").alias("_c")).select("_c.*")
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), _digest(F.col(c)).alias("text")) for c in SCRAPED_COLUMNS])
    distinct = staging.select(F.explode(texts).alias("_t")).select("_t.*").distinct()
    distinct = distinct.groupBy("column_name").agg(F.count("text").alias("distinct_values"))
    report = counts.join(distinct, "column_name")
    return report.select("column_name", "rows", "nulls", "blanks", "na_tokens", "distinct_values", "bad_dates")


def invalid_reason(staging: DataFrame) -> Column:
    """The first rule a staged row breaks, or null when it is fit for the masters."""
    job_id, date = F.col("job_id"), F.col("date")
    return (
        F.when(job_id.isNull(), F.lit("null_key"))
        .when(~job_id.rlike(r"^[0-9]+\z"), F.lit("bad_key"))
        .when(F.col("company").isNull(), F.lit("null_company"))
        .when(date.isNotNull() & parse_posting_date(date).isNull(), F.lit("bad_date"))
    )


def quarantine_invalid_postings(staging: DataFrame) -> DataFrame:
    """Staging with a ``reason`` column: null for valid rows, else the first rule broken."""
    return staging.withColumn("reason", invalid_reason(staging))


def row_digest() -> Column:
    """Equal for staged rows that are equal in the scraped columns and the snapshot stamp (nulls equal)."""
    return _digest(F.to_json(F.struct(*SCRAPED_COLUMNS, "snapshot_stamp"), {"ignoreNullFields": "false"}))


def exact_duplicate_sightings(staging: DataFrame) -> DataFrame:
    """Groups of rows equal in the scraped fields and snapshot stamp (nulls equal), found by a digest of the row."""
    per_load = staging.groupBy(row_digest().alias("row"), "loaded_at").agg(
        F.min("ingest_seq").alias("first_seq"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_load.groupBy("row")
        .agg(
            F.min("first_seq").alias("first_ingest_seq"),
            F.sum("n").cast("long").alias("copies"),
            F.count(F.lit(1)).cast("long").alias("loads"),
        )
        .where(F.col("copies") >= 2)
        .select("first_ingest_seq", "copies", "loads")
    )


def conflicting_sightings(staging: DataFrame) -> DataFrame:
    """Posting keys whose sightings disagree in any tracked field."""
    keyed = staging.where(F.col("job_id").isNotNull())
    per_version = keyed.groupBy("job_id", *TRACKED_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.max("ingest_seq").alias("last_seq")
    )
    return (
        per_version.groupBy("job_id")
        .agg(
            F.sum("n").cast("long").alias("sightings"),
            F.count(F.lit(1)).cast("long").alias("versions"),
            F.max("last_seq").alias("latest_ingest_seq"),
        )
        .where(F.col("versions") >= 2)
        .select(F.col("job_id").alias("job_post_id"), "sightings", "versions", "latest_ingest_seq")
    )


def company_name_variants(staging: DataFrame) -> DataFrame:
    """Normalised employer names that occur under two or more exact spellings.

    Names are normalised after the first aggregate, so the Unicode step runs
    once per distinct spelling rather than once per row.
    """
    spellings = (
        staging.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.withColumn("norm_name", normalize_name("company"))
        .groupBy("norm_name")
        .agg(F.count(F.lit(1)).cast("long").alias("variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def snapshot_load_report(staging: DataFrame) -> DataFrame:
    """Per snapshot: its time, rows, number of loads, first load and load delay."""
    per_load = staging.groupBy("snapshot_stamp", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_snap = per_load.groupBy("snapshot_stamp").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    snap = snapshot_time("snapshot_stamp")
    micros = F.unix_micros("first_loaded_at") - F.unix_micros(snap)
    delay = F.floor(micros / F.lit(1_000_000)).cast("long")
    return per_snap.select(
        "snapshot_stamp",
        snap.alias("snapshot_time"),
        "rows",
        "loads",
        "first_loaded_at",
        delay.alias("delay_seconds"),
        (delay > F.lit(86_400)).alias("late"),
    )


def description_lengths(staging: DataFrame) -> DataFrame:
    """Per employer: rows, rows with a description, and min, max and total description length."""
    length = code_points("description")
    return staging.groupBy("company").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("description").cast("long").alias("with_description"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
        F.coalesce(F.sum(length), F.lit(0)).cast("long").alias("total_length"),
    )


def posting_lifespans(staging: DataFrame) -> DataFrame:
    """Per posting key: first and last snapshot, distinct snapshots, sightings and days listed."""
    keyed = staging.where(F.col("job_id").isNotNull())
    per_snap = keyed.groupBy("job_id", "snapshot_stamp").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_snap.groupBy("job_id").agg(
        F.min("snapshot_stamp").alias("first_snapshot"),
        F.max("snapshot_stamp").alias("last_snapshot"),
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        F.sum("n").cast("long").alias("sightings"),
    )
    days = F.datediff(snapshot_day("last_snapshot"), snapshot_day("first_snapshot")).cast("int")
    return per_key.select(
        F.col("job_id").alias("job_post_id"), "first_snapshot", "last_snapshot", "snapshots", "sightings", days.alias("days_listed")
    )


def daily_new_postings(staging: DataFrame) -> DataFrame:
    """Per snapshot day: sightings, and posting keys seen for the first time that day."""
    sightings = staging.groupBy(snapshot_day("snapshot_stamp").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("sightings")
    )
    firsts = (
        staging.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min("snapshot_stamp").alias("first_stamp"))
        .groupBy(snapshot_day("first_stamp").alias("day"))
        .agg(F.count(F.lit(1)).cast("long").alias("new_postings"))
    )
    return sightings.join(firsts, "day", "left").select(
        "day", "sightings", F.coalesce(F.col("new_postings"), F.lit(0)).cast("long").alias("new_postings")
    )


def merge_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge new sightings into a version history: close changed current versions, append new ones.

    ``history`` holds earlier versions (or is None); ``batch`` holds staged
    rows loaded after everything the history covers. Only each key's current
    version takes part in change detection, so the work grows with the batch
    and the number of keys, not with the history's length. No step groups a
    key's rows into one task: comparisons with the previous row and the next
    version use range-partitioned lags, and version numbers come from one
    global numbering, so a posting with a huge number of sightings is spread
    over many tasks.
    """
    tracked = F.struct(*[F.col(c) for c in TRACKED_COLUMNS]).alias("t")
    new_rows = batch.where(F.col("job_id").isNotNull()).select(
        F.col("job_id").alias("job_post_id"), "ingest_seq", "loaded_at", tracked, F.lit(None).cast("int").alias("base")
    )
    if history is not None:
        current = history.where(F.col("is_current")).select(
            "job_post_id",
            F.col("first_ingest_seq").alias("ingest_seq"),
            F.col("valid_from").alias("loaded_at"),
            tracked,
            F.col("version").alias("base"),
        )
        new_rows = current.unionByName(new_rows)
    marked = lag_within_key(new_rows, "job_post_id", "ingest_seq", "t", "_prev")
    starts = marked.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("t"))).drop("_prev")
    # valid_to is the next start's load time: a lag in descending sequence order.
    starts = lag_within_key(starts.withColumn("_neg", -F.col("ingest_seq")), "job_post_id", "_neg", "loaded_at", "valid_to")
    # version: the start's place among its key's starts, from one global numbering
    # in (key, sequence) order minus the number of the key's first start.
    numbered = number_rows(starts, [F.col("job_post_id"), F.col("ingest_seq")], "_g")
    firsts = numbered.groupBy("job_post_id").agg(F.min("_g").alias("_g0"), F.max("base").alias("_base"))
    versions = numbered.join(firsts, "job_post_id").select(
        "job_post_id",
        (F.coalesce(F.col("_base"), F.lit(1)) + F.col("_g") - F.col("_g0")).cast("int").alias("version"),
        F.col("ingest_seq").alias("first_ingest_seq"),
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"t.{c}").alias(c) for c in TRACKED_COLUMNS],
    )
    if history is None:
        return versions
    return history.where(~F.col("is_current")).unionByName(versions)


def posting_change_history(staging: DataFrame) -> DataFrame:
    """Versions of each posting key: a new version whenever a sighting's tracked fields change."""
    return merge_history(None, staging)
