"""The dashboard's totals as they stood on every past day, from one pass over staging.

Nothing is rebuilt per day. Each sighting that was a job's latest for some days
becomes two events: what the job adds to a total from its first day on, and what
it takes off again on the day after its last. A running sum over the days then
gives every day's totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import parse_posting_date
from jobsight.schemas import MAX_ACTIVE_AGE_DAYS

TOTALS = ("total_companies", "total_jobs", "jobs_in_month", "active_jobs")


def load_day(loaded_at: Column | str) -> Column:
    """The UTC calendar day of a load time, as days since 1970-01-01, whatever the session's time zone."""
    return F.floor(F.unix_seconds(loaded_at) / F.lit(86_400)).cast("int")


def latest_by_day(staging: DataFrame) -> DataFrame:
    """(job_id, start, stop, date, is_new): from which day on, and before which, a posting date was the latest known of a job.

    A day's latest sighting is the one with the highest ingest_seq among all
    loaded by then. ``stop`` is null for the sighting that still is the latest.
    Sightings are reduced to one per job and day before they are shuffled, so no
    job brings more rows together than there are days.
    """
    keyed = staging.where("job_id is not null").select("job_id", load_day("loaded_at").alias("start"), "ingest_seq", "date")
    days = keyed.groupBy("job_id", "start").agg(F.max("ingest_seq").alias("seq"), F.max_by("date", "ingest_seq").alias("date"))
    by_day = Window.partitionBy("job_id").orderBy("start")
    before = F.max("seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    news = days.withColumn("before", before).where("before is null or seq > before")
    return news.select("job_id", "start", F.lead("start").over(by_day).alias("stop"), "date", F.col("before").isNull().alias("is_new"))


_EVENTS = "array<struct<day:int,total:string,change:bigint>>"


def _no_events() -> Column:
    return F.array().cast(_EVENTS)


def _events(total: str, start: Column, stop: Column | None = None) -> Column:
    """A struct for the day a total grows and, if ``stop`` comes after ``start``, one for the day it falls again."""
    grows = F.array(F.struct(start, F.lit(total), F.lit(1))).cast(_EVENTS)
    if stop is None:
        return grows
    falls = F.array(F.struct(stop, F.lit(total), F.lit(-1))).cast(_EVENTS)
    return F.when(stop.isNull(), grows).when(stop > start, F.concat(grows, falls)).otherwise(_no_events())


def dashboard_history(staging: DataFrame, month: int = 4, max_age_days: int = MAX_ACTIVE_AGE_DAYS) -> DataFrame:
    """One row per day from the first load to the last, with the totals over all that was loaded by then.

    total_companies counts distinct employer texts, total_jobs the posting keys,
    jobs_in_month those whose latest posting date falls in ``month`` of any year,
    and active_jobs those whose latest date is less than ``max_age_days`` before
    the day, lies after it, or is not known.
    """
    jobs = latest_by_day(staging).withColumn("posted", parse_posting_date("date"))
    start, stop = F.col("start"), F.col("stop")
    too_old = F.unix_date("posted") + F.lit(max_age_days)
    job_events = F.concat(
        F.when(F.col("is_new"), _events("total_jobs", start)).otherwise(_no_events()),
        F.when(F.month("posted") == month, _events("jobs_in_month", start, stop)).otherwise(_no_events()),
        # least() skips nulls: without a date or a later sighting the job stays active.
        _events("active_jobs", start, F.least(stop, too_old)),
    )
    firsts = staging.where("company is not null").groupBy("company").agg(F.min(load_day("loaded_at")).alias("start"))
    events = jobs.select(F.inline(job_events)).unionByName(firsts.select(F.inline(_events("total_companies", start))))

    span = staging.agg(F.min(load_day("loaded_at")).alias("first"), F.max(load_day("loaded_at")).alias("last")).where("first is not null")
    changes = events.groupBy("day").agg(*[F.sum(F.when(F.col("total") == t, F.col("change"))).alias(t) for t in TOTALS])
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(changes, "day", "left")
    # One row per day: a century has fewer than 40,000.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        F.date_from_unix_date("day").alias("day"), *[F.coalesce(F.sum(t).over(so_far), F.lit(0)).cast("long").alias(t) for t in TOTALS]
    )
