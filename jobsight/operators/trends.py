"""Trend views over postings: title families and employer activity over snapshot days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import snapshot_day

# Leading words that state seniority rather than the role.
SENIORITY_WORDS = ("senior", "sr.", "sr", "junior", "jr.", "jr", "lead", "staff", "principal", "intermediate")


def title_family(title: Column | str) -> Column:
    """A title without its seniority word and trailing qualifiers, lower case.

    'Senior Software Engineer - Hybrid', 'Software Engineer (Contract)',
    'Lead Software Engineer, Platform' and 'Software Engineer II' all give
    'software engineer'.
    """
    t = F.lower(F.trim(F.col(title) if isinstance(title, str) else title))
    t = F.regexp_replace(t, r"\s*\([^)]*\)\s*$", "")  # (Contract), (Bilingual)
    t = F.regexp_replace(t, r"\s+-\s+.*$", "")  # - Remote, - 12 Month Contract
    t = F.regexp_replace(t, r",.*$", "")  # , Platform
    t = F.regexp_replace(t, r"\s+(i|ii|iii|iv)$", "")  # level numerals
    words = "|".join(w.replace(".", r"\.") for w in SENIORITY_WORDS)
    t = F.regexp_replace(t, rf"^({words})\s+", "")
    return F.trim(t)


def title_family_counts(master: DataFrame) -> DataFrame:
    """Jobs per title family, with the number of distinct exact titles in it."""
    fam = master.select(title_family("job_title").alias("title_family"), "job_title")
    per_title = fam.groupBy("title_family", "job_title").agg(F.count(F.lit(1)).alias("n"))
    return per_title.groupBy("title_family").agg(
        F.sum("n").cast("long").alias("jobs"), F.count("job_title").cast("long").alias("titles")
    )


def employer_activity_timeline(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Per employer and snapshot day on which a job starts or ends: jobs first seen, jobs last seen,
    and jobs listed that day (first seen on or before it and last seen on or after it).

    The employer is the job master's (latest sighting). Listed counts are a
    running sum of starts minus earlier ends over each employer's event days,
    so no job is expanded into one row per listed day.
    """
    spans = (
        staging.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min("snapshot_stamp").alias("first"), F.max("snapshot_stamp").alias("last"))
        .select(F.col("job_id").alias("job_post_id"), snapshot_day("first").alias("first_day"), snapshot_day("last").alias("last_day"))
    )
    jobs = master.select("job_post_id", "job_cmp_name").join(spans, "job_post_id")
    starts = jobs.groupBy("job_cmp_name", F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("started"))
    ends = jobs.groupBy("job_cmp_name", F.col("last_day").alias("day")).agg(F.count(F.lit(1)).alias("ended"))
    events = starts.join(
        ends.withColumnRenamed("job_cmp_name", "_c").withColumnRenamed("day", "_d"),
        F.col("job_cmp_name").eqNullSafe(F.col("_c")) & (F.col("day") == F.col("_d")),
        "full_outer",
    ).select(
        F.coalesce("job_cmp_name", "_c").alias("job_cmp_name"),
        F.coalesce("day", "_d").alias("day"),
        F.coalesce("started", F.lit(0)).cast("long").alias("started"),
        F.coalesce("ended", F.lit(0)).cast("long").alias("ended"),
    )
    upto = Window.partitionBy("job_cmp_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("job_cmp_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    listed = F.sum("started").over(upto) - F.coalesce(F.sum("ended").over(before), F.lit(0))
    return events.select("job_cmp_name", "day", "started", "ended", listed.cast("long").alias("listed"))
