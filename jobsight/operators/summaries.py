"""Job-count summaries over the job master.

Grouping is exact: case, white space and Unicode form distinguish values and
null is a group of its own. Every summary is a hash aggregate with a partial
step before its shuffle, so a dominant employer or city costs one row per map
task, not one row per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import parse_posting_date
from jobsight.sources.store import durable

# Stored summary tables: name -> grouping columns.
SUMMARY_KEYS = {
    "jobs_by_company": ("job_cmp_name",),
    "jobs_by_place": ("job_place",),
    "jobs_by_title": ("job_title",),
    "jobs_by_type": ("job_type",),
    "jobs_by_seniority": ("job_seniority_level",),
    "jobs_by_type_and_place": ("job_type", "job_place"),
    "jobs_by_type_and_seniority": ("job_type", "job_seniority_level"),
}

# The name each summary is stored under, as the dashboard reads it.
SUMMARY_TABLES = {
    "jobs_by_company": "company_job_count_summary",
    "jobs_by_place": "job_location",
    "jobs_by_title": "job_title",
    "jobs_by_type": "job_type",
    "jobs_by_seniority": "job_seniority_level",
    "jobs_by_type_and_place": "job_type_and_location",
    "jobs_by_type_and_seniority": "job_type_and_seniority",
}

def count_by(master: DataFrame, *keys: str) -> DataFrame:
    """(job_count, *keys): jobs per observed combination of the keys."""
    return master.groupBy(*keys).agg(F.count(F.lit(1)).alias("job_count")).select("job_count", *keys)


def jobs_by_company(master: DataFrame) -> DataFrame:
    return count_by(master, *SUMMARY_KEYS["jobs_by_company"])


def jobs_by_place(master: DataFrame) -> DataFrame:
    return count_by(master, *SUMMARY_KEYS["jobs_by_place"])


def jobs_by_title(master: DataFrame) -> DataFrame:
    return count_by(master, *SUMMARY_KEYS["jobs_by_title"])


def jobs_by_type(master: DataFrame) -> DataFrame:
    return count_by(master, *SUMMARY_KEYS["jobs_by_type"])


def jobs_by_seniority(master: DataFrame) -> DataFrame:
    return count_by(master, *SUMMARY_KEYS["jobs_by_seniority"])


def jobs_by_type_and_place(master: DataFrame) -> DataFrame:
    return count_by(master, *SUMMARY_KEYS["jobs_by_type_and_place"])


def jobs_by_type_and_seniority(master: DataFrame) -> DataFrame:
    return count_by(master, *SUMMARY_KEYS["jobs_by_type_and_seniority"])


def all_summaries(master: DataFrame) -> DataFrame:
    """The seven summaries in one scan and one shuffle, as (summary, key1, key2, job_count).

    One grouping-sets aggregate plans a single ``Expand`` and exchange;
    ``grouping_id`` tells a real null key from a column rolled up by the set.
    """
    cols = ["job_cmp_name", "job_place", "job_title", "job_type", "job_seniority_level"]
    sets = [[F.col(k) for k in keys] for keys in SUMMARY_KEYS.values()]
    agg = master.groupingSets(sets, *cols).agg(
        F.grouping_id(*cols).alias("_gid"), F.count(F.lit(1)).alias("job_count")
    )
    # grouping_id sets bit (n-1-i) for column i when it is rolled up.
    full = (1 << len(cols)) - 1
    branches = []
    for name, keys in SUMMARY_KEYS.items():
        present = sum(1 << (len(cols) - 1 - cols.index(k)) for k in keys)
        gid = full & ~present
        key2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        branches.append((gid, name, F.col(keys[0]), key2))
    summary = F.lit(None).cast("string")
    key1 = F.lit(None).cast("string")
    key2 = F.lit(None).cast("string")
    for gid, name, k1, k2 in reversed(branches):
        hit = F.col("_gid") == F.lit(gid)
        summary = F.when(hit, F.lit(name)).otherwise(summary)
        key1 = F.when(hit, k1).otherwise(key1)
        key2 = F.when(hit, k2).otherwise(key2)
    return agg.select(
        summary.alias("summary"), key1.alias("key1"), key2.alias("key2"), F.col("job_count").cast("long")
    )


def summary_rows(long: DataFrame, name: str) -> DataFrame:
    """One summary's rows out of the long table, under its own column names."""
    keys = SUMMARY_KEYS[name]
    rows = long.where(F.col("summary") == F.lit(name))
    cols = [F.col("key1").alias(keys[0])]
    if len(keys) > 1:
        cols.append(F.col("key2").alias(keys[1]))
    return rows.select("job_count", *cols)


def posting_dates(master: DataFrame) -> DataFrame:
    """(date, job_cmp_name) for every job: the table behind the monthly figure."""
    return master.select(parse_posting_date("job_date_posted").alias("date"), "job_cmp_name")


def monthly_postings(master: DataFrame) -> DataFrame:
    """Jobs per employer and month of year (years merged), as (month_posting, month, job_cmp_name)."""
    return (
        master.select("job_cmp_name", F.month(parse_posting_date("job_date_posted")).alias("month"))
        .groupBy("job_cmp_name", "month")
        .agg(F.count(F.lit(1)).alias("month_posting"))
        .select("month_posting", F.col("month").cast("int"), "job_cmp_name")
    )


def monthly_postings_by_year(master: DataFrame) -> DataFrame:
    """Jobs per employer and calendar month, as (month_posting, year, month, job_cmp_name)."""
    d = parse_posting_date("job_date_posted")
    return (
        master.select("job_cmp_name", F.year(d).alias("year"), F.month(d).alias("month"))
        .groupBy("job_cmp_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("month_posting"))
        .select("month_posting", F.col("year").cast("int"), F.col("month").cast("int"), "job_cmp_name")
    )


def jobs_in_month(master: DataFrame, month: int = 4, year: int | None = None) -> DataFrame:
    """One row: jobs whose parsed posting date falls in ``month`` (of ``year`` when given)."""
    d = parse_posting_date("job_date_posted")
    hit = F.month(d) == F.lit(month)
    if year is not None:
        hit = hit & (F.year(d) == F.lit(year))
    return master.agg(F.count_if(F.coalesce(hit, F.lit(False))).cast("long").alias("jobs"))


def type_seniority_matrix(master: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Jobs for every (type, level) pair, zeros included.

    ``levels`` fixes the level axis (as a radar chart's spokes would); by
    default it is every level occurring in the master. The result has a row
    for every pair, so the pairs are made from the distinct types and levels,
    and the counts are joined to them.
    """
    counts = master.groupBy("job_type", "job_seniority_level").agg(F.count(F.lit(1)).alias("job_count"))
    counts = durable(counts)
    types = counts.select("job_type").distinct()
    if levels is None:
        axis = counts.select("job_seniority_level").where(F.col("job_seniority_level").isNotNull()).distinct()
    else:
        axis = master.sparkSession.createDataFrame([(v,) for v in sorted(set(levels))], "job_seniority_level string")
    counts = counts.select(F.col("job_type").alias("_t"), F.col("job_seniority_level").alias("_l"), "job_count")
    pairs = types.crossJoin(axis)
    return pairs.join(counts, F.col("job_type").eqNullSafe(F.col("_t")) & (F.col("job_seniority_level") == F.col("_l")), "left").select(
        "job_type", "job_seniority_level", F.coalesce("job_count", F.lit(0)).cast("long").alias("job_count")
    )


def active_jobs_by_company(master: DataFrame) -> DataFrame:
    """All jobs and currently active jobs per employer."""
    return master.groupBy("job_cmp_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("job_active_flag") == F.lit("Y")).cast("long").alias("active_jobs"),
    )


def job_age_buckets(master: DataFrame) -> DataFrame:
    """Jobs per age band of the posting; always all six bands."""
    age = F.col("job_total_days")
    conds = {
        "unknown": age.isNull(),
        "future": age < 0,
        "0-7": age.between(0, 7),
        "8-30": age.between(8, 30),
        "31-89": age.between(31, 89),
        "90+": age >= 90,
    }
    one = master.agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("long").alias(f"b{i}") for i, c in enumerate(conds.values())])
    cells = F.array(*[F.struct(F.lit(name).alias("bucket"), F.col(f"b{i}").alias("jobs")) for i, name in enumerate(conds)])
    return one.select(F.explode(cells).alias("_c")).select("_c.bucket", "_c.jobs")


def title_share_by_place(master: DataFrame) -> DataFrame:
    """Jobs per (place, title) and each title's share of its place's jobs.

    Place totals are a second partial aggregate joined back on the place
    (null-safe), so a dominant place is not summed inside one task.
    """
    pairs = master.groupBy("job_place", "job_title").agg(F.count(F.lit(1)).alias("jobs"))
    totals = pairs.groupBy(F.col("job_place").alias("_place")).agg(F.sum("jobs").alias("place_jobs"))
    return pairs.join(totals, pairs["job_place"].eqNullSafe(totals["_place"])).select(
        "job_place",
        "job_title",
        "jobs",
        F.col("place_jobs").cast("long").alias("place_jobs"),
        (F.col("jobs") / F.col("place_jobs")).cast("double").alias("share"),
    )


def company_monthly_growth(master: DataFrame) -> DataFrame:
    """Jobs per employer and calendar month with the change from the previous month, gaps filled."""
    month = F.trunc(parse_posting_date("job_date_posted"), "month")
    counts = (
        master.select("job_cmp_name", month.alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy("job_cmp_name", "m")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    spans = counts.groupBy("job_cmp_name").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = spans.select("job_cmp_name", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    c = counts.select(F.col("job_cmp_name").alias("_c"), F.col("m").alias("_m"), "jobs")
    filled = months.join(
        c, (F.col("m") == F.col("_m")) & F.col("job_cmp_name").eqNullSafe(F.col("_c")), "left"
    ).select("job_cmp_name", "m", F.coalesce(F.col("jobs"), F.lit(0)).alias("jobs"))
    prev = F.coalesce(F.lag("jobs").over(Window.partitionBy("job_cmp_name").orderBy("m")), F.lit(0))
    return filled.select(
        "job_cmp_name",
        F.year("m").cast("int").alias("year"),
        F.month("m").cast("int").alias("month"),
        F.col("jobs").cast("long").alias("jobs"),
        prev.cast("long").alias("prev_jobs"),
        (F.col("jobs") - prev).cast("long").alias("change"),
    )
