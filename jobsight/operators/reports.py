"""Dashboard figures, ranked lists and record views over the masters.

Every panel of the dashboard is a small DataFrame derived from the masters
or a summary; ``dashboard_panels`` puts them in one (panel, rank, label,
value) table that executors write, so nothing is collected to show a chart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.dates import epoch_millis
from jobsight.functions.text import normalize_sentinels
from jobsight.operators.ordering import ranked, top_k
from jobsight.operators.summaries import (
    jobs_by_company,
    jobs_by_place,
    jobs_by_seniority,
    jobs_by_title,
    jobs_by_type,
    jobs_in_month,
)
from jobsight.schemas import JOB_MASTER_COLUMNS


def total_companies(companies: DataFrame) -> DataFrame:
    return companies.agg(F.count(F.lit(1)).alias("total_companies"))


def total_jobs(master: DataFrame) -> DataFrame:
    return master.agg(F.count(F.lit(1)).alias("total_jobs"))


def top_companies(by_company: DataFrame, k: int = 20) -> DataFrame:
    return top_k(by_company, "job_count", "job_cmp_name", k).select("rank", "job_cmp_name", "job_count")


def top_titles(by_title: DataFrame, k: int = 20) -> DataFrame:
    return top_k(by_title, "job_count", "job_title", k).select("rank", "job_title", "job_count")


def top_places(by_place: DataFrame, k: int = 20) -> DataFrame:
    return top_k(by_place, "job_count", "job_place", k).select("rank", "job_place", "job_count")


def ranked_job_types(by_type: DataFrame) -> DataFrame:
    return ranked(by_type, "job_count", "job_type").select("rank", "job_type", "job_count")


def ranked_seniority(by_level: DataFrame) -> DataFrame:
    return ranked(by_level, "job_count", "job_seniority_level").select("rank", "job_seniority_level", "job_count")


def chart_series(df: DataFrame, panel: str, label: str | None, value: str) -> DataFrame:
    """A panel's rows as (panel, rank, label, value): the input of every chart."""
    rank = F.col("rank") if "rank" in df.columns else F.lit(1)
    lab = F.col(label) if label else F.lit(None)
    return df.select(
        F.lit(panel).alias("panel"),
        rank.cast("int").alias("rank"),
        lab.cast("string").alias("label"),
        F.col(value).cast("long").alias("value"),
    )


def dashboard_panels(master: DataFrame, companies: DataFrame, month: int = 4, year: int | None = None, k: int = 20) -> DataFrame:
    """Every figure and ranked list of the dashboard page as one table."""
    panels = [
        chart_series(total_companies(companies), "total_companies", None, "total_companies"),
        chart_series(total_jobs(master), "total_jobs", None, "total_jobs"),
        chart_series(jobs_in_month(master, month, year), "jobs_in_month", None, "jobs"),
        chart_series(top_companies(jobs_by_company(master), k), "top_companies", "job_cmp_name", "job_count"),
        chart_series(top_titles(jobs_by_title(master), k), "top_titles", "job_title", "job_count"),
        chart_series(top_places(jobs_by_place(master), k), "top_places", "job_place", "job_count"),
        chart_series(ranked_job_types(jobs_by_type(master)), "job_types", "job_type", "job_count"),
        chart_series(ranked_seniority(jobs_by_seniority(master)), "seniority_levels", "job_seniority_level", "job_count"),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


#: The lists of the dashboard: panel, the master column it counts, and whether only the largest are shown.
PANEL_LISTS = (
    ("top_companies", "job_cmp_name", True),
    ("top_titles", "job_title", True),
    ("top_places", "job_place", True),
    ("job_types", "job_type", False),
    ("seniority_levels", "job_seniority_level", False),
)
PANEL_TOTALS = ("total_companies", "total_jobs", "jobs_in_month")


def panels_from_counts(counts: DataFrame, k: int = 20) -> DataFrame:
    """The same table from kept counts (panel, label, value) of all groups; a total's counts have the label null."""
    totals = counts.where(F.col("panel").isin(*PANEL_TOTALS)).groupBy("panel").agg(F.sum("value").alias("value"))
    named = counts.sparkSession.createDataFrame([(p,) for p in PANEL_TOTALS], "panel string")
    out = named.join(totals, "panel", "left").select(
        "panel", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("label"), F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )
    for panel, _, largest in PANEL_LISTS:
        groups = counts.where(F.col("panel") == panel).select("label", "value")
        rows = top_k(groups, "value", "label", k) if largest else ranked(groups, "value", "label")
        out = out.unionByName(chart_series(rows, panel, "label", "value"))
    return out


def preview(df: DataFrame, order: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order``; a top-n with a bounded final merge."""
    return df.orderBy(F.col(order).asc_nulls_last()).limit(n)


def preview_master(master: DataFrame, n: int = 100) -> DataFrame:
    return preview(master, "job_id", n).select(*JOB_MASTER_COLUMNS)


def normalize_level_sentinels(master: DataFrame) -> DataFrame:
    """Master with placeholder seniority levels mapped to 'Others'."""
    return master.withColumn("job_seniority_level", normalize_sentinels("job_seniority_level"))


def json_records(df: DataFrame, date_columns: tuple[str, ...] = ()) -> Column:
    """One JSON object per row with every column; nulls kept, dates as epoch milliseconds."""
    cols = [epoch_millis(c).alias(c) if c in date_columns else F.col(c) for c in df.columns]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def master_json_records(master: DataFrame) -> DataFrame:
    """(job_post_id, json) with the master row as the document store receives it."""
    master = master.select(*JOB_MASTER_COLUMNS)
    return master.select("job_post_id", json_records(master, ("current_date",)).alias("json"))
