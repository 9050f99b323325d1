"""Employers that compete for the same people: they advertise the same titles in the same places.

A market is a title in a place. Listing all pairs of employers in a market
would grow with its square, and the largest markets hold nearly everybody. Two
facts make most of these pairs needless, without changing the result:

* Employers that share several markets also share one that is the largest
  market of neither. So nobody is paired within their own largest market.
* All others share just one market, the largest of one of them. An employer's
  rivals of this kind in a market all have the same number of contested jobs. So
  only the first few of the market in the order of ties can be listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import composed, trim_white_space
from jobsight.operators.ordering import number_rows
from jobsight.sources.store import durable

# So many members of a market are paired with all others by one task.
_STRIPE = 1000


def _folded(c: str) -> Column:
    """Text without differences of case, white space and Unicode form; null where nothing or 'none' is left."""
    text = F.regexp_replace(trim_white_space(F.lower(composed(c))), r"(?U)\s+", " ")
    return F.when(~text.isin("", "none"), text)


def market_members(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employers (employer, rival_jobs, id) and members (market, size, id, jobs) from jobs (job_cmp_name, job_title, job_place).

    Markets are numbered by size, smallest first, without those of a single
    employer. Employers are numbered in the order of ties: fewest jobs first,
    then by name.
    """
    named = jobs.select(_folded("job_cmp_name").alias("employer"), _folded("job_title").alias("title"), _folded("job_place").alias("place"))
    held = durable(named.dropna().groupBy("employer", "title", "place").agg(F.count("*").alias("jobs")))
    employers = number_rows(held.groupBy("employer").agg(F.sum("jobs").alias("rival_jobs")), ["rival_jobs", "employer"], "id")
    shared = held.groupBy("title", "place").agg(F.count("*").alias("size")).where("size > 1")
    markets = number_rows(shared, ["size", "title", "place"], "market")
    members = held.join(markets, ["title", "place"]).join(employers, "employer")
    return employers, durable(members.select("market", "size", "id", "jobs"))


def _with_largest(members: DataFrame) -> DataFrame:
    """``members`` with each employer's largest market, top, and its jobs there, top_jobs."""
    largest = members.groupBy("id").agg(F.max_by(F.struct(F.col("market").alias("top"), F.col("jobs").alias("top_jobs")), "market").alias("_t"))
    return durable(members.join(largest.select("id", "_t.*"), "id"))


def _sharing_several(members: DataFrame) -> DataFrame:
    """(id, rival, contested_jobs) of all employers that share a market that is the largest of neither."""
    inner = members.where("market <> top")
    stripes = F.ceil(F.col("size") / F.lit(_STRIPE))
    left = inner.withColumn("stripe", F.pmod(F.xxhash64("id"), stripes))
    right = inner.select(
        "market",
        F.col("id").alias("rival"),
        F.col("jobs").alias("rival_jobs"),
        F.col("top").alias("rival_top"),
        F.explode(F.sequence(F.lit(0), stripes - 1)).alias("stripe"),
    )
    # Two employers meet once, first the one whose largest market is smaller. That market is the only one still missing, if the other is in it too.
    pairs = left.join(right, ["market", "stripe"]).where("top < rival_top or top = rival_top and id < rival")
    pairs = pairs.groupBy("id", "rival", "top", "top_jobs").agg(F.sum("jobs").alias("jobs"), F.sum("rival_jobs").alias("rival_jobs"))
    found = members.select(F.col("market").alias("top"), F.col("id").alias("rival"), F.col("jobs").alias("found"))
    pairs = pairs.join(found, ["top", "rival"], "left")
    contested = F.col("jobs") + F.when(F.col("found").isNull(), 0).otherwise(F.col("top_jobs"))
    rival_contested = F.col("rival_jobs") + F.coalesce("found", F.lit(0))
    ways = [F.struct("id", "rival", contested.alias("contested_jobs")), F.struct(F.col("rival").alias("id"), F.col("id").alias("rival"), rival_contested.alias("contested_jobs"))]
    return pairs.select(F.inline(F.array(*ways)))


def employer_rivals(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rivals of each employer: most contested jobs first, then fewest jobs, then by name.

    Contested are the employer's jobs in markets that the rival is in too. Jobs
    without an employer, title or place are left out.
    """
    employers, members = market_members(jobs)
    members = _with_largest(members)
    place = F.row_number().over(Window.partitionBy("market").orderBy("id"))
    first = members.withColumn("place", place).where(F.col("place") <= k + 1).select("market", F.col("id").alias("rival"), F.col("top").alias("rival_top"))
    sharing_one = members.join(first, "market").where("id <> rival and market in (top, rival_top)").select("id", "rival", F.col("jobs").alias("contested_jobs"))
    # A rival can be in both lists, with all contested jobs in the first.
    pairs = _sharing_several(members).unionByName(sharing_one).groupBy("id", "rival").agg(F.max("contested_jobs").alias("contested_jobs"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("contested_jobs"), "rival"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    rivals = employers.select(F.col("id").alias("rival"), F.col("employer").alias("rival_name"), "rival_jobs")
    named = best.join(rivals, "rival").join(employers.select("id", "employer"), "id")
    return named.select("employer", "rank", F.col("rival_name").alias("rival"), "contested_jobs", "rival_jobs")
