"""Cheap estimates over staging and the job master: distinct counts, frequent titles, quantiles, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# HyperLogLog sketch size: 2^14 buckets give a relative standard error near
# 0.8%, so 5% is more than six standard errors. Small groups stay in the
# sketch's compact exact list mode.
LG_CONFIG_K = 14



def _distinct_estimate(c: str, lg_config_k: int) -> Column:
    # The sketch leaves out empty text, so every text gets a character in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col(c)), lg_config_k)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_distinct_companies(staging: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct non-null employer texts, one row."""
    return staging.agg(_distinct_estimate("company", lg_config_k).alias("estimate"))


def approx_distinct_postings(staging: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Per employer (null a group): estimated distinct non-null posting keys.

    The sketches are partial aggregates merged after the shuffle, so a
    dominant employer costs one sketch per map task, and an employer with
    few postings keeps a small exact list instead of a full register array.
    """
    return staging.groupBy("company").agg(_distinct_estimate("job_id", lg_config_k).alias("estimate"))


def approx_top_titles(master: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Titles holding about ``share`` of all jobs or more, with their estimated job counts.

    A frequent-items sketch keeps at most ``tracked`` titles in memory, however
    many there are. Its counts are off by at most a few jobs in ``tracked``, so
    titles down to three quarters of ``share`` are returned and none at
    ``share`` is missed.
    """
    most = int(1 / (0.75 * share))
    top = master.agg(F.expr(f"approx_top_k(job_title, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        top.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("job_title"), F.col("t.count").cast("double").alias("est_jobs"), "n")
        .where(F.col("est_jobs") >= F.lit(0.75 * share) * F.col("n"))
        .drop("n")
    )


def approx_age_quantiles(master: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of job age in days; no rows when no age is known.

    Jobs are counted per day of age first. The running sum over these counts
    gives exact quantiles, and there are only as many rows as different ages.
    """
    days = master.where(F.col("job_total_days").isNotNull()).groupBy(F.col("job_total_days").alias("age"))
    days = days.agg(F.count(F.lit(1)).alias("jobs"))
    until = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = days.select("age", (F.sum("jobs").over(until) / F.sum("jobs").over(whole)).alias("share"))
    reached = share.select("age", "share", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    return reached.where(F.col("share") >= F.col("q")).groupBy("q").agg(F.min("age").cast("double").alias("age"))


def sample_jobs(master: DataFrame, fraction: float = 0.1, seed: int = 20221231, key: str = "job_post_id") -> DataFrame:
    """Each job independently with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the key and the seed, so the same input
    gives the same sample however it is partitioned, and every stratum (such
    as an employment type) is sampled at the same rate.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return master.where(draw < F.lit(int(fraction * buckets)))
