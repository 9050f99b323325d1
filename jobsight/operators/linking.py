"""Jobs that are one vacancy behind many ids: reposts and linked clusters.

Two jobs are linked when they share a link key: the same long description,
or the same employer, title and place. Clusters are the connected
components of that relation. The jobs of a key are linked to the key's first
job and not to each other, so a key shared by a huge number of jobs costs one
link each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.operators.components import connected_components
from jobsight.sources.store import durable

# Descriptions shorter than this are too generic to link jobs.
MIN_DESCRIPTION_CHARS = 200


def cross_posted_jobs(master: DataFrame) -> DataFrame:
    """Groups of two or more jobs with the same non-null employer, title and place."""
    keys = ["job_cmp_name", "job_title", "job_place"]
    return (
        master.where(F.col("job_cmp_name").isNotNull() & F.col("job_title").isNotNull() & F.col("job_place").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("long").alias("jobs"),
            F.min("job_post_id").alias("first_job_post_id"),
            F.max("job_post_id").alias("last_job_post_id"),
        )
        .where(F.col("jobs") >= 2)
    )


def link_keys(jobs: DataFrame) -> DataFrame:
    """(job_post_id, key): a digest of a long description, and of the employer, title and place.

    Digests are taken of the values as JSON, in which no two lists of texts look alike.
    """
    desc = F.col("description")
    by_desc = jobs.where(F.char_length(desc) >= MIN_DESCRIPTION_CHARS).select("job_post_id", _key("description"))
    triple = ["job_cmp_name", "job_title", "job_place"]
    by_triple = jobs.dropna(subset=triple).select("job_post_id", _key(*triple))
    return by_desc.unionByName(by_triple)


def _key(*columns: str) -> Column:
    return F.sha2(F.to_json(F.struct(*columns)), 256).alias("key")


def link_related_postings(master: DataFrame, winning_descriptions: DataFrame) -> DataFrame:
    """(job_post_id, cluster_id, cluster_size) for every job in a linked cluster of two or more."""
    jobs = master.select("job_post_id", "job_cmp_name", "job_title", "job_place").join(winning_descriptions, "job_post_id", "left")
    keys = durable(link_keys(jobs))
    firsts = keys.groupBy("key").agg(F.min("job_post_id").alias("first"))
    comps = durable(connected_components(keys.join(firsts, "key"), "job_post_id", "first"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return comps.join(sizes.where(F.col("cluster_size") >= 2), "component").select(
        F.col("node").alias("job_post_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
