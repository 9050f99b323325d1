"""Saved searches answered by relevance: how well a job's title and description fit the keyword."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.dates import posting_age
from jobsight.functions.text import composed
from jobsight.operators.masters import latest_per_key
from jobsight.operators.search import best_per_search, meeting_conditions, with_conditions
from jobsight.operators.terms import all_terms
from jobsight.sources.store import durable

# BM25: how soon repeats of a term stop to count, and how much long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

_JOB_COLUMNS = ("ingest_seq", "job_id", "company", "location", "date", "employment_type", "seniority_level")

# Stands in every text once, so that texts without any searched term count too. No term is empty.
_EVERY_TEXT = ""


def term_counts(staging: DataFrame, terms: DataFrame) -> DataFrame:
    """(ingest_seq, length, term, found) for each of ``terms`` (term) in each staged row's title and description.

    The empty term is found once in every text. Texts are cut into terms where
    they are read, and only counts of searched terms are shuffled. Of the two
    sides of a semi-join, Spark can send only the searched terms to all tasks.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    texts = staging.where("job_id is not null").select("ingest_seq", all_terms(composed(text)).alias("terms"))
    held = texts.select("ingest_seq", F.size("terms").alias("length"), F.explode(F.array_append("terms", F.lit(_EVERY_TEXT))).alias("term"))
    wanted = terms.union(terms.sparkSession.range(1).select(F.lit(_EVERY_TEXT)))
    return held.join(wanted, "term", "left_semi").groupBy("ingest_seq", "length", "term").agg(F.count("*").alias("found"))


def _weight(jobs: int, mean_length: float) -> Column:
    """BM25 of one term in one text, from term_jobs, found and length."""
    rarity = F.log(1 + (F.lit(jobs) - F.col("term_jobs") + 0.5) / (F.col("term_jobs") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    return rarity * F.col("found") * (SATURATION + 1) / (F.col("found") + damping)


def search_by_relevance(staging: DataFrame, searches: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """(search_id, rank, job_post_id, score) of the ``max_results`` best jobs of each search.

    A job is scored by its latest sighting, which must meet the search's
    conditions and have a term of its keyword. Scores equal to six decimals
    rank by job_post_id.
    """
    asked = searches.select("search_id", F.explode(F.array_distinct(all_terms(composed("keyword")))).alias("term"))
    winners = latest_per_key(staging, _JOB_COLUMNS).drop("count_records")
    # Both sides grow with the jobs, which Spark's guess from the size of the files does not show.
    counts = durable(term_counts(staging, asked.select("term")).join(winners.hint("merge"), "ingest_seq"))
    jobs, mean_length = counts.where(F.col("term") == _EVERY_TEXT).agg(F.count("*"), F.avg("length")).first()
    term_jobs = counts.groupBy("term").agg(F.count("*").alias("term_jobs"))
    weights = counts.join(term_jobs, "term").withColumn("weight", _weight(jobs, mean_length or 1.0))
    pairs = weights.join(asked, "term").join(with_conditions(searches), "search_id")
    scored = (
        meeting_conditions(pairs, posting_age("date", as_of))
        .groupBy("search_id", "max_results", F.col("job_id").alias("job_post_id"))
        .agg(F.sum("weight").alias("score"))
    )
    best = best_per_search(scored, searches, [F.round("score", 6).desc(), F.col("job_post_id")], "job_post_id")
    return best.select("search_id", "rank", "job_post_id", "score")
