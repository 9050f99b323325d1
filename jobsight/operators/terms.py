"""Terms in job descriptions and how much more often a business function uses them than all jobs do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import fill_others
from jobsight.sources.store import durable

# From the first to the last letter, mark, number, plus or hash of a piece between white space.
_TERM = r"(?U)[\p{L}\p{M}\p{N}+#](?:\S*[\p{L}\p{M}\p{N}+#])?"


def all_terms(text: Column | str) -> Column:
    """The terms of a text in lower case, without the punctuation around them: 'C++,' gives 'c++'."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def text_terms(text: Column | str) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(all_terms(text))


def latest_descriptions(staging: DataFrame) -> DataFrame:
    """(job_function, description) of every job whose latest sighting has a description.

    The latest sightings are found by their numbers alone, so descriptions of
    earlier ones are never grouped, however often a job was seen.
    """
    latest = staging.where("job_id is not null").groupBy("job_id").agg(F.max("ingest_seq").alias("ingest_seq"))
    described = staging.where("description is not null").select("ingest_seq", "job_function", "description")
    jobs = described.join(latest.select("ingest_seq"), "ingest_seq", "left_semi")
    return jobs.select(fill_others("job_function").alias("job_function"), "description")


def terms_by_function(jobs: DataFrame) -> DataFrame:
    """Per function and term: jobs with the term, all the function's jobs, and lift.

    ``jobs`` has job_function and description, which is never null. Lift is the
    share of the function's jobs that have the term over the share of all jobs.

    Texts are read once. Every job also counts under the term null, which gives
    the number of jobs per function, and all else follows from these counts.
    """
    terms = F.array_append(text_terms("description"), F.lit(None).cast("string"))
    counts = jobs.select("job_function", F.explode(terms).alias("term"))
    counts = durable(counts.groupBy("job_function", "term").agg(F.count("*").alias("jobs")))
    functions = counts.where("term is null").select("job_function", F.col("jobs").alias("function_jobs"))
    all_jobs = functions.agg(F.sum("function_jobs")).first()[0]
    found = counts.where("term is not null").withColumn("term_jobs", F.sum("jobs").over(Window.partitionBy("term")))
    lift = (F.col("jobs") / F.col("function_jobs")) / (F.col("term_jobs") / F.lit(all_jobs))
    rows = found.join(functions, "job_function")
    return rows.select("job_function", "term", "jobs", "function_jobs", lift.alias("lift"))
