"""K-means clustering of job postings for the dashboard's clustering panel.

Each job becomes a vector of hashed, IDF-weighted title terms plus its
employment type, seniority level, business function and country, scaled to unit length
so that k-means on it groups postings by cosine similarity. Training and
assignment are Spark ML stages, so both run distributed over the master.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.sources.store import durable


#: The columns of the job master that clusters are made from.
JOB_COLUMNS = ("job_post_id", "job_title", "job_type", "job_seniority_level", "job_function", "job_country")


def posting_text(jobs: DataFrame) -> DataFrame:
    """One text per job: its title (weighted twice) and one token each for type, level, function and country."""

    def token(prefix: str, c: str):
        return F.concat(F.lit(prefix), F.regexp_replace(F.lower(F.coalesce(F.col(c), F.lit("none"))), r"\W+", "_"))

    text = F.concat_ws(
        " ",
        F.coalesce("job_title", F.lit("")),
        F.coalesce("job_title", F.lit("")),
        token("type_", "job_type"),
        token("level_", "job_seniority_level"),
        token("function_", "job_function"),
        token("country_", "job_country"),
    )
    return jobs.withColumn("_text", text)


def kmeans_stages(k: int = 8, seed: int = 7, features: int = 1 << 12, max_iter: int = 20) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_]+", minTokenLength=1),
            StopWordsRemover(inputCol="_tokens", outputCol="_terms"),
            HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=features),
            IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
            Normalizer(inputCol="_tfidf", outputCol="features", p=2.0),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )


def fit_clusters(jobs: DataFrame, k: int = 8, seed: int = 7) -> PipelineModel:
    return kmeans_stages(k, seed).fit(posting_text(jobs))


def assign_clusters(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """(job_post_id, job_title, cluster) for every job."""
    return model.transform(posting_text(jobs)).select("job_post_id", "job_title", F.col("cluster").cast("int"))


def cluster_postings(jobs: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Fit on and assign every job. The input is checkpointed once, so the IDF
    pass, the k-means iterations and the assignment do not each rebuild it."""
    jobs = durable(jobs.select(*JOB_COLUMNS))
    return assign_clusters(fit_clusters(jobs, k, seed), jobs)
