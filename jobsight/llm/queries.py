"""Jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm import (
    decontamination,
    language_id,
    language_model,
    license_scan,
    near_duplicates,
    packing,
    sharding,
    token_counts,
    url_filter,
    vector_search,
)
from jobsight.llm.hard_negatives import mine_hard_negatives
from jobsight.sources.tables import scan_table, table_path

#: Urls decided by hand before any reputation counts.
URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]

#: Short names of licences, found word by word beside the longer notices.
LICENSE_PHRASES = (
    license_scan.Template("mit", "under the MIT License", phrase=True),
    license_scan.Template("apache-2", "Apache License, Version 2", phrase=True),
    license_scan.Template("cc-by-nc", "CC BY-NC", phrase=True),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, table_path(root, name))


def _fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id's digits, modulo ``parts``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of at most 1,024 tokens, one row per piece."""
    return packing.describe_pieces(packing.pack_documents(_table(spark, root, "documents")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every 20th embedding the 20 others with the largest inner product, in steps of 1/64."""
    vectors = _table(spark, root, "embeddings").select("vec_id", vector_search.whole_components(F.col("embedding"), 64).alias("whole"))
    return vector_search.largest_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is to a model of nine tenths of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = language_model.fit_class_model(docs.where(_fold(10) != 0))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        (_fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def context_length_totals(spark: SparkSession, root: str) -> DataFrame:
    """For each document length in tokens, what a context limit there would keep and lose."""
    return token_counts.context_limits(token_counts.length_histogram(_table(spark, root, "documents")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return sharding.describe_shards(sharding.shard_documents(_table(spark, root, "documents")))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text of benchmark items."""
    found = decontamination.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return decontamination.describe_passages(found)


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page. A page's outcome is the quality label of the document that its url numbers."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    numbered = pages.select(
        url_filter.url_host(F.col("url")).alias("host"),
        F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) as long)").alias("doc_id"),
    )
    outcomes = numbered.join(_table(spark, root, "labels").select("doc_id", "quality"), "doc_id")
    return url_filter.judge_urls(pages, outcomes.select("host", (F.col("quality") == 1).alias("good")), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(_fold(5) != 0))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document, as labels, with the places of the short names."""
    found = license_scan.find_notices(_table(spark, root, "documents"), (*LICENSE_PHRASES, *license_scan.NOTICES))
    return license_scan.describe_notices(found)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every 100th embedding its 5 nearest of the same label, each with 10 negatives, in steps of 1/256."""
    whole = vector_search.whole_components(F.col("embedding"), 256)
    return mine_hard_negatives(vectors.select("vec_id", "label", whole.alias("whole")), F.col("vec_id") % 100 == 0)
