"""Preparing a document table for training: known language, no copies, no test passages, packed.

Each stage takes the session, the documents that are left and the folder of
tables. All but the last return documents with the same columns. Stages decide
by row and not by doc_id: of repeated rows one stays, and rows without an id are
treated like all others. An empty table passes through.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.decontamination import find_benchmark_passages
from jobsight.llm.language_id import fit_languages, identify_languages
from jobsight.llm.near_duplicates import near_duplicate_classes
from jobsight.llm.packing import pack_documents
from jobsight.plans.common import store
from jobsight.sources.store import durable, written
from jobsight.sources.tables import scan_table, table_path


_ROW = "_stage_row"


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, made from its place in its file: it stays the same when a lost task runs again."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return docs.withColumn(_ROW, place)
    except AnalysisException:  # not read from files
        return written(docs).withColumn(_ROW, place)


def _for_scan(rows: DataFrame, *columns: str) -> DataFrame:
    """The documents as operators take them, named by their rows."""
    return rows.select(F.col(_ROW).alias("doc_id"), "text", *columns)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` less those in ``dropped`` (doc_id).

    The keys are written first. Spark then knows their size when it plans the
    join, and while they are few it does not shuffle the texts.
    """
    dropped = written(dropped.select(F.col("doc_id").alias(_ROW)))
    return rows.join(dropped, _ROW, "left_anti").drop(_ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that resemble none of the languages that the documents are labelled with."""
    rows = _with_rows(docs)
    labelled = _for_scan(rows, "lang")
    return _without(rows, identify_languages(labelled, fit_languages(labelled)).where("rejected"))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near-duplicates keep one document, with the smallest id."""
    rows = _with_rows(docs)
    classes = near_duplicate_classes(_for_scan(rows)).join(rows.select(F.col(_ROW).alias("doc_id"), F.col("doc_id").alias("id")), "doc_id")
    classes = durable(classes)
    kept = classes.groupBy("class_id").agg(F.min_by("doc_id", F.struct(F.col("id").isNull(), "id", "doc_id")).alias("doc_id"))
    return _without(rows, classes.join(kept.select("doc_id"), "doc_id", "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or all words, of a benchmark item."""
    rows = _with_rows(docs)
    found = find_benchmark_passages(_for_scan(rows), scan_table(spark, table_path(sf_dir, "benchmark")))
    return _without(rows, found.where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next one reads it.

    Every input folder has tables of its own, and every run reads the versions
    that it wrote itself, so runs may overlap.
    """
    docs, tables = scan_table(spark, table_path(sf_dir, "documents")), store(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.replace(f"corpus_pipeline/{name.replace(' ', '_')}", stage(spark, docs, sf_dir))
    return docs
