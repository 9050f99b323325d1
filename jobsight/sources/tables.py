"""Readers for the input tables and generic scan/append/overwrite helpers.

Input tables live as ``<root>/<name>.parquet``. Readers select columns by
name and cast them to the declared types, so a projection downstream is
pruned at the Parquet scan and a filter is pushed into it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.schemas import SEARCH_TERMS_SCHEMA, SNAPSHOT_FILES_SCHEMA, STAGING_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Full scan of a stored table; with a schema, columns are selected and cast to it."""
    df = spark.read.format(fmt).load(path)
    return conform(df, schema) if schema is not None else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging table: one row per sighting of a posting."""
    return scan_table(spark, table_path(root, "postings_staged"), STAGING_SCHEMA)


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV snapshot files not yet loaded, one row per file."""
    return scan_table(spark, table_path(root, "snapshot_files"), SNAPSHOT_FILES_SCHEMA)


def read_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """The saved searches."""
    return scan_table(spark, table_path(root, "search_terms"), SEARCH_TERMS_SCHEMA)


def sql_over_tables(spark: SparkSession, query: str, **tables: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """Run any SQL query over ``tables`` by name.

    A table may be given as a function, which is called only if its name occurs
    in the query. The names hold for this query alone: they hide tables and views
    of the session with the same names, and leave none behind, so that several
    callers can give one name to different tables at once.
    """
    views = {}
    for name, table in tables.items():
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", query, re.IGNORECASE):
            views[name] = f"{name}_{uuid.uuid4().hex}"
            (table() if callable(table) else table).createTempView(views[name])
    named = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
    query = query.strip().removesuffix(";")
    try:
        return spark.sql(f"WITH {named} (\n{query}\n)" if views else query)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add rows with no key check."""
    df.write.mode("append").format(fmt).save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Full refresh of a table at a path the plan does not read.

    For tables that a job both reads and replaces use ``TableStore``, which
    writes a new version and switches to it afterwards.
    """
    df.write.mode("overwrite").format(fmt).save(path)
