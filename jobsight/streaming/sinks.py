"""Micro-batch writers into the table store, and readers of what they keep.

Spark re-runs a micro-batch with the same id and data after a failure. A
writer appends each micro-batch under a number made of the query and the batch
id, and a number that is already there is left alone. The query's id lives in
its checkpoint, so a new checkpoint over an old table starts numbers of its own.

The job master, company counts and first sightings are logs: a micro-batch adds
one reduced row per posting key, and the reader picks each key's latest or
first. A sighting that arrives late, out of order or again changes nothing but
what it should, and no micro-batch rewrites what earlier ones stored.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.operators.masters import latest_per_key, position_jobs
from jobsight.operators.reports import panels_from_counts
from jobsight.operators.summaries import count_by
from jobsight.schemas import JOB_MASTER_SCHEMA, STAGING_SCHEMA
from jobsight.sources.snapshots import number_files, parse_snapshot_files
from jobsight.sources.store import TableStore, written

_QUERY_ID = "sql.streaming.queryId"
_BATCHES = 10**9


def batch_number(batch: DataFrame, batch_id: int) -> int:
    """A number for the micro-batch that no other query or checkpoint uses."""
    query = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID) or ""
    return int(hashlib.sha256(query.encode()).hexdigest()[:8], 16) * _BATCHES + batch_id


def master_log_appender(store: TableStore, table: str = "stream_job_master"):
    """foreachBatch function keeping each micro-batch's latest sighting per key, and the load numbers of all its rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        winners = latest_per_key(batch).drop("count_records")
        store.append(table, winners, batch_no=batch_number(batch, batch_id), loaded=batch.select("ingest_seq"))

    return run


def read_master_log(store: TableStore, table: str = "stream_job_master", as_of: _dt.date | str | None = None) -> DataFrame:
    """The job master over all rows streamed so far, ages as of ``as_of``."""
    sightings = store.read(table)
    if sightings is None:
        return store.spark.createDataFrame([], JOB_MASTER_SCHEMA)
    return position_jobs(sightings, store.read(table, part="loaded").distinct(), as_of)


def company_log_appender(store: TableStore, table: str = "stream_company_counts"):
    """foreachBatch function keeping the employer of each key's latest sighting in the micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, ("ingest_seq", "job_id", "company")).drop("count_records")
        store.append(table, latest, batch_no=batch_number(batch, batch_id))

    return run


def read_company_counts(store: TableStore, table: str = "stream_company_counts") -> DataFrame:
    """Jobs per employer over all rows streamed so far."""
    log = store.read(table)
    if log is None:
        return store.spark.createDataFrame([], "job_count long, job_cmp_name string")
    latest = latest_per_key(log, ("ingest_seq", "job_id", "company"))
    return count_by(latest.select(F.col("company").alias("job_cmp_name")), "job_cmp_name")


def _first_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    first = F.min_by(F.struct(*[c for c in rows.columns if c not in keys]), F.col("ingest_seq")).alias("_first")
    return rows.groupBy(*keys).agg(first).select(*keys, "_first.*")


def batch_appender(store: TableStore, table: str):
    """foreachBatch function that adds each micro-batch once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        store.append(table, batch, batch_no=batch_number(batch, batch_id))

    return run


def read_first_sightings(store: TableStore, table: str = "stream_first_sightings") -> DataFrame:
    """Each posting key's first sighting over all rows streamed so far."""
    log = store.read(table)
    if log is None:
        return store.spark.createDataFrame([], "job_post_id string, ingest_seq long, snapshot_stamp string, loaded_at timestamp")
    return _first_per_key(log, "job_post_id")


def read_search_alerts(store: TableStore, table: str = "stream_search_alerts") -> DataFrame:
    """One alert per saved search and job, from the first matching sighting streamed so far.

    Where sightings arrive in load order, these are the stored alerts as they
    are. An earlier sighting that arrives late corrects its alert.
    """
    alerts = store.read(table)
    if alerts is None:
        schema = "search_id long, job_post_id string, ingest_seq long, title string, company string, link string, loaded_at timestamp"
        return store.spark.createDataFrame([], schema)
    return _first_per_key(alerts, "search_id", "job_post_id")


def panel_refresher(store: TableStore, table: str = "stream_dashboard_panels", k: int = 20, fold_after: int = 16):
    """foreachBatch function that adds changed counts to the kept ones and stores the dashboard's panels anew.

    Changes are appended under the micro-batch's number, so none counts twice.
    After ``fold_after`` micro-batches they are folded into one table of counts.
    Counts belong to the checkpoint that holds the state they follow from: a
    stream that starts over with a new checkpoint starts new counts.
    """

    def run(changes: DataFrame, batch_id: int) -> None:
        counts = f"{table}_counts/{batch_number(changes, 0)}"
        changed = changes.groupBy("panel", "label").agg(F.sum("change").alias("value")).where("value <> 0")
        store.append(f"{counts}/changes", changed, batch_no=batch_id)
        folded = int(store.read_mark(f"{counts}/folded", "upto") or -1)
        current = store.read(f"{counts}/changes", changed.schema, after=folded)
        if folded >= 0:
            current = current.unionByName(store.read(f"{counts}/folded", changed.schema))
        current = current.groupBy("panel", "label").agg(F.sum("value").alias("value")).where("value <> 0")
        if len(store.batches(f"{counts}/changes", after=folded)) >= fold_after:
            current = store.replace(f"{counts}/folded", current, marks={"upto": batch_id})
        else:
            current = written(current)
        store.replace(table, panels_from_counts(current, k))

    return run


def row_upserter(store: TableStore, table: str, key: str):
    """foreachBatch function replacing the stored rows of every key in the batch (update-mode results)."""

    def run(updates: DataFrame, batch_id: int) -> None:
        current = store.read(table)
        merged = updates if current is None else current.join(updates.select(key), key, "left_anti").unionByName(updates)
        store.replace(table, merged)

    return run


def snapshot_loader(store: TableStore, base_staging: DataFrame):
    """foreachBatch function loading each new snapshot file into the store's staging table once.

    Files already recorded as loaded are skipped, so a replayed batch or a
    file that arrives again under a loaded name adds nothing. A batch's rows,
    its file records, its quarantined records and its highest ingest_seq
    commit together; new ingest_seq values continue above the highest of
    ``base_staging`` and above every committed batch.
    """

    @functools.cache
    def base_top() -> int:
        top = base_staging.agg(F.max("ingest_seq")).first()[0]
        return -1 if top is None else top

    def run(files: DataFrame, batch_id: int) -> None:
        loaded = store.read("staging", part="files")
        if loaded is not None:
            files = files.join(loaded.select("file_name"), "file_name", "left_anti")
        files = files.dropDuplicates(["file_name"]).persist()
        if files.limit(1).count() == 0:
            files.unpersist()
            return
        after = max([base_top()] + [int(v) for v in store.batch_marks("staging", "top")])
        records = parse_snapshot_files(files, number_files(files), after).persist()
        rows = records.where("well_formed").select(*STAGING_SCHEMA.fieldNames())
        bad = records.where("not well_formed").select("file_name", "raw")
        top = rows.agg(F.max("ingest_seq")).first()[0] or after
        store.append("staging", rows, marks={"top": top}, files=files.select("file_name", "written_at"), quarantine=bad)
        records.unpersist()
        files.unpersist()

    return run
