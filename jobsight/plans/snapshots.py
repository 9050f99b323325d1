"""Snapshot-file jobs: load into staging exactly once per file, quarantine, export, refresh, upsert.

Staging is the input ``postings_staged`` table plus the batches that loads
appended to the store's ``staging`` table. Every batch carries the names of
the files it loaded and commits in one rename, so a file's rows and the
record that it was loaded become visible together or not at all; a load
stopped between batches resumes by skipping recorded files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.operators import masters as M
from jobsight.operators import summaries as S
from jobsight.operators.search import match_searches, ranked_matches
from jobsight.plans.common import REPORT_AS_OF, search_terms, snapshot_files, staging, store
from jobsight.schemas import JOB_MASTER_SCHEMA, SCRAPED_COLUMNS, STAGING_SCHEMA
from jobsight.sources import snapshots as SN
from jobsight.sources.store import TableStore, durable

LOADED_FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("written_at", T.TimestampType())]
)


def loaded_rows(st: TableStore) -> DataFrame:
    """Rows that loads appended to staging."""
    return st.read("staging", STAGING_SCHEMA)


def loaded_files(st: TableStore) -> DataFrame:
    return st.read("staging", LOADED_FILES_SCHEMA, part="files")


def full_staging(spark: SparkSession, root: str) -> DataFrame:
    """The input staging table plus every committed load."""
    return staging(spark, root).unionByName(loaded_rows(store(spark, root)))


def load_pending(spark: SparkSession, root: str, batches: int = 16, max_batches: int | None = None) -> int:
    """Load snapshot files not yet recorded, published in at most ``batches`` groups of files.

    All pending files are parsed once and staged hidden; the groups are then
    published one by one in file order. ``max_batches`` stops early (as a
    crash would); a later call skips the files already recorded. Returns the
    number of groups published.
    """
    st = store(spark, root)
    files = snapshot_files(spark, root)
    pending = files.join(loaded_files(st).select("file_name"), "file_name", "left_anti")
    numbers = SN.number_files(pending)
    n_files = numbers.count()
    if n_files == 0:
        return 0
    batches = min(batches, n_files)
    numbers = numbers.withColumn("batch", F.floor(F.col("file_no") * batches / n_files))
    after = SN.max_ingest_seq(staging(spark, root), loaded_rows(st))
    records = SN.parse_snapshot_files(pending, numbers, after)
    records = records.withColumn("part", F.when(F.col("well_formed"), "rows").otherwise("quarantine")).drop("well_formed")
    loaded = numbers.select("file_name", "written_at", "batch", F.lit("files").alias("part"))
    staged = st.stage("staging", records.unionByName(loaded, allowMissingColumns=True), "part", "batch")
    published = batches if max_batches is None else min(batches, max_batches)
    for batch in range(published):
        st.commit_split("staging", staged, "part", "batch", batch)
    return published


def load_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every snapshot file into staging once; returns all rows loads have appended."""
    load_pending(spark, root, batches=1)
    return loaded_rows(store(spark, root))


def resume_snapshot_load(spark: SparkSession, root: str, batches: int = 16) -> DataFrame:
    """The restartable load, published in groups of files; returns all rows the runs appended."""
    load_pending(spark, root, batches)
    return loaded_rows(store(spark, root))


def quarantine_snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the snapshot files that cannot be loaded, stored as the quarantine table."""
    bad = SN.quarantined_records(snapshot_files(spark, root))
    return store(spark, root).replace("snapshot_quarantine", bad)


def _run_folder(st: TableStore, table: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S%f")
    return f"{st.path(table)}/run={stamp}-{uuid.uuid4().hex[:8]}"


def export_postings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write staging as CSV snapshot files, one folder per snapshot stamp, and read them back."""
    folder = _run_folder(store(spark, root), "postings_export")
    SN.write_postings_csv(staging(spark, root), folder, "snapshot_stamp")
    return SN.read_postings_csv(spark, folder, "snapshot_stamp")


def search_snapshot_export(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Write each saved search's newest matches as a CSV snapshot folder and read them back."""
    terms = search_terms(spark, root)
    newest = ranked_matches(match_searches(staging(spark, root), terms, as_of), terms)
    folder = _run_folder(store(spark, root), "search_snapshots")
    SN.write_postings_csv(newest, folder, "search_id")
    back = SN.read_postings_csv(spark, folder, "search_id")
    return back.select(F.col("search_id").cast("long").alias("search_id"), *SCRAPED_COLUMNS)


def _stored_count(st: TableStore, name: str, label: str) -> DataFrame:
    return st.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count")


def refresh_all_tables(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The scheduled run: load new snapshots, rebuild masters and stored summaries, report table sizes.

    Every table is replaced by a new version, so a run that fails part way
    leaves the previous versions readable. The summaries read the stored
    master back instead of rebuilding it.
    """
    load_pending(spark, root)
    st = store(spark, root)
    staged = full_staging(spark, root)
    master = st.replace("job_master", M.build_job_master(staged, as_of))
    st.replace("company_master", M.build_company_master(staged))
    st.replace("job_posting_in_month", S.posting_dates(master))
    long = durable(S.all_summaries(master))
    for name in S.SUMMARY_KEYS:
        st.replace(S.SUMMARY_TABLES[name], S.summary_rows(long, name))
    counts = staged.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("staging").alias("table_name"), "row_count")
    for table in ["job_master", "company_master", "job_posting_in_month", *S.SUMMARY_TABLES.values()]:
        counts = counts.unionByName(_stored_count(st, table, table))
    return counts.select("table_name", F.col("row_count").cast("long"))


def upsert_job_master(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Append new snapshot files to staging and merge them into the stored job master.

    The merged master is written as a new version and then switched to, so
    the version being read is never overwritten. A stored master is reused
    when it covers exactly the staging before this batch; otherwise it is
    rebuilt from that staging first.
    """
    st = store(spark, root)
    before = full_staging(spark, root)
    covered = before.agg(F.count(F.lit(1)).alias("n"), F.max("ingest_seq").alias("top")).first()
    covered_rows, top = covered["n"], covered["top"] if covered["top"] is not None else -1
    master = None
    if st.read_mark("upserted_master", "rows") == str(covered_rows) and st.read_mark("upserted_master", "top") == str(top):
        master = st.read("upserted_master", JOB_MASTER_SCHEMA)
    if master is None:
        master = M.build_job_master(before, as_of)
    load_pending(spark, root)
    batch = loaded_rows(st).where(F.col("ingest_seq") > F.lit(top))
    added = batch.agg(F.count(F.lit(1)).alias("n"), F.max("ingest_seq").alias("top")).first()
    marks = {"rows": covered_rows + added["n"], "top": top if added["top"] is None else max(top, added["top"])}
    return st.replace("upserted_master", M.upsert_job_master(master, batch, covered_rows, as_of), marks=marks)
