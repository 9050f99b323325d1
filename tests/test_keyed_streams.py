"""Streams with state per key: equal to the batch jobs for any batching, order and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsight.operators.masters import build_job_facts, company_names
from jobsight.operators.reports import dashboard_panels
from jobsight.plans.common import REPORT_AS_OF
from jobsight.plans.sql import expected_sql
from jobsight.schemas import SCRAPED_COLUMNS, SNAPSHOT_FILES_SCHEMA, STAGING_SCHEMA
from jobsight.sources.store import TableStore
from jobsight.sources.tables import read_search_terms, read_staging
from jobsight.streaming import jobs, keyed, sinks, sources
from tests.conftest import data_dir, spark_rows, sql_rows


def _panels(rows):
    return spark_rows(dashboard_panels(build_job_facts(rows, REPORT_AS_OF), company_names(rows)))


def _land(rows, folder, files):
    rows.repartitionByRange(files, "ingest_seq").write.mode("append").parquet(str(folder))


@pytest.mark.parametrize("backwards", [False, True])
def test_panels_after_every_stop(spark, tmp_path, backwards):
    """The stream stops and restarts between two halves, which may arrive in the wrong order."""
    rows = read_staging(spark, data_dir("odd"))
    middle = rows.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    store = TableStore(spark, str(tmp_path / "store"))
    seen = rows.limit(0)
    for half in sorted((False, True), reverse=backwards):
        part = rows.where((F.col("ingest_seq") > middle) == half)
        _land(part, tmp_path / "landing", 3)
        stream = sources.staging_stream(spark, str(tmp_path / "landing"), 2)
        jobs.start_dashboard_panels(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
        seen = seen.unionByName(part)
        assert spark_rows(store.read("stream_dashboard_panels")) == _panels(seen)
    assert len(spark_rows(store.read("stream_dashboard_panels"))) > 50


def test_repeated_batches_and_folding(spark, tmp_path):
    """A micro-batch that runs again after it was stored adds nothing, also when its counts were folded."""
    rows = read_staging(spark, data_dir("odd"))
    _land(rows, tmp_path / "landing", 5)
    store = TableStore(spark, str(tmp_path / "store"))
    refresh = sinks.panel_refresher(store, fold_after=2)

    def twice(changes, batch_id):
        refresh(changes, batch_id)
        refresh(changes, batch_id)

    changes = keyed.panel_changes(sources.staging_stream(spark, str(tmp_path / "landing"), 1))
    query = changes.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).foreachBatch(twice)
    query.trigger(availableNow=True).start().awaitTermination()
    assert spark_rows(store.read("stream_dashboard_panels")) == _panels(rows)


def test_first_sightings_are_emitted_once(spark, tmp_path):
    rows = read_staging(spark, data_dir("odd"))
    _land(rows, tmp_path / "landing", 4)
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        # File times order a stream's files, and files written together may come in any order.
        stream = sources.staging_stream(spark, str(tmp_path / "landing"), 4)
        jobs.start_first_sightings(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
    firsts = rows.where("job_id is not null").groupBy("job_id").agg(F.min("ingest_seq"))
    assert spark_rows(store.read("stream_first_sightings").select("job_post_id", "ingest_seq")) == spark_rows(firsts)


@pytest.mark.parametrize("backwards", [False, True])
def test_alerts_across_stops(spark, tmp_path, backwards):
    """Sightings arrive in two halves with a restart between, and are streamed again from the start of a new checkpoint."""
    root = data_dir("odd")
    rows, searches = read_staging(spark, root), read_search_terms(spark, root)
    middle = rows.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    store = TableStore(spark, str(tmp_path / "store"))

    def run(checkpoint, files):
        stream = sources.staging_stream(spark, str(tmp_path / "landing"), files)
        jobs.start_search_alerts(stream, searches, store, str(tmp_path / checkpoint)).awaitTermination()

    for half in sorted((False, True), reverse=backwards):
        _land(rows.where((F.col("ingest_seq") > middle) == half), tmp_path / "landing", 1)
        run("checkpoint", 1)
    want = sql_rows(root, expected_sql("stream_search_alerts"))[1]
    assert len(want) > 20
    assert spark_rows(sinks.read_search_alerts(store)) == want
    if not backwards:
        assert spark_rows(store.read("stream_search_alerts")) == want
    run("another", 9)
    assert spark_rows(sinks.read_search_alerts(store)) == want


def _made_up(spark, sightings):
    """Staged rows of made-up jobs, from (ingest_seq, job_id)."""
    rows = spark.createDataFrame(sightings, "ingest_seq long, job_id string")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in STAGING_SCHEMA])


def test_first_sightings_after_late_rows(spark, tmp_path):
    """A lower number that arrives later is emitted, a higher one is not, and no key costs a call of Python."""
    store = TableStore(spark, str(tmp_path / "store"))
    for sightings in ([(5, "a"), (6, "a")], [(7, "a"), (3, "a")], [(4, "a"), (9, "b")]):
        _land(_made_up(spark, sightings), tmp_path / "landing", 1)
        stream = sources.staging_stream(spark, str(tmp_path / "landing"), 1)
        jobs.start_first_sightings(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert spark_rows(store.read("stream_first_sightings").select("job_post_id", "ingest_seq")) == [("a", 3), ("a", 5), ("b", 9)]
    assert "Pandas" not in keyed.first_sightings(stream)._jdf.queryExecution().analyzed().toString()


def test_panel_state_is_shared_by_many_jobs(spark, tmp_path):
    """Python is called once for each part of the state, not once for each job."""
    _land(_made_up(spark, [(i, f"job {i}") for i in range(9000)]), tmp_path / "landing", 1)
    store = TableStore(spark, str(tmp_path / "store"))
    query = jobs.start_dashboard_panels(sources.staging_stream(spark, str(tmp_path / "landing")), store, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 4096
    assert store.read("stream_dashboard_panels").where("panel = 'total_jobs'").first()["value"] == 9000


def test_base_staging_is_read_only_for_new_files(spark, tmp_path):
    """Made-up files of one record each; new rows are numbered above the base table and all loaded rows."""
    text = ",".join(SCRAPED_COLUMNS) + "\n1,a,b,c,d,e,f,g,h,i,j\n"
    store, landing = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "landing")

    def deliver(name, base, run):
        spark.createDataFrame([(name, dt.datetime(2023, 1, 1), text)] * 2, SNAPSHOT_FILES_SCHEMA).write.mode("append").parquet(landing)
        stream = sources.snapshot_row_stream(spark, landing, 100)
        jobs.start_snapshot_ingest(stream, store, base, str(tmp_path / run)).awaitTermination()
        return sorted(r.ingest_seq for r in store.read("staging").collect())

    numbers = spark.createDataFrame([(5,), (None,), (70,)], "ingest_seq long")
    assert deliver("data_1.csv", numbers.limit(0), "first") == [0]
    assert deliver("data_2.csv", numbers, "second") == [0, 71]
    assert deliver("data_3.csv", numbers.where("ingest_seq < 70"), "third") == [0, 71, 72]
    unreadable = numbers.select(F.raise_error(F.lit("the base table was read")).cast("long").alias("ingest_seq"))
    assert deliver("data_3.csv", unreadable, "again") == [0, 71, 72]
