"""Snapshot loading equals a brute-force reading of the CSV rules; loads resume; exports round-trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobsight.plans import snapshots as P
from jobsight.schemas import NA_TOKENS, SCRAPED_COLUMNS, STAGING_SCHEMA
from jobsight.sources import csv_lines
from jobsight.sources import snapshots as SN
from jobsight.sources.tables import read_snapshot_files, read_staging
from tests import csv_rules
from tests.conftest import data_dir, normalized, spark_rows


def linked_copy(scratch: str, folder: str, tag: str) -> str:
    """A fresh folder linking to the input tables, so the run gets its own store namespace."""
    root = os.path.join(scratch, f"{folder}-{tag}")
    os.makedirs(root, exist_ok=True)
    for name in os.listdir(data_dir(folder)):
        target = os.path.join(root, name)
        if not os.path.exists(target):
            os.symlink(os.path.join(data_dir(folder), name), target)
    return root


def expected(spark, root):
    files = [(r.file_name, r.content) for r in read_snapshot_files(spark, root).collect()]
    rows, bad = csv_rules.load(files)
    return normalized(rows), normalized(bad)


# Made up for the test: one file covering quoting, line breaks, missing-value tokens and a cut-off end.
HEADER = ",".join(SCRAPED_COLUMNS) + "\r\n"
TRICKY = (
    HEADER
    + '1,"Dev, ""Senior""",Acme,Canada,2022-01-02,http://x,"line one\r\nline two \\",Full-time, ,Toronto,IT\r\n'
    + "2,None,NA,,N/A,null,café \U0001f600,#N/A,n/a,<NA>,nan\n"
    + "3,too,few\r\n"
    + '4,a,b,c,d,e,"open quote never closed'
)


@pytest.fixture()
def tricky_files(spark):
    return spark.createDataFrame(
        [("data_20230101_000000000000.csv", dt.datetime(2023, 1, 1), TRICKY)],
        "file_name string, written_at timestamp, content string",
    )


def test_tricky_records(spark, tricky_files):
    rows = SN.load_snapshot_files(tricky_files, 100)
    got = spark_rows(rows.select(*SCRAPED_COLUMNS, "snapshot_stamp"))
    want, bad = csv_rules.load([("data_20230101_000000000000.csv", TRICKY)])
    assert got == normalized(want)
    assert len(got) == 2
    assert got[0][1] == 'Dev, "Senior"' and got[0][6] == "line one\r\nline two \\" and got[0][8] == " "
    assert got[1][1:6] == (None,) * 5 and got[1][6] == "café \U0001f600" and got[1][7:11] == (None,) * 4
    assert sorted(r.ingest_seq for r in rows.collect()) == [101, 102]
    quarantined = spark_rows(SN.quarantined_records(tricky_files))
    assert quarantined == normalized(bad)
    assert [r[1] for r in quarantined] == ["3,too,few", '4,a,b,c,d,e,"open quote never closed']


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_equals_brute_force(spark, scratch, folder):
    root = linked_copy(scratch, folder, "load")
    rows = P.load_snapshot_files(spark, root)
    want_rows, want_bad = expected(spark, root)
    assert spark_rows(rows.select(*SCRAPED_COLUMNS, "snapshot_stamp")) == want_rows
    top = read_staging(spark, root).agg(F.max("ingest_seq")).first()[0]
    seqs = [r.ingest_seq for r in rows.select("ingest_seq").collect()]
    assert len(set(seqs)) == len(seqs) and min(seqs) > top
    assert spark_rows(P.quarantine_snapshot_records(spark, root)) == want_bad
    again = P.load_snapshot_files(spark, root)
    assert again.count() == len(want_rows)


def test_resume_after_stops_equals_one_load(spark, scratch):
    root = linked_copy(scratch, "sf0.01", "resume")
    while P.load_pending(spark, root, batches=1000, max_batches=1):
        pass
    rows = P.resume_snapshot_load(spark, root)
    want_rows, _ = expected(spark, root)
    assert spark_rows(rows.select(*SCRAPED_COLUMNS, "snapshot_stamp")) == want_rows
    seqs = [r.ingest_seq for r in rows.select("ingest_seq").collect()]
    assert len(set(seqs)) == len(seqs)


def test_export_round_trip(spark, scratch):
    from jobsight.schemas import NA_TOKENS

    staged = read_staging(spark, data_dir("odd"))
    out = os.path.join(scratch, "export-odd")
    SN.write_postings_csv(staged, out, "snapshot_stamp")
    back = SN.read_postings_csv(spark, out, "snapshot_stamp")
    want = [
        tuple(None if (v is not None and v in NA_TOKENS) else v for v in r[:11]) + (r[11],)
        for r in staged.select(*SCRAPED_COLUMNS, "snapshot_stamp").collect()
    ]
    assert spark_rows(back) == normalized(want)
    assert set(STAGING_SCHEMA.fieldNames()) >= set(back.columns)


def test_upsert_equals_rebuild(spark, scratch):
    from jobsight.operators.masters import build_job_master

    root = linked_copy(scratch, "odd", "upsert")
    merged = P.upsert_job_master(spark, root)
    rebuilt = build_job_master(P.full_staging(spark, root), P.REPORT_AS_OF)
    assert spark_rows(merged) == spark_rows(rebuilt)
    # A second run has nothing new and reuses the stored master.
    assert spark_rows(P.upsert_job_master(spark, root)) == spark_rows(rebuilt)


def test_upsert_operator_in_two_batches(spark):
    from jobsight.operators.masters import build_job_master, upsert_job_master

    rows = read_staging(spark, data_dir("odd"))
    cut = rows.approxQuantile("ingest_seq", [0.6], 0.0)[0]
    old = rows.where(F.col("ingest_seq") <= cut)
    merged = upsert_job_master(build_job_master(old, "2022-12-01"), rows.where(F.col("ingest_seq") > cut), old.count(), "2022-12-31")
    assert spark_rows(merged) == spark_rows(build_job_master(rows, "2022-12-31"))


def test_refresh_counts_and_rerun(spark, scratch):
    from jobsight.operators.masters import build_company_master, build_job_master
    from jobsight.operators.summaries import SUMMARY_KEYS, SUMMARY_TABLES, count_by

    root = linked_copy(scratch, "sf0.01", "refresh")
    first = {r.table_name: r.row_count for r in P.refresh_all_tables(spark, root).collect()}
    staged = P.full_staging(spark, root)
    master = build_job_master(staged, P.REPORT_AS_OF)
    want = {"staging": staged.count(), "job_master": master.count(), "company_master": build_company_master(staged).count()}
    want["job_posting_in_month"] = want["job_master"]
    for name, keys in SUMMARY_KEYS.items():
        want[SUMMARY_TABLES[name]] = count_by(master, *keys).count()
    assert first == want
    second = {r.table_name: r.row_count for r in P.refresh_all_tables(spark, root).collect()}
    assert second == first


def test_search_snapshot_export(spark, scratch):
    from jobsight.operators.search import match_searches, ranked_matches
    from jobsight.schemas import NA_TOKENS
    from jobsight.sources.tables import read_search_terms

    root = linked_copy(scratch, "odd", "searchexport")
    back = P.search_snapshot_export(spark, root)
    terms = read_search_terms(spark, root)
    newest = ranked_matches(match_searches(read_staging(spark, root), terms, P.REPORT_AS_OF), terms)
    want = [
        (r[0],) + tuple(None if (v is not None and v in NA_TOKENS) else v for v in r[1:])
        for r in newest.select("search_id", *SCRAPED_COLUMNS).collect()
    ]
    assert spark_rows(back) == normalized(want)


@pytest.mark.parametrize("job,sql_name", [(P.export_postings_csv, "export_postings_csv"), (P.search_snapshot_export, "search_snapshot_export")])
def test_exports_match_sql(spark, scratch, job, sql_name):
    from jobsight.plans.sql import expected_sql
    from tests.conftest import sql_rows

    root = linked_copy(scratch, "odd", sql_name)
    df = job(spark, root)
    cols, want = sql_rows(root, expected_sql(sql_name))
    assert df.columns == cols
    assert spark_rows(df) == want


def test_read_plain_csv_folder(spark, tmp_path):
    """A folder of scraper files read directly gives the same rows as the loader."""
    (tmp_path / "data_20230101_000000000000.csv").write_text(TRICKY, encoding="utf-8", newline="")
    got = SN.read_postings_csv(spark, str(tmp_path))
    want, _ = csv_rules.load([("data_20230101_000000000000.csv", TRICKY)])
    assert spark_rows(got) == normalized(want)


def test_ingest_seq_follows_file_time_name_and_position(spark, scratch):
    root = linked_copy(scratch, "sf0.01", "order")
    rows = P.load_snapshot_files(spark, root)
    files = sorted((r.written_at, r.file_name, r.content) for r in read_snapshot_files(spark, root).collect())
    expected_order = []
    for _, name, content in files:
        good, _ = csv_rules.load([(name, content)])
        expected_order += good
    got_order = [tuple(r)[1:] for r in rows.orderBy("ingest_seq").select("ingest_seq", *SCRAPED_COLUMNS, "snapshot_stamp").collect()]
    assert got_order == expected_order


def test_a_file_cut_at_every_place(spark):
    """Made up: a stopped scraper leaves any beginning of a file, also one that ends in a line break inside quotes."""
    text = HEADER + '1,a,b,c,d,e,"x\r\ny ""z""\n",f,g,h,i\r\n2,a,b,c,d,e,f,g,h,i,"open\n\r\n'
    files = [(f"data_{n:04d}.csv", dt.datetime(2023, 1, 1), text[:n]) for n in range(len(HEADER), len(text) + 1)]
    table = spark.createDataFrame(files, "file_name string, written_at timestamp, content string").repartition(8)
    want, bad = csv_rules.load([(name, content) for name, _, content in files])
    assert spark_rows(SN.load_snapshot_files(table, 0).select(*SCRAPED_COLUMNS, "snapshot_stamp")) == normalized(want)
    assert spark_rows(SN.quarantined_records(table)) == normalized(bad)


@pytest.mark.parametrize("chunk", [50, 700, 10_000_000])
def test_one_file_among_many_tasks(spark, tmp_path, chunk):
    """Files are read in chunks down to less than a field, and give the records of a reader that sees each whole."""
    files = [(r.file_name, r.content) for r in read_snapshot_files(spark, data_dir("odd")).collect()][:6]
    files += [("data_tricky.csv", TRICKY), ("data_cut.csv", TRICKY[: TRICKY.index("3,too")] + "9,a,b,c,d,e,f,g,h,i,j"), ("data_none.csv", ""), ("data_header.csv", HEADER)]
    files += [("data_mark.csv", "\ufeff" + HEADER + "8,a,b,c,d,e,f,g,h,i,j\r\n"), ("data_marked_cut.csv", "\ufeff" + HEADER + "8,a,b,c,d,e,f,g,h,i,j")]
    for name, content in files:
        (tmp_path / name).write_bytes(content.encode())
    settings = {"spark.sql.files.maxPartitionBytes": str(chunk), "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = spark_rows(SN.read_postings_csv(spark, str(tmp_path)))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == normalized(csv_rules.load(files)[0])


def test_export_writes_few_files(spark, tmp_path):
    staged = read_staging(spark, data_dir("sf0.01")).repartition(16)
    SN.write_postings_csv(staged, str(tmp_path / "out"), "snapshot_stamp")
    folders = staged.select("snapshot_stamp").distinct().count()
    assert len(list((tmp_path / "out").rglob("*.csv"))) <= folders + 8


def test_short_files_are_read_once_where_they_are(spark, tmp_path, monkeypatch):
    """Files of a few hundred records need no shuffle, and give the rows that reading them in blocks gives."""
    # Made-up postings: empty ones, one sighted twice, and texts that look like the ends of fields, records and files.
    texts = [None, "", " ", "a", "a", '"', '""', "x,\n", '"\r\n",,\n', "None", "\\", "\r", "é \n\n"]
    rows = [(text,) * 11 + (f"2023010{n % 3}_0",) for n, text in enumerate(texts)] + [(None,) * 6 + ("a\nb",) + (None,) * 4 + ("20230100_0",)]
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in (*SCRAPED_COLUMNS, "snapshot_stamp")))
    SN.write_postings_csv(table, str(tmp_path / "out"), "snapshot_stamp")
    short = SN.read_postings_csv(spark, str(tmp_path / "out"), "snapshot_stamp")
    plan = short._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert plan.count("size(split(") == 1  # the fields of a record are counted once
    monkeypatch.setattr(csv_lines, "WHOLE_FILE_BYTES", 10)
    long = SN.read_postings_csv(spark, str(tmp_path / "out"), "snapshot_stamp")
    assert short.count() == len(rows)
    assert spark_rows(short) == spark_rows(long) == normalized(tuple(None if v in NA_TOKENS else v for v in r[:11]) + r[11:] for r in rows)
