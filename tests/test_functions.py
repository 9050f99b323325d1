"""Column functions and table helpers on small made-up values."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from jobsight.functions import dates as D
from jobsight.functions import text as X
from jobsight.sources import tables as TB
from jobsight.sources.store import TableStore


def test_date_functions(spark):
    df = spark.createDataFrame(
        [(" 2022-4-3 ",), ("2022-02-30",), ("22-01-01",), ("3 days ago",), (None,), ("2021-12-31",)], "d string"
    )
    got = df.select(D.parse_posting_date("d").alias("p"), D.posting_month("d").alias("m"), D.posting_age("d", "2022-04-13").alias("a")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2022, 4, 3), 4, 10),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (dt.date(2021, 12, 31), 12, 103),
    ]
    flags = spark.createDataFrame([(89,), (90,), (None,), (-3,)], "a int").select(D.active_flag("a")).collect()
    assert [r[0] for r in flags] == ["Y", "N", "Y", "Y"]


def test_stamps_and_epoch(spark):
    df = spark.createDataFrame([("20221230_144331005123",), ("bad",)], "s string")
    back = df.select(D.format_stamp(D.snapshot_time("s")).alias("b"), D.snapshot_day("s").alias("d")).collect()
    assert back[0].b == "20221230_144331005123" and back[0].d == dt.date(2022, 12, 30)
    assert back[1].b is None and back[1].d is None
    ms = spark.createDataFrame([(dt.date(2022, 4, 3),)], "d date").select(D.epoch_millis("d")).first()[0]
    assert ms == 1648944000000


def test_text_functions(spark):
    rows = [("None",), ("",), (" ",), (" ",), ("NA",), ("n/a",), ("ok",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(X.null_na_tokens("v").alias("n"), X.is_blank("v").alias("b"), X.normalize_sentinels("v").alias("s")).collect()
    assert [r.n for r in got] == [None, None, " ", " ", None, None, "ok", None]
    assert [r.b for r in got] == [False, True, True, True, False, False, False, None]
    assert [r.s for r in got] == ["None", "", "Others", " ", "NA", "Others", "ok", None]
    # Composed and decomposed forms of the same place, with odd spacing and case.
    names = spark.createDataFrame([("Montréal  Inc ",), ("  montréal inc",)], "n string")
    assert {r[0] for r in names.select(X.normalize_name("n")).collect()} == {"montréal inc"}
    kw = spark.createDataFrame([("Senior Data ENGINEER", " data engineer "), (None, "x")], "t string, k string")
    assert [r[0] for r in kw.select(X.contains_keyword("t", "k")).collect()] == [True, False]


def test_table_helpers(spark, scratch):
    folder = os.path.join(scratch, "helpers")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    TB.append_table(df, f"{folder}/t")
    TB.append_table(df, f"{folder}/t")
    assert TB.scan_table(spark, f"{folder}/t").count() == 4
    TB.overwrite_table(df.where(F.col("id") == 1), f"{folder}/u")
    assert TB.scan_table(spark, f"{folder}/u").count() == 1
    out = TB.sql_over_tables(spark, "SELECT v, count(*) AS n FROM things GROUP BY v", things=TB.scan_table(spark, f"{folder}/t"))
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2), ("b", 2)]
    store = TableStore(spark, os.path.join(folder, "store"))
    store.replace("t", df, marks={"top": 2}, extra=df.limit(1))
    assert store.read_mark("t", "top") == "2" and store.read_side("t", "extra").count() == 1
    store.replace("t", df.limit(1))
    assert store.read("t").count() == 1 and store.read_mark("t", "top") is None
    assert store.append("log", df, batch_no=7) is not None and store.append("log", df, batch_no=7) is None
    assert store.read("log").count() == 2


def test_custom_missing_tokens_and_fixed_levels(spark, tmp_path):
    from jobsight.operators.summaries import type_seniority_matrix
    from jobsight.schemas import SCRAPED_COLUMNS
    from jobsight.sources.snapshots import read_postings_csv

    # A made-up two-record file.
    text = ",".join(SCRAPED_COLUMNS) + "\n" + "1,t,c,l,-,k,d,Full-time,None,p,f\n" + "2,t,c,l,2022-01-01,k,d,,x,p,f\n"
    (tmp_path / "data_20230101_000000000000.csv").write_text(text, encoding="utf-8")
    rows = read_postings_csv(spark, str(tmp_path), na_values=("-", "")).orderBy("job_id").collect()
    assert rows[0].date is None and rows[0].seniority_level == "None" and rows[1].employment_type is None
    master = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "x")], "job_type string, job_seniority_level string")
    cells = {(r.job_type, r.job_seniority_level): r.job_count for r in type_seniority_matrix(master, levels=["x", "z"]).collect()}
    assert cells == {("A", "x"): 1, ("A", "z"): 0, ("B", "x"): 1, ("B", "z"): 0}
