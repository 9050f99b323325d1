"""Dense numbering and connected components on tables too large to be sampled completely."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from jobsight.operators.components import connected_components
from jobsight.operators.masters import build_company_master, build_job_facts, build_job_master
from jobsight.operators.ordering import number_rows
from jobsight.operators.staging import posting_change_history
from jobsight.sources.store import TableStore
from jobsight.sources.tables import read_staging
from tests.conftest import data_dir


def _made_up_rows(spark, n=200_000):
    """Rows in random order whose payload is far wider than their key."""
    key = F.pmod(F.col("id") * 7919, F.lit(n))
    return spark.range(0, n, 1, 16).select(key.alias("key"), F.repeat(F.sha2(key.cast("string"), 256), 3).alias("payload"))


def test_number_rows_with_payload(spark):
    numbered = number_rows(_made_up_rows(spark), ["key"])
    assert numbered.where("position <> key + 1").count() == 0
    assert numbered.count() == 200_000


def test_number_rows_inside_a_larger_plan(spark):
    rows = _made_up_rows(spark)
    joined = number_rows(rows, ["key"]).drop("payload").join(rows, "key").groupBy("key").agg(F.max("position").alias("position"))
    assert joined.where("position <> key + 1").count() == 0


def test_numbered_tables_of_a_larger_staging(spark):
    """Ids and versions against plain windows, over the largest of the given tables."""
    staging = read_staging(spark, data_dir("sf0.1")).select("*").persist()
    positions = staging.selectExpr("ingest_seq", "row_number() over (order by ingest_seq) as want")
    master = build_job_master(staging, "2022-12-31").join(staging.groupBy(F.col("job_id").alias("job_post_id")).agg(F.max("ingest_seq").alias("ingest_seq")), "job_post_id")
    assert master.join(positions, "ingest_seq").where("job_id <> want").count() == 0
    companies = build_company_master(staging).select("cmp_id").orderBy("cmp_id").collect()
    assert [r[0] for r in companies] == list(range(1, len(companies) + 1))
    history = posting_change_history(staging).groupBy("job_post_id").agg(F.max("version").alias("last"), F.min("version").alias("first"), F.count("*").alias("n"), F.count_distinct("version").alias("different"))
    assert history.where("first <> 1 or last <> n or different <> n").count() == 0
    staging.unpersist()


@pytest.mark.parametrize("column, staged", [("job_title", "title"), ("job_total_days", "date"), ("job_type", "employment_type")])
def test_reports_read_only_their_columns(spark, column, staged):
    plan = build_job_facts(read_staging(spark, data_dir("sf0.001")), "2022-12-31", columns=(column,)).groupBy(column).count()
    schema = plan._jdf.queryExecution().executedPlan().toString().split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {"ingest_seq", "job_id", staged}


def test_components_of_chains_and_random_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(1000)] + [(draw.randrange(2000, 2300), draw.randrange(2000, 2300)) for _ in range(170)]
    links += [(5000, 5000), (None, 1)]
    draw.shuffle(links)
    names: dict[int, int] = {}

    def root(x):
        while names.setdefault(x, x) != x:
            x = names[x]
        return x

    for a, b in links:
        if a is not None:
            low, high = sorted((root(a), root(b)))
            names[high] = low
    got = connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {x: root(x) for x in names}
    assert len(got) == len(names)


def test_a_batch_that_cannot_be_committed_raises(spark, tmp_path, monkeypatch):
    """A rename that fails without another attempt's result in place must not pass for a replay."""
    store = TableStore(spark, str(tmp_path))
    assert store.append("t", spark.range(3), batch_no=1) is not None
    assert store.append("t", spark.range(3), batch_no=1) is None

    class Refusing:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return (lambda *a: False) if name == "rename" else getattr(self.fs, name)

    plain = TableStore._fs
    monkeypatch.setattr(TableStore, "_fs", lambda self, p: Refusing(plain(self, p)))
    with pytest.raises(RuntimeError):
        store.append("t", spark.range(3), batch_no=2)
