"""The stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline


def test_stages_keep_what_is_clean(spark, tmp_path):
    draw = random.Random(6)
    words = ["".join(draw.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(300)]
    texts = {i: " ".join(draw.choices(words, k=80)) for i in range(40)}
    item = " ".join(draw.choices(words, k=15))
    texts |= {40: texts[3], 41: texts[4] + " more", 42: " ".join(draw.choices(words, k=80)) + " " + item, 43: "12 34", 44: None}
    rows = [(i, t, "aa", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(40))
    assert left == [clean | {40, 41, 42}, clean | {42}, clean]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == clean


def _write(spark, folder, rows, item="none of these words occur"):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_repeated_rows_null_ids_and_nothing(spark, tmp_path):
    """Made-up texts; rows are told apart by their place, so ids may repeat or lack."""
    draw = random.Random(7)
    words = ["".join(draw.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(300)]
    text = lambda: " ".join(draw.choices(words, k=80))
    one, two, item = text(), text(), " ".join(draw.choices(words, k=15))
    rows = [(1, one), (1, one), (2, one), (None, one), (3, two), (3, text() + f" {item}"), (3, text()), (None, text()), (None, "12 34")]
    _write(spark, tmp_path / "odd", [(i, t, "aa", "web", 1) for i, t in rows], item)
    docs = spark.read.parquet(f"{tmp_path}/odd/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{tmp_path}/odd")
        left.append(sorted((str(r.doc_id), r.text) for r in docs.collect()))
        docs = spark.createDataFrame(docs.collect(), docs.schema)  # stages also take tables that are not files
    known = sorted((str(i), t) for i, t in rows[:-1])
    assert left[0] == known
    # One of the four copies stays, the one with the smallest id; the other texts are all different.
    single = sorted([("1", one), *(row for row in known if row[1] != one)])
    assert left[1] == single
    assert left[2] == [row for row in single if item not in row[1]]

    _write(spark, tmp_path / "none", [])
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_runs_may_overlap(spark, tmp_path):
    """Two inputs in folders of one name, run at the same time, do not see each other's documents."""
    draw = random.Random(8)
    inputs = {}
    for start in (0, 100):
        folder = f"{tmp_path}/{start}/tables"
        inputs[folder] = set(range(start, start + 20))
        _write(spark, folder, [(i, " ".join(draw.choices(["kalo", "mitu", "rema", "lotu", "kare"], k=80)), "aa", "web", 1) for i in inputs[folder]])
    with ThreadPoolExecutor() as pool:
        runs = {folder: [pool.submit(corpus_pipeline.run, spark, folder) for _ in range(2)] for folder in inputs}
    for folder, ids in inputs.items():
        for run in runs[folder]:
            assert {r.doc_id for r in run.result().select("doc_id").collect()} == ids
