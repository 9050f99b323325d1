"""Staging checks and profiles equal their SQL statements over the same tables."""

from __future__ import annotations

import pytest

from jobsight.plans import staging
from jobsight.plans.sql import expected_sql
from tests.conftest import data_dir, spark_rows, sql_rows

CASES = [
    (staging.staging_quality_report, "staging_quality_report"),
    (staging.quarantine_invalid_postings, "quarantine_invalid_postings"),
    (staging.exact_duplicate_sightings, "exact_duplicate_sightings"),
    (staging.conflicting_sightings, "conflicting_sightings"),
    (staging.company_name_variants, "company_name_variants"),
    (staging.snapshot_load_report, "snapshot_load_report"),
    (staging.description_lengths, "description_lengths"),
    (staging.posting_lifespans, "posting_lifespans"),
    (staging.daily_new_postings, "daily_new_postings"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_expected_sql(spark, folder, job, sql_name):
    root = data_dir(folder)
    df = job(spark, root)
    cols, expected = sql_rows(root, expected_sql(sql_name))
    assert df.columns == cols
    assert spark_rows(df) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_history_rebuild(spark, scratch, folder):
    from jobsight.operators.staging import posting_change_history
    from jobsight.sources.tables import read_staging

    root = data_dir(folder)
    df = posting_change_history(read_staging(spark, root))
    cols, expected = sql_rows(root, expected_sql("posting_change_history"))
    assert df.columns == cols
    assert spark_rows(df) == expected


def test_change_history_merge_equals_rebuild(spark):
    """Merging staging in two batches gives the same history as one build."""
    from pyspark.sql import functions as F

    from jobsight.operators.staging import merge_history, posting_change_history
    from jobsight.sources.tables import read_staging

    rows = read_staging(spark, data_dir("odd"))
    cut = rows.approxQuantile("ingest_seq", [0.5], 0.0)[0]
    first = merge_history(None, rows.where(F.col("ingest_seq") <= cut)).checkpoint()
    merged = merge_history(first, rows.where(F.col("ingest_seq") > cut))
    assert spark_rows(merged) == spark_rows(posting_change_history(rows))


def _history_brute_force(rows):
    """Versions per key by walking each key's rows in order."""
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(r[0], []).append(r)
    out = []
    for key, rs in by_key.items():
        starts = [r for i, r in enumerate(rs) if i == 0 or rs[i - 1][3:] != r[3:]]
        for v, r in enumerate(starts, start=1):
            nxt = starts[v][2] if v < len(starts) else None
            out.append((key, v, r[1], r[2], nxt, nxt is None) + tuple(r[3:]))
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_history_with_one_dominant_key(spark):
    """One posting key holds most rows and changes often; the result equals a per-key walk."""
    import datetime as dt

    from jobsight.operators.staging import posting_change_history
    from jobsight.schemas import STAGING_SCHEMA

    # Made-up sightings: key 'hot' flips between two titles in runs, other keys are quiet.
    rows = []
    for i in range(600):
        key = "hot" if i % 5 else f"k{i % 7}"
        title = "A" if (i // 3) % 2 else ("B" if i % 11 else None)
        rows.append((i, key, title, "Acme", "Canada", "2022-01-01", None, None, "Full-time", None, "Toronto", None,
                     "20220101_000000000000", dt.datetime(2022, 1, 2) + dt.timedelta(minutes=i)))
    df = spark.createDataFrame(rows, STAGING_SCHEMA).repartition(5)
    got = posting_change_history(df).orderBy("job_post_id", "version").collect()
    walk = _history_brute_force([(r[1], r[0], r[13], r[2], r[3], r[4], r[5], r[8], r[9], r[10], r[11]) for r in rows])
    assert [tuple(r) for r in got] == walk
