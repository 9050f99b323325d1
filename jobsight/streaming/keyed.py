"""Streams with state per key: what a sighting changes, given the one that was known before.

Spark keeps the state in the query's checkpoint, and a repeated micro-batch
starts from the state before it. First rows are kept by a streaming aggregate.
What needs the row known before goes through Python, where a call costs far more
than a row. So keys share their state in many small parts, and a micro-batch
reads and writes the parts of its own keys only.

Rows of one key are first reduced where they are read, so a key that holds a
large share of all rows reaches its task as a few of them.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from jobsight.functions.dates import parse_posting_date
from jobsight.functions.text import fill_others
from jobsight.operators.reports import PANEL_LISTS
from jobsight.operators.search import match_arriving

_CHANGE_SCHEMA = "panel string, label string, change long"

# Into so many parts the state of all keys is dealt: four million keys make parts of about 1,000. A checkpoint depends on it.
_STATE_PARTS = 2**12


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of the rows of each key in an Arrow batch, the one with the highest ingest_seq."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seqs = batch.column("ingest_seq").to_pylist()
            order = sorted(range(batch.num_rows), key=seqs.__getitem__)
            last = dict(zip(zip(*[batch.column(k).take(pa.array(order, pa.int64())).to_pylist() for k in keys]), order))
            yield batch.take(pa.array(sorted(last.values()), pa.int64()))

    return rows.mapInArrow(reduce, rows.schema)


def _firsts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key with the lowest ingest_seq: once, and again only if a lower number arrives later.

    For update mode, in which a micro-batch gives the first row of every key it
    has rows of. That row is new if it bears the micro-batch's own time, which
    stays the same when the micro-batch is repeated.
    """
    others = [c for c in rows.columns if c not in (*keys, "ingest_seq")]
    timed = rows.withColumn("_arrived", F.current_timestamp())
    firsts = timed.groupBy(*keys).agg(F.min(F.struct("ingest_seq", "_arrived", *others)).alias("_first"))
    new = firsts.where(F.col("_first._arrived") == F.current_timestamp())
    return new.select(*[c if c in keys else f"_first.{c}" for c in rows.columns])


def first_sightings(staged: DataFrame) -> DataFrame:
    """Each posting key when it is first seen."""
    rows = staged.where("job_id is not null").select(F.col("job_id").alias("job_post_id"), "ingest_seq", "snapshot_stamp", "loaded_at")
    return _firsts(rows, ["job_post_id"])


def search_alerts(staged: DataFrame, searches: DataFrame) -> DataFrame:
    """Each saved search and job when a sighting of the job first matches the search."""
    rows = staged.where("job_id is not null").drop("description")
    matches = match_arriving(rows, searches).withColumnRenamed("job_id", "job_post_id")
    return _firsts(matches.select("search_id", "job_post_id", "ingest_seq", "title", "company", "link", "loaded_at"), ["search_id", "job_post_id"])


def panel_changes(staged: DataFrame, month: int = 4) -> DataFrame:
    """What sightings change in the counts behind the dashboard, as (panel, label, change).

    A new job adds one to each of its groups. A job whose latest sighting moves
    it takes one off its old group and adds one to the new. An employer counts
    once, also if no job names it any more. Sightings that are not the latest
    of their job change nothing.
    """
    labels = {
        "top_companies": F.col("company"),
        "top_titles": F.col("title"),
        "top_places": F.col("place"),
        "job_types": fill_others("employment_type"),
        "seniority_levels": fill_others("seniority_level"),
    }
    in_month = F.coalesce(F.month(parse_posting_date("date")) == month, F.lit(False))
    panels = [panel for panel, _, _ in PANEL_LISTS]
    job = F.struct(F.lit("job"), "job_id", in_month, F.array(*[labels[p] for p in panels]))
    employer = F.struct(F.lit("employer"), "company", F.lit(False), F.array())
    keyed = [row.cast("struct<kind: string, key: string, in_month: boolean, labels: array<string>>") for row in (job, employer)]
    rows = staged.select("ingest_seq", F.explode(F.array(*keyed)).alias("row")).select("ingest_seq", "row.*").where("key is not null")

    def groups(in_month: bool, labels: list) -> set[tuple]:
        if not labels:
            return {("total_companies", None)}
        return {*zip(panels, labels), ("total_jobs", None), *([("jobs_in_month", None)] if in_month else [])}

    def change(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {"job": {}, "employer": {}}
        changes = Counter()
        for frame in frames:
            for kind, key, seq, in_month, labels in zip(*[frame[c].tolist() for c in ("kind", "key", "ingest_seq", "in_month", "labels")]):
                old, now = known[kind].get(key), [seq, in_month, list(labels)]
                if old is None or old[0] < seq:
                    known[kind][key] = now
                    changes.update(groups(*now[1:]))
                    changes.subtract(groups(*old[1:]) if old else ())
        state.update((json.dumps(known, ensure_ascii=False),))
        changed = [(*group, n) for group, n in changes.items() if n]
        if changed:
            yield pd.DataFrame(changed, columns=["panel", "label", "change"])

    part = F.pmod(F.xxhash64("kind", "key"), F.lit(_STATE_PARTS)).alias("part")
    grouped = _latest_per_key(rows, ["kind", "key"]).select(part, "*").groupBy("part")
    return grouped.applyInPandasWithState(change, _CHANGE_SCHEMA, "known string", "append", GroupStateTimeout.NoTimeout)
