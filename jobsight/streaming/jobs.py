"""Streaming jobs over staged sightings and arriving snapshot files.

Each ``start_*`` function starts a streaming query and returns it. State that
must survive restarts lives in the query's checkpoint or in the table store, and
every sink is replay-safe, so a query stopped at any point and started again
from the same checkpoint neither loses nor repeats a sighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsight.functions.dates import snapshot_day, snapshot_time
from jobsight.sources.store import TableStore
from jobsight.streaming import keyed, sinks

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, name: str, checkpoint: str, batch_fn, trigger: dict, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(**trigger)
        .start()
    )


def start_snapshot_ingest(
    files: DataFrame, store: TableStore, base_staging: DataFrame, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Load arriving snapshot files into the store's staging table, each file exactly once.

    ``base_staging`` is read when the first new file arrives, and not at all if none does.
    """
    return _start(files, "snapshot_ingest", checkpoint, sinks.snapshot_loader(store, base_staging), trigger)


def start_job_master(
    staged: DataFrame, store: TableStore, checkpoint: str, table: str = "stream_job_master", trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep the job master current; ``sinks.read_master_log`` returns it.

    The work of a micro-batch grows with the micro-batch, not with the master.
    """
    return _start(staged, "job_master", checkpoint, sinks.master_log_appender(store, table), trigger)


def start_company_counts(
    staged: DataFrame, store: TableStore, checkpoint: str, table: str = "stream_company_counts", trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Per-employer job counts, moving a job when its latest sighting names another employer.

    ``sinks.read_company_counts`` returns the counts.
    """
    return _start(staged, "company_counts", checkpoint, sinks.company_log_appender(store, table), trigger)


def start_daily_snapshot_counts(
    staged: DataFrame, store: TableStore, checkpoint: str, table: str = "stream_daily_snapshot_counts", trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Rows per UTC snapshot day by event time, and how many arrived over a day late.

    No watermark: a day's state stays open for late rows, and every update
    re-emits the day's totals (update mode), which the sink writes over the
    stored row. State is one row per day.
    """
    event = snapshot_time("snapshot_stamp")
    late = (F.unix_micros("loaded_at") - F.unix_micros(event)) > F.lit(86_400 * 1_000_000)
    daily = (
        staged.select(snapshot_day("snapshot_stamp").alias("day"), late.alias("late"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(F.col("late")).cast("long").alias("late_rows"))
    )
    return _start(daily, "daily_snapshot_counts", checkpoint, sinks.row_upserter(store, table, "day"), trigger, mode="update")


def start_first_sightings(
    staged: DataFrame, store: TableStore, checkpoint: str, table: str = "stream_first_sightings", trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Each posting key once, at its first sighting; ``sinks.read_first_sightings`` returns them."""
    return _start(keyed.first_sightings(staged), "first_sightings", checkpoint, sinks.batch_appender(store, table), trigger, mode="update")


def start_search_alerts(
    staged: DataFrame, searches: DataFrame, store: TableStore, checkpoint: str, table: str = "stream_search_alerts", trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Alert each saved search once about every job that newly matches it; ``sinks.read_search_alerts`` returns the alerts."""
    return _start(keyed.search_alerts(staged, searches), "search_alerts", checkpoint, sinks.batch_appender(store, table), trigger, mode="update")


def start_dashboard_panels(
    staged: DataFrame,
    store: TableStore,
    checkpoint: str,
    table: str = "stream_dashboard_panels",
    month: int = 4,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep the dashboard's panel table current; every micro-batch stores it anew in ``store`` under ``table``."""
    return _start(keyed.panel_changes(staged, month), "dashboard_panels", checkpoint, sinks.panel_refresher(store, table), trigger)
