"""Repair of staged sightings: one text per value, one id per posting, real dates, no repeated loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.dates import snapshot_day
from jobsight.functions.text import nfc, null_na_tokens, trim_white_space
from jobsight.operators.staging import row_digest
from jobsight.schemas import SCRAPED_COLUMNS, STAGING_SCHEMA
from jobsight.sources.store import written

#: Columns whose spelling varies in white space and Unicode form.
_SPELLED = ("title", "company", "place")

_AGO = r"(?i)^([0-9]{1,3}) (day|week|month)s? ago\z"


def resolve_relative_date(text: Column | str, day: Column) -> Column:
    """'Just now' and 'N days/weeks/months ago' as yyyy-MM-dd, counted back from ``day``; other text unchanged.

    A month back is a calendar month: the same day, or the month's last if it is shorter.
    """
    text = F.col(text) if isinstance(text, str) else text
    number = F.regexp_extract(text, _AGO, 1).try_cast("int")
    unit = F.lower(F.regexp_extract(text, _AGO, 2))
    resolved = (
        F.when(text.rlike(r"(?i)^just now\z"), day)
        .when(unit == "day", F.date_sub(day, number))
        .when(unit == "week", F.date_sub(day, number * 7))
        .when(unit == "month", F.add_months(day, -number))
    )
    return F.coalesce(F.date_format(resolved, "yyyy-MM-dd"), text)


def clean_fields(staging: DataFrame) -> DataFrame:
    """Staged rows with their scraped texts cleaned; no row is added or dropped.

    Titles, employers and places take Unicode form NFC and lose white space at
    both ends. Missing-value tokens become null, ids in float form whole, and
    relative dates the days they mean.
    """
    fields = {c: F.col(c) for c in SCRAPED_COLUMNS}
    fields |= {c: trim_white_space(nfc(F.col(c))) for c in _SPELLED}
    cleaned = staging.withColumns({c: null_na_tokens(value) for c, value in fields.items()})
    return cleaned.withColumns(
        {
            "job_id": F.regexp_replace("job_id", r"^([0-9]+)\.0\z", "$1"),
            "date": resolve_relative_date("date", snapshot_day("snapshot_stamp")),
        }
    )


def drop_repeated_sightings(staging: DataFrame) -> DataFrame:
    """Of rows equal in all scraped columns and the snapshot stamp, only the first loaded.

    Rows are grouped by digests and then dropped by ingest_seq, which is unique,
    so many copies of one row meet in no single task. The numbers to drop are
    written first: while they are few, Spark does not shuffle the texts.
    """
    first = staging.groupBy(row_digest().alias("row")).agg(F.min("ingest_seq").alias("ingest_seq"))
    repeated = written(staging.select("ingest_seq").join(first.select("ingest_seq"), "ingest_seq", "left_anti"))
    return staging.join(repeated, "ingest_seq", "left_anti")


def repair_staging(staging: DataFrame) -> DataFrame:
    """A clean copy of staging; repairing it again changes nothing."""
    return drop_repeated_sightings(clean_fields(staging)).select(*STAGING_SCHEMA.fieldNames())
