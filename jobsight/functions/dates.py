"""Column expressions for posting dates, ages and snapshot stamps.

All of them are Spark built-ins, so they stay inside whole-stage codegen, and
all of them return null instead of raising on malformed text, whatever the
session's ANSI setting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsight.schemas import MAX_ACTIVE_AGE_DAYS

# A posting date is a 4-digit year, a 1-2 digit month and a 1-2 digit day
# joined by '-', after trimming spaces.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Snapshot stamps are the scraper's file-name timestamps, always UTC.
_STAMP_SHAPE = r"^[0-9]{8}_[0-9]{12}$"
STAMP_FORMAT = "yyyyMMdd_HHmmssSSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_posting_date(text: Column | str) -> Column:
    """Posting date text to DATE; null unless it is a valid calendar date."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_date(t, "yyyy-M-d"))


def run_date(as_of: _dt.date | str | None = None) -> Column:
    """The run date: a fixed as-of date when given, else today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def posting_age(date_text: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """Whole days from the parsed posting date to the run date; may be negative."""
    return F.datediff(run_date(as_of), parse_posting_date(date_text)).cast("int")


def active_flag(age_days: Column | str, max_age_days: int = MAX_ACTIVE_AGE_DAYS) -> Column:
    """'N' for jobs at least ``max_age_days`` old, otherwise 'Y' (unknown age included)."""
    return F.when(_col(age_days) >= F.lit(max_age_days), F.lit("N")).otherwise(F.lit("Y"))


def posting_month(date_text: Column | str) -> Column:
    """Month of year (1-12) of the posting date, null when it does not parse."""
    return F.month(parse_posting_date(date_text))


def snapshot_time(stamp: Column | str) -> Column:
    """Snapshot stamp ``yyyyMMdd_HHmmssSSSSSS`` to a UTC timestamp (null if malformed)."""
    s = _col(stamp)
    return F.when(
        s.rlike(_STAMP_SHAPE),
        F.try_to_timestamp(F.concat(s, F.lit("+0000")), F.lit(STAMP_FORMAT + "Z")),
    )


def snapshot_day(stamp: Column | str) -> Column:
    """UTC calendar day of a snapshot stamp, from its first eight characters."""
    s = _col(stamp)
    return F.when(s.rlike(r"^[0-9]{8}"), F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd"))


def format_stamp(ts: Column | str) -> Column:
    """Timestamp to a snapshot stamp without separators, in UTC."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), STAMP_FORMAT)


def epoch_millis(d: Column | str) -> Column:
    """DATE to milliseconds since 1970-01-01 UTC, as the document store keeps dates."""
    return F.unix_date(_col(d)).cast("long") * F.lit(86_400_000)
