"""Pay that employers state in job descriptions, such as '$85,000 - $110,000 per year'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = r"\p{IsWhite_Space}*+"
# Digits, plain or with a comma before every three, then decimals and a K for thousands.
_AMOUNT = r"((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?+)([Kk]?+)"
_RANGE = "(?i)" + _GAP.join([r"\$", _AMOUNT, "(?:-|–|to)", r"\$?+", _AMOUNT, "(?:per|a|/)", "(year|hour)"])


def pay_range(text: Column | str) -> Column:
    """The first pay range of a text as (low, high, period), all null where it has none."""
    found = F.regexp_extract(text, _RANGE, 0)

    def amount(group: int) -> Column:
        digits = F.regexp_replace(F.regexp_extract(found, _RANGE, group), ",", "")
        thousands = F.regexp_extract(found, _RANGE, group + 1) != ""
        return digits.try_cast("double") * F.when(thousands, 1000).otherwise(1)

    period = F.lower(F.regexp_extract(found, _RANGE, 5))
    return F.struct(amount(1).alias("low"), amount(3).alias("high"), F.nullif(period, F.lit("")).alias("period"))


def pay_by_title(staging: DataFrame) -> DataFrame:
    """Per country, title and period ('year' or 'hour'): jobs that state their pay, and the medians of both ends.

    A job's latest sighting counts. Pay is read from the texts before they meet
    the latest sightings, so no description is shuffled. A median keeps one
    count for each distinct amount, of which stated pay has few.
    """
    latest = staging.where("job_id is not null").groupBy("job_id").agg(F.max("ingest_seq").alias("ingest_seq"))
    priced = staging.where(F.contains("description", F.lit("$"))).select("ingest_seq", "location", "title", pay_range("description").alias("pay"))
    jobs = priced.where("pay.period is not null").join(latest.select("ingest_seq"), "ingest_seq", "left_semi")
    return jobs.groupBy(F.col("location").alias("job_country"), F.col("title").alias("job_title"), F.col("pay.period").alias("period")).agg(
        F.count("*").alias("jobs"), F.median("pay.low").alias("median_low"), F.median("pay.high").alias("median_high")
    )
