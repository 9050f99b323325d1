"""Saved searches run as table operators over staging.

The scraper sent each saved search to the job board and kept the newest
results. Here a search is a row of conditions (keyword, location, types,
levels, employers, maximum age, result limit) and matching is a join of the
searches with the staged sightings.

Keyword matching ("title contains the trimmed keyword, ignoring case") runs as
an equi-join of the distinct titles with each keyword's rarest three characters,
whatever the number of searches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import parse_posting_date, posting_age
from jobsight.functions.text import contains_keyword
from jobsight.sources.store import durable

# Keywords meet titles on so many characters.
_GRAM = 3


def _in_list(value: Column, values: Column) -> Column:
    return F.coalesce(F.array_contains(values, value), F.lit(False))


def _stretches(text: Column, lengths: list[int]) -> Column:
    """The distinct stretches of a text that have one of the given lengths."""

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substring(text, start, F.lit(n)))

    return F.array_distinct(F.flatten(F.array(*[of_length(n) for n in lengths])))


def keyword_candidates(titles: DataFrame, searches: DataFrame) -> DataFrame:
    """(title, search_id, keyword) of all pairs that share the keyword's rarest stretch of three characters.

    How rare a stretch is, is counted in ``titles`` (title), which must be
    distinct. A keyword of fewer characters is one stretch.
    """
    low = F.lower(F.trim("keyword"))
    size = F.least(F.char_length(low), F.lit(_GRAM))
    wanted = searches.select("search_id", "keyword", low.alias("low"), size.alias("size"))
    lengths = [r["size"] for r in wanted.select("size").distinct().collect()] or [_GRAM]  # at most _GRAM + 1 rows
    grams = F.filter(_stretches(F.col("low"), lengths), lambda gram: F.char_length(gram) == F.col("size"))
    wanted = wanted.select("search_id", "keyword", F.explode(grams).alias("gram"))
    held = titles.select("title", F.explode(_stretches(F.lower("title"), lengths)).alias("gram"))
    held = durable(held.join(wanted.select("gram").distinct(), "gram"))
    counts = held.groupBy("gram").agg(F.count("*").alias("titles"))
    # A keyword with a stretch that no title has matches none.
    rarest = wanted.join(counts, "gram", "left").groupBy("search_id", "keyword").agg(
        F.min_by("gram", F.struct(F.coalesce("titles", F.lit(0)), "gram")).alias("gram")
    )
    return held.join(rarest, "gram").select("title", "search_id", "keyword")


def _keyword_pairs(rows: DataFrame, searches: DataFrame, title: str) -> DataFrame:
    """(rows x searches) pairs whose ``title`` contains the search keyword, ignoring case.

    Keywords are looked for in the distinct titles, and only in those with
    their rarest characters. Then the rows join their title's matches.
    """
    titles = rows.select(F.col(title).alias("title")).where("title is not null").distinct()
    matched = keyword_candidates(titles, searches).where(contains_keyword("title", "keyword"))
    matched = matched.select(F.col("title").alias("_title"), "search_id")
    pairs = rows.join(matched, rows[title] == F.col("_title")).drop("_title")
    return pairs.join(searches, "search_id")


def filter_postings(
    staging: DataFrame,
    as_of: _dt.date | str | None = None,
    keyword: str | None = None,
    locations: tuple[str, ...] | None = ("Canada",),
    types: tuple[str, ...] | None = ("Full-time", "Internship"),
    levels: tuple[str, ...] | None = None,
    companies: tuple[str, ...] | None = None,
    within_days: int | None = 30,
) -> DataFrame:
    """Staged rows matching one fixed search; a None argument means no condition.

    The defaults are the scraper's own settings: Canada, full-time or
    internship, posted in the past month. Equality and list conditions are
    plain column predicates, so they reach the Parquet scan as pushed filters.
    """
    conds = []
    if keyword is not None:
        conds.append(contains_keyword(F.col("title"), F.lit(keyword)))
    if locations is not None:
        conds.append(F.col("location").isin(list(locations)))
    if types is not None:
        conds.append(F.col("employment_type").isin(list(types)))
    if levels is not None:
        conds.append(F.col("seniority_level").isin(list(levels)))
    if companies is not None:
        conds.append(F.col("company").isin(list(companies)))
    if within_days is not None:
        conds.append(posting_age("date", as_of).between(0, within_days))
    # Each condition is its own filter: a row passes only when every condition
    # is true (null counts as false), and plain comparisons reach the scan.
    for cond in conds:
        staging = staging.where(cond)
    return staging


def with_conditions(searches: DataFrame) -> DataFrame:
    """Searches as ``meeting_conditions`` needs them beside the columns of a staged row."""
    return searches.select(
        "search_id",
        "keyword",
        F.col("location").alias("s_location"),
        "job_types",
        "within_days",
        "max_results",
        "company_names",
        "levels",
    )


def meeting_conditions(pairs: DataFrame, age: Column) -> DataFrame:
    """(staged row, search) pairs that meet all conditions but the keyword, without the conditions."""
    cond = (
        (F.col("s_location").isNull() | (F.col("location") == F.col("s_location")))
        & _in_list(F.col("employment_type"), F.col("job_types"))
        & (F.col("levels").isNull() | _in_list(F.col("seniority_level"), F.col("levels")))
        & (F.col("company_names").isNull() | _in_list(F.col("company"), F.col("company_names")))
        & (F.col("within_days").isNull() | age.between(F.lit(0), F.col("within_days")))
    )
    return pairs.where(F.coalesce(cond, F.lit(False))).drop(
        "keyword", "s_location", "job_types", "within_days", "company_names", "levels"
    )


def match_searches(staging: DataFrame, searches: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """One row per (saved search, matching staged row), with the staged columns and the search's limit."""
    return meeting_conditions(_keyword_pairs(staging, with_conditions(searches), "title"), posting_age("date", as_of))


def match_arriving(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """``match_searches`` for a stream of staged rows, whose age counts up to the UTC day they were loaded.

    A stream cannot tell which characters are rare, so each keyword meets the
    titles that have its last three.
    """
    low = F.lower(F.trim("keyword"))
    wanted = with_conditions(searches).withColumn("gram", F.right(low, F.lit(_GRAM)))
    sizes = wanted.select(F.char_length("gram").alias("size")).distinct().collect()  # at most _GRAM + 1 rows
    grams = _stretches(F.lower("title"), [r["size"] for r in sizes] or [_GRAM])
    held = rows.where("title is not null").withColumn("gram", F.explode(grams))
    pairs = held.join(wanted, "gram").where(contains_keyword("title", "keyword")).drop("gram")
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86_400)).cast("int"))
    return meeting_conditions(pairs, F.datediff(loaded, parse_posting_date("date")))


def best_per_search(rows: DataFrame, searches: DataFrame, order: list[Column], key: str) -> DataFrame:
    """The first ``max_results`` rows of each search in the given order, with their rank.

    A search may match a large share of all rows, so its rows are first ranked
    in as many parts as there are shuffle partitions, dealt by ``key``, and
    only the first ``max_results`` of each part are ranked together. With a
    limit of up to 1,000 as a constant, Spark also drops later rows before
    the first shuffle.
    """
    limit = searches.agg(F.max("max_results")).first()[0] or 0
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for keys in (["search_id", "_part"], ["search_id"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= F.lit(limit)).where(F.col("rank") <= F.col("max_results"))
    return ranked.drop("_part").withColumn("rank", F.col("rank").cast("int"))


def ranked_matches(matches: DataFrame, searches: DataFrame) -> DataFrame:
    """The newest ``max_results`` matches of each search with their rank and parsed date (``_d``).

    Order: parsed date descending with unparsed dates last, then ingest_seq
    descending.
    """
    newest = [F.col("_d").desc_nulls_last(), F.col("ingest_seq").desc()]
    return best_per_search(matches.withColumn("_d", parse_posting_date("date")), searches, newest, "ingest_seq")


def recent_per_search(matches: DataFrame, searches: DataFrame) -> DataFrame:
    """(search_id, rank, ingest_seq, date) of the newest matches of each search."""
    ranked = ranked_matches(matches, searches)
    return ranked.select("search_id", "rank", "ingest_seq", F.col("_d").alias("date"))


def keyword_matches(jobs: DataFrame, searches: DataFrame, title: str = "job_title") -> DataFrame:
    """Jobs paired with every saved search whose keyword their title contains (other conditions ignored)."""
    return _keyword_pairs(jobs, searches.select("search_id", "keyword"), title).drop("keyword")


def search_overlap(master: DataFrame, searches: DataFrame) -> DataFrame:
    """Jobs whose titles two or more saved-search keywords match."""
    pairs = keyword_matches(master.select("job_post_id", "job_title"), searches)
    return (
        pairs.groupBy("job_post_id")
        .agg(F.count(F.lit(1)).cast("long").alias("searches"))
        .where(F.col("searches") >= 2)
    )


def matches_per_search_and_type(matches: DataFrame) -> DataFrame:
    """Matching staged rows per (search, employment type)."""
    return matches.groupBy("search_id", "employment_type").agg(F.count(F.lit(1)).cast("long").alias("matches"))


def keyword_trend_by_month(master: DataFrame, searches: DataFrame) -> DataFrame:
    """Jobs per saved-search keyword and calendar month of posting."""
    d = parse_posting_date("job_date_posted")
    dated = master.select("job_title", d.alias("_d")).where(F.col("_d").isNotNull())
    pairs = keyword_matches(dated, searches)
    return (
        pairs.groupBy("search_id", F.year("_d").cast("int").alias("year"), F.month("_d").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("jobs"))
    )
