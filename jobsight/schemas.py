"""Declared schemas and fixed value lists shared by every job.

Nothing in the library infers a schema: raw CSV, staging and every derived
table have a declared ``StructType`` here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields a scraped posting carries, in the order of the CSV header.
SCRAPED_COLUMNS = (
    "job_id",
    "title",
    "company",
    "location",
    "date",
    "link",
    "description",
    "employment_type",
    "seniority_level",
    "place",
    "job_function",
)

# The fields whose change makes a new version of a posting (everything a
# sighting says about the job except its id, link and description).
TRACKED_COLUMNS = (
    "title",
    "company",
    "location",
    "date",
    "employment_type",
    "seniority_level",
    "place",
    "job_function",
)

# Texts that mean "missing" when they make up a whole CSV field: the default
# missing-value markers of the pandas CSV reader the scraper's loader used.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder seniority levels the job board emits when a level is unknown.
LEVEL_SENTINELS = ("not_set", "n/a", "N/A", "userid_not_set", " ")

# Fill value for missing type, level and function in the job master.
OTHERS = "Others"

# A job whose posting is this many days old or older is inactive.
MAX_ACTIVE_AGE_DAYS = 90

RAW_POSTING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SCRAPED_COLUMNS])

STAGING_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in SCRAPED_COLUMNS]
    + [
        T.StructField("snapshot_stamp", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

SNAPSHOT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("written_at", T.TimestampType(), False),
        T.StructField("content", T.StringType(), False),
    ]
)

SEARCH_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType(), False),
        T.StructField("keyword", T.StringType(), False),
        T.StructField("location", T.StringType(), True),
        T.StructField("job_types", T.ArrayType(T.StringType()), False),
        T.StructField("within_days", T.IntegerType(), True),
        T.StructField("max_results", T.IntegerType(), False),
        T.StructField("company_names", T.ArrayType(T.StringType()), True),
        T.StructField("levels", T.ArrayType(T.StringType()), True),
    ]
)

JOB_MASTER_COLUMNS = (
    "job_id",
    "job_post_id",
    "job_cmp_name",
    "job_title",
    "job_country",
    "job_place",
    "job_seniority_level",
    "job_function",
    "job_apply_link",
    "job_date_posted",
    "job_type",
    "current_date",
    "job_total_days",
    "job_active_flag",
)

JOB_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("job_post_id", T.StringType()),
        T.StructField("job_cmp_name", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("job_country", T.StringType()),
        T.StructField("job_place", T.StringType()),
        T.StructField("job_seniority_level", T.StringType()),
        T.StructField("job_function", T.StringType()),
        T.StructField("job_apply_link", T.StringType()),
        T.StructField("job_date_posted", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("current_date", T.DateType()),
        T.StructField("job_total_days", T.IntegerType()),
        T.StructField("job_active_flag", T.StringType()),
    ]
)

COMPANY_ATTRIBUTE_COLUMNS = (
    "cmp_ceo_name",
    "cmp_head_office",
    "cmp_current_openings",
    "cmp_date_created",
    "cmp_user_created",
)

COMPANY_MASTER_SCHEMA = T.StructType(
    [T.StructField("cmp_id", T.LongType()), T.StructField("cmp_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in COMPANY_ATTRIBUTE_COLUMNS]
)

# Staging column -> job master column, for the columns copied unchanged.
MASTER_RENAMES = (
    ("job_id", "job_post_id"),
    ("company", "job_cmp_name"),
    ("title", "job_title"),
    ("location", "job_country"),
    ("place", "job_place"),
    ("link", "job_apply_link"),
    ("date", "job_date_posted"),
)
