"""CSV snapshot files: split into records, load into staging, quarantine malformed records, export.

A snapshot file is UTF-8 CSV with a header and up to a few hundred records.
Fields may be double-quoted; inside quotes commas, CR, LF and doubled quotes
are allowed. Records end in CRLF or LF; a file cut off by a stopped scraper
ends inside its last record.

Files arrive as rows (name, write time, whole text), so a file is the unit
of parallelism: every task splits its own files into records with one JVM
regular expression, and fields are decoded by Spark's own CSV parser
(``from_csv``) with a declared all-string schema. Nothing is inferred and no
file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import null_na_tokens
from jobsight.operators.ordering import number_rows
from jobsight.schemas import NA_TOKENS, RAW_POSTING_SCHEMA, SCRAPED_COLUMNS, STAGING_SCHEMA
from jobsight.sources.csv_lines import csv_records, records_of_text

QUOTED_PATTERN = r'"(?:[^"]++|"")*+(?:"|\z)'

#: No file has more well-formed records: it is one string, below 2 GiB, and a record has at least eleven bytes.
RECORDS_PER_FILE = 1 << 28

CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def split_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per record after the header: the file's other columns, record_no, raw, well_formed.

    ``raw`` is the record's text without its line end. A record is well
    formed when it has exactly eleven fields and ends in a line break. The line
    break of a text that ends inside an open quote belongs to the text.
    """
    others = [c for c in files.columns if c != content]
    return _judge_records(records_of_text(files, content, *others))


def _judge_records(records: DataFrame) -> DataFrame:
    """``raw`` and ``well_formed`` in place of ``record``, for all records but the headers."""
    record = F.col("record")
    closed = (F.char_length(record) - F.char_length(F.replace(record, F.lit('"')))) % 2 == 0
    ended = closed & record.endswith("\n")
    raw = F.when(ended, F.regexp_replace(record, r"\r?\n\z", "")).otherwise(record)
    fields = F.size(F.split(F.regexp_replace(record, QUOTED_PATTERN, ""), ",", -1))
    return records.where("record_no > 0").withColumns({"raw": raw, "well_formed": ended & (fields == F.lit(len(SCRAPED_COLUMNS)))}).drop("record")


def decode_fields(records: DataFrame, na_values: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Add each well-formed record's eleven fields; whole-field missing-value tokens become null."""
    parsed = F.when(F.col("well_formed"), F.from_csv(F.col("raw"), RAW_POSTING_SCHEMA.simpleString(), CSV_READ_OPTIONS))
    return records.withColumn("_p", parsed).select(
        *records.columns,
        *[null_na_tokens(F.col(f"_p.{c}"), na_values).alias(c) for c in SCRAPED_COLUMNS],
    )


def stamp_from_file_name(name: Column) -> Column:
    """``data_<stamp>.csv`` -> ``<stamp>``."""
    return F.regexp_replace(F.regexp_replace(name, r"^data_", ""), r"\.csv$", "")


def quarantined_records(files: DataFrame) -> DataFrame:
    """(file_name, raw) for every record that cannot be loaded."""
    return split_records(files.select("file_name", "content")).where(~F.col("well_formed")).select("file_name", "raw")


def number_files(files: DataFrame) -> DataFrame:
    """(file_name, written_at, file_no): the files numbered from 0 in the order of loading. File names are unique."""
    numbered = number_rows(files.select("file_name", "written_at"), [F.col("written_at"), F.col("file_name")], "file_no")
    return numbered.withColumn("file_no", F.col("file_no") - 1)


def parse_snapshot_files(files: DataFrame, numbers: DataFrame, after_seq: int, loaded_at: Column | None = None) -> DataFrame:
    """All records of ``files``, each parsed once: ``well_formed``, the staging columns, and the other columns of ``numbers``.

    ``ingest_seq`` continues after ``after_seq`` and increases with
    (written_at, file_name, record position). Every file has a range of its
    own, so only files are numbered and records stay where they are parsed.
    ``raw`` is the text of a record that is not well formed, else null.
    """
    records = decode_fields(split_records(files.select("file_name", "content").join(numbers, "file_name")))
    stamp = F.current_timestamp() if loaded_at is None else loaded_at
    return records.select(
        (F.lit(after_seq).cast("long") + F.col("file_no") * F.lit(RECORDS_PER_FILE) + F.col("record_no")).alias("ingest_seq"),
        *SCRAPED_COLUMNS,
        stamp_from_file_name(F.col("file_name")).alias("snapshot_stamp"),
        stamp.cast("timestamp").alias("loaded_at"),
        "well_formed",
        F.when(~F.col("well_formed"), F.col("raw")).alias("raw"),
        *[c for c in numbers.columns if c != "file_no"],
    )


def load_snapshot_files(files: DataFrame, after_seq: int, loaded_at: Column | None = None) -> DataFrame:
    """Staging rows for the well-formed records of ``files``; ``loaded_at`` defaults to the load time."""
    records = parse_snapshot_files(files, number_files(files), after_seq, loaded_at)
    return records.where("well_formed").select(*STAGING_SCHEMA.fieldNames())


def max_ingest_seq(*tables: DataFrame) -> int:
    """The largest ingest_seq over the given staging tables (0 when all are empty)."""
    best = 0
    for t in tables:
        v = t.agg(F.max("ingest_seq")).first()[0]
        if v is not None:
            best = max(best, v)
    return best


def write_postings_csv(df: DataFrame, path: str, folder_by: str) -> None:
    """Write the eleven scraped columns as headered UTF-8 CSV, one folder per value of ``folder_by``.

    Fields are quoted only when needed, inner quotes doubled, nulls written as
    empty fields and nothing trimmed, so ``read_postings_csv`` gives the rows back.

    Rows are dealt by folder first, so a folder gets few files; Spark splits
    folders that are much larger than others among several tasks.
    """
    rows = df.select(*SCRAPED_COLUMNS, folder_by).hint("rebalance", F.col(folder_by))
    rows.write.partitionBy(folder_by).options(**CSV_WRITE_OPTIONS).csv(path)


def read_postings_csv(spark, path: str, folder_by: str | None = None, na_values: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Read headered posting CSV files of any size under ``path`` by the snapshot rules, large ones in many tasks.

    With ``folder_by``, the value of that ``name=value`` folder level is added
    as a column (``write_postings_csv`` writes snapshot stamps or search ids
    there, which need no path escaping); without it, the file name's snapshot
    stamp is.
    """
    # All that are left are well formed. Without the literal Spark would judge each of them again.
    good = _judge_records(csv_records(spark, path)).where("well_formed").withColumn("well_formed", F.lit(True))
    decoded = decode_fields(good, na_values)
    if folder_by is None:
        name = F.regexp_extract("file_path", r"([^/]+)$", 1)
        return decoded.select(*SCRAPED_COLUMNS, stamp_from_file_name(name).alias("snapshot_stamp"))
    folder = F.regexp_extract(F.col("file_path"), rf"/{folder_by}=([^/]*)/", 1)
    return decoded.select(*SCRAPED_COLUMNS, folder.alias(folder_by))
