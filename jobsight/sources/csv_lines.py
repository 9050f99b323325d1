"""Records of CSV files of any size.

Most files are short, as a scraper's run finds a few hundred postings. A short file
is read whole, so its task finds the records alone. Long files are split among tasks.

A line break ends a record only outside quotes, and whether a line begins inside
quotes depends on all text before it. It is enough to know whether that text has
an odd number of quotes. So the quotes are counted per block of a long file first; the
counts are few and are summed up along each file. Every block then knows how it
begins and which number its first record has, without reading the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.sources.store import written

# One record: quoted sections (which may hold line breaks), other text, then a
# line end or the end of the file. An unclosed quote runs to the end of the file.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+(?:"|\z)|[^"\r\n]++|\r(?!\n))*+(?:\r?\n|\z)'

#: No longer file is held in one row.
WHOLE_FILE_BYTES = 4 << 20

_BLOCK = ["file_path", "block"]
_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def records_of_text(files: DataFrame, text: str | Column, *others: str | Column) -> DataFrame:
    """One row per record of each file's whole ``text``: the columns ``others``, record_no from 0, record with its line end."""
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return files.select(*others, F.posexplode(found).alias("record_no", "record")).where(F.col("record") != F.lit(""))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, record_no, record) of all CSV files under ``path``, headers as record 0.

    ``record`` keeps its line end, and only a file's last record can lack one. A
    quote that is never closed makes all text after it one record. In a long file
    that record is returned as null, as it may be too large for a row.

    Files above ``WHOLE_FILE_BYTES`` or ``spark.sql.files.maxPartitionBytes`` are
    long. How many tasks read a long file follows from that setting.
    """
    files = spark.read.format("binaryFile").options(**_FILES).load(path)
    size = F.col("_metadata.file_size")
    most = min(WHOLE_FILE_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    short = records_of_text(files.where(size <= most), F.col("content").cast("string"), F.col("_metadata.file_path").alias("file_path"))
    if files.where(size > most).isEmpty():  # answered from the list of files
        return short
    return short.unionByName(_records_of_long_files(spark, path, most))


def _records_of_long_files(spark: SparkSession, path: str, above: int) -> DataFrame:
    """``csv_records`` of the files with more than ``above`` bytes, each read by many tasks."""
    lines = spark.read.options(**_FILES, lineSep="\n").text(path).where(F.col("_metadata.file_size") > above)
    lines = lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),  # only compared within a block
        F.col("value").alias("line"),
        (F.octet_length("value") + 1).alias("bytes"),
        (F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))).alias("quotes"),
    )
    in_block = Window.partitionBy(*_BLOCK).orderBy("line_no")
    quotes_before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("inside", quotes_before % 2)

    # Lines that begin records, for a block that itself begins outside quotes (0) or inside (1).
    counted = lines.groupBy(*_BLOCK, "file_size").agg(
        F.sum("quotes").alias("quotes"), F.sum("bytes").alias("bytes"), *[F.count_if(F.col("inside") == n).alias(f"records_{n}") for n in (0, 1)]
    )
    along = Window.partitionBy("file_path").orderBy("block")
    earlier, whole = along.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("file_path")
    blocks = counted.withColumn("begins_inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    blocks = blocks.withColumn("records", F.when(F.col("begins_inside") == 0, F.col("records_0")).otherwise(F.col("records_1")))
    blocks = written(
        blocks.select(
            *_BLOCK,
            "begins_inside",
            F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before"),
            (F.sum("records").over(whole) - 1).alias("last_record"),
            (F.sum("quotes").over(whole) % 2 == 1).alias("never_closed"),
            # The reader drops line ends, and the byte order mark of three bytes at a file's start.
            (F.sum("bytes").over(whole) - F.col("file_size")).isin(1, -2).alias("cut_off"),
        )
    )
    begun = F.count_if((F.col("inside") + F.col("begins_inside")) % 2 == 0).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = lines.join(blocks, _BLOCK).withColumn("record_no", F.col("records_before") + begun - 1)

    # Without the text of a record that is never closed. A block's lines of a record are gathered before they are shuffled.
    is_last = F.col("record_no") == F.col("last_record")
    text = F.when(~(is_last & F.col("never_closed")), F.struct("block", "line_no", "line"))
    records = placed.groupBy("file_path", "record_no").agg(
        F.array_sort(F.collect_list(text)).alias("lines"),
        F.bool_or(is_last & F.col("cut_off")).alias("cut_off"),
        F.bool_or(is_last & F.col("never_closed")).alias("never_closed"),
    )
    record = F.concat(F.array_join("lines.line", "\n"), F.when(F.col("cut_off"), "").otherwise("\n"))
    return records.select("file_path", "record_no", F.when(~F.col("never_closed"), record).alias("record"))
