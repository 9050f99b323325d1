"""Dense 1..N numbering of rows in a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned on the sort key and sorted inside each
partition; ``monotonically_increasing_id`` then encodes (partition, position in
partition). These places are checkpointed before anything else reads them,
because a range shuffle that runs a second time may sample other boundaries.
Per-partition row counts form a table with at most one row per shuffle
partition, so its running sum and its broadcast back are bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.sources.store import durable

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    out_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order``.

    ``order`` must be a total order on ``df`` (no two rows tie), so the result
    does not depend on partitioning or on which executor ran a task. All
    columns of ``df`` go through a checkpoint: pass the keys alone and join
    wide rows afterwards.
    """
    n = _partition_count(df, num_partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = durable(
        ordered.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def ranked(df: DataFrame, value: str, label: str, rank_col: str = "rank") -> DataFrame:
    """All rows with a gap-free rank: largest ``value`` first, ties by ``label`` ascending, null last.

    ``label`` is a grouping key, so the order is total.
    """
    order = [F.col(value).desc(), F.col(label).asc_nulls_last()]
    return number_rows(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k(df: DataFrame, value: str, label: str, k: int = 20, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest rows by ``value``, ties by ``label`` ascending with null last, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
    keeps its own top k and only those reach the final merge.
    """
    order = [F.col(value).desc(), F.col(label).asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def lag_within_key(
    df: DataFrame, key: str, order: str, value: str, out_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out_col``: ``value`` of the previous row of the same ``key`` in ``order`` (null for a key's first row).

    A window partitioned by ``key`` would sort a dominant key in one task.
    Here rows are range-partitioned on (key, order), so a dominant key spans
    many partitions; the lag is taken inside each (partition, key) slice and
    each slice's first row takes the last row of the previous non-empty
    partition when that row has the same key. The carried rows form a table
    with one row per partition. ``order`` must be unique within a key.
    """
    n = _partition_count(df, num_partitions)
    ranged = durable(df.repartitionByRange(n, F.col(key), F.col(order)).withColumn("_pid", F.spark_partition_id()))
    slice_w = Window.partitionBy("_pid", key).orderBy(order)
    local = ranged.withColumn(out_col, F.lag(value).over(slice_w)).withColumn("_first", F.row_number().over(slice_w) == 1)
    lasts = ranged.groupBy("_pid").agg(
        F.max_by(F.struct(F.col(key).alias("_ck"), F.col(value).alias("_cv")), F.struct(key, order)).alias("_last")
    )
    carry = lasts.select(
        F.lead("_pid").over(Window.orderBy("_pid")).alias("_pid"), "_last._ck", "_last._cv"
    ).where(F.col("_pid").isNotNull())
    joined = local.join(F.broadcast(carry), "_pid", "left")
    fixed = F.when(F.col("_first") & (F.col(key) == F.col("_ck")), F.col("_cv")).otherwise(F.col(out_col))
    return joined.withColumn(out_col, fixed).drop("_pid", "_first", "_ck", "_cv")
