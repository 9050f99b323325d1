"""Dealing documents to shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go
to the shard that has least so far, which a heap finds.

The heap runs on the driver over a number of items that depends on the number
of shards alone. A group that holds at least 1/200 of a shard's fair share is
an item of its own; there can't be more than 200 per shard. All smaller groups
are hashed into 200 bundles per shard, and a bundle is an item. The documents
themselves never leave the executors.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.sources.store import durable

_ITEMS_PER_SHARD = 200
_ROWS_PER_BLOCK = 500


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: largest first, each to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        chosen[item] = shard
        heapq.heapreplace(heap, (load + sizes[item], shard))
    return chosen


def shard_documents(docs: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """The shard of every row of ``docs`` (doc_id, text) and its slot there.

    A document's size is its text's UTF-8 bytes plus ``row_bytes``. Shards get
    nearly equal total sizes, unless one text's copies alone exceed a fair
    share. Slots count a shard's documents from 0 without gaps.

    Null texts have no bytes and stay together with empty ones. Repeated rows
    and null ids get slots of their own. An empty table gives no rows. Only
    doc_id and text are read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = durable(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
        )
    )
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * (shards * _ITEMS_PER_SHARD) >= F.lit(total)
    bundle = F.pmod(F.xxhash64("digest"), F.lit(shards * _ITEMS_PER_SHARD))
    items = (
        groups.select(F.when(large, F.col("digest")).alias("own"), F.when(~large, bundle).alias("bundle"), "size", "documents")
        .groupBy("own", "bundle")
        .agg(F.sum("size").alias("size"), F.sum("documents").alias("documents"))
        .orderBy("own", "bundle")
        .collect()
    )
    chosen = schedule([r["size"] for r in items], shards)
    held = [0] * shards
    for item, shard in zip(items, chosen):
        held[shard] += item["documents"]

    spark = docs.sparkSession
    own = [(r["own"], shard) for r, shard in zip(items, chosen) if r["own"] is not None]
    bundled = [(r["bundle"], shard) for r, shard in zip(items, chosen) if r["own"] is None]
    placed = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(spark.createDataFrame(own, "digest binary, own_shard int")), "digest", "left")
        .join(F.broadcast(spark.createDataFrame(bundled, "bundle long, bundle_shard int")), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
    )
    return _number_slots(placed, held).select("doc_id", "size", "text_crc32", "shard", "slot")


def _number_slots(placed: DataFrame, held: list[int]) -> DataFrame:
    """Add ``slot``. Shards are numbered in blocks of a few hundred documents, so a large shard is no large task."""
    blocks = F.array(*[F.lit(1 + documents // _ROWS_PER_BLOCK) for documents in held])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.element_at(blocks, F.col("shard") + 1)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "block").agg(F.count("*").alias("documents"))
    first = first.select("shard", "block", F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("slot", F.row_number().over(within))
    return numbered.join(first, ["shard", "block"]).withColumn("slot", F.col("first_slot") + F.col("slot") - 1)


def describe_shards(sharded: DataFrame) -> DataFrame:
    """Shard rows with the law they follow: totals of bytes are nearly equal."""
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
