"""Exact token totals for every context limit, from one histogram of document lengths.

Documents are counted by encoded length. With n(l) documents of length l, all
questions about a context limit L follow from running sums over the histogram:
how many documents fit, how many tokens remain when longer documents are cut
at L, and which L covers a given share of the documents.

The histogram has one row per distinct length. Its running sums are taken in
bands of lengths, so no task holds more than one band and no more than the
totals of the bands meet in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.llm.text import pieces
from jobsight.llm.tokens import TextEncoder, broadcast_tokenizer
from jobsight.sources.store import durable

_BAND = 256


def length_histogram(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(tokens, documents): how many documents of ``docs`` encode to each number of tokens.

    A null or empty text has 0 tokens. Repeated rows count each time. Only the
    column text is read. Every task adds up its own documents before the shuffle.
    The histogram is checkpointed, so that its readers do not encode the texts again.
    """
    files = broadcast_tokenizer(docs.sparkSession, tokenizer_dir)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = None, Counter()
        for batch in pieces(batches, "text"):
            encoder = encoder or TextEncoder(*files.value)
            lengths.update(len(encoder.encode(t)) for t in batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(lengths), pa.int64()), pa.array(list(lengths.values()), pa.int64())], names=["tokens", "documents"]
        )

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "tokens long, documents long")
    return durable(counted.groupBy("tokens").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for the context limit at each length that occurs.

    Per ``tokens``: ``documents`` of just that length; ``fitting_documents``
    and ``fitting_share`` of at most that length; ``longer_documents``;
    ``kept_tokens`` when every document is cut at that length; and
    ``lost_tokens``, the rest. For a limit L between two rows, take the lower
    row's kept_tokens plus its longer_documents times the difference.
    """
    rows = histogram.withColumn("band", F.floor(F.col("tokens") / _BAND))
    rows = rows.withColumn("total", F.col("tokens") * F.col("documents"))
    bands = rows.groupBy("band").agg(F.sum("documents").alias("band_documents"), F.sum("total").alias("band_total"))
    before = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = bands.select(
        "band",
        F.coalesce(F.sum("band_documents").over(before), F.lit(0)).alias("documents_below"),
        F.coalesce(F.sum("band_total").over(before), F.lit(0)).alias("tokens_below"),
        F.sum("band_documents").over(whole).alias("all_documents"),
        F.sum("band_total").over(whole).alias("all_tokens"),
    )
    within = Window.partitionBy("band").orderBy("tokens").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.col("documents_below") + F.col("documents_here")
    kept = F.col("tokens_below") + F.col("tokens_here") + F.col("tokens") * F.col("longer_documents")
    return (
        rows.withColumn("documents_here", F.sum("documents").over(within))
        .withColumn("tokens_here", F.sum("total").over(within))
        .join(bands, "band")
        .withColumn("fitting_documents", fitting)
        .withColumn("longer_documents", F.col("all_documents") - F.col("fitting_documents"))
        .withColumn("kept_tokens", kept)
        .select(
            "tokens",
            "documents",
            "fitting_documents",
            (F.col("fitting_documents") / F.col("all_documents")).alias("fitting_share"),
            "longer_documents",
            "kept_tokens",
            (F.col("all_tokens") - F.col("kept_tokens")).alias("lost_tokens"),
        )
    )
