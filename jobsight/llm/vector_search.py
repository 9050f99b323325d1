"""Exact search for the largest inner products, by vector length and direction.

Candidates are dealt into stripes and queries into blocks; every block meets
every stripe once, in a task whose size does not depend on the table. There the
stripe's vectors are sorted by length and taken in buckets, longest first. The
k-th best product so far, divided by the query's length and the bucket's
longest vector, is the least cosine a vector of this bucket needs. It decides
how the bucket is pruned for each query:

* above 1, this bucket and all later ones are skipped;
* when high, only vectors whose coordinate along the query's largest one lies
  in the range that such a cosine allows are multiplied;
* when low, the vectors long enough to reach the k-th product are.

Every product that counts is computed in whole numbers, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.sources.store import durable

_EXACT = float(1 << 53)  # whole numbers below this are exact in double precision


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    rows = vectors.to_pylist()
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Inner products; in double precision where that is exact, since it is much faster."""
    if bound < _EXACT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _best(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query among (query, score, id), ties to the smaller id, sorted."""
    query, score, ids = found
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], score[place < k], ids[place < k]


def search_stripe(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, bucket: int = 1024, high: float = 0.6
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, score, id) of each query's k largest products with ``vectors``, itself left out."""
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
    vectors, ids = vectors[order], ids[order]
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    query_lengths = np.linalg.norm(queries.astype(float), axis=1)
    directions = queries / np.maximum(query_lengths, 1e-300)[:, None]
    focus = np.abs(directions).argmax(axis=1)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    least = np.full(len(queries), -np.inf)  # the k-th best product so far
    for start in range(0, len(vectors), bucket):
        part, part_ids, part_lengths = (x[start : start + bucket] for x in (vectors, ids, lengths))
        reach = query_lengths * part_lengths[0] * (1 + 1e-9)
        cosine = np.where(reach > 0, least / np.maximum(reach, 1e-300), np.where(least > 0, np.inf, -np.inf))
        if (cosine > 1).all():
            break
        new = [found]
        for i in np.flatnonzero((cosine >= high) & (cosine <= 1)):
            # A unit vector whose cosine with the direction is at least c lies this close to c times its coordinate.
            along, c = directions[i, focus[i]], cosine[i]
            slack = np.sqrt((1 - c * c) * max(0.0, 1 - along * along)) + 1e-9
            coordinate = part[:, focus[i]] / np.maximum(part_lengths, 1e-300)
            low = c * along - slack if along > 0 else -1.0
            up = c * along + slack if along < 0 else 1.0
            near = np.flatnonzero((coordinate >= low) & (coordinate <= up))
            scores = _products(queries[i : i + 1], part[near], reach[i])[0]
            keep = (scores >= least[i]) & (part_ids[near] != query_ids[i])
            new.append((np.full(keep.sum(), i), scores[keep], part_ids[near][keep]))
        wide = np.flatnonzero(cosine < high)
        if len(wide):
            shortest = (least[wide] / np.maximum(query_lengths[wide], 1e-300)).min()
            long_enough = np.searchsorted(-part_lengths, -shortest * (1 - 1e-9), side="right") if shortest > 0 else len(part)
            scores = _products(queries[wide], part[:long_enough], reach[wide].max())
            other = part_ids[None, :long_enough] != query_ids[wide][:, None]
            scores = np.where(other, scores, np.iinfo(np.int64).min)
            floor = least[wide]
            if scores.shape[1] > k:
                floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero((scores >= floor[:, None]) & other)
            new.append((wide[row], scores[row, column], part_ids[column]))
        found = _best(tuple(np.concatenate(x) for x in zip(*new)), k)
        count = np.bincount(found[0], minlength=len(queries))
        full = np.flatnonzero(count >= k)
        least[full] = found[1][np.cumsum(count)[full] - 1]
    return found


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, stripe_rows: int = 16_384, block_rows: int = 2_048
) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the largest inner product, as (query_id, rank, vec_id, score).

    Both tables have vec_id and ``whole``, an array of whole numbers. A query
    is not compared with rows of its own vec_id. Ties go to the smaller vec_id;
    a query with fewer than ``k`` partners gets them all. Null vectors take no
    part, and shorter ones count as ending in zeros. Products must fit 64 bits.
    """
    vectors = durable(vectors.select(F.col("vec_id").cast("long"), "whole").where("vec_id is not null and whole is not null"))
    queries = durable(queries.select(F.col("vec_id").cast("long"), "whole").where("vec_id is not null and whole is not null"))
    stripes = 1 + vectors.count() // stripe_rows
    blocks = 1 + queries.count() // block_rows
    number = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = queries.withColumn("block", number(blocks, 1)).withColumn("stripe", every(stripes))
    right = vectors.withColumn("stripe", number(stripes, 2)).withColumn("block", every(blocks))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not there.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        width = max(max(map(len, t.column("whole").to_pylist())) for t in (asked, there))
        query_ids, ids = (t.column("vec_id").to_numpy() for t in (asked, there))
        found = search_stripe(_matrix(asked.column("whole"), width), query_ids, _matrix(there.column("whole"), width), ids, k)
        return pa.table([query_ids[found[0]], found[2], found[1]], names=names)

    key = ["block", "stripe"]
    scored = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
