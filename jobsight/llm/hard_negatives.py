"""Hard negatives: for an anchor and each of its positives, the best of other labels that are clearly less alike.

Anchors are dealt into blocks and joined there into a minimum spanning tree by
distance. If two anchors lie e apart, their scores with a vector of length n
differ by at most e * n. So the scores of a parent bound those of its children,
and only vectors whose bounds overlap a child's window of wanted scores are
multiplied with it. The tree's root is multiplied with all.

Every block meets every stripe of the vectors once, in a task whose size does
not depend on the table. The search runs twice: first for the positives, whose
scores then set the windows for the negatives. Scores are whole numbers, so the
results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.sources.store import durable

_TREE_SCHEMA = "block int, place int, parent int, edge double, row long, vec_id long, label long, whole array<long>"
_FOUND_SCHEMA = "row long, slot int, found_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.array(lists.value_lengths(), np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(vectors: pa.ChunkedArray) -> int:
    return max(np.array(vectors.combine_chunks().value_lengths(), np.int64), default=0)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: the points in an order with parents first, each one's parent by place there, and its distance."""
    points = points.astype(float)
    order, parent, edge = np.zeros(len(points), np.int64), np.full(len(points), -1), np.zeros(len(points))
    nearest, distance = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    outside = np.ones(len(points), bool)
    newest = 0
    for place in range(len(points)):
        if place:
            newest = int(np.where(outside, distance, np.inf).argmin())
            parent[place], edge[place] = nearest[newest], distance[newest]
        order[place], outside[newest] = newest, False
        apart = np.linalg.norm(points - points[newest], axis=1)
        closer = apart < distance
        nearest[closer], distance[closer] = place, apart[closer]
    return order, parent, edge


def _levels(parent: np.ndarray) -> list[np.ndarray]:
    """Places by depth in the tree."""
    depth = np.zeros(len(parent), np.int64)
    for place in range(1, len(parent)):
        depth[place] = depth[parent[place]] + 1
    return [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


class WindowSearch:
    """Collects, for each anchor and window, the ``k`` largest scores that lie in the window.

    ``low`` and ``high`` have a row per anchor and a column per window; an
    empty window has a low end above its high end.
    """

    def __init__(self, anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.anchors, self.parent, self.edge, self.k = anchors.astype(float), parent, edge, k
        self.levels = _levels(parent)
        self.least, self.high = low.astype(float), high.astype(float)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))
        self.multiplied = 0

    def _scores(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all anchors with these vectors, and which of them were worked out; the rest lie outside all windows."""
        anchors, vectors = self.anchors, vectors.astype(float)
        lengths = np.linalg.norm(vectors, axis=1)
        scores = np.zeros((len(anchors), len(vectors)), np.int64)
        known = np.zeros(scores.shape, bool)
        low, up = np.zeros(scores.shape), np.zeros(scores.shape)
        open_windows = self.least <= self.high
        floor = np.where(open_windows, self.least, np.inf).min(axis=1)
        ceiling = np.where(open_windows, self.high, -np.inf).max(axis=1)
        for depth, level in enumerate(self.levels):
            if depth:
                reach = self.edge[level][:, None] * lengths * (1 + 1e-9) + 1e-3
                low[level], up[level] = low[self.parent[level]] - reach, up[self.parent[level]] + reach
                wanted = (up[level] >= floor[level][:, None]) & (low[level] <= ceiling[level][:, None])
            else:
                wanted = np.ones((len(level), len(vectors)), bool)
            # Where many vectors overlap, one matrix product is faster than picking them out.
            many = wanted.mean(axis=1) > 0.1
            whole = level[many]
            scores[whole], known[whole] = anchors[whole] @ vectors.T, True
            low[whole] = up[whole] = scores[whole]
            row, column = np.nonzero(wanted & ~many[:, None])
            row = level[row]
            scores[row, column] = np.einsum("ij,ij->i", anchors[row], vectors[column])
            known[row, column] = True
            low[row, column] = up[row, column] = scores[row, column]
        self.multiplied += int(known.sum())
        known &= (scores >= floor[:, None]) & (scores <= ceiling[:, None])
        return scores, known

    def add(self, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Search vectors; ``allowed`` says, by anchor and vector, which pairs count."""
        scores, known = self._scores(vectors)
        anchor, column = np.nonzero(known & allowed)
        score, found_id = scores[anchor, column], ids[column]
        new = [self.found]
        windows = self.least.shape[1]
        for slot in range(windows):
            inside = (score >= self.least[anchor, slot]) & (score <= self.high[anchor, slot])
            new.append((anchor[inside] * windows + slot, score[inside], found_id[inside]))
        key, score, found_id = (np.concatenate(x) for x in zip(*new))
        order = np.lexsort((found_id, -score, key))
        key, score, found_id = key[order], score[order], found_id[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        self.found = tuple(x[place < self.k] for x in (key, score, found_id))
        last = place == self.k - 1
        self.least.ravel()[key[last]] = score[last]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, window, score, id) of all that was found."""
        key, score, found_id = self.found
        return *np.divmod(key, self.least.shape[1]), score, found_id


def _number(column: str, parts: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(parts)).cast("int")


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _plant(anchors: DataFrame, blocks: int) -> DataFrame:
    """Anchors in blocks, each with its place, its parent's place and their distance in the block's tree."""

    def plant(table: pa.Table) -> pa.Table:
        order, parent, edge = spanning_tree(_matrix(table.column("whole"), _width(table.column("whole"))))
        table = table.take(pa.array(order))
        places = {"place": pa.array(np.arange(len(order)), pa.int32()), "parent": pa.array(parent, pa.int32()), "edge": pa.array(edge)}
        columns = {name: table.column(name) for name in table.column_names} | places
        return pa.table({name.split()[0]: columns[name.split()[0]] for name in _TREE_SCHEMA.split(", ")})

    return anchors.withColumn("block", _number("row", blocks, 1)).groupBy("block").applyInArrow(plant, _TREE_SCHEMA)


def _search(planted: DataFrame, vectors: DataFrame, blocks: int, stripes: int, same_label: bool, k: int, chunk: int = 1024) -> DataFrame:
    """The ``k`` best vectors of every anchor's ``windows`` (low, high), from vectors of its own label or of others."""

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        names = [f.split()[0] for f in _FOUND_SCHEMA.split(", ")]
        if not asked.num_rows or not there.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names=names)
        asked = asked.sort_by("place")
        width = max(_width(t.column("whole")) for t in (asked, there))
        windows = [[(w["low"], w["high"]) for w in row] for row in asked.column("windows").to_pylist()]
        bounds = np.full((len(windows), max(map(len, windows)), 2), (np.inf, -np.inf))
        for i, row in enumerate(windows):
            bounds[i, : len(row)] = row
        parent, edge = (asked.column(c).to_numpy() for c in ("parent", "edge"))
        found = WindowSearch(_matrix(asked.column("whole"), width), parent, edge, bounds[:, :, 0], bounds[:, :, 1], k)
        anchor_ids, anchor_labels = (asked.column(c).to_numpy()[:, None] for c in ("vec_id", "label"))
        for start in range(0, there.num_rows, chunk):
            part = there.slice(start, chunk)
            ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
            found.add(_matrix(part.column("whole"), width), ids, (anchor_ids != ids) & ((anchor_labels == labels) == same_label))
        anchor, slot, score, found_id = found.results()
        return pa.table([asked.column("row").to_numpy()[anchor], pa.array(slot, pa.int32()), found_id, score], names=names)

    left = planted.withColumn("stripe", _every(stripes))
    right = vectors.withColumn("stripe", _number("row", stripes, 2)).withColumn("block", _every(blocks))
    scored = left.groupBy("block", "stripe").cogroup(right.groupBy("block", "stripe")).applyInArrow(search, _FOUND_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("row", "slot").orderBy(F.desc("score"), "found_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    block_rows: int = 2_048,
    stripe_rows: int = 16_384,
) -> DataFrame:
    """The best negatives for each anchor and each of its positives, by inner product.

    ``vectors`` has vec_id, label and ``whole``, an array of whole numbers;
    ``is_anchor`` is a condition on vec_id and label. An anchor's positives are
    its ``positives`` best rows of its own label. A negative has another label
    and a score from ``least_percent`` to ``most_percent`` of the positive's.
    Ties go to the smaller vec_id; where fewer rows qualify, all are returned.

    Rows with a null vec_id, label or vector take no part. Shorter vectors
    count as ending in zeros. A row is never compared with rows of its own
    vec_id; apart from that, repeated rows are rows of their own, and a repeated
    anchor is answered each time. Products of lengths must stay below 2**53,
    where whole numbers are exact in double precision. Other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "whole").dropna()
    rows = durable(rows.withColumn("row", F.monotonically_increasing_id()))
    anchors = rows.where(is_anchor)
    stripes, blocks = 1 + rows.count() // stripe_rows, 1 + anchors.count() // block_rows
    planted = durable(_plant(anchors, blocks))

    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = _search(planted.withColumn("windows", everything), rows, blocks, stripes, True, positives)
    found = F.struct("rank", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    chosen = durable(best.groupBy("row").agg(F.array_sort(F.collect_list(found)).alias("chosen")))

    # 100 * score must lie between these multiples of the positive's score.
    window = lambda p: F.struct(
        F.ceil(F.lit(least_percent) * p.positive_score / F.lit(100)).cast("double").alias("low"),
        F.floor(F.lit(most_percent) * p.positive_score / F.lit(100)).cast("double").alias("high"),
    )
    windowed = planted.join(chosen, "row").withColumn("windows", F.transform("chosen", window)).drop("chosen")
    mined = _search(windowed, rows, blocks, stripes, False, negatives)
    named = mined.join(chosen, "row").join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    positive = F.get("chosen", F.col("slot"))
    return named.select(
        "anchor_id",
        positive.positive_id.alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        positive.positive_score.alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
