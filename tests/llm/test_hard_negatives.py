"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from jobsight.llm.hard_negatives import WindowSearch, mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, label long, whole array<long>, row string, score long"


def _by_hand(rows, is_anchor, positives, negatives):
    width = max(len(r[2]) for r in rows)
    vectors = [np.array([*r[2], *[0] * (width - len(r[2]))]) for r in rows]
    out = []
    for a, (anchor_id, label, _) in enumerate(rows):
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-int(vectors[a] @ v), vec_id, other) for v, (vec_id, other, _) in zip(vectors, rows) if vec_id != anchor_id)
        for score, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(anchor_id, positive_id, i + 1, n[1], -score, -n[0]) for i, n in enumerate(window)]
    return sorted(out)


def test_equals_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    rows = [(i, int(draw.integers(3)), np.floor(30 * (centres[i % 12] + 0.2 * draw.normal(size=8))).astype(int).tolist()) for i in range(700)]
    rows += [(700 + i, i % 3, [50, 50]) for i in range(40)]  # ties of short vectors
    rows += [(740, 0, [0] * 8), (750, 9, [1] * 8), (760, 1, [-100] * 8), (770, 2, []), (780, 1, rows[0][2])]
    rows += [rows[3], rows[3]]  # repeated rows
    odd = [(None, 1, [1]), (800, None, [1]), (810, 1, None)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 5, 10, block_rows=25, stripe_rows=200)
    got = sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()))
    assert got == _by_hand(rows, lambda i: i % 10 == 0, 5, 10)
    assert len(got) > 1000
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_spares_products():
    """With anchors close to each other, most vectors outside the windows are never multiplied with them."""
    draw = np.random.default_rng(6)
    anchors = np.floor(1000 * draw.normal(size=(1, 16)) + 5 * draw.normal(size=(200, 16))).astype(np.int64)
    vectors = np.floor(1000 * draw.normal(size=(3000, 16))).astype(np.int64)
    order, parent, edge = spanning_tree(anchors)
    assert sorted(order) == list(range(200)) and (parent[1:] < np.arange(1, 200)).all()
    anchors = anchors[order]
    scores = anchors @ vectors.T
    low = np.sort(scores, axis=1)[:, -300][:, None]
    high = np.sort(scores, axis=1)[:, -200][:, None]
    search = WindowSearch(anchors, parent, edge, low, high, 7)
    for start in range(0, 3000, 500):
        search.add(vectors[start : start + 500], np.arange(start, start + 500), np.ones((200, 500), bool))
    anchor, _, score, _ = search.results()
    for a in range(200):
        inside = scores[a][(scores[a] >= low[a]) & (scores[a] <= high[a])]
        assert score[anchor == a].tolist() == sorted(inside, reverse=True)[:7]
    assert search.multiplied < 0.5 * scores.size
