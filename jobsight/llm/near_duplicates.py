"""Classes of near-duplicate documents by ProbMinHash, banding and verification.

A text is the set of its five-word shingles. They all have one weight, however
often they occur: similarity is that of the sets, and a line that one of two
texts repeats must not hide what they share. Every shingle sends points into the
registers of a sketch, as a Poisson process whose rate is its weight, and a
register keeps the earliest. A shingle stops as soon as its next point is later
than all registers, so a long text costs little more than one point per shingle.
Two sketches agree in a register with the Jaccard similarity of their texts.

Sketches are cut into bands; texts that agree in a whole band share a bucket.
Its texts are first compared with one of them, the one with most company over all
its buckets: the centre of a group of copies has more company than the copies,
and is chosen in all their buckets. Every such pair is verified on the exact
shingle sets, and verified pairs are joined into groups.

That settles a bucket unless its other texts are still in several groups, as
those of many documents with one template are. Then all its texts of different
groups are compared too, block by block, so that a large bucket is spread over
many tasks. No pairs are made of texts that are in one group already.

Copies that differ at most in case, punctuation and spacing are one text from
the start, so a text repeated a million times is sketched into one bucket row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import fold_words, pieces
from jobsight.operators.components import connected_components
from jobsight.sources.store import durable

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_ID_BITS = np.uint64(48)
#: Texts are sketched in pieces of this size; a task needs about 50 times as much memory.
_PIECE_BYTES = 2 << 20
#: Shingle sets of a bucket are compared in blocks of about this size, two at a time.
_BLOCK_BYTES = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def shingles(folded: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 48-bit shingle hash) of the distinct shingles of folded, non-empty texts.

    A text of fewer words is one shingle. Hashes are differences of prefix
    sums of a polynomial over all bytes, so a shingle costs the same at any length.
    """
    data = np.frombuffer(b" ".join(folded) + b" ", np.uint8)
    powers, inverses = (_powers(base, len(data)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * powers)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = np.array([t.count(b" ") + 1 for t in folded])
    first = np.concatenate([[0], np.cumsum(words)[:-1]])
    n_shingles = np.maximum(words - width + 1, 1)
    text = np.repeat(np.arange(len(folded)), n_shingles)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + first[text]
    stop = start + np.minimum(words, width)[text] - 1
    value = _mix((prefix[ends[stop]] - prefix[starts[start]]) * inverses[starts[start]])
    keyed = np.unique(text.astype(np.uint64) << _ID_BITS | value >> (np.uint64(64) - _ID_BITS))
    return (keyed >> _ID_BITS).astype(np.int64), keyed & np.uint64((1 << 48) - 1)


def sketch(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash: texts by registers, each holding the shingle whose point came first."""
    earliest = np.full(n_texts * registers, np.inf)
    owner = np.zeros(n_texts * registers, np.uint64)
    time, step = np.zeros(len(text)), 0
    while len(text):
        step += 1
        drawn = _mix(shingle + np.uint64(step * _BASE % (1 << 64)))
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        register = text * registers + (_mix(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        first = earliest[register] == time
        owner[register[first]] = shingle[first]
        if step <= 4 or step % 16 == 0:
            going = time < earliest.reshape(n_texts, registers).max(axis=1)[text]
            text, shingle, weight, time = text[going], shingle[going], weight[going], time[going]
    return owner.reshape(n_texts, registers)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Texts by bands: one number for each band's registers."""
    parts = sketches.reshape(len(sketches), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        key = _mix(key * np.uint64(_BASE) + parts[:, :, i])
    return key.view(np.int64)


def text_key(text: bytes | None, folded: bytes) -> bytes | None:
    """Equal for texts with the same words; for texts without words, equal for equal texts; None for null."""
    return None if text is None else blake2b(folded or b"\0" + text, digest_size=16).digest()


def _sketch_texts(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, node, bands): each document with its text's key and band keys; texts without words have no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE_BYTES):
            texts = batch.column("text").to_pylist()
            folded = [fold_words(t or b"") for t in texts]
            worded = [t for t in folded if t]
            keys = np.zeros((0, bands), np.int64)
            if worded:
                text, shingle = shingles(worded, width)
                keys = band_keys(sketch(text, shingle, np.ones(len(text)), len(worded), bands * rows), bands)
            ends = np.concatenate([[0], np.cumsum([bands * bool(t) for t in folded])])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))
            nodes = pa.array([text_key(t, f) for t, f in zip(texts, folded)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), nodes, lists], names=["doc_id", "node", "bands"])

    return docs.mapInArrow(run, "doc_id long, node binary, bands array<long>")


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of documents with a column node; rows whose text is another than node's are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE_BYTES):
            rows = []
            for text, node in zip(batch.column("text").to_pylist(), batch.column("node").to_pylist()):
                folded = fold_words(text or b"")
                if text_key(text, folded) == node:
                    rows.append((node, (shingles([folded], width)[1] & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes()))
            nodes, sets = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return docs.mapInArrow(run, "node binary, shingles binary").dropDuplicates(["node"])


def _verify(pairs: DataFrame, least: float) -> DataFrame:
    """Those of (node, centre, shingles, centre_shingles) whose sets have at least that Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("shingles").to_pylist(), batch.column("centre_shingles").to_pylist()):
                a, b = np.frombuffer(one, "<u4"), np.frombuffer(other, "<u4")
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= least * (len(both) - shared))
            yield batch.select(["node", "centre"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("node", "centre", "shingles", "centre_shingles").mapInArrow(run, "node binary, centre binary")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def linking_pairs(sets: list[np.ndarray], group: np.ndarray, side: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of sets with at least that Jaccard similarity that join all groups which any such pair joins.

    If there are two sides, only sets of different sides are compared. Two sets
    that similar share one of their rarest elements, more exactly one of the
    first n - least * n + 1 of each, so only such pairs are counted out.
    """
    size = np.array([len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner = np.repeat(np.arange(len(sets)), size)
    element = rank[element]
    element = element[np.lexsort((element, owner))]
    start = np.cumsum(size) - size
    prefix = size - np.ceil(least * size - 1e-9).astype(np.int64) + 1
    prefix = np.minimum(prefix, size)
    first = _ranges(start, prefix)
    by_element = np.argsort(element[first], kind="stable")
    holder = owner[first][by_element]
    held = np.bincount(element[first], minlength=len(counts))
    held_from = np.cumsum(held) - held

    group, across, found = group.copy(), len(np.unique(side)) > 1, []
    inside = np.zeros(len(counts), bool)
    for one in np.flatnonzero(side == side.min()):
        rarest = element[start[one] : start[one] + prefix[one]]
        near = np.zeros(len(sets), bool)
        near[holder[_ranges(held_from[rarest], held[rarest])]] = True
        near &= (group != group[one]) & (np.minimum(size, size[one]) >= least * np.maximum(size, size[one]) - 1e-9)
        near &= side != side[one] if across else np.arange(len(sets)) > one
        others = np.flatnonzero(near)
        if not len(others):
            continue
        own = element[start[one] : start[one] + size[one]]
        inside[own] = True
        shared = np.add.reduceat(inside[element[_ranges(start[others], size[others])]].astype(np.int64), np.cumsum(size[others]) - size[others])
        inside[own] = False
        for other in others[shared >= least * (size[one] + size[others] - shared)]:
            if group[other] != group[one]:
                found.append((int(one), int(other)))
                group[group == group[other]] = group[one]
    return found


def _links_between_groups(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(one, other): groups to be joined, as texts of them in one bucket are similar; members are (band, node, group).

    A group that fills a block has blocks of its own, which are not compared
    with each other; all smaller groups of a bucket share blocks.
    """
    # Similar texts share several buckets, often with the same texts in them.
    alike = ["texts", "low", "high", "mixed"]
    buckets = members.groupBy("band").agg(
        F.min("group").alias("first"), F.max("group").alias("last"),
        F.count("*").alias("texts"), F.min("node").alias("low"), F.max("node").alias("high"), F.bit_xor(F.xxhash64("node")).alias("mixed"),
    )
    open_buckets = buckets.where("first <> last").groupBy(alike).agg(F.min("band").alias("band")).select("band")
    sizes = sets.select("node", F.length("shingles").alias("bytes"))
    members = durable(members.join(open_buckets, "band").join(sizes, "node"))

    groups = members.groupBy("band", "group").agg(F.sum("bytes").alias("bytes"))
    groups = groups.withColumn("own", F.when(F.col("bytes") > _BLOCK_BYTES, F.col("group")).otherwise(F.lit(b"")))
    parts = groups.groupBy("band", "own").agg(F.ceil(F.sum("bytes") / F.lit(_BLOCK_BYTES)).cast("int").alias("parts"))
    placed = members.join(groups.drop("bytes").join(parts, ["band", "own"]), ["band", "group"])
    placed = placed.select("band", F.struct("own", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")).alias("block"), "node", "group")

    blocks = parts.select("band", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select("band", F.struct("own", "part").alias("block"))
    meetings = blocks.withColumnRenamed("block", "left").join(blocks.withColumnRenamed("block", "right"), "band")
    meetings = meetings.where("left <= right and (left.own <> right.own or left.own = X'')")
    meetings = meetings.select("band", "left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    rows = meetings.join(placed, ["band", "block"]).join(sets, "node")
    rows = rows.select("band", "left", "right", (F.col("block") == F.col("left")).alias("is_left"), "group", "shingles")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names = table.column("group").to_pylist()
        number = {name: i for i, name in enumerate(dict.fromkeys(names))}
        sets = [np.frombuffer(s, "<u4") for s in table.column("shingles").to_pylist()]
        found = linking_pairs(sets, np.array([number[n] for n in names]), np.array(table.column("is_left").to_pylist()), least)
        ends = [pa.array([names[pair[i]] for pair in found], pa.binary()) for i in (0, 1)]
        return pa.Table.from_arrays(ends, names=["one", "other"])

    return rows.groupBy("band", "left", "right").applyInArrow(link, "one binary, other binary")


def near_duplicate_classes(
    docs: DataFrame, least_similarity: float = 0.8, width: int = 5, bands: int = 25, rows: int = 5
) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (doc_id, text); class_id is the class's smallest doc_id.

    Texts whose shingle sets have a Jaccard similarity of at least
    ``least_similarity`` are linked, and linked texts form a class. With 25
    bands of 5 registers, two texts at 0.8 share a bucket in 99.99 of 100 cases.

    Texts without words are duplicates only of equal texts; a null text is
    alone. Repeated rows are copies of each other. A class's rows without
    doc_id get its class_id all the same; it is null if no row has one, and such
    a class is made of copies only. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sketched = durable(_sketch_texts(docs, width, bands, rows))
    texts = sketched.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    texts = durable(texts)

    buckets = texts.where("first_id is not null").select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("company")).where("company > 1")
    members = durable(buckets.join(shared, "band"))
    company = members.groupBy("node").agg(F.sum("company").alias("company"))
    ranked = members.select("band", "node").join(company, "node")
    centres = ranked.groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("centre"))
    others = durable(members.select("band", "node").join(centres, "band").where("node <> centre"))
    pairs = durable(others.select("node", "centre").distinct())

    wanted = pairs.select("node").union(pairs.select("centre")).distinct().join(texts.select("node", "first_id"), "node")
    wanted = wanted.select("node", F.col("first_id").alias("doc_id"))
    sets = durable(_shingle_sets(docs.join(wanted, "doc_id").select("text", "node"), width))
    centre_sets = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles"))
    links = _verify(pairs.join(sets, "node").join(centre_sets, "centre"), least_similarity)

    grouped = connected_components(durable(links), "node", "centre")
    grouped = durable(wanted.join(grouped, "node", "left").select("node", F.col("doc_id").alias("first_id"), F.coalesce("component", "node").alias("group")))
    between = durable(_links_between_groups(others.select("band", "node").join(grouped.select("node", "group"), "node"), sets, least_similarity))
    merged = connected_components(between, "one", "other").withColumnRenamed("node", "group")
    joined = grouped.join(merged, "group", "left").select("node", "first_id", F.coalesce("component", "group").alias("component"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("class_id"))
    renamed = joined.join(names, "component").select("node", "class_id")
    classes = durable(texts.select("node", "first_id").join(renamed, "node", "left").select("node", F.coalesce("class_id", "first_id").alias("class_id")))
    alone = sketched.where("node is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return sketched.where("node is not null").select("doc_id", "node").join(classes, "node").select("doc_id", "class_id").union(alone)
