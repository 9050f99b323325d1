"""Finding benchmark passages in training documents with one Aho-Corasick automaton.

The automaton holds every window of ten consecutive words of the benchmark
items, normalised (lower case, without punctuation). Its alphabet are numbers of
words, written as two characters each: it has a third of the nodes that one over
letters needs, and the place of a match is the number of a word. Each document is
normalised the same way and scanned once. Documents with matches are mapped back
to character spans of the original.

An automaton takes about 150 times the memory of its items' text. So a benchmark
is cut into parts of bounded size, each with an automaton of its own. Most fit
into one part. With more, the documents are scanned once for each, and the
matches of a text are merged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import count
from uuid import uuid4

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import fold_words, pieces, word_lists
from jobsight.sources.store import durable

#: The words of an original text, where fold_words finds them.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Items are dealt to parts in pieces of so many words.
_PIECE_WORDS = 5_000

#: A word that no item has.
_UNKNOWN = "\0\0"

SCAN_SCHEMA = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start: int, end: int, word: long, words: long>>"


class PassageIndex:
    """The automaton of some items, given as (item_id, normalised text)."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        vocabulary = dict.fromkeys(word for _, text in items for word in text.split())
        digits = math.isqrt(len(vocabulary)) + 1
        # First and second characters differ, so a match cannot begin inside a word.
        self.codes = {word: chr(1 + i // digits) + chr(1 + digits + i % digits) for word, i in zip(vocabulary, count())}
        holders: dict[str, tuple[str, ...]] = {}
        for item_id, text in items:
            codes, ids = [self.codes[word] for word in text.split()], (item_id,)
            for i in range(max(1, len(codes) - width + 1)):
                window = "".join(codes[i : i + width])
                known = holders.setdefault(window, ids)
                if item_id not in known:
                    holders[window] = (*known, item_id)
        self.automaton = ahocorasick.Automaton() if holders else None
        shared: dict[tuple, tuple] = {}
        for window, ids in holders.items():
            found = (len(window) // 2, ids)
            self.automaton.add_word(window, shared.setdefault(found, found))
        if holders:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words; hit word ranges, merged, in order; ids of the items found."""
        coded, n_words = [], 0
        for words in word_lists(text):
            n_words += len(words)
            coded.append("".join([self.codes.get(word, _UNKNOWN) for word in words]))
        ranges: list[tuple[int, int]] = []
        found: set[str] = set()
        for end, (width, ids) in self.automaton.iter("".join(coded)) if self.automaton else ():
            stop = end // 2 + 1
            found.update(ids)
            add_range(ranges, stop - width, stop)
        return n_words, ranges, found


def add_range(ranges: list[tuple[int, int]], start: int, stop: int) -> None:
    """Add a range that ends last to merged ones."""
    while ranges and start <= ranges[-1][1]:
        before = ranges.pop()
        start, stop = min(start, before[0]), max(stop, before[1])
    ranges.append((start, stop))


_INDEXES: dict[str, PassageIndex] = {}


def _index_of(part: str, items: list[tuple[str, bytes]], width: int) -> PassageIndex:
    """A part's automaton, built once in each Python worker and not for every task; the last part's is kept."""
    if part not in _INDEXES:
        _INDEXES.clear()
        _INDEXES[part] = PassageIndex(items, width)
    return _INDEXES[part]


def _item_pieces(benchmark: DataFrame, width: int) -> DataFrame:
    """(item_id, words) of all items with words, long ones in pieces that overlap so that no window is lost."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            out = []
            for item_id, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = fold_words(text).split()
                for start in range(0, max(1, len(words) - width + 1) if words else 0, _PIECE_WORDS):
                    out.append((item_id, b" ".join(words[start : start + _PIECE_WORDS + width - 1])))
            ids, texts = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(texts, pa.binary())], names=["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna()
    return items.mapInArrow(cut, "item_id string, words binary")


def _scan(docs: DataFrame, items: list[tuple[str, bytes]], width: int) -> DataFrame:
    """``docs`` (doc_id, text, key) scanned for some items: SCAN_SCHEMA and the key."""
    shared, part = docs.sparkSession.sparkContext.broadcast(items), uuid4().hex
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("word", pa.int64()), ("words", pa.int64())])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(span), pa.binary()]
    names = ["doc_id", "n_words", "n_hit", "item_ids", "spans", "key"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            index, out = _index_of(part, shared.value, width), []
            for doc_id, text, key in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "key"))):
                n_words, ranges, found = index.scan(text or b"")
                spans = []
                if ranges:
                    words = [m.span() for m in _WORD.finditer(text.decode())]
                    spans = [{"start": words[a][0], "end": words[b - 1][1], "word": a, "words": b - a} for a, b in ranges]
                out.append((doc_id, n_words, sum(b - a for a, b in ranges), sorted(found), spans, key))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return docs.mapInArrow(find, f"{SCAN_SCHEMA}, key binary")


def _merge(scans: list[DataFrame]) -> DataFrame:
    """The scans of all documents for several parts as one. Only texts with matches are grouped."""

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("spans").to_pylist():
                ranges: list[tuple[int, int]] = []
                for s in sorted(spans, key=lambda s: s["word"] + s["words"]):
                    add_range(ranges, s["word"], s["word"] + s["words"])
                starts, ends = {s["word"]: s["start"] for s in spans}, {s["word"] + s["words"]: s["end"] for s in spans}
                merged.append([{"start": starts[a], "end": ends[b], "word": a, "words": b - a} for a, b in ranges])
            spans = pa.array(merged, batch.schema.field("spans").type)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("item_ids"), spans], names=["key", "item_ids", "spans"])

    hits = [scan.where("n_hit > 0").select("key", "item_ids", "spans").dropDuplicates(["key"]) for scan in scans]
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("item_ids", "spans")]
    hits = reduce(DataFrame.unionByName, hits).groupBy("key").agg(*lists)
    hits = durable(hits.mapInArrow(join_spans, hits.schema))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.words)
    merged = hits.select("key", F.struct(words.alias("n_hit"), F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), "spans").alias("hit"))
    all_docs = scans[0].select("doc_id", "n_words", "key").join(merged, "key", "left")
    return all_docs.select(
        "doc_id",
        "n_words",
        F.coalesce("hit.n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("hit.item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("hit.spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans"),
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, part_bytes: int = 1 << 20) -> DataFrame:
    """Scan the whole texts of ``docs`` (doc_id, text) for passages of ``benchmark`` (item_id, text).

    One row per document: its words, how many lie in an occurrence of a
    window, the items whose windows occur (sorted as strings) and the spans of
    the hit words in the original text, in characters and in words.

    A null text has no words; items that are null or without words match
    nothing. Repeated documents give repeated rows, equal windows of several
    items count for each of them. Only the named columns are read.

    ``part_bytes`` bounds the item text in one automaton, on average; the
    driver and the tasks hold one part at a time. It does not change the result.
    """
    items = durable(_item_pieces(benchmark, width))
    parts = max(1, math.ceil((items.agg(F.sum(F.length("words"))).first()[0] or 0) / part_bytes))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)))
    # Equal texts have equal matches, so texts and not rows are merged.
    key = F.unhex(F.sha2("text", 256)) if parts > 1 else F.lit(None).cast("binary")
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).withColumn("key", key)
    scans = [_scan(keyed, [(r.item_id, bytes(r.words)) for r in items.where(F.col("part") == n).collect()], width) for n in range(parts)]
    return scans[0].drop("key") if parts == 1 else _merge(scans)


def describe_passages(found: DataFrame) -> DataFrame:
    """Scan results with a digest of the item ids and a verdict in place of the lists."""
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
