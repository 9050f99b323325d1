"""The prefix trie of conversations: which begin alike, how far, and what sharing those turns saves.

A node is a distinct sequence of first turns; the root has none. Every turn gets
a digest of the conversation up to and including it, so equal digests mean equal
beginnings. Turns are not compared one by one. Each conversation is cut into
blocks of a fixed number of turns, and conversations are grouped by what comes
before a block. If all of a group also agree in the block, its nodes have the
members of the group. Only where they part inside the block are its turns
grouped one by one, and turns of a conversation that is alone are not grouped.

Of each node's members, the one with the smallest conv_id owns it. A
conversation saves the words of all turns whose node it does not own. Sums over
a subtree thus are sums over conversations, which Spark adds up before it
shuffles, however many conversations share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.sources.store import durable, written

_TURN = pa.struct([("depth", pa.int64()), ("node", pa.binary()), ("words", pa.int64()), ("last", pa.bool_())])
_BLOCK_ARROW = pa.schema([("conv_id", pa.int64()), ("before", pa.binary()), ("after", pa.binary()), ("turns", pa.list_(_TURN))])
_BLOCK_SCHEMA = "conv_id long, before binary, after binary, turns array<struct<depth: long, node: binary, words: long, last: boolean>>"

#: What is known of a group of conversations: how many, the smallest, and whether all end here.
_MEMBERS = ("n_convs", "owner", "closed")

#: A beginning is common if at least one in this many rows has it, so there are at most so many common ones.
_COMMON = 1_000


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


_ROOT = _digest()


def _turn_digests(turns: DataFrame) -> DataFrame:
    """Turns without their text: (conv_id, turn, said, words). The role's length keeps role and text apart."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat_ws(":", F.char_length(role).cast("string"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long")
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", said.alias("said"), words.alias("words"))


def _blocks(turns: DataFrame, conversations: DataFrame | None, block_turns: int) -> DataFrame:
    """Conversations in blocks of nodes, with the digests of the beginnings before and after each block.

    The first node of every conversation is the root. Conversations are
    streamed in order of their turns, so their length does not matter.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "words")))

    def nodes(said: Iterator[tuple]) -> Iterator[dict]:
        """Nodes along a conversation, each handed out when it is known whether it is the last."""
        node = {"depth": 0, "node": _ROOT, "words": 0, "last": True}
        for _, turn, words in said:
            if turn is not None:
                yield node | {"last": False}
                node = {"depth": node["depth"] + 1, "node": _digest(node["node"], turn), "words": words, "last": True}
        yield node

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for conv_id, said in groupby(rows(batches), key=lambda row: row[0]):
            before, block = b"", []
            for node in nodes(said):
                block.append(node)
                if node["last"] or len(block) == block_turns:
                    out.append({"conv_id": conv_id, "before": before, "after": node["node"], "turns": block})
                    before, block = node["node"], []
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_pylist(out, schema=_BLOCK_ARROW)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_BLOCK_ARROW)

    said = _turn_digests(turns)
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        said = said.unionByName(listed, allowMissingColumns=True)
    return said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said").mapInArrow(cut, _BLOCK_SCHEMA)


def _with_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``members``, null where ``key`` is not there.

    Common keys, at most ``_COMMON`` of them, are broadcast, so that no task
    gets all rows of one. The others are shuffled, or not, as Spark decides.
    """
    limit = rows.count() / _COMMON
    columns = [c for c in members.columns if c != key]
    common = F.broadcast(members.where(F.col("n_convs") > limit).select(key, F.struct(*columns).alias("_common")))
    met = rows.join(common, key, "left")
    rare = members.where(F.col("n_convs") <= limit).select(F.col(key).alias("_key"), F.struct(*columns).alias("_rare"))
    rest = met.where("_common is null").join(rare, F.col(key) == F.col("_key"), "left").drop("_key")
    both = met.where("_common is not null").withColumn("_rare", F.col("_common")).unionByName(rest)
    return both.select(*rows.columns, *[F.coalesce(f"_common.{c}", f"_rare.{c}").alias(c) for c in columns])


def _members(closed: Column) -> list[Column]:
    return [F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.bool_and(closed).alias("closed")]


def _path_members(blocks: DataFrame) -> DataFrame:
    """(conv_id, depth, node, words, last, n_convs, owner, closed): every conversation's nodes with what their members have in common."""
    groups = blocks.groupBy("before").agg(*_members(F.element_at("turns", -1).last), (F.min("after") != F.max("after")).alias("parts"))
    placed = written(_with_members(blocks, "before", groups.where("n_convs > 1")))
    turns = placed.select("conv_id", *_MEMBERS, "parts", F.explode("turns").alias("turn"))
    turns = turns.select("conv_id", "turn.*", *_MEMBERS, "parts")

    # Where conversations part inside a block, its turns are grouped one by one.
    parting = turns.where("parts").select("conv_id", "depth", "node", "words", "last")
    nodes = parting.groupBy("node").agg(*_members(F.col("last"))).where("n_convs > 1")
    parted = _with_members(parting, "node", nodes)
    agreed = turns.where("parts is null or not parts").drop("parts").withColumn("closed", F.col("closed") & F.col("last"))
    alone = {"n_convs": F.lit(1).cast("long"), "owner": F.col("conv_id"), "closed": F.col("last")}
    return agreed.unionByName(parted).withColumns({name: F.coalesce(name, value) for name, value in alone.items()})


def _digests_of_ends(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the conversations that end at each shared node, streamed in order of conv_id."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = (pair for batch in batches for pair in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()))
        out: list[tuple[bytes, str]] = []
        for node, ends in groupby(ids, key=lambda pair: pair[0]):
            joined = hashlib.sha256(str(next(ends)[1]).encode())
            for _, conv_id in ends:
                joined.update(f",{conv_id}".encode())
            out.append((node, joined.hexdigest()))
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "ends_sha256"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "ends_sha256"])

    ends = paths.where("last and n_convs > 1").select("node", "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text), named by its smallest member and depth.

    Columns: conv_id, depth, parent_conv_id (the parent's conv_id, null for the
    root), n_convs (members), n_children, n_leaves (childless nodes of the
    subtree, which includes its top), saved_tokens (over the subtree, the words
    of each node's last text times its other members) and ends_sha256 (digest
    of the comma-joined ids of the members that end here, in order).

    ``conversations`` (conv_id) may name conversations without turns; they end
    at the root. A null role or text is empty. Null turn numbers come first,
    rows with equal ones are ordered by their content, and repeated rows are
    turns of their own. Rows without conv_id are left out. Without any
    conversation there is no node. Other columns are not read.
    """
    paths = _path_members(durable(_blocks(turns, conversations, block_turns)))

    # From a conversation's last node up to the root.
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    so_far = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = F.col("owner") == F.col("conv_id")
    paths = paths.select(
        "conv_id", "depth", "node", "last", "n_convs",
        F.lead("owner").over(up).alias("parent_conv_id"),
        F.coalesce(F.lag(owned).over(up), F.lit(False)).cast("long").alias("n_children"),
        F.first(owned & F.col("closed")).over(so_far).cast("long").alias("n_leaves"),
        F.sum(F.when(owned, 0).otherwise(F.col("words"))).over(so_far).alias("saved_tokens"),
    )
    paths = written(paths)

    sums = ("n_children", "n_leaves", "saved_tokens")
    shared = paths.where("n_convs > 1").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_conv_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), *[F.sum(c).alias(c) for c in sums],
    )
    shared = shared.join(_digests_of_ends(paths), "node", "left")
    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256))
    alone = paths.where("n_convs = 1").withColumn("ends_sha256", own_end)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", *sums]
    no_end = F.sha2(F.lit("").cast("binary"), 256)
    nodes = shared.select(*columns, "ends_sha256").unionByName(alone.select(*columns, "ends_sha256"))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", no_end))
