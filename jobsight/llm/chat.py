"""Chat conversations as training text with a loss mask.

A template declares the marks around a turn, the roles whose text is learned
and which role may follow which. A finite-state machine whose state is the
last role walks each conversation, says whether each turn is in order and
emits its text in segments, each with a flag for the loss.

Control strings begin with ``<|``. Inside texts and roles, ``<|`` gets a
backslash after the ``<``, and ``<`` with backslashes before a ``|`` gets one
more, so text can never end a turn and every text can be read back.

Conversations are dealt out by id and sorted, then pass through each task as
a stream: memory does not grow with the length of a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATTED_SCHEMA = "conv_id long, position long, in_order boolean, segments array<struct<text: string, loss: boolean>>"
_FORMATTED_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("position", pa.int64()),
        ("in_order", pa.bool_()),
        ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
    ]
)

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, turns_in_order long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` role ``separator`` text ``closing`` for each turn; all marks begin with ``<|`` or a line break."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    #: For each state (the last role, "" at the start) the roles that may speak next.
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on one line, so its line breaks are written as ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turn(template: ChatTemplate, role: str, text: str) -> list[dict]:
    """The segments of a turn: its opening, its text, its closing."""
    return [
        {"text": template.opening + escape_role(role) + template.separator, "loss": False},
        {"text": escape(text), "loss": role in template.learned},
        {"text": template.closing, "loss": False},
    ]


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text) with its formatted segments.

    ``position`` counts a conversation's turns from 0. ``in_order`` is false
    for a turn that the template does not allow after the one before; the turn
    is formatted all the same, so that the caller decides.

    A null text or role is empty. Null turn numbers come first; equal turn
    numbers are ordered by role and text, and repeated rows are turns of their
    own. Rows without conv_id form one conversation. Rows come out with each
    conversation together and in order.
    """
    template = template or ChatTemplate()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), "", 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    current, state, position = conv_id, "", 0
                out.append((conv_id, position, role in template.next_roles.get(state, ()), format_turn(template, role, text)))
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist([dict(zip(_FORMATTED_ARROW.names, row)) for row in out], schema=_FORMATTED_ARROW)

    empty = F.lit("")
    return (
        turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .withColumn("conv_id", F.col("conv_id").cast("long"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(walk, FORMATTED_SCHEMA)
    )


def read_turns(template: ChatTemplate, formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs written in a formatted string."""
    marks = [re.escape(m) for m in (template.opening, template.separator, template.closing)]
    pattern = re.compile(f"{marks[0]}(.*?){marks[1]}(.*?){marks[2]}", re.DOTALL)
    turns, at = [], 0
    for m in pattern.finditer(formatted):
        if m.start() != at:
            break
        turns.append((unescape_role(m[1]), unescape(m[2])))
        at = m.end()
    if at != len(formatted):
        raise ValueError(f"not a formatted turn at character {at}")
    return turns


def describe_conversations(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back and describe each in one row.

    Digests are of all roles and texts and of the text under the loss mask,
    both unescaped. ``formatted`` must hold each conversation together and in
    order within a partition, as ``format_conversations`` returns it.
    """
    template = template or ChatTemplate()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "in_order", "segments")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in DIGEST_SCHEMA.split(", ")]
        out: list[dict] = []
        for conv_id, turns in groupby(rows(batches), key=lambda row: row[0]):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = in_order = 0
            for _, fits, segments in turns:
                text = "".join(s["text"] for s in segments)
                for role, content in read_turns(template, text):
                    said.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for part in (unescape(s["text"]) for s in segments if s["loss"]):
                    learned.update(part.encode())
                    loss_chars += len(part)
                formatted_chars += len(text)
                in_order += fits
            values = (conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars, in_order)
            out.append(dict(zip(names, values)))
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out)

    return formatted.mapInArrow(describe, DIGEST_SCHEMA)
