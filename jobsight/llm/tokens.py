"""Token ids of a public byte-level BPE tokenizer.

The driver reads the tokenizer's files, whose size does not depend on the data,
and broadcasts them, so executors need no copy of the tokenizer folder.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import cached_property

import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder's pattern recurses over white space and fails on runs of some 500,000 characters.
_LONG_RUN = re.compile(r"\s{10000}")


class TextEncoder:
    """Encodes texts as the tokenizer file says, without adding special tokens around them.

    Ordinary texts go through a faster encoder of the same vocabulary. Texts
    with the string of a special token, or a very long run of white space, go
    to the tokenizer itself.
    """

    def __init__(self, tokenizer: bytes, ranks: bytes):
        self._json = tokenizer.decode()
        self._special = [token["content"] for token in json.loads(self._json)["added_tokens"]]
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._json)

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; a null text has none."""
        if not text:
            return []
        if any(token in text for token in self._special) or (len(text) >= 10_000 and _LONG_RUN.search(text)):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


def broadcast_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """The arguments of ``TextEncoder``; ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    files = []
    for name in (TOKENIZER_FILE, RANKS_FILE):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    return spark.sparkContext.broadcast(files)
