"""Byte-level BPE encoding and decoding with a given public vocabulary.

Most pre-tokens are vocabulary entries: a minimal perfect hash over the
vocabulary gives each its only possible slot, and one comparison settles it.
All others are merged pair by pair, lowest rank first, on a linked list of
bytes with a heap of the pairs.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm.tables import in_small_batches

#: How the vocabulary's texts were split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as a character class.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the white space before it.  No pre-token reaches from a word into
#: the white space after it, so such units can be split one by one.
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Units, and pre-tokens, whose ids a task remembers before it starts afresh.
REMEMBERED = 150_000
_LONGEST_REMEMBERED = 64


class PerfectHash:
    """Minimal perfect hash of a fixed set of byte strings.

    Keys fall into buckets; each bucket, fullest first, gets the smallest
    displacement that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.buckets = max(1, len(keys) // 3)
        self.shift = np.zeros(self.buckets, np.uint32)
        self.slot_key = np.zeros(self.size, np.int64)
        filled: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            h = xxh3_64_intdigest(key)
            filled[h % self.buckets].append((h >> 20, i))
        taken = bytearray(self.size)
        for bucket in sorted(range(self.buckets), key=lambda b: -len(filled[b])):
            if not filled[bucket]:
                break
            shift = 0
            while True:
                slots = {self._slot(h, shift) for h, _ in filled[bucket]}
                if len(slots) == len(filled[bucket]) and not any(taken[s] for s in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for h, i in filled[bucket]:
                taken[self._slot(h, shift)] = 1
                self.slot_key[self._slot(h, shift)] = i
        self.shift, self.slot_key = self.shift.tolist(), self.slot_key.tolist()

    def _slot(self, h: int, shift: int) -> int:
        return ((h ^ (shift * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) * self.size >> 64

    def index(self, key: bytes) -> int:
        """The only key of the set that ``key`` can equal."""
        h = xxh3_64_intdigest(key)
        return self.slot_key[self._slot(h >> 20, self.shift[h % self.buckets])]


def _remember(memory: dict[str, bytes], key: str, ids: bytes) -> bytes:
    if len(key) <= _LONGEST_REMEMBERED:
        if len(memory) >= REMEMBERED:
            memory.clear()
        memory[key] = ids
    return ids


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = list(self.ranks)
        self.ids = list(self.ranks.values())
        self.token_of = [b""] * (max(self.ids, default=0) + 1)
        for token, rank in self.ranks.items():
            self.token_of[rank] = token
        self.hash = PerfectHash(self.tokens)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pretokens: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: merge the adjacent pair of lowest rank, leftmost first."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # a part starts at i and ends at end[i]
        before = list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or ranks.get(piece[i : end[middle]]) != rank:
                continue  # one of the two parts has changed since
            end[i], end[middle] = end[middle], 0
            if end[i] < n:
                before[end[i]] = i
                if (r := ranks.get(piece[i : end[end[i]]])) is not None:
                    heapq.heappush(heap, (r, i))
            if (left := before[i]) >= 0 and (r := ranks.get(piece[left : end[i]])) is not None:
                heapq.heappush(heap, (r, left))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def pretoken_ids(self, pretoken: str) -> bytes:
        """Packed ids of one pre-token: looked up whole, else merged."""
        piece = pretoken.encode("utf-8", "replace")
        at = self.hash.index(piece)
        ids = [self.ids[at]] if self.tokens[at] == piece else self.merge(piece)
        return _remember(self.pretokens, pretoken, np.array(ids, "<u4").tobytes())

    def unit_ids(self, unit: str) -> bytes:
        known, of = self.pretokens.get, self.pretoken_ids
        return _remember(self.units, unit, b"".join([known(p) or of(p) for p in self.split(unit)]))

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        known, of = self.units.get, self.unit_ids
        return b"".join([known(u) or of(u) for u in _UNIT.findall(text or "")])

    def decode(self, ids: bytes) -> bytes:
        """Text bytes of ids packed as :meth:`encode` gives them."""
        return b"".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(name: str) -> ByteBpe:
    with open(SparkFiles.get(name), "rb") as f:
        return ByteBpe(f.read())


def _shipped(spark: SparkSession, rank_file: str) -> str:
    """Send the rank file to all executors; its name there."""
    spark.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def encode(text: str | Column, rank_file: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit
    integers; null and empty texts give no ids.  No special tokens: their
    strings are ordinary text."""
    name = _shipped(SparkSession.active(), rank_file)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(name)
        for texts in batches:
            yield pd.Series([coder.encode(t) for t in texts], dtype=object)

    return encoded(text)


def decode(ids: str | Column, rank_file: str) -> Column:
    """Bytes of the text that packed ids stand for; null gives no bytes."""
    name = _shipped(SparkSession.active(), rank_file)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(name)
        for packed in batches:
            yield pd.Series([coder.decode(i or b"") for i in packed], dtype=object)

    return decoded(ids)


def tokenize_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` and the columns ``keep`` of every document, one row per input row."""
    ids = in_small_batches(docs).select(F.col(id_col).alias("doc_id"), encode(F.col(text_col), rank_file).alias("token_ids"), *keep)
    return ids.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", *keep)
