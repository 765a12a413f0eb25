"""Word sequences that occur together more than their parts suggest.

Every word starts a window of up to four words, and how often a phrase occurs is
the number of windows that begin with it.  So each shard of the corpus is
counted as an acyclic automaton: its paths are the shard's windows in sorted
order, its states their common beginnings, its weights the number of windows.
The automata are cut at the same borders everywhere, so that one task can
unite all shards' automata of one prefix range and add up their weights.  The
borders lie between whole windows, which splits even the windows that begin
with a very frequent word over several tasks.

Only phrases that are frequent enough leave the automata.  Looking up the parts
of a phrase is then a join on whole phrases, which Spark can split where a part
belongs to very many phrases.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

from quotemill.llm.tables import checkpointed, in_small_batches

#: Words of the longest phrase.
LONGEST = 4
#: Occurrences from which a phrase counts.
MIN_COUNT = 30
#: Phrases returned of each language.
TOP = 2000
#: A phrase goes if a longer one around it has so many percent of its occurrences.
COVERED_PERCENT = 80
#: Text of one prefix range, neighbouring ranges that one task unites by turns,
#: and words that a shard counts together.
RANGE_BYTES = 6 << 20
TASK_RANGES = 4
SHARD_WORDS = 2_000_000
#: Text read to place the borders, and windows taken from it for each range.
SAMPLE_BYTES = 32 << 20
SAMPLE_WINDOWS = 200
#: Text split into words at once.
_PIECE_BYTES = 4 << 20

# Bytes as they count: A-Z in lower case, a full stop for whatever ends a piece.
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _PIECE_ENDS + b"\t", bytes(range(97, 123)) + b"." * len(_PIECE_ENDS) + b" ")
_BREAK = re.compile(rb"[ .]")


class Counts(NamedTuple):
    """A weighted acyclic automaton of windows.

    ``windows`` has a column for each path: word numbers from 1 in the order of
    ``words``, 0 after the end of a piece.  Paths are distinct and sorted, so
    states (common beginnings) are runs of neighbours.
    """

    words: list[bytes]
    windows: np.ndarray
    weights: np.ndarray

    def states(self, length: int) -> np.ndarray:
        """First path of each state that is ``length`` words from the start."""
        first = np.ones(self.windows.shape[1], bool)
        first[1:] = (self.windows[:length, 1:] != self.windows[:length, :-1]).any(axis=0)
        return np.flatnonzero(first)

    def first_from(self, border: tuple[bytes, ...]) -> int:
        """The first path that does not sort before ``border``."""
        low, high = 0, self.windows.shape[1]
        for row, word in zip(self.windows, border):
            at = bisect_left(self.words, word) + 1 if word else 0
            low, high = low + np.searchsorted(row[low:high], at), low + np.searchsorted(row[low:high], at, "right")
            if low == high or word and self.words[at - 1] != word:
                break
        return int(low)

    def pack(self, start: int, end: int) -> bytes:
        """Some neighbouring paths as bytes, each state's word written once."""
        windows = self.windows[:, start:end]
        used, renamed = np.unique(windows, return_inverse=True)
        part = Counts([self.words[w - 1] for w in used if w], renamed.reshape(windows.shape) + (used[0] > 0), self.weights[start:end])
        arrays = []
        for length in range(1, LONGEST + 1):
            at = part.states(length)
            arrays += [part.windows[length - 1, at], np.diff(at, append=end - start)]
        arrays.append(part.weights)
        head = np.array([len(a) for a in arrays], np.int64)
        body = b"".join(a.astype(np.int64 if a is part.weights else np.int32).tobytes() for a in arrays)
        return zstandard.compress(head.tobytes() + body + b" ".join(part.words), 1)


def unpack(data: bytes) -> Counts:
    """What :meth:`Counts.pack` wrote."""
    data = zstandard.decompress(data)
    sizes = np.frombuffer(data, np.int64, 2 * LONGEST + 1)
    at, arrays = sizes.nbytes, []
    for size in sizes[:-1]:
        arrays.append(np.frombuffer(data, np.int32, size, at))
        at += 4 * int(size)
    weights = np.frombuffer(data, np.int64, sizes[-1], at)
    windows = np.stack([np.repeat(w, n) for w, n in zip(arrays[::2], arrays[1::2])])
    return Counts(data[at + weights.nbytes :].split(), windows, weights)


def summed(words: list[bytes], windows: np.ndarray, weights: np.ndarray) -> Counts:
    """The automaton of ``windows`` in any order, repeated ones added up."""
    bits = len(words).bit_length()
    high, low = ((windows[i].astype(np.uint64) << np.uint64(bits)) | windows[i + 1].astype(np.uint64) for i in (0, 2))
    if LONGEST * bits > 64:  # number the pairs of words, which keeps their order
        high, low = (np.unique(pair, return_inverse=True)[1].astype(np.uint64) for pair in (high, low))
        bits = 16
    key = (high << np.uint64(2 * bits)) | low
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return Counts(words, windows[:, order[starts]], np.add.reduceat(weights[order], starts) if len(key) else weights)


def united(parts: list[Counts]) -> Counts:
    """One automaton with the paths of all ``parts``, which it empties, and their weights added up."""
    words = sorted(set().union(*(p.words for p in parts)))
    number = {w: i for i, w in enumerate(words, 1)}
    weights = np.concatenate([p.weights for p in parts])
    windows, end = np.empty((LONGEST, len(weights)), np.int32), len(weights)
    while parts:  # each part goes once it is copied
        part = parts.pop()
        start = end - len(part.weights)
        windows[:, start:end] = np.array([0, *map(number.__getitem__, part.words)], np.int32)[part.windows]
        end = start
    return summed(words, windows, weights)


class _Numbers(dict):
    """Numbers words as they come; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Shard:
    """Texts of one language, read piece by piece and counted together."""

    def __init__(self) -> None:
        self.numbers, self.read = _Numbers(), []

    def add(self, text: str) -> int:
        """Read one text; returns its number of words and piece ends."""
        data, start, n = text.encode("utf-8", "replace").translate(_FOLD) + b".", 0, 0
        while start < len(data):
            end = _BREAK.search(data, min(start + _PIECE_BYTES, len(data) - 1)).end()
            found = data[start:end].replace(b".", b" . ").split()
            self.read.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
            start, n = end, n + len(found)
        return n

    def counts(self, whole: bool) -> Counts:
        """The automaton of what was read.  Unless it is ``whole``, the last words
        are read again with what follows, as their windows are not complete."""
        ids = np.concatenate([*self.read, np.zeros(LONGEST - 1, np.int32)]) if whole else np.concatenate(self.read)
        n = len(ids) - LONGEST + 1
        names = list(self.numbers)
        windows = np.stack([ids[i : i + n] for i in range(LONGEST)])
        for row, before in zip(windows[1:], windows):
            row[before == 0] = 0
        windows = windows[:, windows[0] > 0]
        self.numbers = _Numbers()
        self.read = [np.array([self.numbers[names[i]] for i in ids[n:]], np.int32)]
        order = sorted(range(1, len(names)), key=names.__getitem__)
        rank = np.zeros(len(names), np.int32)
        rank[order] = np.arange(1, len(names), dtype=np.int32)
        return summed([names[i] for i in order], rank[windows], np.ones(windows.shape[1], np.int64))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Counts]]:
    """Automata of a partition's ``lang, text`` rows."""
    shards: dict[str, _Shard] = defaultdict(_Shard)
    n = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            n += shards[lang].add(text.as_py() or "")
            if n > SHARD_WORDS:
                yield from ((k, s.counts(whole=False)) for k, s in shards.items() if sum(map(len, s.read)) >= LONGEST)
                n = 0
    yield from ((k, s.counts(whole=True)) for k, s in shards.items())


def _borders(texts: DataFrame, ranges: int, n_bytes: int) -> list[tuple[str, tuple[bytes, ...]]]:
    """Windows at which the sorted windows of all texts are cut into about equal
    ranges, from a sample.  Where they lie changes no result."""
    step = max(1, min(n_bytes, SAMPLE_BYTES) // (8 * SAMPLE_WINDOWS * ranges))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, c in _shards(batches):
            picked = np.searchsorted(np.cumsum(c.weights), np.arange(step // 2, c.weights.sum(), step), "right")
            rows = [[c.words[w - 1] if w else b"" for w in c.windows[:, i]] for i in picked]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array(rows, pa.list_(pa.binary()))], ["lang", "window"])

    part = texts.sample(min(1.0, SAMPLE_BYTES / n_bytes), seed=1)
    found = sorted((r["lang"], tuple(map(bytes, r["window"]))) for r in part.mapInArrow(some, "lang string, window array<binary>").collect())
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n_words, f`` of all phrases of one to four words that occur
    at least ``min_count`` times in a language.  The empty phrase has the number
    of all words."""
    texts = in_small_batches(docs).select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    ranges = -(-n_bytes // RANGE_BYTES)
    borders = _borders(texts, ranges, n_bytes) if ranges > 1 else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, counts in _shards(batches):
            first = bisect_left(borders, (lang, ()))
            cuts = [counts.first_from(window) for name, window in borders[first:] if name == lang]
            for i, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(counts.weights)])):
                if start < end:
                    yield pa.RecordBatch.from_pydict({"range": pa.array([first + i], pa.int32()), "lang": [lang], "counts": pa.array([counts.pack(start, end)], pa.binary())})

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[tuple[int, str], list[bytes]] = defaultdict(list)
        for batch in batches:
            for part, lang, data in zip(*(c.to_pylist() for c in batch.columns)):
                parts[part, lang].append(data)
        for (_, lang), packed in parts.items():
            yield _frequent(lang, united([unpack(p) for p in packed]), min_count)

    shards = texts.mapInArrow(cut, "range int, lang string, counts binary")
    tasks = len(borders) // TASK_RANGES + 1
    found = shards.repartitionById(tasks, F.floor(F.col("range") / TASK_RANGES).cast("int")).mapInArrow(unite, "lang string, phrase string, n_words int, f long")
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("n_words") == 0))


def _frequent(lang: str, counts: Counts, min_count: int) -> pa.RecordBatch:
    """Frequent phrases of one range.  The first and last ones may go on in the
    next range and are returned however seldom they are here."""
    phrases, lengths, weights = [""], [0], [int(counts.weights.sum())]
    for length in range(1, LONGEST + 1):
        at = counts.states(length)
        total = np.add.reduceat(counts.weights, at)
        wanted = total >= min_count
        wanted[[0, -1]] = True
        wanted &= counts.windows[length - 1, at] > 0
        for path in counts.windows[:length, at[wanted]].T.tolist():
            phrases.append(b" ".join([counts.words[w - 1] for w in path]).decode("utf-8", "replace"))
        lengths += [length] * int(wanted.sum())
        weights += total[wanted].tolist()
    return pa.RecordBatch.from_pydict({"lang": [lang] * len(phrases), "phrase": phrases, "n_words": pa.array(lengths, pa.int32()), "f": pa.array(weights, pa.int64())})


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's phrases of two to four words that hold together best.

    ``A-Z`` count as lower case.  Phrases don't reach over punctuation or line
    ends.  A phrase found ``a`` times is cut in two parts, found ``l`` and ``r``
    times; its score is ``floor(2000000 a / (l + r))`` at the cut where that is
    lowest (the earliest of several).  A phrase goes if a longer one that holds
    it has at least 80 % of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the words of
    the language, for the first ``top`` by score, ``a`` and phrase.  Texts
    without a language count as ``und``; null and empty texts have no words,
    and repeated rows count as often as they are there.
    """
    counts = checkpointed(phrase_counts(docs, lang_col, text_col, min_count))
    phrases = counts.where("n_words > 1").select("lang", "phrase", F.col("f").alias("a"), "n_words", F.split("phrase", " ").alias("words"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda at: _part(at, size))))
    longer = phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= COVERED_PERCENT * F.col("a"), F.lit(False))
    left = phrases.join(longer, ["lang", "phrase"], "left").where(~covered)

    cuts = left.select("lang", "phrase", "a", "n_words", "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("before"), _part(F.col("k") + 1, F.col("n_words")).alias("after"))
    of_part = counts.select("lang", F.col("phrase").alias("part"), "f")
    found = cuts.join(of_part.select("lang", F.col("part").alias("before"), F.col("f").alias("l")), ["lang", "before"])
    found = found.join(of_part.select("lang", F.col("part").alias("after"), F.col("f").alias("r")), ["lang", "after"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    best = found.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    words = counts.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
