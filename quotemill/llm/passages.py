"""Fuzzy passages that documents share, by chains of matching word runs.

Documents are sampled into seeds: hashes of five-word runs, chosen so that any
longer stretch common to two documents has some in common.  Each seed is
matched with the first document that has it, never with all others, so a
passage in thousands of documents costs one match per copy and seed.  A common
phrase may have another first document than the passage around it; therefore
neighbouring seeds are also matched as pairs, whose longer run of words seldom
occurs outside the passage.

Every task first matches the seeds of its own documents.  Only those of each
seed's first document there are sent on, once and packed, to the task that
finds the first document of all.  So a seed that a third of all documents have
arrives there no more often than there are tasks.

Matches in the same order in both documents are chained, gaps costing score,
and the words of each chain are aligned to decide whether the passage really is
the same.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm.tables import checkpointed, in_small_batches, packed, unpacked, words_of

#: Words of a seed.
SEED_WORDS = 5
#: Of this many neighbouring seeds the one with the smallest hash is taken.
WINDOW = 4
#: Words that a repeated passage must have.
MIN_WORDS = 50
#: Part of the words that an alignment must match.
MIN_IDENTITY = 0.8
#: Text whose seeds one task compares, and seeds that a task first matches by itself.
PART_BYTES = 24 << 20
OWN_SEEDS = 700_000
#: Turns in which a task compares its seeds, to hold only some at once.
_TURNS = 4
#: Words that a chain must span, and matches it must hold, to be aligned.
_CHAIN_WORDS = 10
_CHAIN_SEEDS = 2
#: Words between two matches at which a chain is broken.
_LONGEST_GAP = 60
#: Words between matches at the same distance in both documents that still are one stretch.
_STRETCH_GAP = 16
#: Score that each word of a gap takes.
_GAP_COST = 0.1
#: Score that the ends of a passage may lose before the search for them stops.
_LONGEST_DOUBT = 8
#: Words beside a chain in which its ends are looked for.
_MARGIN = 48
#: Words that may lie between two passages of a document that count as one.
_JOINED = 4
_MEMORY = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHAIN = pa.list_(pa.struct([(name, pa.int32()) for name in "xyn"]))
#: Stands for a missing id, which makes the document a later one than all others.
_NO_ID = 2**63 - 1


def _hashed_words(text: str, memory: dict[bytes, int]) -> np.ndarray:
    words = text.encode("utf-8", "replace").lower().split()
    if len(memory) > _MEMORY:
        memory.clear()
    out = []
    for w in words:
        h = memory.get(w)
        if h is None:
            h = memory[w] = xxh3_64_intdigest(w)
        out.append(h)
    return np.array(out, np.uint64)


def _numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the second, third ... time that a text has the same seed, and which
    seeds these are.  With them repetitive passages match in order."""
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    starts = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]])
    nth = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.r_[starts, len(hashes)]))
    again = nth > 0
    return in_order[again] + nth[again].astype(np.uint64) * _MIX, order[again]


def _paired(hashes: np.ndarray) -> np.ndarray:
    """Keys of each seed together with the next one."""
    both = (hashes[:-1] ^ (hashes[1:] >> np.uint64(7))) * _MIX + hashes[1:]
    return both ^ (both >> np.uint64(31))


def text_seeds(text: str | None, memory: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and word positions of a text's sampled five-word runs.

    Every run has its hash as a key, one for it and the next run together, and
    another where the text had the same run before.
    """
    words = _hashed_words(text or "", memory)
    n = len(words) - SEED_WORDS + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    runs = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        runs = (runs ^ words[i : i + n]) * _MIX
        runs ^= runs >> np.uint64(29)
    wide = min(WINDOW, n)
    windows = np.lib.stride_tricks.sliding_window_view(runs, wide)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    taken = runs[at]
    again, which = _numbered(taken)
    return np.concatenate([taken, _paired(taken), again]), np.concatenate([at, at[:-1], at[which]]).astype(np.int32)


def first_holders(seeds: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each seed, the smallest document with the same one, its first place
    there, and whether the seed's own document is another."""
    order = np.argsort(seeds)
    in_order = seeds[order]
    starts = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]])
    sizes = np.diff(starts, append=len(seeds))
    holder = np.repeat(np.minimum.reduceat(docs[order], starts), sizes)
    later = docs[order] > holder
    places = np.where(later, np.iinfo(at.dtype).max, at[order])
    first, place, after = np.empty_like(docs), np.empty_like(at), np.empty(len(seeds), bool)
    first[order], place[order], after[order] = holder, np.repeat(np.minimum.reduceat(places, starts), sizes), later
    return first, place, after


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``id, text hash`` in order, and which one each row is."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    in_order = keys[order]
    new = np.r_[True, (in_order[1:] != in_order[:-1]).any(axis=1)]
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.cumsum(new) - 1
    return in_order[new], rank


def _shortened(seeds: np.ndarray) -> np.ndarray:
    """The upper six bytes of each seed.  Within one part they tell seeds apart well
    enough, as a chance match neither forms a chain nor aligns."""
    return seeds.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]


def _matched_here(parts: int, keys: np.ndarray, sizes: list[int], seeds: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """Match the seeds of some documents; yields ``part, seeds, matches`` to send on."""
    keys, rank = _ranked(keys)
    docs = np.repeat(rank, sizes)
    first, place, after = first_holders(seeds, docs, at)
    if after.any():
        yield int(seeds[0] % parts), None, packed(keys, docs[after], first[after], at[after], place[after])
    seeds, docs, at = seeds[~after], docs[~after], at[~after]
    part = (seeds % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for p, (start, end) in enumerate(zip(ends, ends[1:])):
        if start < end:
            some = order[start:end]
            used, doc = np.unique(docs[some], return_inverse=True)
            # Differences of neighbours are small numbers, which take little room.
            yield p, packed(keys[used], np.diff(doc.astype(np.int32), prepend=0), np.diff(at[some], prepend=0), _shortened(seeds[some])), None


def _by_document(parts: int, keys: np.ndarray, *matches: np.ndarray) -> pa.RecordBatch:
    """``part, matches``: matches dealt out by their later document, packed.
    ``matches`` are documents, earlier documents, and the places in both."""
    # The id takes part, as a third of all documents may have the same text.
    part = ((keys[:, 0] * 31 + keys[:, 1]) % parts).astype(np.int32)[matches[0]]
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    rows = {"part": [], "matches": []}
    for p, (start, end) in enumerate(zip(ends, ends[1:])):
        if start < end:
            docs, others, at, other_at = (m[order[start:end]] for m in matches)
            used, named = np.unique(np.stack([docs, others]), return_inverse=True)
            rows["part"].append(p)
            rows["matches"].append(packed(keys[used], *named.reshape(2, -1).astype(np.int32), at, other_at))
    return pa.RecordBatch.from_arrays([pa.array(rows["part"], pa.int32()), pa.array(rows["matches"], pa.binary())], ["part", "matches"])


def _all_of(blocks: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys and all matches of packed blocks."""
    keys, rank = _ranked(np.concatenate([b[0] for b in blocks]))
    starts = np.cumsum([0, *(len(b[0]) for b in blocks)])
    docs, others = (rank[np.concatenate([b[i] + n for b, n in zip(blocks, starts)])] for i in (1, 2))
    return keys, docs, others, *(np.concatenate([b[i] for b in blocks]) for i in (3, 4))


def _chained(blocks: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Chains worth aligning, from all matches of some documents."""
    keys, docs, others, at, other_at = _all_of(blocks)
    order = np.lexsort((others, docs))
    docs, others, places = docs[order], others[order], np.stack([at[order], other_at[order]], axis=1)
    starts = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (others[1:] != others[:-1])])
    ends = np.append(starts[1:], len(docs))
    several = ends - starts >= _CHAIN_SEEDS
    pairs, found = [], []

    def batch() -> pa.RecordBatch:
        mine, theirs = (keys[of[pairs]] for of in (docs, others))
        ids = [pa.array(np.ascontiguousarray(k[:, i])) for k in (mine, theirs) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*ids, pa.array(found, _CHAIN)], ["doc", "doc_text", "other", "other_text", "chain"])

    for start, end in zip(starts[several].tolist(), ends[several].tolist()):
        for chain in chains(stretches(places[start:end])):
            if _worth_aligning(chain):
                pairs.append(start)
                found.append([{"x": x, "y": y, "n": n} for x, y, n, _ in chain])
        if len(found) >= 10_000:
            yield batch()
            pairs.clear()
            found.clear()
    if found:
        yield batch()


def _first_of_all(blocks: list[bytes], chosen: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Keys and matches of the chosen seeds of all blocks."""
    keys, docs, places, seeds, n = [], [], [], [], 0
    for block in blocks:
        some, doc, at, sent = unpacked(block)
        hashes = np.zeros((len(at), 8), np.uint8)
        hashes[:, 2:] = sent
        hashes = hashes.view("<u8").ravel()
        mine = chosen(hashes)
        keys.append(some)
        docs.append((np.cumsum(doc, dtype=np.int32) + np.int32(n))[mine])
        places.append(np.cumsum(at, dtype=np.int32)[mine])
        seeds.append(hashes[mine])
        n += len(some)
    own, rank = _ranked(np.concatenate(keys))
    of, at, hashes = rank[np.concatenate(docs)], np.concatenate(places), np.concatenate(seeds)
    if not len(of):
        return own, of, of, at, at
    first, place, after = first_holders(hashes, of, at)
    return own, of[after], first[after], at[after], place[after]


def linked_chains(texts: DataFrame) -> DataFrame:
    """``doc, doc_text, other, other_text, chain``: stretches of ``doc`` that an
    earlier document has in the same order.

    ``texts`` has ``doc, doc_text, text``, in one or more rows a document.  Each
    seed of a document matches one place, so the matches of a document, which
    one task chains, are no more than its words allow.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parts = -(-n_bytes // PART_BYTES)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[bytes, int] = {}
        keys, found, n = [], [], 0

        def sent() -> pa.RecordBatch:
            rows = _matched_here(parts, np.array(keys, np.int64), [len(h) for h, _ in found], *(np.concatenate(c) for c in zip(*found)))
            part, seeds, matches = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(seeds, pa.binary()), pa.array(matches, pa.binary())], ["part", "seeds", "matches"])

        for batch in batches:
            for doc, own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                hashes, at = text_seeds(text.as_py(), memory)
                if len(hashes):
                    keys.append((doc, own))
                    found.append((hashes, at))
                    n += len(hashes)
                if n >= OWN_SEEDS:
                    yield sent()
                    keys, found, n = [], [], 0
        if n:
            yield sent()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[bytes] = []
        for batch in batches:
            for block, matches in zip(batch.column(1), batch.column(2)):
                if matches.is_valid:
                    yield _by_document(parts, *unpacked(matches.as_py()))
                else:
                    blocks.append(block.as_py())
        for turn in range(_TURNS if blocks else 0):
            own, *matches = _first_of_all(blocks, lambda seeds: seeds // np.uint64(parts) % np.uint64(_TURNS) == turn)
            if len(matches[0]):
                yield _by_document(parts, own, *matches)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [unpacked(data.as_py()) for batch in batches for data in batch.column(1)]
        if blocks:
            yield from _chained(blocks)

    own = texts.mapInArrow(sampled, "part int, seeds binary, matches binary")
    matches = own.repartitionById(parts, "part").mapInArrow(compared, "part int, matches binary")
    return matches.repartitionById(parts, "part").mapInArrow(chained, "doc long, doc_text long, other long, other_text long, chain array<struct<x:int,y:int,n:int>>")


def stretches(places: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Matches that lie equally far apart in both documents, taken together:
    start, start in the other document, words, matches."""
    x, y = np.unique(places, axis=0).T
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    new = np.r_[True, (np.diff(x - y) != 0) | (np.diff(x) > SEED_WORDS + _STRETCH_GAP)]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(x))
    return list(zip(x[starts].tolist(), y[starts].tolist(), (x[ends - 1] - x[starts] + SEED_WORDS).tolist(), (ends - starts).tolist()))


def chains(parts: list[tuple[int, int, int, int]]) -> list[list[tuple[int, int, int, int]]]:
    """Chains of stretches that follow each other in both documents, best first.

    The best chain before each stretch is found with a Fenwick tree that holds
    the highest score of those ending up to each place in the other document.
    A gap costs by its length on both sides, which lets the tree compare scores
    without knowing where the next stretch lies.  A chain is broken at long gaps.
    """
    parts = sorted(parts)
    done = sorted(range(len(parts)), key=lambda i: parts[i][0] + parts[i][2])
    ends = sorted({y + n for _, y, n, _ in parts})
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ends) + 1)
    score, previous, closed = [0.0] * len(parts), [-1] * len(parts), 0
    for i, (x, y, n, _) in enumerate(parts):
        while parts[done[closed]][0] + parts[done[closed]][2] <= x:
            j = done[closed]
            end, other_end = parts[j][0] + parts[j][2], parts[j][1] + parts[j][2]
            entry, at = (score[j] + _GAP_COST * (end + other_end), j), bisect_right(ends, other_end)
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
            closed += 1
        best, at = (0.0, -1), bisect_right(ends, y)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - _GAP_COST * (x + y)
        score[i], previous[i] = n + max(0.0, gain), best[1] if gain > 0 else -1
    found, used = [], [False] * len(parts)
    for i in sorted(range(len(parts)), key=lambda i: -score[i]):
        chain: list[tuple[int, int, int, int]] = []
        while i >= 0 and not used[i]:
            used[i] = True
            x, y, n, _ = parts[i]
            if chain and max(chain[-1][0] - x - n, chain[-1][1] - y - n) > _LONGEST_GAP:
                found.append(chain[::-1])
                chain = []
            chain.append(parts[i])
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def _worth_aligning(chain: list[tuple[int, int, int, int]]) -> bool:
    (start, *_), (last, _, n, _) = chain[0], chain[-1]
    return last + n - start >= _CHAIN_WORDS and sum(c[3] for c in chain) >= _CHAIN_SEEDS


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits."""
    where: dict[str, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & where.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _same_run(a: list[str], b: list[str]) -> tuple[int, int]:
    """Words from the start on which both agree, and how many of them are equal.
    Replaced words count where at least as many equal ones follow."""
    n = same = equal = score = best = 0
    for i, (x, y) in enumerate(zip(a, b), 1):
        if x == y:
            equal += 1
            score += 1
            if score >= best:
                n, same, best = i, equal, score
        else:
            score -= 1
            if score < best - _LONGEST_DOUBT:
                break
    return n, same


def align(a: list[str], b: list[str], chain: list[tuple[int, int, int]]) -> tuple[int, int, float]:
    """Where the passage around a chain of ``start, other start, words`` begins and
    ends in ``a``, and which part of its words both share.

    Stretches are compared word by word and only the short gaps between them
    by their longest common subsequence, so long passages take no longer per word.
    """
    same = total = 0
    for i, (x, y, n) in enumerate(chain):
        same += sum(map(eq, a[x : x + n], b[y : y + n]))
        total += n
        if i + 1 < len(chain):
            gap, other = a[x + n : chain[i + 1][0]], b[y + n : chain[i + 1][1]]
            same += common_words(gap, other)
            total += max(len(gap), len(other))
    (s, t, _), (e, f, n) = chain[0], chain[-1]
    before, same_before = _same_run(a[:s][::-1], b[:t][::-1])
    after, same_after = _same_run(a[e + n :], b[f + n :])
    return s - before, e + n + after, (same + same_before + same_after) / max(1, total + before + after)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> tuple[Column, Column]:
    """What tells a document from others: its id and a hash of its text."""
    return F.coalesce(docs[id_col].cast("long"), F.lit(_NO_ID)), F.xxhash64(docs[text_col])


def _found(docs: DataFrame, id_col: str, text_col: str, min_words: int, min_identity: float) -> DataFrame:
    """Passages of each document, under its key ``doc, doc_text``."""
    doc, doc_text = _keyed(docs, id_col, text_col)
    texts = in_small_batches(docs).select(doc.alias("doc"), doc_text.alias("doc_text"), F.col(text_col).alias("text"))

    linked = checkpointed(linked_chains(texts).withColumn("number", F.monotonically_increasing_id()))

    # Both documents' words come from one join with the texts.
    last = F.element_at("chain", -1)
    own = linked.select("doc", "doc_text", "number", F.struct("doc", "doc_text", "other", "chain").alias("of"), F.col("chain")[0]["x"].alias("start"), (last["x"] + last["n"]).alias("end"))
    theirs = linked.select(F.col("other").alias("doc"), F.col("other_text").alias("doc_text"), "number", F.lit(None).alias("of"), F.col("chain")[0]["y"].alias("start"), (last["y"] + last["n"]).alias("end"))
    begin = F.greatest(F.col("start") - _MARGIN, F.lit(0))
    words = F.array_join(F.slice(words_of("text"), begin + 1, F.col("end") + _MARGIN - begin), " ")
    cut = own.union(theirs).join(texts, ["doc", "doc_text"]).select("number", "of", words.alias("words"))
    is_own = F.col("of").isNotNull()
    both = cut.groupBy("number").agg(
        F.first("of", ignorenulls=True).alias("of"), F.max(F.when(is_own, F.col("words"))).alias("own"), F.max(F.when(~is_own, F.col("words"))).alias("theirs")
    )
    aligned = F.pandas_udf(_aligned, "struct<start_word:int,end_word:int,identity:double>")
    spans = both.select("of.*", aligned("of.chain", "own", "theirs").alias("a")).where(F.col("a.identity") >= min_identity)
    per_doc = spans.groupBy("doc", "doc_text").agg(F.sort_array(F.collect_set(F.struct("a.start_word", "a.end_word", "other", "a.identity"))).alias("spans"))
    return _joined(per_doc).where(F.col("end_word") - F.col("start_word") >= min_words)


def _aligned(chain: pd.Series, own: pd.Series, theirs: pd.Series) -> pd.DataFrame:
    rows = []
    for parts, a, b in zip(chain, own, theirs):
        a0, b0 = max(0, parts[0]["x"] - _MARGIN), max(0, parts[0]["y"] - _MARGIN)
        start, end, same = align(a.lower().split(" "), b.lower().split(" "), [(c["x"] - a0, c["y"] - b0, c["n"]) for c in parts])
        rows.append((start + a0, end + a0, same))
    return pd.DataFrame(rows, columns=["start_word", "end_word", "identity"])


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    Returns one row per passage: ``doc_id``, ``start_word`` and ``end_word``
    (exclusive, counted from 0), ``n_words``, ``first_docs`` (ids of earlier
    documents that have its parts) and ``identity`` (smallest part of words
    shared with them).  Case and white space don't matter.  The first document
    with a passage has no row for it.

    Documents are in order of their ids.  Different texts under one id are
    different documents, in order of their hashes; those without an id come
    last, and their id in ``first_docs`` is null.  Rows that repeat both id and
    text are one document.  Null and short texts give no rows.
    """
    found = _found(docs, id_col, text_col, min_words, min_identity)
    return found.select(
        F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"),
        "start_word",
        "end_word",
        (F.col("end_word") - F.col("start_word")).alias("n_words"),
        F.transform("first_docs", lambda d: F.nullif(d, F.lit(_NO_ID))).alias("first_docs"),
        "identity",
    )


def _joined(per_doc: DataFrame) -> DataFrame:
    """Unite spans of a document that overlap or nearly touch."""
    united = F.expr(
        f"""aggregate(spans, cast(array() as array<struct<start_word:int,end_word:int,first_docs:array<bigint>,identity:double>>),
              (done, x) -> if(size(done) > 0 and x.start_word <= element_at(done, -1).end_word + {_JOINED},
                concat(slice(done, 1, size(done) - 1), array(named_struct(
                  'start_word', element_at(done, -1).start_word,
                  'end_word', greatest(element_at(done, -1).end_word, x.end_word),
                  'first_docs', array_union(element_at(done, -1).first_docs, array(x.other)),
                  'identity', least(element_at(done, -1).identity, x.identity)))),
                concat(done, array(named_struct('start_word', x.start_word, 'end_word', x.end_word,
                  'first_docs', array(x.other), 'identity', x.identity)))))"""
    )
    return per_doc.select("doc", "doc_text", F.explode(united).alias("p")).select("doc", "doc_text", "p.*")


_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, cut in zip(texts, spans):
        if cut is None or not len(cut):
            out.append(text)
            continue
        ends = [0] + [m.end() for m in _WORD.finditer(text)]
        ends[0] = len(text) - len(text.lstrip(" \t\n\v\f\r"))
        kept, at = [], 0
        for span in cut:
            kept.append(text[at : ends[span["start_word"]]])
            at = ends[span["end_word"]]
        out.append("".join(kept) + text[at:])
    return pd.Series(out, dtype=object)


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """``docs`` without the passages that :func:`shared_passages` finds.

    Other columns stay as they are.  A document of which nothing but white
    space is left goes; one that had no words before stays.
    """
    cuts = _found(docs, id_col, text_col, min_words, min_identity).groupBy(F.col("doc").alias("_cut_doc"), F.col("doc_text").alias("_cut_text")).agg(
        F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("_cut")
    )
    doc, doc_text = _keyed(docs, id_col, text_col)
    cut = F.pandas_udf(_without, "string")
    joined = docs.join(cuts, (doc == cuts["_cut_doc"]) & (doc_text == cuts["_cut_text"]), "left").withColumn(
        text_col, F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(cut(text_col, "_cut"))
    )
    return joined.where(F.col("_cut").isNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).drop("_cut_doc", "_cut_text", "_cut")
