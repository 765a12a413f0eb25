"""Language-model scores by logistic mixing of context bit predictors.

The model codes a text token by token and a token bit by bit, ending with a
space.  Several predictors give each bit's odds from what came before in the
token: the whole token so far, counted exactly over the corpus, and hashed
contexts of its last one, two, three and five bytes.  A gate picked by how often the
whole context was seen, and for how long it has left no choice, chooses the weights that combine them; the weights learn
online, token after token, and a last table corrects the result where it
turned out over- or underconfident.

Everything counted comes from all training texts.  Tokens are dealt out by
their first bytes, so each task knows every token that shares a longer start,
and a token's probability by its bits is computed once however often it occurs.

The word before a token is a context too.  Every pair of neighbouring words is
counted; a discount taken from each pair's count is the share that a context
leaves to the probability by bits, so that together they still sum to one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from quotemill.llm.tables import checkpointed, in_small_batches

#: First bytes by which tokens are dealt out; up to there contexts are hashed.
HEAD = 3
#: Slots shared by all hashed contexts.
SLOTS = 1 << 19
#: Bytes of a token up to which the whole token so far is a context.
LONGEST = 64
#: Pairs as frequent as one in so many tokens are looked up by every task; there
#: can't be more of them than that.
FREQUENT = 100_000
_GATES = 96
_INPUTS = 6
_BINS = 33
_RATE = 0.01
_TOGETHER = 8192
_MEMORY = 500_000
_ORDERS = ((1, 0xFF), (2, 0xFFFF), (3, 0xFFFFFF), (5, 0xFFFFFFFFFF))
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Mixer:
    """What the model has learned besides counts: gated weights and corrections."""

    weights: np.ndarray
    corrections: np.ndarray

    @staticmethod
    def untrained() -> Mixer:
        weights = np.zeros((_GATES, _INPUTS))
        weights[:, 0] = 0.7
        weights[:, 1:5] = 0.1
        return Mixer(weights, np.zeros((_GATES, _BINS)))


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.2) / (zeros + 0.2))


def _slot(context: np.ndarray, order: int, node: np.ndarray) -> np.ndarray:
    h = (context * np.uint64(8) + np.uint64(order)) * _MIX + node.astype(np.uint64)
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return (h >> np.uint64(45)).astype(np.int64)


def _columns(tokens: list[bytes], counts: np.ndarray) -> Iterator[tuple]:
    """All bits of sorted tokens, one bit position of all tokens at a time.

    Yields ``rows, bit, slots, zeros, ones, run``: the tokens that reach the
    position, their bits, the slots of their hashed contexts, how often each bit
    value followed the whole token so far (None while that is hashed too), and
    for how many bits before this one all such tokens agreed.
    """
    ended = [t[:LONGEST] + b" " if len(t) <= LONGEST else t[: LONGEST + 1] for t in tokens]
    width = max(map(len, ended), default=0)
    table = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in ended), np.uint8).reshape(-1, max(1, width))
    length = np.array([len(t) for t in ended])
    rows = np.arange(len(tokens))
    last = np.zeros(len(tokens), np.uint64)
    start = np.zeros(len(tokens), bool)
    start[:1] = True
    run = np.zeros(len(tokens), np.int64)
    for at in range(width):
        stay = length[rows] > at
        rows, last, start, run = rows[stay], last[stay], start[stay], run[stay]
        byte = table[rows, at]
        node = np.ones(len(rows), np.int64)
        for shift in range(7, -1, -1):
            bit = (byte >> shift) & 1
            slots = [_slot(last & np.uint64(mask), order, node) for order, mask in _ORDERS]
            if at < HEAD:
                slots.insert(0, _slot(last + np.uint64(at << 32), 4, node))
                yield rows, bit, slots, None, None, run
            else:
                firsts = np.flatnonzero(start)
                weight = counts[rows]
                sizes = np.diff(np.r_[firsts, len(rows)])
                every = np.repeat(np.add.reduceat(weight, firsts), sizes)
                ones = np.repeat(np.add.reduceat(weight * bit, firsts), sizes)
                yield rows, bit, slots, every - ones, ones, run
                run = np.where((ones == 0) | (ones == every), run + 1, 0)
            node = node * 2 + bit
            start[1:] |= (bit[1:] != bit[:-1])
        last = (last << np.uint64(8)) | byte.astype(np.uint64)


def _tails(tokens: list[bytes]) -> Iterator[tuple]:
    """The bits past ``LONGEST`` of very long tokens, seen by hashed contexts only."""
    for row, token in enumerate(tokens):
        if len(token) > LONGEST:
            for begin in range(LONGEST + 1, len(token) + 1, 1 << 16):
                piece = np.frombuffer((token + b" ")[begin - 5 : begin + (1 << 16)], np.uint8).astype(np.uint64)
                last = sum(piece[4 - i : len(piece) - 1 - i] << np.uint64(8 * i) for i in range(5))
                byte, node = piece[5:].astype(np.int64), np.ones(len(piece) - 5, np.int64)
                for shift in range(7, -1, -1):
                    bit = (byte >> shift) & 1
                    yield row, bit, [_slot(last & np.uint64(mask), order, node) for order, mask in _ORDERS]
                    node = node * 2 + bit


def gather_slots(tokens: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each slot's contexts were followed by a 0 and by a 1."""
    sums = np.zeros(2 * SLOTS)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(slots: list[np.ndarray], bit: np.ndarray, n: np.ndarray, most: int = 40) -> None:
        held.extend((s * 2 + bit, n) for s in slots)
        if len(held) >= most:
            at, n = (np.concatenate(x) for x in zip(*held))
            sums[:] += np.bincount(at, n, 2 * SLOTS)
            held.clear()

    for rows, bit, slots, *_ in _columns(tokens, counts):
        add(slots, bit, counts[rows])
    for row, bit, slots in _tails(tokens):
        add(slots, bit, np.full(len(bit), counts[row]))
    if held:
        add([], np.zeros(0), np.zeros(0), 0)
    return sums[::2], sums[1::2]


def _inputs(slots: list[np.ndarray], zeros, ones, run, table: np.ndarray, bit=None) -> tuple[np.ndarray, np.ndarray]:
    """Log odds by each predictor, and the gate.  With ``bit`` the token's own
    occurrence is taken out of the counts, as if it were still to come."""
    seen = [] if zeros is None else [(zeros, ones)]
    seen += [(table[0, s], table[1, s]) for s in slots]
    if bit is not None:
        seen = [(np.maximum(z - (1 - bit), 0), np.maximum(o - bit, 0)) for z, o in seen]
    x = np.stack([_odds(z, o) for z, o in seen] + [np.full(len(slots[0]), 0.3)], 1)
    total = seen[0][0] + seen[0][1]
    size = np.log2(total + 1).astype(np.int64)
    agreed = 32 + np.clip(size - 1, 0, 3) * 16 + np.minimum(run // 4, 15)
    one_sided = (total > 0) & ((seen[0][0] == 0) | (seen[0][1] == 0))
    return x, np.where(one_sided, agreed, np.minimum(size, 31))


def _bins(logit: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(logit * 2) + _BINS // 2, 0, _BINS - 1).astype(np.int64)


def learn_weights(tokens: list[bytes], counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Pass once over the training tokens, updating the weights as it goes.

    Returns, per gate, the sum of the weights it had and how many bits it had
    them for: means over all updates and tasks are steadier than the last ones.
    """
    weights = Mixer.untrained().weights
    step = np.full((_GATES, _INPUTS), 1e-3)
    sums = np.zeros((_GATES, _INPUTS + 1))
    for rows, bit, slots, zeros, ones, run in _columns(tokens, counts):
        for i in range(0, len(rows), _TOGETHER):
            part = slice(i, i + _TOGETHER)
            n = counts[rows[part]]
            b = bit[part].astype(float)
            given = (None, None) if zeros is None else (zeros[part], ones[part])
            x, gate = _inputs([s[part] for s in slots], *given, run[part], table, b)
            p = 1 / (1 + np.exp(-np.clip((x * weights[gate]).sum(1), -15, 15)))
            size = np.bincount(gate, n, _GATES)[:, None]
            slope = np.stack([np.bincount(gate, n * (b - p) * x[:, k], _GATES) for k in range(_INPUTS)], 1) / (size + 1e-9)
            step = 0.95 * step + 0.05 * slope**2
            weights = weights + _RATE * slope / np.sqrt(step + 1e-8)
            sums += size * np.concatenate([weights, np.ones((_GATES, 1))], 1)
    return sums


def mean_weights(sums: np.ndarray) -> Mixer:
    """The mixer that all tasks' sums from :func:`learn_weights` give."""
    start, seen = Mixer.untrained(), sums[:, -1:]
    return Mixer(np.where(seen > 0, sums[:, :-1] / np.maximum(seen, 1e-9), start.weights), start.corrections)


def measure_odds(tokens: list[bytes], counts: np.ndarray, table: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Per gate and predicted odds: ones expected, ones met, and bits."""
    met = np.zeros((3, _GATES * _BINS))
    for rows, bit, slots, zeros, ones, run in _columns(tokens, counts):
        n = counts[rows]
        x, gate = _inputs(slots, zeros, ones, run, table, bit.astype(float))
        logit = np.clip((x * mixer.weights[gate]).sum(1), -25, 25)
        cell = gate * _BINS + _bins(logit)
        for row, value in enumerate((n / (1 + np.exp(-logit)), n * bit, n)):
            met[row] += np.bincount(cell, value, _GATES * _BINS)
    return met


def corrected(mixer: Mixer, met: np.ndarray) -> Mixer:
    """The mixer with its odds moved to what :func:`measure_odds` met, where that is much."""
    expected, seen, every = met.reshape(3, _GATES, _BINS)
    odds = lambda ones: np.log((ones + 0.5) / (np.maximum(every - ones, 0) + 0.5))
    return Mixer(mixer.weights, every / (every + 1000) * (odds(seen) - odds(expected)))


def _log_probability(x: np.ndarray, gate: np.ndarray, bit: np.ndarray, mixer: Mixer) -> np.ndarray:
    logit = np.clip((x * mixer.weights[gate]).sum(1), -25, 25)
    logit = np.clip(logit + mixer.corrections[gate, _bins(logit)], -25, 25)
    return -np.logaddexp(0, np.where(bit == 1, -logit, logit)) / math.log(10)


def score_tokens(tokens: list[bytes], counts: np.ndarray, table: np.ndarray, mixer: Mixer) -> np.ndarray:
    """log10 probability of each of the sorted tokens."""
    out = np.zeros(len(tokens))
    for rows, bit, slots, zeros, ones, run in _columns(tokens, counts):
        x, gate = _inputs(slots, zeros, ones, run, table)
        out[rows] += _log_probability(x, gate, bit, mixer)
    for row, bit, slots in _tails(tokens):
        nothing = np.zeros(len(bit))
        x, gate = _inputs(slots, nothing, nothing, 0, table)
        out[row] += _log_probability(x, gate, bit, mixer).sum()
    return out


def _tokens(text: str | None) -> list[bytes]:
    """Lower-cased words, then the end of the text, an empty token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def _counted(batches: Iterator[pa.RecordBatch], most: int = 300_000) -> Iterator[pa.RecordBatch]:
    """Token counts of a task, sent on whenever ``most`` different ones are held."""
    learned, others = Counter(), set()

    def held() -> pa.RecordBatch:
        names = list(learned.keys() | others)
        batch = pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array([learned[t] for t in names], pa.int64())], ["token", "n"])
        learned.clear()
        others.clear()
        return batch

    for batch in batches:
        for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            (learned if learn else others).update(_tokens(text))
        if len(learned) + len(others) >= most:
            yield held()
    yield held()


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, n`` of every token of ``text``; ``n`` counts rows with ``learn`` only."""
    return docs.select("text", "learn").mapInArrow(_counted, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _pairs(text: str | None, memory: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each token of a text: the key of it and the one before, and both hashes.
    Before the first comes the end of another text."""
    tokens = _tokens(text)
    if len(memory) > _MEMORY:
        memory.clear()
    hashes = []
    for t in (b"", *tokens):
        h = memory.get(t)
        if h is None:
            h = memory[t] = xxh64_intdigest(t, 42)
        hashes.append(h)
    every = np.array(hashes, np.uint64)
    before, token = every[:-1], every[1:]
    key = ((before ^ (before >> np.uint64(29))) * _MIX + token) * _MIX
    return (key ^ (key >> np.uint64(32))).view(np.int64), before.view(np.int64), token.view(np.int64)


def _counted_pairs(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Pair counts of a task, sent on whenever ``most`` tokens are held."""
    memory: dict[bytes, int] = {}
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def counted() -> pa.RecordBatch:
        key, before, token, learned = (np.concatenate(x) for x in zip(*held))
        keys, first, which = np.unique(key, return_index=True, return_inverse=True)
        n = np.bincount(which, learned, len(keys)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, before[first], token[first], n)], ["key", "before", "token", "n"])

    for batch in batches:
        for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = _pairs(text, memory)
            held.append((*found, np.full(len(found[0]), learn, np.int8)))
            size += len(found[0])
            if size >= most:
                yield counted()
                size = 0
    if held:
        yield counted()


def pair_scores(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``key, pairs, n, score`` of every token after every word it follows.

    ``known`` has ``token, n, score``: counts and log10 probabilities without
    the word before.  ``pairs`` is how often the pair was met in training.
    """
    counted = docs.select("text", "learn").mapInArrow(_counted_pairs, "key long, before long, token long, n long")
    pairs = checkpointed(counted.groupBy("key").agg(F.min("before").alias("before"), F.min("token").alias("follower"), F.sum("n").alias("pairs")))
    once, twice = pairs.agg(F.count_if(F.col("pairs") == 1), F.count_if(F.col("pairs") == 2)).first()
    discount = F.lit((once + 1) / (once + 2 * twice + 2))
    contexts = pairs.where("pairs > 0").groupBy("before").agg(F.sum("pairs").alias("seen"), F.count(F.lit(1)).alias("followers"))
    tokens = known.select(F.xxhash64("token").alias("follower"), "n", "score")
    left = discount * F.col("followers") / F.col("seen")
    both = (F.col("pairs") - discount) / F.col("seen") + left * F.pow(F.lit(10.0), F.col("score"))
    score = F.when(F.col("seen").isNull(), F.col("score")).when(F.col("pairs") > 0, F.log10(both)).otherwise(F.log10(left) + F.col("score"))
    return pairs.join(contexts, "before", "left").join(tokens, "follower").select("key", "pairs", "n", score.alias("score"))


def _by_head(batches: Iterator[pa.RecordBatch], least: int = 100_000) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Sorted tokens in groups that never part tokens with the same first bytes."""
    tokens: list[bytes] = []
    counts: list[int] = []

    def cut(at: int) -> tuple[list[bytes], np.ndarray]:
        order = sorted(range(at), key=lambda i: tokens[i] + b" ")
        group = [tokens[i] for i in order], np.array([counts[i] for i in order], float)
        del tokens[:at], counts[:at]
        return group

    for batch in batches:
        tokens += batch.column(0).to_pylist()
        counts += batch.column(1).to_pylist()
        if len(tokens) >= least:
            at = len(tokens) - 1
            while at and tokens[at - 1][:HEAD] == tokens[-1][:HEAD]:
                at -= 1
            if at:
                yield cut(at)
    if tokens:
        yield cut(len(tokens))


def _fit(dealt: DataFrame) -> tuple[np.ndarray, Mixer]:
    """Hashed context counts and the mixer, from all training tokens."""
    trained = dealt.where("n > 0")

    def slots(batches):
        for tokens, counts in _by_head(batches):
            zeros, ones = gather_slots(tokens, counts)
            used = np.flatnonzero(zeros + ones)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(zeros[used]), pa.array(ones[used])], ["slot", "zeros", "ones"])

    found = trained.mapInArrow(slots, "slot long, zeros double, ones double").groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    table = np.zeros((2, SLOTS), np.float32)
    table[:, found["slot"].to_numpy()] = found["zeros"].to_numpy(), found["ones"].to_numpy()

    def total(of, shape: tuple[int, ...]) -> np.ndarray:
        """Sum over all tasks of the arrays that ``of(tokens, counts)`` gives."""

        def arrays(batches):
            for tokens, counts in _by_head(batches):
                values = of(tokens, counts).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

        sums = trained.mapInArrow(arrays, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(math.prod(shape))
        out[sums["at"].to_numpy()] = sums["value"].to_numpy()
        return out.reshape(shape)

    mixer = mean_weights(total(lambda t, n: learn_weights(t, n, table), (_GATES, _INPUTS + 1)))
    return table, corrected(mixer, total(lambda t, n: measure_odds(t, n, table, mixer), (3, _GATES * _BINS)))


_HEAD_TYPE = pa.struct([("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every text, learned from the rows where ``learn`` holds.

    Tokens are words in lower case (A-Z) and one end for each text.  Returns
    one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens`` (all tokens trained on), ``base_score`` (the sum
    over tokens of log10((count + 0.1) / (train_tokens + 0.1 * (distinct + 1))))
    and ``score``, the model's.  Null texts are empty and consist of an end.
    Repeated rows score alike; without training rows all tokens are unknown.
    Tokens and pairs of them meet their counts by 64-bit hashes.
    """
    rows = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = checkpointed(token_counts(rows))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    dealt = checkpointed(counts.repartition(F.substring("token", 1, HEAD)).sortWithinPartitions("token"))
    table, mixer = _fit(dealt)

    def scored(batches):
        for tokens, n in _by_head(batches):
            values = score_tokens(tokens, n, table, mixer)
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary()), pa.array(n.astype(np.int64)), pa.array(values)], ["token", "n", "score"])

    known = checkpointed(dealt.mapInArrow(scored, "token binary, n long, score double"))
    paired = checkpointed(pair_scores(rows, known))
    often = F.col("pairs") * FREQUENT >= F.greatest(F.lit(total), F.lit(FREQUENT))
    top = paired.where(often).orderBy("key").toArrow()
    top_keys, top_n, top_score = (top[c].to_numpy() for c in ("key", "n", "score"))
    top_base = np.log10(top_n + 0.1)

    def parts(batches):
        memory: dict[bytes, int] = {}
        for batch in batches:
            row, key, times, heads = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = xxh3_64_intdigest(f"{doc} {text or ''}".encode("utf-8", "replace")) - (1 << 63)
                keys, n = np.unique(_pairs(text, memory)[0], return_counts=True)
                at = np.searchsorted(top_keys, keys)
                found = np.zeros(len(keys), bool)
                inside = at < len(top_keys)
                found[inside] = top_keys[at[inside]] == keys[inside]
                at, met = at[found], n[found]
                heads.append((own, doc, int(n.sum()), int(met.sum()), float(met @ top_base[at]), float(met @ top_score[at])))
                key.append(keys[~found])
                times.append(n[~found])
                row.append(np.full(len(key[-1]), own, np.int64))
            row, key, times = (np.concatenate([np.empty(0, np.int64), *x]) for x in (row, key, times))
            own, *columns = zip(*heads) if heads else ((),) * 6
            more = len(heads)
            filled = pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _HEAD_TYPE)], fields=list(_HEAD_TYPE)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[np.array(own, np.int64), row]),
                    pa.array(np.r_[np.array(own, np.int64), key]),
                    pa.array(np.r_[np.zeros(more, np.int64), times].astype(np.int32)),
                    pa.concat_arrays([filled, pa.nulls(len(row), _HEAD_TYPE)]),
                ],
                ["row", "key", "times", "head"],
            )

    split = rows.select("id", "text").mapInArrow(
        parts, "row long, key long, times int, head struct<id:long,n_tokens:long,n_known:long,base:double,score:double>"
    )
    rare = paired.where(~often).select(F.col("key").alias("_key"), "n", "score")
    joined = split.join(rare, (F.col("key") == F.col("_key")) & F.col("head").isNull(), "left")
    summed = joined.groupBy("row").agg(
        F.count("head").alias("copies"),
        F.first("head", ignorenulls=True).alias("head"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("met"),
        F.sum(F.col("times") * F.log10(F.col("n") + 0.1)).alias("base"),
        F.sum(F.col("times") * F.col("score")).alias("score"),
    )
    share = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    every = math.log10(total + 0.1 * (distinct + 1))
    return summed.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(
        F.col("head.id").alias("doc_id"),
        F.col("head.n_tokens").alias("n_tokens"),
        (F.col("head.n_known") + share("met")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head.base") + share("base") - F.col("head.n_tokens") * every).alias("base_score"),
        (F.col("head.score") + share("score")).alias("score"),
    )
