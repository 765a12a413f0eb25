"""Near-duplicate vectors by cosine, found with small-world graphs per shard.

Vectors are dealt into shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph, and the vectors of every shard query the graphs of
all others and their own.  A query's beam is widened until nothing above the
threshold can lie beyond it and an exact audit of sampled queries passes.
Pairs count only if their cosine in double precision reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from quotemill.llm.components import connected_components
from quotemill.llm.tables import checkpointed

#: Numbers in the vectors of a shard at most, on average: 65,536 vectors of 64.
SHARD_NUMBERS = 1 << 22
#: Parts in which a shard's vectors search a graph, each in a task of its own.
QUERY_PARTS = 8
#: Links that a vector makes on joining the graph, and that it keeps in all.
JOIN_LINKS = 8
KEPT_LINKS = 24
#: Each layer above the lowest holds one in so many vectors of the one below.
LAYER_RATIO = 16
#: Beams of a row that joins a graph, and of a query before the audit widens it.
JOIN_BEAM = 16
FIRST_BEAM = 16
#: A beam of more than one in so many vectors is slower than comparing with all.
_WIDEST = 64
#: Vectors that join a graph together, queries searched together, and audited of each part.
_JOINING = 1024
_TOGETHER = 512
_AUDITED = 64
_AUDIT_RECALL = 0.99
#: Slack between single and double precision.
_SLACK = 1e-4


def _best(values: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest values of each row, in no order."""
    n = min(n, values.shape[1])
    return np.argpartition(-values, n - 1, axis=1)[:, :n]


def _chosen_links(new: np.ndarray, vectors: np.ndarray, ids: np.ndarray, like: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each new row among its candidates (similarity -2: none).

    A candidate nearer to a chosen link than to the row itself comes last, so
    that links lead in different directions.
    """
    order = np.argsort(-like, axis=1)[:, : 2 * JOIN_LINKS]
    ids, like = np.take_along_axis(ids, order, 1), np.take_along_axis(like, order, 1)
    near = vectors[ids]
    among = near @ near.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        chosen[:, i] = (like[:, i] > -2) & ~(chosen & (among[:, i] > like[:, i, None])).any(axis=1)
    rank = np.where(chosen, 0, 1000) + np.arange(ids.shape[1])
    first = np.argsort(np.where(like > -2, rank, 9999), axis=1)[:, :JOIN_LINKS]
    return np.take_along_axis(ids, first, 1), np.take_along_axis(like, first, 1)


def _joined(vectors: np.ndarray, above: list[np.ndarray], n: int) -> np.ndarray:
    """Links (row numbers, -1 where there are fewer) of the first ``n`` rows.

    The rows of the layer above start with their links there.  The others join
    in order: each searches the graph so far and links to near rows before it.
    Links count both ways; a row keeps its own and the nearest made to it.
    """
    size = len(above[0]) if above else 0
    links = np.full((n, KEPT_LINKS), -1, np.int32)
    worth = np.full((n, KEPT_LINKS), -9, np.float32)  # similarity, 4 more for a row's own links
    if size:
        links[:size] = above[0]
        there = np.einsum("id,ikd->ik", vectors[:size], vectors[above[0]])
        worth[:size] = np.where(above[0] < 0, -9, there + 4 * (np.arange(KEPT_LINKS) < JOIN_LINKS))
    while size < n:
        rows = np.arange(size, min(n, size + _JOINING, max(2 * size, 64)))
        new = vectors[rows]
        near = np.where(np.arange(len(rows)) < np.arange(len(rows))[:, None], new @ new.T, -2)
        at = _best(near, JOIN_LINKS)
        ids, like = at + size, np.take_along_axis(near, at, 1)
        if size:
            found = [search(new[i : i + _TOGETHER], vectors, [links[:size], *above], JOIN_BEAM) for i in range(0, len(new), _TOGETHER)]
            ids = np.concatenate([ids, np.concatenate([f[0] for f in found])], 1)
            like = np.concatenate([like, np.concatenate([f[1] for f in found])], 1)
        to, like = _chosen_links(new, vectors, np.where(like > -2, ids, 0), like)
        made = like > -2
        width = to.shape[1]
        links[rows, :width] = np.where(made, to, -1)
        worth[rows, :width] = np.where(made, like + 4, -9)
        # The other way: each target keeps the best of what it has and what is new.
        target, back = np.unique(to[made], return_inverse=True)
        source = np.broadcast_to(rows[:, None], to.shape)[made]
        owner = np.concatenate([np.repeat(np.arange(len(target)), KEPT_LINKS), back])
        link = np.concatenate([links[target].ravel(), source])
        value = np.concatenate([worth[target].ravel(), like[made]])
        order = np.lexsort((-value, owner))
        owner, link, value = owner[order], link[order], value[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = place < KEPT_LINKS
        links[target[owner[kept]], place[kept]] = link[kept]
        worth[target[owner[kept]], place[kept]] = value[kept]
        size = int(rows[-1]) + 1
    return links


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Layers from the lowest up; each holds the first rows of the one below."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    graph: list[np.ndarray] = []
    for n in reversed(sizes):
        graph.insert(0, _joined(vectors, graph, n))
    return graph


def _search_layer(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of many queries at once: rows and their similarities.

    What a query has seen is remembered in a table sized by its beam, in which
    a later row may take an earlier one's place.  A row can then be found
    twice, which takes room in the beam but loses nothing from the result.
    """
    q, n = len(queries), len(links)
    slots = 1 << (64 * beam - 1).bit_length()
    seen = np.full((q, slots), n, np.int32)
    ids = np.full((q, beam), n, np.int32)
    like = np.full((q, beam), -2, np.float32)
    done = np.ones((q, beam), bool)
    ids[:, :1], done[:, :1] = starts, False
    like[:, 0] = np.einsum("qd,qd->q", queries, vectors[starts[:, 0]])
    seen[np.arange(q), starts[:, 0] % slots] = starts[:, 0]
    active = np.arange(q)
    while len(active):
        # Expand the best few entries not yet looked at.
        rank = _best(np.where(done[active], -9, like[active]), 4)
        fresh = ~done[active[:, None], rank]
        who, at = np.nonzero(fresh)
        done[active[who], rank[who, at]] = True
        found = np.full((*rank.shape, KEPT_LINKS), n, np.int32)
        found[who, at] = links[ids[active[who], rank[who, at]]]
        found = found.reshape(len(active), -1)
        found[found < 0] = n
        found.sort(axis=1)
        known = seen[active[:, None], found % slots] == found
        known[:, 1:] |= found[:, 1:] == found[:, :-1]
        who, at = np.nonzero(~known & (found < n))
        row = found[who, at]
        seen[active[who], row % slots] = row
        near = np.full(found.shape, -2, np.float32)
        near[who, at] = np.einsum("id,id->i", queries[active[who]], vectors[row])
        all_like = np.concatenate([like[active], near], 1)
        best = _best(all_like, beam)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], found], 1), best, 1)
        like[active] = np.take_along_axis(all_like, best, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], near == -2], 1), best, 1)
        active = active[~done[active].all(axis=1)]
    return ids, like


def search(queries: np.ndarray, vectors: np.ndarray, graph: list[np.ndarray], beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Approximate nearest rows of each query; missing ones have a similarity of -2."""
    starts = np.zeros((len(queries), 1), np.int64)
    for links in graph[:0:-1]:
        ids, like = _search_layer(queries, vectors, links, starts, 4)
        starts = np.take_along_axis(ids, like.argmax(axis=1)[:, None], 1)
    return _search_layer(queries, vectors, graph[0], starts, beam)


def pairs_above(queries: np.ndarray, vectors: np.ndarray, graph: list[np.ndarray], threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector numbers of the pairs at least ``threshold`` alike.

    Queries whose whole beam lies above the threshold are searched again with
    a wider one; a beam that would hold a large part of the shard is replaced
    by comparing with all of it.
    """
    left, out = np.arange(len(queries)), []
    while len(left):
        if _WIDEST * beam > len(vectors):
            who, row = np.nonzero(queries[left] @ vectors.T >= threshold)
            out.append((left[who], row))
            break
        ids, like = search(queries[left], vectors, graph, beam)
        full = (like >= threshold).sum(axis=1) >= beam
        who, at = np.nonzero((like >= threshold) & ~full[:, None])
        who, row = np.divmod(np.unique(who * len(vectors) + ids[who, at]), len(vectors))
        out.append((left[who], row))
        left, beam = left[full], beam * 4
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (left, left)


def _audited_beam(queries: np.ndarray, vectors: np.ndarray, graph: list[np.ndarray], threshold: float) -> int:
    """Smallest beam, doubling, with which evenly picked queries miss almost nothing."""
    picked = queries[:: max(1, len(queries) // _AUDITED)]
    there = int((picked @ vectors.T >= threshold).sum())
    beam = FIRST_BEAM
    while _WIDEST * beam <= len(vectors) and len(pairs_above(picked, vectors, graph, threshold, beam)[0]) < _AUDIT_RECALL * there:
        beam *= 2
    return beam


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def _shard_row(pdf: pd.DataFrame) -> pd.DataFrame:
    """One shard as a row: ids, copies, vectors as they came and the packed graph."""
    pdf = pdf.sort_values("hash", kind="stable")
    vectors = np.stack(pdf["vector"].to_list())
    graph = build_graph(_unit(vectors).astype(np.float32))
    return pd.DataFrame(
        {
            "dim": [pdf["dim"].iat[0]],
            "shard": [pdf["shard"].iat[0]],
            "shards": [pdf["shards"].iat[0]],
            "ids": [pdf["id"].to_numpy(np.int64).tobytes()],
            "copies": [pdf["copies"].to_numpy(np.int64).tobytes()],
            "vectors": [vectors.tobytes()],
            "graph": [b"".join(g.tobytes() for g in graph)],
            "sizes": [[len(g) for g in graph]],
        }
    )


def _query_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every shard's vectors in parts, without the graph; ``start`` is a part's first row."""
    for pdf in batches:
        for shard in pdf.to_dict("records"):
            n = len(shard["ids"]) // 8
            ends = [n * i // QUERY_PARTS for i in range(QUERY_PARTS + 1)]
            for part, (start, end) in enumerate(zip(ends, ends[1:])):
                if start < end:
                    cut = {c: shard[c][len(shard[c]) // n * start : len(shard[c]) // n * end] for c in ("ids", "copies", "vectors")}
                    yield pd.DataFrame([{"dim": shard["dim"], "shard": shard["shard"], "shards": shard["shards"], "part": part, "start": start, **cut}])


def _linked(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between a part of one shard's vectors and another shard, or its own.

    Per linked vector: how many others it links with, copies included, and one
    vector of the group that the links here put it in.  Within a shard each
    part counts the links of its own vectors only.
    """
    if left.empty or right.empty:
        return pd.DataFrame({"id": [], "n": [], "peer": []}, dtype=np.int64)
    q, s = left.iloc[0], right.iloc[0]
    same = q["shard"] == s["shard"]
    qids, sids, qcopies, scopies = (np.frombuffer(x[c], np.int64) for c in ("ids", "copies") for x in (q, s))
    kind = np.float32 if len(s["vectors"]) == 4 * int(s["dim"]) * len(sids) else np.float64
    qv, sv = (_unit(np.frombuffer(x["vectors"], kind).reshape(-1, int(q["dim"]))) for x in (q, s))
    rows = np.frombuffer(s["graph"], np.int32).reshape(-1, KEPT_LINKS)
    graph = np.split(rows, np.cumsum(s["sizes"])[:-1])
    small, among = qv.astype(np.float32), sv.astype(np.float32)
    beam = _audited_beam(small, among, graph, threshold - _SLACK)
    # Nodes are the shard's rows, then the asking ones unless they are among them.
    first = int(q["start"]) if same else len(sids)
    ids, copies = (sids, scopies) if same else (np.r_[sids, qids], np.r_[scopies, qcopies])
    n = np.zeros(len(ids), np.int64)
    group = np.arange(len(ids))
    for start in range(0, len(qv), _TOGETHER):
        a, b = pairs_above(small[start : start + _TOGETHER], among, graph, threshold - _SLACK, beam)
        a = a + start
        exact = [np.einsum("id,id->i", qv[a[i : i + 65536]], sv[b[i : i + 65536]]) >= threshold for i in range(0, len(a), 65536)]
        linked = np.concatenate([np.zeros(0, bool), *exact]) & (a + first != b)
        a, b = a[linked] + first, b[linked]
        np.add.at(n, a, copies[b])
        if not same:
            np.add.at(n, b, copies[a])
        while len(a) and (group[a] != group[b]).any():
            low = np.minimum(group[a], group[b])
            for end in (a, b):
                np.minimum.at(group, group[end], low)
                np.minimum.at(group, end, low)
            group = group[group]
    has = np.flatnonzero((n > 0) | (group != np.arange(len(ids))))
    return pd.DataFrame({"id": ids[has], "n": n[has], "peer": ids[group[has]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", shard_numbers: int = SHARD_NUMBERS) -> DataFrame:
    """Links and group of every vector; vectors link at cosine ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, its own included) and
    ``kept`` (true for that id).  Equal vectors are searched as one and link
    with each other.  Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing; vectors of different length don't
    link.  Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = checkpointed(
        rows.where(valid & F.col("vec_id").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dim", F.size("vector"))
    )
    in_shards = F.greatest(F.ceil(F.count(F.lit(1)) * F.col("dim") / shard_numbers), F.lit(1))
    shards = classes.groupBy("dim").agg(in_shards.cast("int").alias("shards"))
    dealt = classes.join(shards, "dim").withColumn("hash", F.xxhash64("id")).withColumn("shard", F.pmod("hash", "shards").cast("int"))
    # Stated numbers of partitions keep small shuffles from being merged into one task.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    built = checkpointed(
        dealt.repartition(tasks, "dim", "shard")
        .groupBy("dim", "shard")
        .applyInPandas(
            _shard_row,
            "dim int, shard int, shards int, ids binary, copies binary, vectors binary, graph binary, sizes array<int>",
        )
    )
    # Each pair of shards meets once: the first one's vectors query the other's graph.
    parts = built.drop("graph", "sizes").mapInPandas(
        _query_parts, "dim int, shard int, shards int, part int, start long, ids binary, copies binary, vectors binary"
    )
    asking = parts.withColumn("other", F.explode(F.expr("sequence(shard, shards - 1)")))
    asked = built.withColumn("by", F.explode(F.expr("sequence(0, shard)"))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(QUERY_PARTS - 1)))
    )
    found = checkpointed(
        asking.repartition(tasks, "dim", "shard", "part", "other")
        .groupBy("dim", "shard", "part", "other")
        .cogroup(asked.repartition(tasks, "dim", "by", "part", "shard").groupBy("dim", "by", "part", "shard"))
        .applyInPandas(lambda a, b: _linked(a, b, threshold), "id long, n long, peer long")
    )
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    per_class = (
        classes.join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            F.col("vector").alias("_vector"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    result = rows.join(per_class, F.col("vector") == F.col("_vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
