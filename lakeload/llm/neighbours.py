"""Approximate nearest neighbours with a small-world graph per shard.

Distinct vectors are dealt out over shards of bounded size. Each shard becomes a hierarchy
of proximity graphs: every layer holds about a sixteenth of the one below, and each vector
links to near ones in different directions. A shard is stored as one row of flat arrays. A search
descends the layers and widens its beam on the lowest; many queries advance together. The
best of all shards are merged.

Copies of a vector would crowd out its other links, so only one is in the graph. It stands
for those of its copies that can appear in a result: the ones with the smallest ids.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.tables import saved


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def _layer(points: np.ndarray, links: int) -> np.ndarray:
    """Up to ``links`` neighbours of each point, -1 where there are fewer.

    Half of them are the nearest that aren't nearer to a chosen one than to the point, so
    that they lead in different directions; the rest are points that chose this one, then
    the nearest left over.
    """
    n, wide = len(points), min(2 * links, len(points) - 1)
    out = np.full((n, links), -1, np.int32)
    if wide < 1:
        return out
    near = np.empty((n, wide), np.int32)
    chosen = np.zeros((n, wide), bool)
    for at in range(0, n, 512):
        own = points[at : at + 512]
        d = _distances(own, points)
        d[np.arange(len(own)), np.arange(at, at + len(own))] = np.inf
        part = np.argpartition(d, wide - 1, axis=1)[:, :wide]
        part = np.take_along_axis(part, np.argsort(np.take_along_axis(d, part, 1), axis=1), 1)
        near[at : at + 512] = part
        to_own, among = np.take_along_axis(d, part, 1), points[part]
        square = (among**2).sum(-1)
        between = square[:, :, None] - 2 * among @ among.transpose(0, 2, 1) + square[:, None]
        keep = chosen[at : at + 512]
        for k in range(wide):
            blocked = (keep[:, :k] & (between[:, k, :k] < to_own[:, k, None])).any(1)
            keep[:, k] = ~blocked & (keep[:, :k].sum(1) < links // 2)
    rows, cols = np.nonzero(chosen)
    there, back = near[rows, cols], rows.astype(np.int32)
    order = np.argsort(there, kind="stable")
    there, back = there[order], back[order]
    begins = np.searchsorted(there, np.arange(n + 1))
    for i in range(n):
        own = [*near[i][chosen[i]], *back[begins[i] : begins[i + 1]][: links // 2], *near[i]]
        own = list(dict.fromkeys(own))[:links]
        out[i, : len(own)] = own
    return out


def build_graph(points: np.ndarray, links: int = 32, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the lowest up: the points' numbers in the shard, and their neighbours as
    places in the same layer."""
    rng, layers, members = np.random.default_rng(seed), [], np.arange(len(points))
    while True:
        layers.append((members, _layer(points[members], links)))
        if len(members) <= links:
            return layers
        members = np.sort(rng.choice(members, max(1, len(members) // 16), replace=False))


def search(
    points: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, beam: int = 160
) -> np.ndarray:
    """Numbers of the ``beam`` points nearest to each query that the graph leads to, -1 for none."""
    count, entry = np.arange(len(queries))[:, None], None
    for depth in reversed(range(len(layers))):
        members, links = layers[depth]
        width = min(beam if depth == 0 else 16, len(members))
        own = points[members]
        measure = lambda places: ((own[places] - queries[:, None]) ** 2).sum(-1)
        start = np.arange(min(width, len(members)))[None].repeat(len(queries), 0) if entry is None else np.searchsorted(members, entry)
        seen = np.zeros((len(queries), len(members) + 1), bool)  # the last place is for "none"
        seen[count, start] = True
        held = np.full((len(queries), width), -1)
        far = np.full((len(queries), width), np.inf, points.dtype)
        held[:, : start.shape[1]], far[:, : start.shape[1]] = start[:, :width], measure(start)[:, :width]
        done = held < 0
        while not done.all():
            open_ = np.where(done, np.inf, far)
            step = np.argpartition(open_, min(3, width - 1), axis=1)[:, :4]
            live = np.isfinite(np.take_along_axis(open_, step, 1))
            done[count, step] = True
            new = links[np.take_along_axis(held, step, 1)]
            new = np.where(live[:, :, None], new, -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[count, new]] = -1
            seen[count, new] = True
            seen[:, -1] = False
            d = np.where(new >= 0, measure(new), np.inf)
            held, far = np.concatenate([held, new], 1), np.concatenate([far, d], 1)
            done = np.concatenate([done, new < 0], 1)
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            held, far, done = (np.take_along_axis(a, best, 1) for a in (held, far, done))
            done |= ~np.isfinite(far)
        order = np.argsort(far, axis=1)
        held, far = np.take_along_axis(held, order, 1), np.take_along_axis(far, order, 1)
        entry = members[held]
    return np.where(np.isfinite(far), entry, -1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared.

    Left out are null ids, null vectors, those with a null or non-finite component, zero
    vectors, and vectors of another length than most. Of rows that share an id, the one with
    the smallest vector counts.
    """
    d = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).dropna()
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    d = d.where(sound & F.exists("embedding", lambda x: x != 0))
    length = d.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    d = d.where(F.size("embedding") == (length["n"] if length else 0))
    return d.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


GRAPHS = "shard long, graph binary"


def shard_graphs(vectors: DataFrame, shards: int, nearest: int = 10) -> DataFrame:
    """One row per shard: its vectors, their ids and the layers of its graph."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    kept = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= nearest + 1).drop("_copy")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points = np.stack(rows["embedding"].to_numpy())
        # Copies are told by their bytes; zeros are made positive first.
        _, first, group = np.unique((points + 0.0).view(f"V{8 * points.shape[1]}").ravel(), return_index=True, return_inverse=True)
        order = np.argsort(group, kind="stable")
        graph = {
            "points": points[first],
            "ids": rows["vec_id"].to_numpy()[order],
            "begins": np.searchsorted(group[order], np.arange(len(first) + 1)),
            "layers": build_graph(points[first].astype(np.float32)),
        }
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "graph": [pickle.dumps(graph)]})

    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard")
    return kept.select("vec_id", "embedding", shard).groupBy("shard").applyInPandas(build, GRAPHS)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 10, shard_size: int = 8_000) -> DataFrame:
    """query_id, rank, vec_id and score of the ``nearest`` vectors found for each query.

    ``vectors`` and ``queries`` come from :func:`usable_vectors`. The score is the Euclidean
    distance, in doubles, on the vectors themselves; ties go to the smaller id. A query is
    no neighbour of its own. Every shard answers every query; queries stream past a shard
    in batches, so their number needs no memory.
    """
    shards = max(1, -(-vectors.count() // shard_size))
    graphs = saved(shard_graphs(vectors, shards, nearest), "vector-graphs")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "embedding")
    both = graphs.select("shard", F.lit(None).cast("long").alias("vec_id"), F.lit(None).cast("array<double>").alias("embedding"), "graph")
    both = both.unionByName(asked.withColumns({"shard": F.col("shard").cast("long"), "graph": F.lit(None).cast("binary")}))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, graph = None, None
        for batch in batches:
            for number, rows in batch.groupby("shard", sort=False):
                told = rows["graph"].notna()
                if told.any():
                    shard, graph = number, pickle.loads(rows["graph"][told].iloc[0])
                    graph["light"] = graph["points"].astype(np.float32)
                rows = rows[~told]
                if number == shard:
                    for at in range(0, len(rows), 256):
                        yield _answers(graph, rows.iloc[at : at + 256], nearest)

    found = (
        both.repartition("shard")
        .sortWithinPartitions("shard", F.col("vec_id").asc_nulls_first())
        .mapInPandas(answer, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _answers(graph: dict, rows: pd.DataFrame, nearest: int) -> pd.DataFrame:
    asked, own = np.stack(rows["embedding"].to_numpy()), rows["vec_id"].to_numpy(np.int64)
    found = search(graph["light"], graph["layers"], asked.astype(np.float32))[:, : 2 * nearest + 2]
    out = []
    for query, vector, places in zip(own, asked, found):
        places = places[places >= 0]
        scores = np.sqrt(((graph["points"][places] - vector) ** 2).sum(1))
        pairs = [
            (score, int(i))
            for place, score in zip(places, scores.tolist())
            for i in graph["ids"][graph["begins"][place] : graph["begins"][place + 1]]
            if i != query
        ]
        out += [(query, i, score) for score, i in sorted(pairs)[:nearest]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
