"""Approximate nearest neighbours by cosine, with a small-world graph per shard.

Equal vectors are indexed once, with their smallest keys, so a vector that a
third of the table repeats is one node.  Distinct vectors are dealt into
shards of bounded size.  Each shard becomes one row that holds its graph as
flat neighbour arrays.  Queries are sent to every shard in blocks, and the
best matches of all shards are merged by their exact cosine.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import read, written


@dataclass
class Graph:
    """A hierarchical small-world graph over unit vectors.

    ``links[level]`` has a row of neighbour positions for each vector, filled
    up with -1.  ``tops`` is each vector's highest level.
    """

    vectors: np.ndarray
    links: list[np.ndarray]
    tops: np.ndarray
    start: int

    def nearby(self, query: np.ndarray, start: int, level: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` best (cosine, position) that a best-first walk on one level finds, best first."""
        first = float(self.vectors[start] @ query)
        seen, best, todo, links = {start}, [(first, start)], [(-first, start)], self.links[level]
        while todo:
            near, at = heapq.heappop(todo)
            if len(best) == width and -near < best[0][0]:
                break
            fresh = [n for n in links[at].tolist() if n >= 0 and n not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for cosine, n in zip((self.vectors[fresh] @ query).tolist(), fresh):
                if len(best) < width:
                    heapq.heappush(best, (cosine, n))
                elif cosine > best[0][0]:
                    heapq.heapreplace(best, (cosine, n))
                else:
                    continue
                heapq.heappush(todo, (-cosine, n))
        return sorted(best, reverse=True)

    def search(self, query: np.ndarray, width: int) -> list[tuple[float, int]]:
        at = self.start
        for level in range(int(self.tops[self.start]), 0, -1):
            at = self.nearby(query, at, level, 1)[0][1]
        return self.nearby(query, at, 0, width)


def _spread(vectors: np.ndarray, found: list[tuple[float, int]], most: int) -> list[int]:
    """Neighbours in all directions: the nearest first, none that lies closer to a chosen one than to the centre."""
    places = [n for _, n in found]
    between = vectors[places] @ vectors[places].T
    chosen: list[int] = []
    for i, (cosine, _) in enumerate(found):
        if len(chosen) == most:
            break
        if not chosen or between[i, chosen].max() <= cosine:
            chosen.append(i)
    rest = [i for i in range(len(found)) if i not in set(chosen)]
    return [places[i] for i in chosen + rest[: most - len(chosen)]]


def build_graph(vectors: np.ndarray, neighbours: int = 12, width: int = 64) -> Graph:
    """Inserts the vectors one by one; the levels come from a fixed seed, so a task run again builds the same graph."""
    n = len(vectors)
    tops = np.minimum((-np.log(1 - np.random.default_rng(7).random(n)) / np.log(neighbours)).astype(np.int32), 8)
    sizes = [2 * neighbours] + [neighbours] * int(tops.max(initial=0))
    graph = Graph(vectors, [np.full((n, size), -1, np.int32) for size in sizes], tops, 0)
    for new in range(1, n):
        query, at = vectors[new], graph.start
        for level in range(int(tops[graph.start]), int(tops[new]), -1):
            at = graph.nearby(query, at, level, 1)[0][1]
        for level in range(min(int(tops[new]), int(tops[graph.start])), -1, -1):
            found, links = graph.nearby(query, at, level, width), graph.links[level]
            at = found[0][1]
            chosen = _spread(vectors, found, neighbours)
            links[new, : len(chosen)] = chosen
            for other in chosen:
                row = links[other]
                if row[-1] < 0:
                    row[np.argmax(row < 0)] = new
                    continue
                candidates = np.append(row, new)
                cosines = vectors[candidates] @ vectors[other]
                order = np.argsort(-cosines, kind="stable")
                row[:] = _spread(vectors, [(float(cosines[i]), int(candidates[i])) for i in order], len(row))
        if tops[new] > tops[graph.start]:
            graph.start = new
    return graph


def _unit(exact: np.ndarray) -> np.ndarray:
    """Vectors of length 1, safe for very large and very small components."""
    scaled = exact / np.abs(exact).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and is not zero."""
    return F.coalesce(
        (F.size(vector) > 0)
        & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )


def build_index(vectors: DataFrame, key: str, vector: str, k: int, shard_rows: int, neighbours: int, width: int) -> DataFrame:
    """One row per shard: its ``graph`` as flat arrays and the keys of each of its distinct vectors.

    Of the keys of equal vectors, the ``k + 1`` smallest are kept: no search
    for ``k`` neighbours can return more.
    """
    rows = vectors.where(usable(vector)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    order = Window.partitionBy("v").orderBy("id")
    kept = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = written(kept.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = -(-distinct.count() // shard_rows) or 1
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")).withColumn("dims", F.size("v"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(first=[i[0] for i in part["ids"]]).sort_values("first")
        exact = np.stack(part["v"].to_list()).astype(np.float64)
        graph = build_graph(_unit(exact).astype(np.float32), neighbours, width)
        return pd.DataFrame({
            "dims": [int(part["dims"].iloc[0])], "shard": [int(part["shard"].iloc[0])], "start": [graph.start],
            "vectors": [exact.tobytes()], "tops": [graph.tops.tobytes()],
            "links": [[level.tobytes() for level in graph.links]], "ids": [[list(i) for i in part["ids"]]],
        })

    schema = "dims int, shard int, start int, vectors binary, tops binary, links array<binary>, ids array<array<long>>"
    return written(dealt.groupBy("dims", "shard").applyInPandas(build, schema), "vector-index")


def nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5,
    shard_rows: int = 4096, neighbours: int = 12, width: int = 96, query_block: int = 20_000,
) -> DataFrame:
    """Each query's ``k`` nearest other vectors found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine.

    Equal cosines rank by the smaller key.  Vectors that are null, zero or
    hold a null or non-finite component neither ask nor answer, and vectors
    only meet those of their own length.  Queries are matched with their own
    keys left out; rows that repeat a key count once.
    """
    index = build_index(vectors, key, vector, k, shard_rows, neighbours, width)
    asked = queries.where(usable(vector)).select(F.col(key).alias("query_id"), F.col(vector).cast("array<double>").alias("v"))
    asked = asked.dropDuplicates(["query_id"]).withColumn("length", F.size("v"))
    blocks = -(-queries.count() // query_block) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    sent = asked.join(index.select(F.col("dims").alias("length"), F.col("shard").alias("part")), "length")
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shards: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        for shard in shards.itertuples() if len(block) else ():
            tops = np.frombuffer(shard.tops, np.int32)
            unit = _unit(np.frombuffer(shard.vectors, np.float64).reshape(len(tops), -1))
            graph = Graph(unit.astype(np.float32), [np.frombuffer(x, np.int32).reshape(len(tops), -1) for x in shard.links], tops, shard.start)
            for query, v in zip(block["query_id"], block["v"]):
                exact = _unit(np.asarray(v, np.float64))
                places = np.array([n for _, n in graph.search(exact.astype(np.float32), width)])
                cosines = (unit[places] * exact).sum(axis=1)
                # One of the nearest may be the query itself; all that tie with the last are kept.
                near = np.flatnonzero(cosines >= np.sort(cosines)[-min(k + 1, len(cosines))])
                found = [(-float(cosines[n]), int(i)) for n in near for i in shard.ids[places[n]] if i != query]
                out += [(query, i, -c) for c, i in heapq.nsmallest(k, found)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = spread.groupBy("dims", "shard", "block").cogroup(sent.groupBy("length", "part", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every row whose key is divisible by 50."""
    vectors = read(spark, tables, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
