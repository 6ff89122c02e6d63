"""Approximate nearest neighbours by cosine with balanced posting lists.

Vectors are filed in lists around centroids of even size.  A vector near a
boundary, almost as close to other centroids as to its own, is filed in their
lists too.  A small graph over the centroids, held in memory, finds the lists
near a query; those further away than a set ratio of the nearest one's distance
are left out.  The ratio is fitted to the wanted recall.  Queries that find too few
vectors there, such as isolated ones, look in more lists, at the end in all.

Only the centroids come from a bounded sample; every vector is filed.  Lists are
cut into parts of bounded size, and each part meets the queries sent to it in
one matrix product, from which a few best pairs a query leave.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import share_below
from tidemark.session import checkpointed

PART_ROWS = 20_000
SEARCH_RATIOS = (1.05, 1.1, 1.15, 1.2, 1.25, 1.3, 1.4, 1.5, 1.75, 2.0, 3.0, 5.0, math.inf)
FEWEST_LISTS = 16  # with fewer, one list holds all and nothing is left out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids of unit length, each linked to its nearest others."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @staticmethod
    def over(centroids: np.ndarray, degree: int = 24) -> CentroidGraph:
        """Half of the links go to the nearest centroids, half in different directions.

        For the latter a centroid is linked only if none linked before is nearer to it.
        These lead from one group of centroids to others, so no group is an island.
        """
        gaps = centroids @ centroids.T
        order = np.argsort(-gaps, axis=1, kind="stable")[:, 1:]
        links = []
        for own, others in enumerate(order):
            near = list(others[: degree // 2])
            spread: list[int] = []
            covered = np.full(len(centroids), -np.inf)
            for other in others:
                if len(spread) == degree - len(near):
                    break
                if covered[other] <= gaps[own, other]:
                    spread.append(other)
                    covered = np.maximum(covered, gaps[other])
            both = dict.fromkeys([*near, *spread])
            links.append(np.resize([*both] or [own], degree))
        entries = np.arange(0, len(centroids), max(1, int(math.sqrt(len(centroids)) / 2)))
        return CentroidGraph(centroids, np.array(links), entries)

    def distances(self, points: np.ndarray, ratio: float, at_least: int = 1) -> np.ndarray:
        """``[point, centroid]`` distances of those that the search reached.

        The nearest open centroid is expanded until it is further away than
        ``ratio`` times the nearest of all and than the ``at_least`` nearest.
        """
        found = np.full((len(points), len(self.centroids)), np.inf)
        gap = lambda at, to: np.sqrt(np.maximum(0, 2 - 2 * np.einsum("pd,pkd->pk", points[at], self.centroids[to])))
        everyone = np.arange(len(points))
        found[:, self.entries] = gap(everyone, np.broadcast_to(self.entries, (len(points), len(self.entries))))
        opened = np.zeros(found.shape, bool)
        while self.links.shape[1]:
            waiting = np.where(opened, np.inf, found)
            best = waiting.argmin(axis=1)
            nth = min(at_least, found.shape[1]) - 1
            limit = np.maximum(ratio * found.min(axis=1), np.partition(found, nth, axis=1)[:, nth])
            value = waiting[everyone, best]
            at = np.flatnonzero((value <= limit) & (value < np.inf))
            if not len(at):
                break
            opened[at, best[at]] = True
            found[at[:, None], self.links[best[at]]] = gap(at, self.links[best[at]])
        return found


@dataclass(frozen=True)
class PostingIndex:
    graph: CentroidGraph
    file_ratio: float
    most_copies: int
    search_ratio: float

    def filed(self, points: np.ndarray) -> np.ndarray:
        """``[point, list]``: true for the lists that hold a vector."""
        found = self.graph.distances(points, self.file_ratio, self.most_copies)
        copies = min(self.most_copies, found.shape[1])
        last = np.partition(found, copies - 1, axis=1)[:, copies - 1]
        nearest = found.min(axis=1)
        return (found <= np.minimum(last, self.file_ratio * nearest)[:, None]) | (np.arange(found.shape[1]) == found.argmin(axis=1)[:, None])

    def searched(self, points: np.ndarray) -> np.ndarray:
        """``[point, list]``: true for the lists to look in."""
        found = self.graph.distances(points, self.search_ratio)
        return found <= self.search_ratio * found.min(axis=1, keepdims=True)

    def closest(self, points: np.ndarray, lists: int) -> np.ndarray:
        """``[point, list]``: true for so many lists with the closest centroids."""
        near = np.argsort(-(points @ self.graph.centroids.T), axis=1, kind="stable")[:, :lists]
        found = np.zeros((len(points), len(self.graph.centroids)), bool)
        np.put_along_axis(found, near, True, axis=1)
        return found


def fit(sample: np.ndarray, lists: int, recall: float, k: int, file_ratio: float = 1.15, most_copies: int = 4, seed: int = 5) -> PostingIndex:
    """Even clusters of the sample, and the search ratio that reaches ``recall``
    for neighbours within it."""
    draws = np.random.default_rng(seed)
    sample = unit(sample)
    centroids = sample[draws.choice(len(sample), lists, replace=False)]
    weight = np.zeros(lists)
    for _ in range(12):
        own = (sample @ centroids.T - weight).argmax(axis=1)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
        weight += 0.02 * (sizes / sizes.mean() - 1)  # full lists draw less
    index = PostingIndex(CentroidGraph.over(centroids), file_ratio, most_copies, math.inf)
    asked = sample[draws.choice(len(sample), min(500, len(sample)), replace=False)]
    nearest = np.argsort(-(asked @ sample.T), axis=1)[:, 1 : k + 1]
    held = index.filed(sample)[nearest]
    # Found by the search itself, so what it misses counts; the widest ratio finds most.
    for ratio in SEARCH_RATIOS:
        index = PostingIndex(index.graph, file_ratio, most_copies, ratio)
        if (held & index.searched(asked)[:, None]).any(axis=2).mean() >= recall:
            break
    return index


def nearest(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    recall: float = 0.97,
    list_rows: int = 200,
    max_lists: int = 1024,
    sample_rows: int = 20_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query.

    Queries are the rows where ``is_query`` holds; all rows but those with the
    query's own key are candidates.  Scores are cosines in double precision,
    equal ones go to the smaller key, and repeated rows count once.  Vectors
    that are null, zero, hold null or non-finite numbers or have another length
    than most take no part.
    """
    spark = vectors.sparkSession
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(key).isNotNull() & fine).select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    size, total = (sizes[0]["size"], sizes[0]["count"]) if sizes else (1, 0)
    rows = rows.where(F.size("v") == size)
    sample = rows.where(share_below("id", sample_rows, total)).select("v").toPandas()["v"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = min(max_lists, total // list_rows, len(sample) // 4)
    lists = lists if lists >= FEWEST_LISTS else 1
    index = spark.sparkContext.broadcast(fit(np.vstack(sample).astype(np.float64), lists, recall, k))

    def chosen(which: str, *more: int) -> Column:
        @F.arrow_udf("array<int>")
        def lists_of(column: pa.Array) -> pa.Array:
            points, found = unit(matrix(column, size)), []
            for at in range(0, len(points), 2000):
                found += [np.flatnonzero(row) for row in getattr(index.value, which)(points[at : at + 2000], *more)]
            return pa.array(found, pa.list_(pa.int32()))

        return F.explode(lists_of("v")).alias("list")

    filed = checkpointed(rows.select("id", "v", chosen("filed")))
    parts = filed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    held = filed.join(parts, "list").select("list", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "v")

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """The ``k`` best candidates of one part for each query sent there."""
        made: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(candidates):
            ids = candidates["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, points = ids[order], matrix(candidates["v"].combine_chunks(), size)[order]
            length = np.linalg.norm(points, axis=1)
            names, own = queries["query"].to_numpy(), matrix(queries["point"].combine_chunks(), size)
            for at in range(0, len(own), 200):
                name, some = names[at : at + 200], own[at : at + 200]
                score = some @ points.T / (np.linalg.norm(some, axis=1)[:, None] * length)
                score[name[:, None] == ids] = -np.inf
                # Ids ascend, so a stable sort leaves equal scores to the smaller.
                first = np.argsort(-score, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(score, first, axis=1)
                good = value > -np.inf
                made.append((np.repeat(name, good.sum(axis=1)), ids[first][good], value[good]))
        query, vec, score = (np.concatenate(c) for c in zip(*made))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    def search(queries: DataFrame, lists: Column) -> DataFrame:
        asked = queries.select("id", "v", lists).join(parts, "list")
        each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        asked = asked.select(F.col("list").alias("list"), each, F.col("id").alias("query"), F.col("v").alias("point"))
        pairs = asked.groupBy("list", "part").cogroup(held.groupBy("list", "part")).applyInArrow(best, "query_id long, vec_id long, score double")
        pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    short = rows.where("q")
    found = search(short, chosen("searched"))
    wide = 1
    while wide < lists:
        wide = min(lists, wide * FEWEST_LISTS)
        found = checkpointed(found)
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        short = checkpointed(short.join(full, "id", "left_anti"))
        if short.isEmpty():
            break
        again = search(short, chosen("closest", wide))
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").select(found.columns).union(again)
    return found
