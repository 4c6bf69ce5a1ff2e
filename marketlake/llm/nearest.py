"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table projects vectors on random Gaussian directions and cuts every projection into cells of equal
width; the cells of one vector name its bucket.  The projections of a neighbour at distance r differ
from the query's by a normal deviate of scale r, which gives every bucket its chance of holding that
neighbour.  A query visits buckets from the likeliest one on, until their chances add up to what the wanted
recall asks of each table.  There is no fixed number of probes.

Members and probes of a bucket meet in one group, and large buckets are cut into blocks on both sides.  The
best of each group are merged, so that only a few candidates per query leave a task.  Queries
that found fewer neighbours than asked for are compared with all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus, written
from marketlake.llm.words import mixed
from marketlake.session import ship_package

#: Hash tables, projections of each, and the width of a cell in distances to the last wanted neighbour.
TABLES, PROJECTIONS, WIDTH = 4, 8, 3.0
#: The share of true neighbours to find.
RECALL = 0.97
#: Rows of one side of a group.
BLOCK = 2000
#: Queries that are compared with all rows, to learn how far neighbours are.
SAMPLED_QUERIES = 200

_normal_below = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), otypes=[float])


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _usable(rows: DataFrame, is_query: Column, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector, asked) that take part: with an id, all components finite, not all zero, of the commonest length."""
    squares = F.aggregate(F.col("vector"), F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    found = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asked")).where(
        F.col("id").isNotNull() & (squares > 0) & (squares < float("inf")))
    lengths = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (lengths["length"] if lengths else 0))


def _closest(queries: np.ndarray, members: np.ndarray, k: int, names: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query number, member number and exact distance of each query's k nearest members, ties to the smaller name.

    ``own`` names each query's own row, which is no neighbour of it.
    """
    sizes = (queries ** 2).sum(1)[:, None], (members ** 2).sum(1)[None, :]
    rough = sizes[0] + sizes[1] - 2 * queries @ members.T
    rough[own[:, None] == names[None, :]] = np.inf
    last = np.partition(rough, min(k, len(members)) - 1, axis=1)[:, min(k, len(members)) - 1]
    # Rounding moves the products a little: what may be among the nearest is measured exactly.
    slack = 1e-9 * (sizes[0][:, 0] + sizes[1].max())
    query, member = np.nonzero((rough <= (last + slack)[:, None]) & np.isfinite(rough))
    distance = np.concatenate([np.sqrt(((queries[query[at:at + 10_000]] - members[member[at:at + 10_000]]) ** 2).sum(1))
                               for at in range(0, len(query), 10_000)] or [np.zeros(0)])
    order = np.lexsort((names[member], distance, query))
    query, member, distance = query[order], member[order], distance[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], member[kept], distance[kept]


def _searched(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    names, own = members["id"].to_numpy(), queries["id"].to_numpy()
    if not len(names) or not len(own):
        query, member, distance = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    else:
        query, member, distance = _closest(
            matrix(queries["vector"].combine_chunks()), matrix(members["vector"].combine_chunks()), k, names, own)
    return pa.table({"query": pa.array(own[query], pa.int64()), "id": pa.array(names[member], pa.int64()), "distance": distance})


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query, with their ranks."""
    order = Window.partitionBy("query").orderBy("distance", "id")
    once = found.groupBy("query", "id").agg(F.min("distance").alias("distance"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _met(members: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Each query's nearest members among those that share one of its buckets; both sides are (bucket, id, vector)."""
    counted = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).join(
        probes.groupBy("bucket").agg(F.count(F.lit(1)).alias("asked")), "bucket")
    sizes = written(counted.select("bucket", *(F.ceil(F.col(n) / BLOCK).cast("int").alias(blocks)
                                               for n, blocks in (("n", "rows"), ("asked", "columns")))), "bucket-sizes")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        # A block of one side meets all blocks of the other.
        placed = side.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), own).cast("int"))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return placed.select("bucket", F.col("own" if own == "rows" else "other").alias("row"),
                             F.col("other" if own == "rows" else "own").alias("column"), "id", "vector")

    keys = ("bucket", "row", "column")
    pairs = dealt(probes, "columns", "rows").groupBy(*keys).cogroup(dealt(members, "rows", "columns").groupBy(*keys))
    return pairs.applyInArrow(lambda queries, rows: _searched(queries, rows, k), "query long, id long, distance double")


def neighbour_distance(vectors: DataFrame, queries: DataFrame, k: int) -> float | None:
    """How far the k-th neighbour of nine in ten queries is at most, from a bounded sample of queries and all rows."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_QUERIES).collect()
    own, asked = np.array([r["id"] for r in sample], np.int64), np.array([r["vector"] for r in sample], float)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                names = part["id"].to_numpy()
                query, member, distance = _closest(asked, matrix(part["vector"]), k, names, own)
                yield pa.record_batch({"query": own[query], "id": names[member], "distance": distance})

    if not sample:
        return None
    found = _best(vectors.mapInArrow(nearest, "query long, id long, distance double"), k)
    return found.groupBy("query").agg(F.max("distance").alias("far")).agg(F.percentile("far", 0.9)).first()[0]


def _number(table: int, cells: np.ndarray) -> np.ndarray:
    """The number of the bucket with the given cells (last axis) of a table."""
    out = np.full(cells.shape[:-1], table + 1, np.uint64)
    for k in range(cells.shape[-1]):
        out = mixed(out * np.uint64(31) + cells[..., k].astype(np.int64).view(np.uint64))
    return out.view(np.int64)


def _likeliest(position: np.ndarray, wanted: float) -> list[np.ndarray]:
    """For one table: the cells of the buckets that each query visits, the likeliest first.

    ``position`` holds the queries' projections in cells; a neighbour's differ by a normal deviate of 1 / WIDTH.
    """
    home = np.floor(position)
    near = home[:, :, None] + np.arange(-2, 3)
    edge = (np.concatenate([near, near[:, :, -1:] + 1], axis=2) - position[:, :, None]) * WIDTH
    below = _normal_below(edge)
    below[:, :, 0], below[:, :, -1] = 0, 1
    chance = np.diff(below, axis=2)
    most = 64
    while True:
        total, cells = np.ones((len(position), 1)), np.zeros((len(position), 1, 0))
        for k in range(position.shape[1]):
            total = (total[:, :, None] * chance[:, None, k]).reshape(len(position), -1)
            choice = np.argsort(-total, axis=1, kind="stable")[:, :most]
            total = np.take_along_axis(total, choice, 1)
            before = np.take_along_axis(cells, (choice // 5)[:, :, None], 1)
            cells = np.concatenate([before, np.take_along_axis(near[:, k], choice % 5, 1)[:, :, None]], axis=2)
        reached = np.cumsum(total, axis=1)
        if (reached[:, -1] >= wanted).all() or most >= 5 ** position.shape[1]:
            return [cells[i, :int(np.searchsorted(reached[i], wanted)) + 1] for i in range(len(position))]
        most *= 4


def _hashing(directions: np.ndarray, shifts: np.ndarray, probes: bool) -> Callable:
    """A task function that adds the buckets of each row: its own ones, or those it visits as a query."""
    wanted = 1 - (1 - RECALL) ** (1 / TABLES)

    # A query keeps many partial buckets at once.
    rows = BLOCK // 8 if probes else BLOCK

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                position = (matrix(part["vector"]) @ directions + shifts).reshape(part.num_rows, TABLES, PROJECTIONS)
                if probes:
                    visited = [[_number(t, cells) for cells in _likeliest(position[:, t], wanted)] for t in range(TABLES)]
                    buckets = [np.concatenate(one) for one in zip(*visited)]
                else:
                    buckets = list(np.stack([_number(t, np.floor(position[:, t])) for t in range(TABLES)], axis=1))
                yield pa.record_batch({"id": part["id"], "vector": part["vector"], "buckets": pa.array(buckets, pa.list_(pa.int64()))})

    return hashed


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       seed: int = 7) -> DataFrame:
    """Rows (query, rank, id, distance): the ``k`` nearest rows found for each row that meets ``is_query``.

    Distances are Euclidean, in double precision; ties go to the smaller id.  Every other row is a candidate, and
    all are returned where there are no more than ``k``.  Ids are whole numbers; rows that share an id count as
    one.  Rows without id, and vectors that are NULL, all zero or hold NULL or non-finite components take no part,
    nor do those of another length than most.
    """
    ship_package(rows.sparkSession)
    usable = _usable(rows, is_query, id_col, vector_col)
    vectors, queries = usable.select("id", "vector"), usable.where("asked").select("id", "vector")
    reach = neighbour_distance(vectors, queries, k)
    kind = vectors.schema["vector"].dataType.simpleString()
    if reach is None:
        return rows.sparkSession.createDataFrame([], "query long, rank int, id long, distance double")
    size = len(queries.first()["vector"])
    random = np.random.default_rng(seed)
    # Where all neighbours are copies, any width keeps them together.
    directions = random.standard_normal((size, TABLES * PROJECTIONS)) / (WIDTH * (reach or 1.0))
    shifts = random.random(TABLES * PROJECTIONS)

    def placed(side: DataFrame, probes: bool) -> DataFrame:
        hashed = side.mapInArrow(_hashing(directions, shifts, probes), f"id long, vector {kind}, buckets array<long>")
        return written(hashed, "hashed").select(F.explode("buckets").alias("bucket"), "id", "vector")

    found = written(_best(_met(placed(vectors, False), placed(queries, True), k), k), "neighbours")
    full = found.where(F.col("rank") == k).select("query")
    short = written(queries.join(full, F.col("id") == F.col("query"), "left_anti"), "short-queries")
    if not short.isEmpty():
        whole = F.lit(0).cast("long").alias("bucket")
        rest = _best(_met(vectors.select(whole, "id", "vector"), short.select(whole, "id", "vector"), k), k)
        found = found.join(full, "query", "left_semi").unionByName(rest)
    return found.select("query", F.col("rank").cast("int").alias("rank"), "id", "distance")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    found = nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
