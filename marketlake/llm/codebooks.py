"""Vector compression to one byte per part, with codebooks learnt by Lloyd's method over cover trees.

Components become integers, so that sums and distances are exact and no result depends on how rows are
partitioned.  Vectors are cut into parts; each part position has a codebook of up to 256 entries.

Every task keeps its rows in blocks, and each block holds a cover tree per part: a node has a centre, the
radius that covers all points below it, and a range of the points in tree order, whose sum is the difference of two
cumulative sums.  When no other entry can be nearer to any point within the radius (by the triangle
inequality), the whole range goes to the centre's nearest entry; only other nodes are opened, down to single
points.  Trees are built once; a round sends the codebooks out and gets one sum per entry and component back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marketlake.llm.corpus import kept_columns, read_corpus, written

#: Integers per unit of a component, parts of a vector, entries of a codebook, and rounds of learning.
SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Scaled components stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors of a block, and points that hang on one node without further nodes between.
BLOCK, LEAF = 4096, 24


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all points and all entries (both of integers)."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(largest) ** 2 * points.shape[1] < 1 << 53:
        # Doubles hold such whole numbers exactly.
        a, b = points.astype(float), entries.astype(float)
        return ((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T).astype(np.int64)
    out = np.zeros((len(points), len(entries)), np.int64)
    for k in range(points.shape[1]):
        out += (points[:, k, None] - entries[None, :, k]) ** 2
    return out


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points in the tree, and its nodes: centre, squared radius, range, and range of children.

    Centres and ranges count in tree order.  The children of a node are less than half its radius wide.
    """
    order = np.arange(len(points))
    nodes = [[0, 0, 0, len(points), 0, 0]]
    at = 0
    while at < len(nodes):
        _, _, low, high, _, _ = nodes[at]
        members = order[low:high]
        far = ((points[members] - points[members[0]]) ** 2).sum(1)
        radius = int(far.max(initial=0))
        nodes[at][:2] = low, radius
        if radius:
            first = len(nodes)
            if len(members) <= LEAF:
                nodes += [[k, 0, k, k + 1, 0, 0] for k in range(low, high)]
            else:
                groups = []
                while len(members):
                    near = far * 4 < radius
                    groups.append(members[near])
                    members = members[~near]
                    if len(members):
                        far = ((points[members] - points[members[0]]) ** 2).sum(1)
                order[low:high] = np.concatenate(groups)
                for group in groups:
                    nodes.append([low, 0, low, low + len(group), 0, 0])
                    low += len(group)
            nodes[at][4:] = first, len(nodes)
        at += 1
    return order, np.array(nodes, np.int64)


def assign(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes, and the entry nearest to all of their points; together they cover every point once.

    ``points`` are in tree order.  Of entries at the same distance, the first counts.
    """
    open_nodes = np.zeros(min(len(points), 1), np.int64)
    while len(open_nodes):
        centre, radius, _, _, first, last = nodes[open_nodes].T
        away = squared_distances(points[centre], entries)
        best = away.argmin(axis=1)
        alone = radius == 0
        if len(entries) > 1:
            # Another entry wins no point if it is farther than the best one by more than twice the radius.
            near, second = np.sqrt(np.partition(away, 1, axis=1)[:, :2].astype(float)).T
            alone |= second > (near + 2 * np.sqrt(radius.astype(float))) * (1 + 1e-9)
        else:
            alone[:] = True
        yield open_nodes[alone], best[alone]
        first, counts = first[~alone], (last - first)[~alone]
        open_nodes = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _cuts(length: int) -> list[int]:
    return [length * k // PARTS for k in range(PARTS + 1)]


def _usable(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has the commonest length and only components that can be scaled."""
    inside = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)))
    found = rows.where(F.col(vector_col).isNotNull() & inside & (F.size(vector_col) > 0))
    lengths = found.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size(vector_col) == (lengths["length"] if lengths else 0))


def _scaled(vector: pa.Array) -> np.ndarray:
    values = vector.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vector), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows into blocks with their trees; the vector is the last column, the others are carried along."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            vectors = _scaled(block.column(block.num_columns - 1))
            cuts, trees = _cuts(vectors.shape[1]), []
            for low, high in zip(cuts[:-1], cuts[1:]):
                order, nodes = cover_tree(vectors[:, low:high])
                trees.append({"order": order.astype(np.int32).tobytes(), "nodes": nodes.astype(np.int64).tobytes(),
                              "points": vectors[order, low:high].astype(np.int32).tobytes()})
            carried = pa.StructArray.from_arrays(block.columns[:-1], fields=list(block.schema)[:-1])
            yield pa.record_batch({"rows": pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), carried),
                                   "trees": pa.array([trees], pa.list_(pa.struct({k: pa.binary() for k in ("order", "nodes", "points")})))})


def _trees(block: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Order, nodes and points of each part of a block."""
    for tree in block:
        order = np.frombuffer(tree["order"], np.int32)
        points = np.frombuffer(tree["points"], np.int32).astype(np.int64)
        yield order, np.frombuffer(tree["nodes"], np.int64).reshape(-1, 6), points.reshape(len(order), -1)


def _round(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Assign all parts, and move every used entry to the mean of its parts, rounded down."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            for block in batch["trees"]:
                for (_, nodes, points), book, total in zip(_trees(block.as_py()), books, totals):
                    running = np.zeros((len(points) + 1, total.shape[1]), np.int64)
                    np.cumsum(np.column_stack([points, np.ones(len(points), np.int64)]), axis=0, out=running[1:])
                    for found, entry in assign(points, nodes, book):
                        np.add.at(total, entry, running[nodes[found, 3]] - running[nodes[found, 2]])
        flat = np.concatenate([total.ravel() for total in totals])
        yield pa.record_batch({"place": np.flatnonzero(flat), "total": flat[flat != 0]})

    flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in books), np.int64)
    for place, total in blocks.select("trees").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        flat[place] = total
    moved = []
    for book in books:
        total, flat = np.split(flat, [len(book) * (book.shape[1] + 1)])
        total = total.reshape(len(book), -1)
        count = total[:, -1:]
        moved.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), book))
    return moved


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """Rows (``keep`` columns, id, code, error) and the codebook of each part.

    ``code`` names the nearest entry of each part by two hex digits; ``error`` is the squared distance to them, in
    scaled components.  A codebook starts as the parts of the smallest ids (of equal ids, the smaller vectors), has
    fewer entries where there are fewer rows, and keeps entries that no part uses.  Vectors that are NULL, hold NULL,
    non-finite or huge components (2 ** 16 and more) or differ in length from most are left out.
    Lengths that don't divide evenly make parts that differ by one component.
    """
    usable = _usable(rows, vector_col)
    keep = tuple(kept_columns(keep, id_col, "code", "error"))
    carried = usable.select(*keep, id_col, F.col(vector_col).alias("_vector"))
    first = [r["_vector"] for r in carried.orderBy(id_col, "_vector").select("_vector").limit(ENTRIES).collect()]
    fields = StructType(carried.schema.fields[:-1])
    schema = StructType(list(fields.fields)).add("code", "string").add("error", "long")
    if not first:
        return rows.sparkSession.createDataFrame([], schema), []
    start = np.floor(np.array(first, float) * SCALE).astype(np.int64)
    cuts = _cuts(start.shape[1])
    books = [start[:, low:high] for low, high in zip(cuts[:-1], cuts[1:])]
    trees = StructType().add("order", "binary").add("nodes", "binary").add("points", "binary")
    blocks = written(carried.mapInArrow(_blocks, StructType().add("rows", ArrayType(fields)).add("trees", ArrayType(trees))), "tree-blocks")
    for _ in range(ROUNDS):
        books = _round(blocks, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch["rows"].slice(row, 1).flatten()
                codes, error = np.zeros((len(own), PARTS), np.uint8), np.zeros(len(own), np.int64)
                for part, ((order, nodes, points), book) in enumerate(zip(_trees(batch["trees"][row].as_py()), books)):
                    entry = np.zeros(len(points), np.int64)
                    for found, best in assign(points, nodes, book):
                        low, high = nodes[found, 2], nodes[found, 3]
                        place = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
                        entry[place] = np.repeat(best, high - low)
                    codes[order, part] = entry
                    error[order] += ((points - book[entry]) ** 2).sum(1)
                text = pa.array([code.tobytes().hex() for code in codes], pa.string())
                yield pa.RecordBatch.from_arrays([*own.flatten(), text, pa.array(error)], [*fields.names, "code", "error"])

    return blocks.mapInArrow(coded, schema), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined with commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The codes of all embeddings, with their errors and the summed error of each label."""
    codes, books = compress(read_corpus(spark, tables_dir, "embeddings"), keep=("label",))
    codes = written(codes, "codes")
    errors = written(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
