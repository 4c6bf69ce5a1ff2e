"""Near-duplicate detection with ProbMinHash sketches.

A text is the set of its word shingles; how often one is repeated doesn't count.  Every shingle is a
Poisson process of the same rate; each arrival falls into a random register, and a register keeps the
shingle that arrived first.  Equal registers of two texts have the Jaccard similarity of their sets as
their chance, which is also the measure that decides whether they are near-duplicates.  A text's processes
stop as soon as their next arrival is later than all its registers, so that most shingles need one draw.

Registers are grouped into bands.  Texts that share a band are compared with two of its members by
exact Jaccard similarity of their shingles: the one that shares most bands with others, which finds the
original of many edited copies, and a random one.  Linked texts form a class.  That joins most copies
cheaply.  Then every band that still holds several classes is finished: its texts from different classes
are compared.  A large band, such as pages of one template, is first split by rare shingles, as texts of
the wanted similarity always share one of their rarest.  What stays large is compared in blocks that many
tasks share.
Equal word sequences are one text throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.corpus import read_corpus, written
from marketlake.llm.membership import membership
from marketlake.llm.words import mixed, span_hashes, text_slices, windows, word_spans

#: Words of a shingle, and the least Jaccard similarity of near-duplicates.
SHINGLE, SIMILAR = 5, 0.8
#: Bands and registers of each: at similarity 0.8 a pair shares a band with probability 0.9996.
BANDS, ROWS = 20, 5
#: Shingles of a block of a band; two blocks are compared at once.
BLOCK_SHINGLES = 100_000
#: Counters that order shingles from rare to frequent.  Shingles may share one; that costs time, not links.
COUNTERS = 1 << 18


def _shingles(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles of a slice, the text of each, and a hash of each text's words.

    A text of fewer words than a shingle has its whole word sequence as one shingle.
    """
    starts, ends, first = word_spans(texts)
    hashes = span_hashes(texts.data, starts, ends)
    grams, at = windows(hashes, first, SHINGLE)
    owner = np.searchsorted(first, at, side="right") - 1
    position = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
    whole = mixed((sums[first[1:]] - sums[first[:-1]]) + np.diff(first).astype(np.uint64))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    order = np.argsort(np.concatenate([owner, short]), kind="stable")
    return np.concatenate([grams, whole[short]])[order], np.concatenate([owner, short])[order], whole


def _distinct(grams: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and their texts."""
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], owner[fresh]


def registers(grams: np.ndarray, owner: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The shingle (its low 32 bits) that arrived first in each register of each text."""
    held = np.full((texts, size), np.iinfo(np.uint64).max, np.uint64)
    time, draw = np.zeros(len(grams)), grams
    live = np.arange(len(grams))
    while len(live):
        draw = mixed(draw + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
        place = (mixed(draw) % np.uint64(size)).astype(np.int64)
        # Positive floats order like their bits, so time and shingle fit one comparable number.
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | grams[live] & np.uint64(0xFFFFFFFF)
        np.minimum.at(held.reshape(-1), owner[live] * size + place, arrival)
        last = (held.max(axis=1) >> np.uint64(32)).astype(np.uint32)
        limit = np.where(last == 0xFFFFFFFF, np.inf, last.view(np.float32).astype(float))
        going = time < limit[owner[live]]
        live, time, draw = live[going], time[going], draw[going]
    return held & np.uint64(0xFFFFFFFF)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1), fold=True):
            grams, owner, whole = _shingles(texts)
            grams, owner = _distinct(grams, owner)
            held = registers(grams, owner, len(texts)).reshape(len(texts), BANDS, ROWS)
            bands = np.zeros((len(texts), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mixed(bands * np.uint64(31) + held[:, :, row])
            shingles = np.bincount(owner, minlength=len(texts))
            flat = pa.array(bands.ravel().view(np.int64))
            yield pa.record_batch({
                "id": batch.column(0).slice(texts.first, len(texts)),
                "print": pa.array(whole.view(np.int64), mask=shingles == 0),
                "shingles": pa.array(shingles, pa.int64()),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), flat),
            })


def _shingle_sets(possible: Callable[[pa.Array], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function for rows (slot, text): the distinct shingles of the texts whose slot is possible."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1).filter(pa.array(possible(batch.column(0)))), fold=True):
                grams, owner, whole = _shingles(texts)
                grams, owner = _distinct(grams, owner)
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                yield pa.record_batch({
                    "print": whole.view(np.int64),
                    "grams": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64))),
                })

    return sets


def _similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those (a, b) whose shingle sets reach the similarity."""
    left = sets.select(F.col("print").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("print").alias("b"), F.col("grams").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(common >= SIMILAR * (F.size("left") + F.size("right") - common)).select("a", "b")


def _links_between(prints: np.ndarray, classes: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all classes of a group which hold similar texts."""
    sizes = np.diff(bounds)
    _, classes = np.unique(classes, return_inverse=True)
    values, grams = np.unique(grams, return_inverse=True)
    own, links = np.zeros(len(values), np.int64), []
    # A pair of different classes has at least one text outside the largest class.
    for one in np.flatnonzero(classes != np.bincount(classes).argmax()):
        apart = classes != classes[one]
        if not apart.any():
            break
        mine = grams[bounds[one]:bounds[one + 1]]
        own[mine] = 1
        common = np.add.reduceat(own[grams], bounds[:-1])
        own[mine] = 0
        near = np.flatnonzero(apart & (common >= SIMILAR * (sizes + sizes[one] - common)))
        joined, at = np.unique(classes[near], return_index=True)
        links += [(int(prints[one]), int(prints[k])) for k in near[at]]
        classes[np.isin(classes, joined)] = classes[one]
    return links


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of all groups; the rows of a group follow each other, also from one batch to the next."""
    def linked(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        prints, classes = rows["print"].to_numpy(), rows["class"].to_numpy()
        lists = rows["grams"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        grams, bounds = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        links = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            links += _links_between(prints[low:high], classes[low:high], grams[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low])
        a, b = zip(*links) if links else ((), ())
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and held[-1]["group"][-1] == batch["group"][0] == batch["group"][-1]:
            held.append(batch)
            continue
        rows = pa.Table.from_batches([*held, batch])
        group = rows["group"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1])
        if len(cuts) > 1:
            yield linked(rows.slice(0, cuts[-1]), cuts)
        held = rows.slice(cuts[-1]).to_batches()
    if held:
        rows = pa.Table.from_batches(held)
        yield linked(rows, np.array([0, len(rows)]))


def _rarest(counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function for shingle sets: of each, the part in which it must meet every similar set.

    Similar sets of n and m shingles have at least SIMILAR * max(n, m) in common.  So whatever the order
    of all shingles is, they share one of the first (1 - SIMILAR) * n + 1 and (1 - SIMILAR) * m + 1.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["grams"]
            grams, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            owner, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            grams = grams[np.lexsort((grams, counts[grams & (COUNTERS - 1)], owner))]
            wanted = np.floor((1 - SIMILAR) * sizes + 1e-6).astype(np.int64) + 1
            kept = np.arange(len(grams)) - first[owner] < wanted[owner]
            bounds = np.concatenate([[0], np.cumsum(np.minimum(wanted, sizes))])
            yield pa.record_batch({"print": batch["print"], "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams[kept]))})

    return rarest


def _measured(members: DataFrame, *keys: str) -> DataFrame:
    """Groups that hold several classes, with the blocks they need and the shingles that are moved to compare them."""
    size = F.sum("shingles")
    groups = members.groupBy(*keys).agg(F.min("class").alias("least"), F.max("class").alias("most"), size.alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    return groups.where("least <> most").select(*keys, blocks.alias("blocks"), (blocks * F.col("size")).alias("moved"))


def _split_by_rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of large groups, dealt to smaller groups wherever that moves fewer shingles."""
    sets = sets.join(members.select("print").distinct(), "print", "left_semi")
    counter = F.col("gram").bitwiseAND(F.lit(COUNTERS - 1))
    counted = sets.select(F.explode("grams").alias("gram")).groupBy(counter.alias("counter")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rare = written(sets.select("print", "grams").mapInArrow(_rarest(counts), "print long, rare array<long>"), "rare-shingles")

    parts = members.join(rare, "print").select("group", "print", "class", "shingles", F.explode("rare").alias("gram"))
    measured = written(_measured(parts, "group", "gram"), "band-parts")
    moved = measured.groupBy("group").agg(F.sum("moved").alias("parts_moved"))
    whole = members.join(moved, "group", "left").where("parts_moved >= moved").drop("parts_moved")
    cheaper = measured.join(whole.select("group").distinct(), "group", "left_anti").drop("moved")
    parts = parts.join(cheaper, ["group", "gram"]).select(F.xxhash64("group", "gram").alias("group"), "print", "class", "blocks")
    return whole.select(parts.columns).union(parts)


def _links_between_classes(shared: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes which hold similar texts in a common band."""
    # The two texts of a smaller band have been compared.
    members = shared.where("n > 2").select("band", "value", "print", "shingles")
    members = members.join(classes, "print", "left").withColumn("class", F.coalesce("class", "print"))
    members = written(members.join(_measured(members, "band", "value"), ["band", "value"]).withColumn("group", F.xxhash64("band", "value")), "open-bands")
    large = members.where("blocks > 1")
    members = members.where("blocks = 1").select("group", "print", "class", "blocks")
    if not large.isEmpty():
        members = members.union(_split_by_rare_shingles(large, sets))
    members = members.withColumn("block", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
    # Each block meets every other one; a single block meets itself.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block <> other")
    group = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    groups = members.select("print", "class", group.alias("group")).join(sets, "print").select("group", "print", "class", "grams")
    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(_group_links, "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, class_id, class_size) for every row of ``docs``.

    ``class_id`` is the smallest id of the class.  Texts are compared word by word, with A-Z lower-cased.
    NULL texts and texts without words are alone in their class.  Rows without id keep their own class.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketches = written(rows.mapInArrow(_sketch, f"id {kind}, print long, shingles long, bands array<long>"), "sketches")
    usable = sketches.where("id is not null and print is not null")
    distinct = usable.groupBy("print").agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"), F.max("shingles").alias("shingles"))
    shared = distinct.select("id", "print", "shingles", F.posexplode("bands").alias("band", "value"))
    sizes = shared.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(shared.join(sizes, ["band", "value"]), "shared-bands")
    reach = shared.groupBy("print").agg(F.sum("n").alias("reach"))
    # Of equal reach, a fraction of the hash decides.
    central = F.col("reach") + F.pmod(F.xxhash64("print"), F.lit(1 << 20)) / (1 << 21)
    members = shared.join(reach, "print").select("band", "value", "print", central.alias("central"), F.xxhash64("band", "print").alias("draw"))
    wanted = written(shared.select("id", "print").distinct(), "compared")
    # Texts are chosen and cut by one worker: a filter of its own would keep a second one alive in every task.
    slot, possible = membership(wanted, "id")
    sets = rows.select(slot, "text").mapInArrow(_shingle_sets(possible), "print long, grams array<long>")
    sets = written(sets.dropDuplicates(["print"]), "shingle-sets")

    def linked_classes(links: DataFrame) -> DataFrame:
        return written(components(links).select(F.col("node").alias("print"), F.col("root").alias("class")), "classes")

    ends = members.groupBy("band", "value").agg(F.array(F.max_by("print", "central"), F.min_by("print", "draw")).alias("ends"))
    pairs = members.join(ends, ["band", "value"]).select("print", F.explode("ends").alias("end")).where("print <> end")
    pairs = pairs.select(F.least("print", "end").alias("a"), F.greatest("print", "end").alias("b")).distinct()
    links = written(_similar_pairs(pairs, sets), "links")
    classes = linked_classes(links)
    rest = written(_links_between_classes(shared, classes, sets), "last-links")
    if not rest.isEmpty():
        classes = linked_classes(links.union(rest))

    roots = distinct.select("print").join(classes, "print", "left").select("print", F.coalesce("class", "print").alias("root"))
    named = usable.select("print", "id").groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).join(roots, "print")
    classes = named.groupBy("root").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    by_print = written(named.select("print", "root").join(classes.where("class_size > 1"), "root").drop("root"), "named-classes")
    keyed = sketches.select("id", F.when(F.col("id").isNotNull(), F.col("print")).alias("print"))
    return keyed.join(by_print, "print", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_corpus(spark, tables_dir, "documents"))
