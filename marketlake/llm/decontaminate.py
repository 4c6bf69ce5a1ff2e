"""Benchmark decontamination by shared word runs and local alignment.

Every word trigram of the test items is a seed.  Wherever a seed stands in a document, the item is aligned
with the surrounding passage (Smith-Waterman over words), which also scores copies with words changed,
added or dropped.  No seed is left out for being frequent, so a leak is found however many documents hold
it.  Common phrases start many comparisons; most end early, as the passage holds too few of the item's words
for any alignment to reach the score.

Test items are the stated query set: they are taken in blocks of a bounded number of words, and every
block is compared with all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus
from marketlake.llm.words import Slice, mixed, span_hashes, text_slices, windows, word_spans

SEED_WORDS = 3
#: Alignment scores: an equal word, another word, a word added or dropped.
EQUAL, OTHER, GAP = 1.0, -0.5, -0.5
#: Least alignment score, as a share of the item's words, that counts as a leak.
LEAK_SCORE = 0.5
#: Words of test items that are handed to the tasks at once.
BLOCK_WORDS = 1_000_000
#: Words that are aligned at once, and seed hits that are grouped at once (or one document's).
PART_WORDS, PART_HITS = 200_000, 2_000_000


class Items:
    """A block of test items: their words as hashes, and their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        parts = list(text_slices(pa.array(texts, pa.string()), limit=1 << 40, plain=True))
        self.ids = np.array(ids, np.int64)
        hashes, first = _word_hashes(parts[0])
        self.words, self.first = hashes, first
        seeds, at = windows(hashes, first, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.searchsorted(first, at[order], side="right") - 1
        self.place = at[order] - first[self.item]


def _word_hashes(texts: Slice) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(texts)
    return span_hashes(texts.data, starts, ends), first


def _seed_hits(items: Items, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word index in the slice and first matching seed, for each place where a seed stands."""
    seeds, at = windows(hashes, first, SEED_WORDS)
    if not len(items.seeds) or not len(seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    near = np.minimum(np.searchsorted(items.seeds, seeds), len(items.seeds) - 1)
    hit = items.seeds[near] == seeds
    return at[hit], near[hit]


def align(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each pair of word sequences, all pairs row by row together."""
    wide, high = max(map(len, left)), max(map(len, right))
    a = np.zeros((len(left), wide), np.uint64)
    for row, words in zip(a, left):
        row[:len(words)] = words
    b = np.ones((len(right), high), np.uint64)  # padding of the two never matches
    for row, words in zip(b, right):
        row[:len(words)] = words
    steps = GAP * np.arange(wide + 1)
    held, best = np.zeros((len(left), wide + 1)), np.zeros(len(left))
    for j in range(high):
        fresh = np.maximum(held + GAP, 0)
        np.maximum(fresh[:, 1:], held[:, :-1] + np.where(a == b[:, j:j + 1], EQUAL, OTHER), out=fresh[:, 1:])
        held = np.maximum.accumulate(fresh - steps, axis=1) + steps  # gaps within the row
        np.maximum(best, held.max(axis=1), out=best)
    return best


def most_equal(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many words of each left sequence occur in the right one: no alignment of the pair scores more."""
    def keys(sides: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pair = np.repeat(np.arange(len(sides)), list(map(len, sides)))
        return np.concatenate(sides) ^ mixed(pair.astype(np.uint64) + np.uint64(1)), pair

    (words, pair), (others, _) = keys(left), keys(right)
    return EQUAL * np.bincount(pair[np.isin(words, others)], minlength=len(left))


def _aligner(items: Items, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    lengths = np.diff(items.first)
    # Several items may share a seed: all of them are candidates where it stands.
    stop = np.searchsorted(items.seeds, items.seeds, side="right")

    def scored(hashes: np.ndarray, first: np.ndarray, at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        times = stop[seed] - seed
        seed = np.repeat(seed - (np.cumsum(times) - times), times) + np.arange(times.sum())
        at = np.repeat(at, times)
        item = items.item[seed]
        doc = np.searchsorted(first, at, side="right") - 1
        # Where the item would begin; hits that agree up to half an item are one passage.
        begin = at - items.place[seed]
        order = np.lexsort((begin, item, doc))
        doc, item, begin = doc[order], item[order], begin[order]
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > lengths[item[1:]] // 2)
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(doc)) - 1 if len(heads) else heads
        doc, item = doc[heads], item[heads]
        slack = lengths[item] // 2
        low = np.maximum(begin[heads] - slack, first[doc])
        high = np.minimum(begin[tails] + lengths[item] + slack, first[doc + 1])
        score = np.zeros(len(doc))
        by_size = np.argsort(high - low, kind="stable")
        sizes = (high - low + lengths[item].max(initial=0))[by_size]
        done = 0
        while done < len(by_size):
            # Sequences are padded to the longest, which is the last.
            fits = sizes[done:done + PART_WORDS] * np.arange(1, len(sizes[done:done + PART_WORDS]) + 1) <= PART_WORDS
            part = by_size[done:done + max(1, int(fits.sum()))]
            done += len(part)
            left, right = [items.words[items.first[i]:items.first[i + 1]] for i in item[part]], [hashes[low[k]:high[k]] for k in part]
            hopeful = np.flatnonzero(most_equal(left, right) >= least * lengths[item[part]])
            if len(hopeful):
                score[part[hopeful]] = align([left[k] for k in hopeful], [right[k] for k in hopeful]) / lengths[item[part[hopeful]]]
        kept = score >= least
        return doc[kept], item[kept], score[kept]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), plain=True):
                hashes, first = _word_hashes(texts)
                at, seed = _seed_hits(items, hashes, first)
                doc = np.searchsorted(first, at, side="right") - 1
                part = np.cumsum(stop[seed] - seed)[np.searchsorted(doc, doc)] // PART_HITS
                for hits in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                    doc, item, score = scored(hashes, first, at[hits], seed[hits])
                    yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(doc + texts.first)), "item_id": pa.array(items.ids[item]), "score": pa.array(score)})

    return compare


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(item_col, text_col).where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].split())
        if size >= BLOCK_WORDS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text: str = "text", least: float = LEAK_SCORE) -> DataFrame:
    """Rows (doc_id, item_id, score): documents that hold a test item, with the aligned share of its words.

    The score is 1 for a whole copy.  Case and ASCII punctuation don't count.  NULL and empty texts match
    nothing, nor do items of fewer than three words, which are ordinary phrases.  Repeated items are
    reported each; a document repeated in ``docs`` is reported once per item.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = []
    for items in _blocks(benchmark, item_col, item_text):
        kind = rows.schema["doc_id"].dataType.simpleString()
        found.append(rows.mapInArrow(_aligner(items, least), f"doc_id {kind}, item_id long, score double"))
    if not found:
        return rows.where("false").select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("score"))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
