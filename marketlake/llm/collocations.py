"""Phrases whose words belong together, found with an FM-index over word numbers per shard of texts.

A shard is what one task reads of a language, up to a fixed number of words.  Every pass builds its index anew, which
is cheaper than to store and move it.  The index holds the word that
stands before (and, in a second one over the reversed text, after) every position, with positions sorted by
the words that follow.  The occurrences of a phrase are an interval of each index; looking at the words inside
extends all phrases at once to the left or the right and counts the longer ones.  Four words
are the longest phrase, so positions are sorted by three words at most.

No phrase is frequent unless its parts are.  Shards count words, then pairs, triples and phrases of four, each in one
pass; the sums across shards say which are frequent.  A fixed-size bitmap of those tells the next pass which longer ones
to count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus, written
from marketlake.llm.words import mixed, text_slices
from marketlake.session import ship_package

#: Words of a shard, and of the longest phrase.
SHARD, LONGEST = 1 << 20, 4
#: Bits of the bitmap: four megabytes, whatever the number of pairs.  A full map lets more phrases through.
BITS = 1 << 25

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))


def _pieces(texts) -> tuple[pa.Array, np.ndarray]:
    """All words of a slice, and whether each begins a piece."""
    inside = ~_GAP[texts.data]
    edges = np.zeros(len(inside) + 1, bool)
    edges[texts.bounds] = True
    begins = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edges[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    # Without the gaps, the bytes of the words follow each other.
    bounds = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data[inside])])
    # The first words after a break and of a text; the last entry is for those with no word after them.
    fresh = np.zeros(len(begins) + 1, bool)
    fresh[np.searchsorted(begins, np.flatnonzero(_BREAK[texts.data]))] = True
    fresh[np.searchsorted(begins, texts.bounds)] = True
    return words, fresh[:-1]


def _order(symbols: np.ndarray) -> np.ndarray:
    """Positions by symbol, equal ones from left to right; numpy sorts plain numbers much faster than it ranks them."""
    return np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF


def word_before(text: np.ndarray, width: int) -> np.ndarray:
    """The symbol before every position, positions sorted by the ``width`` symbols from them on; the text is a ring."""
    places = np.arange(len(text))
    for _ in range(width):
        # What is sorted by the symbols that follow needs sorting by its own symbol only.
        places = (places - 1) % len(text)
        places = places[_order(text[places])]
    return text[places - 1]


class Intervals:
    """Phrases of a shard: the words of each, where its interval begins in both indexes, and its occurrences."""

    def __init__(self, words: np.ndarray, starts: tuple[np.ndarray, np.ndarray], sizes: np.ndarray):
        self.words, self.starts, self.sizes = words, starts, sizes

    def where(self, kept: np.ndarray) -> Intervals:
        return Intervals(self.words[kept], (self.starts[0][kept], self.starts[1][kept]), self.sizes[kept])


class ShardIndex:
    """The two indexes of a shard's text, a ring of words in which 0 separates pieces, for phrases of up to ``longest`` words."""

    def __init__(self, text: np.ndarray, longest: int = LONGEST):
        self.neighbours = word_before(text, longest - 1), word_before(text[::-1], longest - 1)
        self.jumps = []
        for symbols in self.neighbours:
            # Where the interval begins that extends a phrase by the symbol at a position.
            jump = np.empty(len(symbols), np.int64)
            jump[_order(symbols)] = np.arange(len(symbols))
            self.jumps.append(jump)

    def single_words(self) -> Intervals:
        sizes = np.bincount(self.neighbours[0])
        starts = np.cumsum(sizes) - sizes
        return Intervals(np.arange(len(sizes))[:, None], (starts, starts), sizes).where(np.arange(len(sizes)) > 0)

    def extended(self, phrases: Intervals, right: bool) -> Intervals:
        """All phrases that are one word longer on the given side, with their counts."""
        sizes, start = phrases.sizes, phrases.starts[right]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = start[owner] + offset
        symbols = self.neighbours[right][place].astype(np.int64)
        order = _order(symbols)
        order = order[_order(owner[order])]
        owner, symbols, place = owner[order], symbols[order], place[order]
        first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (symbols[1:] != symbols[:-1])])[:len(owner)])
        own, word = owner[first], symbols[first]
        # In the other index, extensions by smaller symbols come first.
        moved, other = self.jumps[right][place[first]], phrases.starts[not right][own] + offset[first]
        longer = [phrases.words[own], word[:, None]]
        found = Intervals(np.concatenate(longer if right else longer[::-1], axis=1), (other, moved) if right else (moved, other),
                          np.diff(np.append(first, len(owner))))
        return found.where(word > 0)


def _word_ids(lang: str, words: pa.Array, seed: int) -> np.ndarray:
    """A number for each word of a language."""
    own, word = (hash_array(x, hash_key=f"{seed:016d}", categorize=False)
                 for x in (np.array([lang], object), words.to_numpy(zero_copy_only=False)))
    return mixed(word * np.uint64(31) + own).view(np.int64)


def _shards(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, distinct words, their ids (that of the separator first) and text of each shard.

    The batches hold languages and texts.  Once a task holds enough words, those of the largest language leave.
    """
    held = {}

    def taken(lang: str) -> tuple[str, pa.Array, np.ndarray, np.ndarray]:
        parts = held.pop(lang)
        coded = pa.concat_arrays([words for words, _ in parts]).dictionary_encode()
        fresh = np.concatenate([fresh for _, fresh in parts])
        # Every piece follows a separator.
        text = np.zeros(len(fresh) + fresh.sum(), np.int32)
        text[np.arange(len(fresh)) + np.cumsum(fresh)] = coded.indices.to_numpy() + 1
        return lang, coded.dictionary, np.concatenate([[0], _word_ids(lang, coded.dictionary, seed)]), text

    def size(lang: str) -> int:
        return sum(len(words) for words, _ in held[lang])

    for batch in batches:
        for lang in batch.column(0).unique():
            for texts in text_slices(batch.column(1).filter(pc.equal(batch.column(0), lang)), fold=True):
                held.setdefault(lang.as_py(), []).append(_pieces(texts))
                while sum(map(size, held)) >= SHARD:
                    yield taken(max(held, key=size))
    while held:
        yield taken(next(iter(held)))


def _prints(phrases: np.ndarray) -> np.ndarray:
    """A hash of each row of word ids; that of a single word is its id."""
    out = phrases[:, 0].view(np.uint64)
    for word in phrases.T[1:]:
        out = mixed(mixed(out) * np.uint64(31) + word.view(np.uint64))
    return out.view(np.int64)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the lowest bits of the phrases' hashes; the columns hold the word ids."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"print": _prints(np.stack([ids.to_numpy() for ids in batch.columns], axis=1))})

    words = phrases.mapInArrow(prints, "print long").groupBy(F.expr(f"pmod(print, {BITS}) div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(print, 64) as int))")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _maybe(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the bitmap: all that are, and few others."""
    slot = keys.view(np.uint64) % np.uint64(len(table) * 64)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _candidates(batches: Iterator[pa.RecordBatch], seed: int, maps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shard, the phrases (word ids, occurrences) one word longer than the last map's, with all their parts in the maps.

    ``maps`` are the bitmaps of frequent phrases of one word, two words and so on.
    """
    for _, _, ids, text in _shards(batches, seed):
        index = ShardIndex(text, len(maps) + 1)
        found = index.single_words()
        for length, table in enumerate(maps, 1):
            right = length % 2 == 0
            found = index.extended(found.where(_maybe(table, _prints(ids[found.words]))), right)
            end = found.words[:, 1:] if right else found.words[:, :-1]
            found = found.where(_maybe(table, _prints(ids[end])))
        yield ids[found.words], found.sizes.astype(np.int64)


def _numbered_words(texts: DataFrame) -> tuple[DataFrame, int]:
    """Words (lang, word, id, n) of all texts, and the seed of their ids, which gives no two words the same one."""
    for seed in count():
        def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, words, ids, text in _shards(batches, seed):
                yield pa.record_batch({"lang": pa.repeat(pa.scalar(lang), len(words)), "word": words.cast(pa.string()),
                                       "id": ids[1:], "n": np.bincount(text, minlength=len(ids))[1:]})

        each = texts.mapInArrow(word_counts, "lang string, word string, id long, n long")
        words = written(each.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed


def frequent_phrases(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, id, n), and phrases (phrase, n) of up to four word ids, that occur ``least`` times."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.col(text_col))
    ship_package(docs.sparkSession)
    words, seed = _numbered_words(texts)
    common = words.where(F.col("n") >= least)
    levels, maps = [common.select(F.array("id").alias("phrase"), "n")], [_bitmap(common.select("id"))]
    places = [f"word{k}" for k in range(1, LONGEST + 1)]

    def phrase_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, sizes in _candidates(batches, seed, maps):
            none = pa.nulls(len(sizes), pa.int64())
            columns = [pa.array(phrases[:, k]) if k < phrases.shape[1] else none for k in range(LONGEST)]
            yield pa.record_batch([*columns, pa.array(sizes)], [*places, "n"])

    for length in range(2, LONGEST + 1):
        # A shard's counts are sums already: aggregating once more before the shuffle would only fill memory.
        counts = texts.mapInArrow(phrase_counts, ", ".join(f"{c} long" for c in [*places, "n"])).repartition(*places)
        found = written(counts.groupBy(*places).agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")
        levels.append(found.select(F.array(*places[:length]).alias("phrase"), "n"))
        if length < LONGEST:
            maps.append(_bitmap(found.select(*places[:length])))
    return words, reduce(DataFrame.unionByName, levels)


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to four words per language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases don't cross a cut.  ``a`` is how often a
    phrase occurs, ``l`` and ``r`` how often the two sides of its weakest cut do, ``n`` the words of the language, and
    the score 2,000,000 a / (l + r), rounded down.  Left out are phrases rarer than ``least``, and those that stand
    inside a longer one in four of five cases.  Texts without language belong to ``und``; NULL and empty texts have no words.
    """
    words, found = frequent_phrases(docs, least, text_col, lang_col)
    phrases = found.where(F.size("phrase") > 1)
    part = found.select(F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
        F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")).alias("right"))
    cuts = cuts.join(part.toDF("left", "l"), "left").join(part.toDF("right", "r"), "right")
    score = F.expr("cast((2000000 * cast(a as decimal(25, 0))) div (cast(l as decimal(25, 0)) + r) as long)")
    weakest = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase inside one that is two words longer is also inside one between them, which is at least as frequent.
    longer = phrases.where(F.size("phrase") > 2).select(F.col("n").alias("longer"), F.explode(F.array(
        F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase") - 1))).alias("phrase"))
    kept = weakest.join(longer.groupBy("phrase").agg(F.max("longer").alias("longer")), "phrase", "left").where(
        "longer is null or cast(longer as decimal(25, 0)) * 100 < cast(a as decimal(25, 0)) * 80")
    spelled = kept.select("phrase", "a", "cut", F.posexplode("phrase").alias("at", "id")).join(
        words.where(F.col("n") >= least).select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("phrase", "a", "cut", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    text = F.array_join(F.col("spelled.word"), " ").alias("phrase")
    rows = spelled.select("lang", text, "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = written(words.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 phrases of each language in all documents."""
    return collocations(read_corpus(spark, tables_dir, "documents"))
