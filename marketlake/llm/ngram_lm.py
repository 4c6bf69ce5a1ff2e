"""Language-model scores: an interpolated modified Kneser-Ney n-gram model, trained and applied in Spark.

The corpus is encoded once into blocks of a few million tokens, each with its sorted word hashes and its
texts as word numbers.  The model has one level per length of n-grams, from the longest to single words.
On each level the blocks send the hashes of their distinct n-grams, cut into shards.  A shard holds its
part of the level as sorted hash arrays with counts, and answers every block.  It also appoints one block
for each n-gram, which reports on the level below what the n-gram says about its first and last words: how
often and how variedly something follows them, and by how many different words they are preceded.  A
block's part of the model is then memory-mapped by the worker that scores its texts, so no task needs the
model as a whole.

Counts come from training texts only.  The words before the first word of a text are end tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import held_out, read_corpus, written
from marketlake.llm.words import mixed, span_hashes, text_slices, word_spans

#: Words of the longest n-grams.
ORDER = 3
#: Tokens of a block; it bounds what a task holds.
BLOCK_TOKENS = 1_500_000
#: The end token's hash; word hashes have 48 bits.
END = 1 << 48
_KEY_BITS = np.uint64(16)
#: Bits of an n-gram's hash that tell it from others of its shard; a shard holds a few million.
_SHARD_BITS = 40
_FIELDS = "abcdefg"

_MESSAGE = f"target long, part long, {', '.join(f'{k} binary' for k in _FIELDS)}, totals array<double>"


def _packed(values: np.ndarray) -> bytes:
    """Compress an integer array, byte plane by byte plane, with its width and length in front."""
    top = int(values.max(initial=0))
    width = next(w for w in range(1, 9) if top < 1 << 8 * w)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    width, size = data[0], int.from_bytes(data[1:9], "little")
    out = np.zeros((size, 8), np.uint8)
    if size:
        planes = pa.decompress(data[9:], decompressed_size=width * size, codec="zstd", asbytes=True)
        out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, size).T
    return out.view("<u8").ravel().astype(np.int64)


def _message(target: int, part: int, arrays: list[np.ndarray] = (), totals: list[float] | None = None) -> dict:
    fields = {k: _packed(x) for k, x in zip(_FIELDS, arrays)}
    return {"target": target, "part": part, **{k: fields.get(k) for k in _FIELDS}, "totals": totals}


_ARROW = pa.schema([("target", pa.int64()), ("part", pa.int64()), *((k, pa.binary()) for k in _FIELDS), ("totals", pa.list_(pa.float64()))])


def _encoder(id_type: pa.DataType, block_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(number: int, ids: list, train: list, sizes: list, tokens: list) -> pa.RecordBatch:
        words, at = np.unique(np.concatenate(tokens), return_inverse=True)
        row = {"block": pa.array([TaskContext.get().partitionId() << 24 | number])}
        row["ids"] = pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(id_type))
        row["train"], row["sizes"] = (pa.array([_packed(np.concatenate(x))], pa.binary()) for x in (train, sizes))
        row["words"], row["tokens"] = (pa.array([_packed(x)], pa.binary()) for x in (words, at))
        return pa.record_batch(row)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, kept = 0, 0, ([], [], [], [])
        for batch in batches:
            for texts in text_slices(batch.column(2), fold=True):
                starts, ends, first = word_spans(texts)
                sizes = np.diff(first) + 1
                tokens = np.full(len(starts) + len(texts), END, np.int64)
                tokens[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(first))] = span_hashes(texts.data, starts, ends) >> _KEY_BITS
                rows = slice(texts.first, texts.first + len(texts))
                for held_list, new in zip(kept, (batch.column(0)[rows], np.array(batch.column(1)[rows]).astype(np.int64), sizes, tokens)):
                    held_list.append(new)
                held += len(tokens)
                if held >= block_tokens:
                    yield block(number, *kept)
                    number, held, kept = number + 1, 0, ([], [], [], [])
        if held:
            yield block(number, *kept)

    return encode


@dataclass
class Level:
    """The distinct n-grams of a block: their hashes, the numbers of their parts without the last and without
    the first word on the level below, and the n-gram that ends at each token."""

    keys: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    at: np.ndarray


def _joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of n-grams from the hashes of their two parts."""
    return (mixed(prefix.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mixed(suffix.astype(np.uint64))) >> np.uint64(1)).astype(np.int64)


class Block:
    """A decoded block with its n-grams of up to ``order`` words."""

    def __init__(self, row: dict, order: int):
        words, tokens, self.sizes = (_unpacked(row[k]) for k in ("words", "tokens", "sizes"))
        # One end token stands before each text; what precedes it is taken to be end tokens too.
        pads = np.cumsum(self.sizes) - self.sizes + np.arange(len(self.sizes))
        self.real = np.ones(len(tokens) + len(pads), bool)
        self.real[pads] = False
        at = np.full(len(self.real), np.searchsorted(words, END))
        at[self.real] = tokens
        self.train = np.zeros(len(at), bool)
        self.train[self.real] = np.repeat(_unpacked(row["train"]).astype(bool), self.sizes)
        nothing = np.zeros(0, np.int64)
        self.levels = [Level(words, nothing, nothing, at)]
        for _ in range(1, order):
            lower = self.levels[-1]
            before = np.empty_like(lower.at)
            before[1:] = lower.at[:-1]
            before[pads] = lower.at[pads]
            grams, at = np.unique(before * len(lower.keys) + lower.at, return_inverse=True)
            prefix, suffix = np.divmod(grams, len(lower.keys))
            self.levels.append(Level(_joined(lower.keys[prefix], lower.keys[suffix]), prefix, suffix, at))


def _dealt(n: int, keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes that stand for n-grams within a shard, their order by shard and hash, and where each shard begins in it."""
    shard = (mixed(keys.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
    short = keys if n == 1 else keys & ((1 << _SHARD_BITS) - 1)
    order = np.lexsort((short, shard))
    return short, order, np.searchsorted(shard[order], np.arange(shards + 1))


def _told(n: int, level: Level, answers: list[dict], shards: int, fields: str) -> np.ndarray:
    """What the shards answered for a block's n-grams, one row per field."""
    _, order, cuts = _dealt(n, level.keys, shards)
    told = np.zeros((len(fields), len(level.keys)), np.int64)
    for row in answers:
        part = order[cuts[row["part"]]:cuts[row["part"] + 1]]
        for k, field in enumerate(fields):
            told[k, part] = _unpacked(row[field])
    return told


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _asked(n: int, row: dict, block: Block, about: list[np.ndarray], shards: int) -> Iterator[dict]:
    """Messages with a block's distinct n-grams of ``n`` words, in rising order, and what it knows about them."""
    short, order, cuts = _dealt(n, block.levels[n - 1].keys, shards)
    for shard in range(shards):
        part = order[cuts[shard]:cuts[shard + 1]]
        if len(part):
            yield _message(shard, row["block"], [np.diff(short[part], prepend=0), *(x[part] for x in about)])


def _counts(block: Block, n: int) -> np.ndarray:
    return np.bincount(block.levels[n - 1].at[block.train], minlength=len(block.levels[n - 1].keys))


def _ask_highest(n: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, n)
            for message in _asked(n, row, block, [_counts(block, n)], shards):
                yield pa.RecordBatch.from_pylist([message], _ARROW)
    return ask


def _ask_lower(n: int, shards: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Ask for the n-grams of ``n`` words and report on them, given the answers of the level above."""
    def ask(key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row, n + 1)
        above, size = block.levels[n], len(block.levels[n - 1].keys)
        [value] = _told(n + 1, above, answers.to_pylist(), shards, "a")
        mine = np.flatnonzero((value & 1 == 1) & (value > 1))
        value, prefix, suffix = value[mine] >> 1, above.prefix[mine], above.suffix[mine]
        about = [np.bincount(suffix, minlength=size), np.bincount(prefix, weights=value, minlength=size).astype(np.int64)]
        about += [np.bincount(prefix[chosen], minlength=size) for chosen in (value == 1, value == 2, value > 2)]
        if n == 1:
            about.append(_counts(block, 1))
        return pa.Table.from_pylist(list(_asked(n, row, block, about, shards)), _ARROW)
    return ask


def _count_of_counts(counts: np.ndarray) -> list[float]:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5].astype(float).tolist()


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """One shard of a level: for every block the sums over all blocks of what they told about its n-grams.

    The first sum is an n-gram's value: its count on the highest level, and below the number of words that
    precede it.  It is doubled, plus one for the block that is to report on the n-gram.
    """
    blocks, fields = table["part"].to_pylist(), [k for k in _FIELDS if table[k].null_count == 0]
    grams = [np.cumsum(_unpacked(x)) for x in table["a"].to_pylist()]
    cuts = np.cumsum([len(x) for x in grams])[:-1]
    grams, first, place = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
    sums = [np.bincount(place, weights=np.concatenate([_unpacked(x) for x in table[k].to_pylist()])).astype(np.int64) for k in fields[1:]]
    reports = np.zeros(len(place), np.int64)
    reports[first] = 1
    out = [_message(block, key[0].as_py(), [2 * sums[0][mine] + report, *(x[mine] for x in sums[1:])])
           for block, mine, report in zip(blocks, np.split(place, cuts), np.split(reports, cuts))]
    value = sums[0]
    out.append(_message(-1, -2, totals=[*_count_of_counts(value), float((value > 0).sum()), float(value.sum()), float(sums[-1].sum())]))
    return pa.Table.from_pylist(out, _ARROW)


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2 and more, from how many have counts 1 to 4."""
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    found = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(found))])


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array as a read-only memory map of a file that is gone once the map is."""
    with TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape) if values.size else values


def _scorer(shards: int, totals: list[list[float]]):
    """``totals`` holds for each level, words first: n-grams with values 1 to 4, n-grams, sum of values, tokens."""
    taken = [discounts(*t[:4]) for t in totals]
    once, twice, *_, vocabulary, weight, tokens = totals[0]

    def score(key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block, rows = Block(row, len(totals)), answers.to_pylist()
        chance = context = None
        for n, level in enumerate(block.levels, 1):
            fields = "a" if n == len(totals) else "abcdef" if n == 1 else "abcde"
            told = _told(n, level, [r for r in rows if r["level"] == n], shards, fields)
            value = told[0] >> 1
            kept = value - taken[n - 1][np.minimum(value, 3)]
            if n == 1:
                # What is taken off the words goes to all of them, and to unknown ones, alike.
                freed = taken[0][1] * once + taken[0][2] * twice + taken[0][3] * max(vocabulary - once - twice, 0)
                chance = kept / max(weight, 1) + max(freed / max(weight, 1), 1e-9) / (vocabulary + 1)
                count = value if len(totals) == 1 else told[5]
            else:
                followed, *varied = (x[level.prefix] for x in context)
                share = sum(d * x for d, x in zip(taken[n - 1][1:], varied))
                lower = chance[level.suffix]
                chance = np.where(followed > 0, (kept + share * lower) / np.maximum(followed, 1), lower)
            context = told[1:5]
        model = _mapped(np.log10(np.maximum(chance, 1e-300)))
        unigram = _mapped(np.log10((count + 0.1) / (tokens + 0.1 * (vocabulary + 1))))
        begins = np.cumsum(block.sizes) - block.sizes
        words, grams = block.levels[0].at[block.real], block.levels[-1].at[block.real]
        return pa.table({
            "id": pa.array(row["ids"], blocks.schema.field("ids").type.value_type), "n_tokens": block.sizes,
            "n_known": np.add.reduceat((count > 0)[words].astype(np.int64), begins),
            "base_score": np.add.reduceat(unigram[words], begins), "score": np.add.reduceat(model[grams], begins)})

    return score


def score_corpus(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text",
                 block_tokens: int = BLOCK_TOKENS, order: int = ORDER) -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``score`` is the log10 probability of the text under the model learned from rows whose ``train_col``
    is true, with n-grams of up to ``order`` words; ``base_score`` that under smoothed word counts.  A NULL text is empty: its end token is scored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(train_col), F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    if pa.types.is_string(id_type):
        rows, kind = rows.withColumn("id", F.col("id").cast("string")), "string"
    encoded = f"block long, ids array<{kind}>, train binary, sizes binary, words binary, tokens binary"
    blocks = written(rows.mapInArrow(_encoder(id_type, block_tokens), encoded), "lm-blocks")
    shards = max(1, blocks.count())

    totals: list[list[float]] = []
    answers = level = None
    for n in range(order, 0, -1):
        if level is None:
            asked = blocks.drop("ids").mapInArrow(_ask_highest(n, shards), _MESSAGE)
        else:
            above = level.where("target >= 0").select("target", "part", "a")
            asked = blocks.drop("ids").groupBy("block").cogroup(above.groupBy("target")).applyInArrow(_ask_lower(n, shards), _MESSAGE)
        level = written(asked.groupBy("target").applyInArrow(_answer, _MESSAGE), f"lm-level-{n}")
        sums = level.where("part = -2").agg(*[F.sum(F.col("totals")[k]) for k in range(7)]).first()
        totals.insert(0, [float(x or 0) for x in sums])
        mine = level.where("target >= 0").drop("totals").withColumn("level", F.lit(n))
        answers = mine if answers is None else answers.unionByName(mine)
    scored = blocks.groupBy("block").cogroup(answers.groupBy("target")).applyInArrow(
        _scorer(shards, totals), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias("doc_id"), "n_tokens", "n_known", F.lit(int(totals[0][6])).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; every tenth, by a checksum of its id, is held out of training."""
    docs = read_corpus(spark, tables_dir, "documents").withColumn("train", ~held_out(folds=10, fold=0))
    scored = score_corpus(docs, "train")
    return scored.select("doc_id", held_out(folds=10, fold=0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
