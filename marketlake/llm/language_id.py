"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built over a sample of labelled text.  A document is parsed
greedily into the longest phrases that occur in that sample; text of the same language needs few
phrases, other text many.  The phrase count, normalised by the length of text and sample, estimates
the cross entropy in bits per byte; the language with the lowest one wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from marketlake.llm.corpus import held_out, kept_columns, read_corpus, whole_text, with_results
from marketlake.llm.lanes import lock_step
from marketlake.llm.words import text_slices

#: Labelled documents drawn per language, and bytes that they give together, in equal shares.
SAMPLE_TEXTS, SAMPLE_BYTES = 64, 24_000
#: Bytes of a text that are parsed in one go; a parse begins anew at each cut.
CHUNK = 256
#: Prediction for texts without a letter.
UNDETERMINED = "und"

_PHRASE = 1 << 30


def _prepared(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with every run of non-letters as one space, and the new bounds of the texts."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[[b for b in range(128) if not chr(b).isalpha()]] = 32
    data = fold[data]
    if len(data):
        # Upper-case Latin letters with accents (0xC3 0x80-0x9E) are 0x20 below the lower-case ones.
        accents = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        data[accents] += 0x20
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[bounds[:-1][bounds[:-1] < len(data)]] = True  # the text before has no say
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the minimal automaton that reads every substring of ``text`` from state 0."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 < length[target]:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = clone
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = clone
                    at = link[at]
            else:
                link[new] = target
        last = new
    return moves


class PhraseParser:
    """Automata of all languages in one table; a transition that ends a phrase is marked."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        encoded = []
        for language in self.languages:
            raw = np.frombuffer(samples[language].encode(), np.uint8)
            encoded.append(_prepared(raw, np.array([0, len(raw)]))[0])
        used = np.unique(np.concatenate(encoded)) if encoded else np.zeros(0, np.uint8)
        self.symbols = np.zeros(256, np.int32)
        self.symbols[used] = np.arange(1, len(used) + 1)  # 0: not in any sample
        self.width = len(used) + 1
        self.bits = np.array([np.log2(len(x) + 2) for x in encoded])
        tables, roots = [], []
        for text in encoded:
            base = sum(map(len, tables))
            moves = _suffix_automaton(self.symbols[text].astype(np.uint8).tobytes())
            table = np.full((len(moves), self.width), -1, np.int64)
            for state, following in enumerate(moves):
                for symbol, target in following.items():
                    table[state, symbol] = target
            # Where no phrase goes on, the next one begins with the symbol, or after it if it is unknown.
            restart = np.where(table[0] < 0, 0, table[0])
            ends = table < 0
            table = np.where(ends, restart, table) + base
            tables.append(np.where(ends, table * self.width | _PHRASE, table * self.width).astype(np.int32))
            roots.append(base * self.width)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        self.roots = np.array(roots, np.int32)

    def entropies(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Estimated bits per byte of each text (rows) under each language (columns)."""
        data, bounds = _prepared(data, bounds)
        symbols = self.symbols[data]
        # Cuts are counted from the start of each text, so that its score depends on nothing else.
        pieces = -(-np.diff(bounds) // CHUNK)
        first = np.concatenate([[0], np.cumsum(pieces)])
        starts = np.repeat(bounds[:-1], pieces) + CHUNK * (np.arange(first[-1]) - np.repeat(first[:-1], pieces))
        order, steps = lock_step(starts, np.minimum(np.repeat(bounds[1:], pieces) - starts, CHUNK))
        state = np.repeat(self.roots[:, None], len(starts), axis=1)
        phrases = np.ones((len(self.roots), len(starts)), np.int32)
        for at in steps:
            n = len(at)
            moved = self.table[state[:, :n] + symbols[at]]
            phrases[:, :n] += moved >> 30
            state[:, :n] = moved & (_PHRASE - 1)
        by_chunk = np.zeros((len(self.roots), len(starts) + 1))
        by_chunk[:, 1:][:, order] = phrases
        per_text = np.diff(np.cumsum(by_chunk, axis=1)[:, first], axis=1)
        return (per_text * self.bits[:, None] / np.maximum(np.diff(bounds), 1)).T


def _predictor(parser: PhraseParser) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*parser.languages, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for texts in text_slices(batch.column(batch.num_columns - 1)):
                if not parser.languages:
                    best.append(np.zeros(len(texts), np.int64))
                    score.append(np.zeros(len(texts)))
                    continue
                bits = parser.entropies(texts.data, texts.bounds)
                best.append(bits.argmin(axis=1))
                # Likelihoods of eight bytes of the text, as shares.
                share = np.exp2(-8 * (bits - bits.min(axis=1, keepdims=True)))
                score.append(1 / share.sum(axis=1))
            lettered = batch.column(batch.num_columns - 2).to_numpy(zero_copy_only=False).astype(bool)
            chosen = np.where(lettered, np.concatenate(best), len(parser.languages))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(names[chosen], pa.string()), pa.array(np.where(lettered, np.concatenate(score), 0.0))],
                names=[*batch.schema.names[:-2], "lang_pred", "score"])

    return predict


def language_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Passages of at most ``SAMPLE_TEXTS`` labelled texts per language, drawn by a hash of the id.

    Every drawn text gives an equal share of ``SAMPLE_BYTES``, from a place in it that another hash chooses.
    """
    draw = Window.partitionBy("lang").orderBy("draw", "id")
    keys = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    keys = keys.select(F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("draw"), F.col(id_col).alias("id"))
    drawn = keys.withColumn("place", F.row_number().over(draw)).where(F.col("place") <= SAMPLE_TEXTS)
    drawn = drawn.select("id", "place", F.floor(SAMPLE_BYTES / F.count(F.lit(1)).over(Window.partitionBy("lang"))).cast("int").alias("share"))
    # ``drawn`` has at most SAMPLE_TEXTS ids per language: the texts stay where they are.
    text = F.col(text_col)
    begin = F.pmod(F.xxhash64(F.lit("passage"), F.col("id")), F.greatest(F.length(text) - F.col("share"), F.lit(0)) + 1).cast("int")
    rows = (
        labelled.where(text.isNotNull() & F.col(lang_col).isNotNull()).withColumn("id", F.col(id_col)).join(F.broadcast(drawn), "id")
        .select(F.col(lang_col).alias("lang"), "place", "share", F.substring(text, begin + 1, F.col("share")).alias("passage"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "passage", "share"))).alias("passages")).collect()
    )
    # A character may take several bytes: shares are equal in bytes.
    return {r["lang"]: " ".join(x["passage"].encode()[:x["share"]].decode(errors="ignore") for x in r["passages"][:2 * SAMPLE_TEXTS]) for r in rows}


def predict_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    ``lang_pred`` is one of the sampled languages, or ``und`` with score 0 where the text is NULL or has
    no letter.  Ties go to the first language by name.
    """
    rows = docs.select(*kept_columns(keep, "lang_pred", "score"), whole_text(text_col).rlike(r"\p{L}").alias("_lettered"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(_predictor(PhraseParser(samples)), with_results(rows, 2, lang_pred=StringType(), score=DoubleType()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from the labelled ones outside the held-out fold."""
    docs = read_corpus(spark, tables_dir, "documents").withColumn("held_out", held_out())
    samples = language_samples(docs.where(~F.col("held_out")))
    return predict_language(docs, samples, keep=("doc_id", "held_out"))
