"""Token counts from a tokenizer compiled to a finite-state transducer.

A byte-pair vocabulary with scores is compiled to a deterministic transducer over characters.  Each
transition carries the change of the token count, so a text's count is the sum along its path.  Its
states say which vocabulary pieces could still end the current stretch of text: for every place where
such a piece could begin, the pieces that may follow the token before it.  States with equal outlook
are one state.  Transitions are compiled when first needed and kept by the worker.

Texts are cut into chunks where no piece can span the cut.  There a chunk's state map is constant, so
chunks run side by side and their maps compose by a prefix sum of their counts.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlake.llm.corpus import kept_columns, read_corpus, with_results
from marketlake.llm.lanes import lock_step
from marketlake.llm.words import text_slices

#: Tokens above which a document doesn't fit the context window.
TOKEN_LIMIT = 4096
#: Characters after which a text is cut at the next place that allows it.
CHUNK = 256
#: States after which a worker drops its compiled transitions and starts anew.
MOST_STATES = 1 << 17
#: Prefixes with at most so many continuations are told apart by what may follow, others by the token before.
FEW = 64

_SPACE = "▁"
_STATE_BITS, _ZERO = 20, 32


def read_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces and merge scores of a sentencepiece BPE model, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): model.get_score(i) for i in kept}


class Transducer:
    """The compiled tokenizer; ``table[state, symbol]`` packs the next state and the count's change."""

    def __init__(self, scores: dict[str, float]):
        if any(_SPACE in piece.lstrip(_SPACE) for piece in scores):
            raise ValueError("the vocabulary has pieces that span words")
        self.scores = scores
        self.continuations: dict[str, list[str]] = defaultdict(list)
        for piece in scores:
            for k in range(1, len(piece)):
                self.continuations[piece[:k]].append(piece)
        joined = sorted({c for piece in scores if len(piece) > 1 for c in piece} | {_SPACE})
        self.chars = joined
        # Symbols: characters that stand in longer pieces, then characters that are always a token of
        # their own, then unknown ones, which become as many byte tokens as UTF-8 needs.
        n = self.single = len(joined)
        self.width = n + 5
        points = np.arange(0x110000)
        self.symbols = (n + 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int32)
        self.symbols[[ord(c) for c in scores if len(c) == 1]] = n
        self.symbols[[ord(c) for c in joined]] = np.arange(n)
        self.symbols[ord(" ")] = self.symbols[ord(_SPACE)]
        self.spines: dict[str, tuple[list, list]] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, int] = {}
        self.outlooks: list[tuple] = []
        self.following: dict[tuple[str, str], frozenset | None] = {}
        self.sets: dict[frozenset, frozenset] = {}
        self.table = np.full((1024, self.width), -1, np.int32)
        self.root = self._state((("", "", 0),))

    def _state(self, outlook: tuple) -> int:
        state = self.states.get(outlook)
        if state is None:
            state = self.states[outlook] = len(self.outlooks)
            self.outlooks.append(outlook)
            if state == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
            self.table[state, self.single:] = [self._packed(0, n) for n in (1, 1, 2, 3, 4)]
        return state

    @staticmethod
    def _packed(state: int, change: int) -> int:
        return state | (change + _ZERO) << _STATE_BITS

    def merged(self, text: str) -> tuple[list[str], list[tuple[float, str]], list[tuple[float, str]]]:
        """Merge best pairs first; also the parts that stood first and last on the way, with the score
        of the merge that consumed each."""
        parts, first, last = list(text), [], []
        while len(parts) > 1:
            pairs = [(self.scores[p], -i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                break
            score, i = max(pairs)
            i = -i
            if i == 0:
                first.append((score, parts[0]))
            if i == len(parts) - 2:
                last.append((score, parts[-1]))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts, first + [(-np.inf, parts[0])], last + [(-np.inf, parts[-1])]

    def _spine(self, piece: str) -> tuple[list, list]:
        if piece not in self.spines:
            _, first, last = self.merged(piece)
            self.spines[piece] = first, last
        return self.spines[piece]

    def adjacent(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``: no merge across their border comes before those within."""
        if not left:
            return True
        scores = self.scores
        for used, tail in self._spine(left)[1]:
            for taken, head in self._spine(right)[0]:
                score = scores.get(tail + head)
                # Both parts must exist at the same time, and the joint merge must come first.
                if (score is not None and score > used and score >= taken
                        and (len(head) == 1 or scores[head] > used) and (len(tail) == 1 or scores[tail] > taken)):
                    return False
        return True

    def _outlook(self, prefix: str, before: str | frozenset) -> str | frozenset | None:
        """What may still begin with ``prefix`` after the token ``before``; None if nothing."""
        options = self.continuations.get(prefix)
        if options is None:
            return None
        if isinstance(before, frozenset):
            allowed = before.intersection(options)
        elif len(options) > FEW:
            return before
        else:
            key = prefix, before
            if key in self.following:
                return self.following[key]
            allowed = frozenset(p for p in options if self.adjacent(before, p))
            self.following[key] = allowed = self.sets.setdefault(allowed, allowed) if allowed else None
            return allowed
        return self.sets.setdefault(allowed, allowed) if allowed else None

    def compile(self, state: int, symbol: int) -> None:
        char, token, pending = self.chars[symbol], None, []
        for prefix, before, change in self.outlooks[state]:
            text = prefix + char
            if text in self.scores and (text in before if isinstance(before, frozenset) else self.adjacent(before, text)):
                token = text, change + 1
            if (outlook := self._outlook(text, before)) is not None:
                pending.append((text, outlook, change))
        last, change = token
        following = tuple((p, o, c - change) for p, o, c in pending) + ((("", last, 0)),)
        target = self._state(following)
        self.table[state, symbol] = self._packed(target, change)

    def count(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each text, given code points and the bounds of the texts in them."""
        if len(self.outlooks) > MOST_STATES:
            self.reset()
        symbols = self.symbols[codes]
        gap = self.symbols[ord(_SPACE)]
        # A cut is free before a space that follows something else, and around single characters.
        free = np.zeros(len(symbols) + 1, bool)
        free[1:-1] = ((symbols[1:] == gap) & (symbols[:-1] != gap)) | (symbols[1:] >= self.single) | (symbols[:-1] >= self.single)
        free[bounds] = True
        places = np.flatnonzero(free)
        wanted = np.unique(np.concatenate([bounds, places[np.searchsorted(places, np.arange(0, len(symbols), CHUNK))]]))
        starts, lengths = wanted[:-1], np.diff(wanted)
        order, steps = lock_step(starts, lengths)
        # A text starts as if a space stood before it.
        if self.table[self.root, gap] < 0:
            self.compile(self.root, gap)
        opening = int(self.table[self.root, gap])
        opens = np.isin(starts, bounds[:-1][np.diff(bounds) > 0])[order]
        state = np.where(opens, opening & ((1 << _STATE_BITS) - 1), self.root)
        tokens = np.where(opens, (opening >> _STATE_BITS) - _ZERO, 0)
        for at in steps:
            n, symbol = len(at), symbols[at]
            packed = self.table[state[:n], symbol]
            if packed.min() < 0:
                missing = packed < 0
                for pair in np.unique(state[:n][missing] * self.width + symbol[missing]):
                    self.compile(*divmod(int(pair), self.width))
                packed = self.table[state[:n], symbol]
            state[:n] = packed & ((1 << _STATE_BITS) - 1)
            tokens[:n] += (packed >> _STATE_BITS) - _ZERO
        by_chunk = np.zeros(len(starts) + 1, np.int64)
        by_chunk[1:][order] = tokens
        return np.diff(np.cumsum(by_chunk)[np.searchsorted(wanted, bounds)])


_compiled: dict[int, Transducer] = {}


def _counter(scores: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    key = hash(tuple(scores.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _compiled:
            _compiled.clear()
            _compiled[key] = Transducer(scores)
        for batch in batches:
            sizes, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in text_slices(batch.column(batch.num_columns - 1)):
                codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
                points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                sizes.append(np.diff(texts.bounds))
                tokens.append(_compiled[key].count(codes, points[texts.bounds]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(sizes)), pa.array(np.concatenate(tokens))],
                names=[*batch.schema.names[:-1], "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """The columns ``keep`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text.

    Counts equal those of the sentencepiece BPE model at ``model_path`` (read by the driver) without
    begin or end tokens; names of special tokens inside texts are plain text.  A NULL text is empty and
    has no tokens.
    """
    rows = docs.select(*kept_columns(keep, "n_bytes", "n_tokens", "over_limit"), F.col(text_col).alias("_text"))
    counted = rows.mapInArrow(_counter(read_vocabulary(model_path)), with_results(rows, 1, n_bytes=LongType(), n_tokens=LongType()))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k-piece model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_corpus(spark, tables_dir, "documents"), model)
