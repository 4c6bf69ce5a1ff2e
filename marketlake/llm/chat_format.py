"""Chat formatting by columnar byte assembly.

A template puts control strings around the turns of a conversation.  Whole batches are assembled at
once: lengths of all segments (openers, texts, closers) give their offsets in the output, and two
scatters copy templates and texts into one preallocated Arrow buffer.  Control strings inside texts
are escaped by a backslash after their first character, which ``read_back`` undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before and after the text of a turn.
TEMPLATES = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[ANS]", "</s>")}
#: Turns of other roles name the role between the first two strings.
OTHER = ("[ROLE]", "[SAYS]", "[/ROLE]")
START = "<s>"
#: The role whose texts the model learns from.
LEARNED = "assistant"

_NAMES = r"/?(?:s>|(?:SYS|INST|ANS|ROLE|SAYS)\])"
_CONTROL = re.compile(r"<s>|</s>|\[/?(?:SYS|INST|ANS|ROLE|SAYS)\]")
_ESCAPED = re.compile(rf"([<\[])\\(\\*{_NAMES})")


def escape(texts: pa.Array) -> pa.Array:
    """One more backslash inside everything that reads as a control string."""
    return pc.replace_substring_regex(texts, pattern=rf"([<\[])(\\*{_NAMES})", replacement=r"\1\\\2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _scatter(out: np.ndarray, at: np.ndarray, source: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> None:
    """Copy the given stretches of ``source`` to the places ``at`` of ``out``."""
    moved = np.repeat(begin - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    placed = np.repeat(at - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    out[placed] = source[moved]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations, given as rows (conv_id, role, text) in order."""
    roles = pc.fill_null(turns["role"].combine_chunks(), "")
    texts, text_at = _bytes_of(escape(pc.fill_null(turns["text"].combine_chunks(), "")))
    coded = roles.dictionary_encode()
    names = coded.dictionary.to_pylist()
    openers, closers = [], []
    for name, safe in zip(names, escape(coded.dictionary).to_pylist()):
        opener, closer = TEMPLATES.get(name, (OTHER[0] + safe + OTHER[1], OTHER[2]))
        openers.append(opener.encode())
        closers.append(closer.encode())
    # All template strings in one buffer: openers, closers, and the openers of first turns.
    pool = [*openers, *closers, *(START.encode() + x for x in openers)]
    pool_size = np.array([len(x) for x in pool])
    pool_at = np.cumsum(pool_size) - pool_size
    role = coded.indices.to_numpy()
    conversations = turns["conv_id"].to_numpy()
    first = np.ones(len(role), bool)
    known = np.array(turns["conv_id"].is_valid())
    first[1:] = (conversations[1:] != conversations[:-1]) & (known[1:] | known[:-1])
    opener, closer = role + 2 * len(names) * first, role + len(names)
    sizes = np.column_stack([pool_size[opener], np.diff(text_at), pool_size[closer]]).ravel()
    ends = np.cumsum(sizes)
    places = (ends - sizes).reshape(-1, 3)
    out = np.empty(int(ends[-1]), np.uint8)
    template = np.frombuffer(b"".join(pool), np.uint8)
    used = np.column_stack([opener, closer]).ravel()
    _scatter(out, places[:, [0, 2]].ravel(), template, pool_at[used], pool_size[used])
    _scatter(out, places[:, 1], texts, text_at[:-1], np.diff(text_at))

    starts = np.flatnonzero(first)
    bounds = np.append(places[starts, 0], len(out))
    formatted = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])
    # The loss mask: code points of the learned role's texts, counted from the conversation's start.
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learned = np.flatnonzero(np.array([n == LEARNED for n in names], bool)[role])
    owner = np.searchsorted(starts, learned, side="right") - 1
    origin = points[bounds[owner]]
    spans = pa.StructArray.from_arrays(
        [pa.array(points[places[learned, 1]] - origin), pa.array(points[places[learned, 2]] - origin)], names=["start", "end"])
    mask = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(starts) + 1)), pa.int32()), spans)
    ids = turns["conv_id"].combine_chunks().take(pa.array(starts))
    return pa.record_batch({"conv_id": ids, "formatted": formatted.cast(pa.string()), "loss_spans": mask})


def _format_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format conversations as they complete; only the last one of a batch waits for the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0)
        last = ids[batch.num_rows - 1]
        others = np.flatnonzero(~np.array(pc.fill_null(pc.equal(ids, last), False)) if last.is_valid else np.array(ids.is_valid()))
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut or (waiting and waiting[-1].column(0)[0] != last):
            done = pa.Table.from_batches([*waiting, batch.slice(0, cut)], schema=batch.schema)
            if done.num_rows:
                yield assemble(done)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield assemble(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` and ``loss_spans`` (start and end in code points).

    ``turns`` has conv_id, turn, role and text.  Turns stand in the order of ``turn``, equal ones by role
    and text, those without a number last.  A NULL text or role is an empty one, and rows without conv_id form one conversation.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(_format_sorted, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    roles = {opener: role for role, (opener, _) in TEMPLATES.items()}
    controls = [(m.group(), m.start(), m.end()) for m in _CONTROL.finditer(formatted)][1:]
    turns, k = [], 0
    while k < len(controls):
        opener, _, begin = controls[k]
        if opener == OTHER[0]:
            role, k = unescape(formatted[begin:controls[k + 1][1]]), k + 1
            begin = controls[k][2]
        else:
            role = roles[opener]
        turns.append((role, unescape(formatted[begin:controls[k + 1][1]])))
        k += 2
    return turns


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns = read_back(formatted)
            learned = "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatting_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reads back from the result: turns, learned text, length."""
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
