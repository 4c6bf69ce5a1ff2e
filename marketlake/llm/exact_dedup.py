"""Exact de-duplication with counting quotient filters.

Every task builds counting quotient filters over 64-bit fingerprints of its texts: a fingerprint's
high bits (the quotient) choose a slot, the low bits (the remainder) are kept sorted in the slot
with a count.  Filters of different tasks merge without loss, slot by slot, by merging their sorted
remainders.  Only fingerprints counted more than once go on to byte verification, where texts are
grouped by their whole content; all others are known to be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import folded, read_corpus, written
from marketlake.llm.membership import possible_matches

#: Least bits of the quotient, and the fingerprints that a slot of all merged filters may hold on average.
QUOTIENT_BITS, SLOT_FINGERPRINTS = 10, 1 << 18
#: Fingerprints after which a task closes its filter and starts another one.
FILTER_LIMIT = 1 << 20

_SLOTS = "slot int, remainders binary, counts binary"


def quotient_bits(rows: int) -> int:
    """Bits of the quotient for so many texts: slots grow in number, not in size."""
    return max(QUOTIENT_BITS, (rows // SLOT_FINGERPRINTS).bit_length())


def _filter_batch(fingerprints: np.ndarray, bits: int) -> pa.RecordBatch:
    """One counting quotient filter: per used slot, its sorted remainders and their counts."""
    values, counts = np.unique(fingerprints, return_counts=True)
    slots = (values >> np.uint64(64 - bits)).astype(np.int32)
    remainders = values & np.uint64((1 << (64 - bits)) - 1)
    used, at = np.unique(slots, return_index=True)
    cuts = at[1:]
    return pa.record_batch({
        "slot": pa.array(used, pa.int32()),
        "remainders": pa.array([x.tobytes() for x in np.split(remainders, cuts)], pa.binary()),
        "counts": pa.array([x.tobytes() for x in np.split(counts.astype(np.int64), cuts)], pa.binary()),
    })


def _filter_builder(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            if sum(map(len, held)) >= FILTER_LIMIT:
                yield _filter_batch(np.concatenate(held), bits)
                held = []
        if sum(map(len, held)):
            yield _filter_batch(np.concatenate(held), bits)

    return build


def _slot_merger(bits: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def repeated_in_slot(key: tuple, table: pa.Table) -> pa.Table:
        """Merge one slot of all filters; fingerprints whose counts add up to more than one."""
        remainders = np.concatenate([np.frombuffer(x, np.uint64) for x in table["remainders"].to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()])
        order = np.argsort(remainders, kind="stable")  # merges the sorted runs
        values, at = np.unique(remainders[order], return_index=True)
        repeated = values[np.add.reduceat(counts[order], at) > 1]
        slot = np.uint64(key[0].as_py()) << np.uint64(64 - bits)
        return pa.table({"fingerprint": pa.array((repeated | slot).view(np.int64), pa.int64())})

    return repeated_in_slot


def repeated_fingerprints(fingerprints: DataFrame, bits: int = QUOTIENT_BITS) -> DataFrame:
    """Fingerprints that occur more than once in a frame of one BIGINT column; ``bits`` as from ``quotient_bits``."""
    filters = fingerprints.mapInArrow(_filter_builder(bits), _SLOTS)
    return filters.groupBy("slot").applyInArrow(_slot_merger(bits), "fingerprint long")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes agree after lower-casing A-Z; a NULL text counts as empty.  Of
    equal texts the row with the largest id stays; a NULL id stays only where the group has no other.
    Rows that repeat both id and text are one document stored twice and share their mark.  Columns of
    ``docs`` that have the names of the four results are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    text = folded(F.col(text_col))
    repeated = written(repeated_fingerprints(docs.select(F.xxhash64(text)), quotient_bits(docs.count())), "repeated-fingerprints")
    texts = docs.select(F.xxhash64(text).alias("fingerprint"), text.alias("folded"), F.col(id_col).alias("id"))
    groups = (
        possible_matches(texts, "fingerprint", repeated)
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "folded")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("folded", 256).alias("_sha"), "keep_id", "group_size")
    )
    groups = written(groups, "copy-groups")
    marked = docs.withColumn("text_sha256", F.sha2(text, 256))
    marked = marked.join(groups, marked["text_sha256"] == groups["_sha"], "left").drop("_sha")
    return (
        marked.withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy groups of all documents: which row stays for each of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
