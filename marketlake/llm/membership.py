"""A fixed-size bitmap that keeps most rows out of a shuffle before an exact join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map: one megabyte, whatever the number of keys.  A full map lets more rows through.
BITS = 1 << 23


def membership(wanted: DataFrame, key: str) -> tuple[Column, Callable[[pa.Array], np.ndarray]]:
    """A slot for each value of the column ``key``, and a test of slots: true for all values in ``wanted``, and few others."""
    slot = F.pmod(F.xxhash64(key), F.lit(BITS))
    words = (
        wanted.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).collect()
    )
    table = np.zeros(BITS // 64, np.int64)
    table[[r["word"] for r in words]] = [r["bits"] for r in words]

    def possible(slots: pa.Array) -> np.ndarray:
        at = slots.to_numpy(zero_copy_only=False).astype(np.int64)
        return (table[at >> 6] >> (at & 63) & 1).astype(bool)

    return slot, possible


def possible_matches(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` may occur in ``wanted``: all that do, and few others.  An exact join must follow."""
    slot, possible = membership(wanted, key)
    # Only the slots go to the Python workers; the rows stay where they are.
    return rows.where(F.arrow_udf(lambda slots: pa.array(possible(slots)), "boolean")(slot))
