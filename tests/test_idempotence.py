"""Repairs that must change nothing when run a second time.  The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from marketlake import schemas
from marketlake.operators.dimensions import repair_instruments


def test_instrument_repair_twice_changes_nothing(spark):
    rows = [(10, "AAA.T", None, "stock", "prime", "JPY", "TSE", None, None, None),
            (10, "AAA.T", None, "stock", "prime", "JPY", "TSE", None, None, None),
            (7, "AAA.T", "Aaa Corp", "stock", None, "JPY", "TSE", None, None, None),
            (0, None, None, "stock", "unknown", "JPY", "TSE", None, None, None),
            (0, "", None, "stock", "unknown", "JPY", "TSE", None, None, None),
            (5, "JPY=X", None, "index", "index", None, None, None, None, None),
            (6, "JPY=X", None, "forex", "forex", "JPY", "FX", None, None, None)]
    held = spark.createDataFrame(rows, schemas.DIM_INSTRUMENT)
    once = repair_instruments(held)
    twice = repair_instruments(once)
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert [(r[1], r[3], r[0], r[2]) for r in sorted(a, key=lambda r: (r[1], r[3]))] == [
        ("AAA.T", "stock", 7, "Aaa Corp"), ("JPY=X", "forex", 6, None), ("JPY=X", "index", 5, None)]
