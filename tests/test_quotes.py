"""The live quote source: pacing, retries, failures kept to their symbol, and one request per symbol."""

from __future__ import annotations

import datetime as dt
import json
import time
from collections import Counter

import pandas as pd

from marketlake.sources import quotes

MONDAY, SUNDAY = dt.date(2024, 7, 1), dt.date(2024, 7, 7)
asked: Counter = Counter()


def flaky(settings):
    """A made-up provider: B fails once, C always, D has no bars."""
    def answer(symbol, start, end, interval):
        asked[symbol] += 1
        if symbol == "C" or (symbol == "B" and asked[symbol] == 1):
            raise TimeoutError(f"no answer for {symbol}")
        times = pd.to_datetime([] if symbol == "D" else ["2024-07-01 09:00", "2024-07-01 09:01"])
        return pd.DataFrame({"Close": [settings["close"]] * len(times), "Volume": [None] * len(times)}, index=times)
    return answer


def test_requests_are_paced_and_repeated():
    asked.clear()
    reader = quotes.QuoteReader({"provider": f"{__name__}:flaky", "settings": '{"close": 5}', "symbols": json.dumps(list("ABCD")),
                                 "start": "2024-07-01", "end": "2024-07-07", "lanes": "1", "delayseconds": "0.05", "attempts": "2"})
    [batch] = reader.partitions()
    begun = time.monotonic()
    rows = [r for b in reader.read(batch) for r in b.to_pylist()]
    assert time.monotonic() - begun >= 3 * 0.05 + 2 * 0.1
    assert [(r["symbol"], r["status"], r["attempts"], r["close"]) for r in rows] == [
        ("A", "ok", 1, 5), ("A", "ok", 1, 5), ("B", "ok", 2, 5), ("B", "ok", 2, 5), ("C", "error", 2, None), ("D", "empty", 1, None)]
    assert rows[4]["error_text"] == "TimeoutError: no answer for C" and asked == {"A": 1, "B": 2, "C": 2, "D": 1}


def test_symbols_are_dealt_once():
    options = {"provider": "m:f", "start": "2024-07-01", "end": "2024-07-07", "lanes": "3"}
    dealt = quotes.QuoteReader({**options, "symbols": json.dumps([str(i) for i in range(10)])}).partitions()
    assert len(dealt) == 3 and sorted(s for p in dealt for s in p.symbols) == [str(i) for i in range(10)]
    assert [p.symbols for p in quotes.QuoteReader({**options, "symbols": "[]"}).partitions()] == [[]]


def test_recorded_responses_come_back(spark, tmp_path):
    responses = spark.createDataFrame([(1, "A.T", None), (2, "B=X", "HTTPError: 500"), (3, "^C", None)], "request_id long, symbol string, error_text string")
    bars = spark.createDataFrame([(1, dt.datetime(2024, 7, 1, 9, k), 540, 1.0, 2.0, 0.5, 1.5, 10 + k) for k in range(3)],
                                 "request_id long, bar_time timestamp_ntz, utc_offset_minutes int, open double, high double, low double, close double, volume long")
    path = str(tmp_path / "responses")
    quotes.record_responses(responses, bars, path)
    universe = spark.createDataFrame([("A.T",), ("A.T",), ("B=X",), ("^C",), ("unknown",), (None,)], "symbol string")
    found = quotes.fetch_quotes(universe, "marketlake.sources.quotes:recorded", MONDAY, SUNDAY, settings={"path": path}, delay_s=0.0, attempts=1)
    rows = sorted((r["symbol"], r["utc_offset_minutes"], r["volume"]) for r in found.where("volume is not null").collect())
    assert rows == [("A.T", 540, 10), ("A.T", 540, 11), ("A.T", 540, 12)]
    others = {r["symbol"]: (r["status"], r["error_text"]) for r in found.where("volume is null").collect()}
    assert others == {"B=X": ("error", "RuntimeError: HTTPError: 500"), "^C": ("empty", None), "unknown": ("empty", None)}
    assert quotes.fetch_quotes(universe.limit(0), "marketlake.sources.quotes:recorded", MONDAY, SUNDAY, settings={"path": path}).count() == 0
