"""Live quotes as a Spark data source.

``spark.read.format("quotes")`` asks a provider for the bars of each symbol.  Symbols are dealt over
partitions; each partition sends its requests one after another, pauses between them, and repeats a
failing one with growing pauses.  A symbol that keeps failing becomes a row that says why, and stops
nothing.  There is one row per bar, and one row without a bar for each symbol that has none.

The option ``provider`` names a function as ``module:function``.  It is called with the JSON object of
the option ``settings`` and returns the provider: ``(symbol, start, end, interval) -> pandas.DataFrame``.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import import_module

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import scratch_path, ship_package
from .provider import Provider, normalize_frame

QUOTES = ("symbol STRING, status STRING, attempts INT, error_text STRING, bar_time TIMESTAMP_NTZ, utc_offset_minutes INT, "
          "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT")
_ARROW = pa.schema([
    ("symbol", pa.string()), ("status", pa.string()), ("attempts", pa.int32()), ("error_text", pa.string()),
    ("bar_time", pa.timestamp("us")), ("utc_offset_minutes", pa.int32()),
    *((price, pa.float64()) for price in ("open", "high", "low", "close")), ("volume", pa.int64())])
#: Folders over which recorded responses are spread by symbol.
BUCKETS = 64


@dataclass
class SymbolBatch(InputPartition):
    """The symbols that one task asks for."""

    symbols: list[str]


class QuoteReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.provider, self.settings = options["provider"], json.loads(options.get("settings", "{}"))
        self.symbols = json.loads(options["symbols"])
        self.start, self.end = (dt.date.fromisoformat(options[k]) for k in ("start", "end"))
        self.interval = options.get("interval", "1m")
        self.lanes, self.attempts = int(options.get("lanes", 4)), int(options.get("attempts", 3))
        self.delay = float(options.get("delayseconds", options.get("delaySeconds", 1.0)))

    def partitions(self) -> list[SymbolBatch]:
        return [SymbolBatch(self.symbols[k::self.lanes]) for k in range(min(self.lanes, len(self.symbols)))] or [SymbolBatch([])]

    def read(self, partition: SymbolBatch) -> Iterator[pa.RecordBatch]:
        module, function = self.provider.split(":")
        provider = getattr(import_module(module), function)(self.settings)
        for place, symbol in enumerate(partition.symbols):
            if place:
                time.sleep(self.delay)
            yield self._response(provider, symbol)

    def _response(self, provider: Provider, symbol: str) -> pa.RecordBatch:
        for attempt in range(1, self.attempts + 1):
            try:
                frame = provider(symbol, self.start, self.end, self.interval)
                if frame is None or not len(frame):
                    return _without_bars(symbol, "empty", attempt, None)
                bars = normalize_frame(frame, symbol).assign(status="ok", attempts=attempt, error_text=None)
                return pa.RecordBatch.from_pandas(bars, _ARROW, preserve_index=False)
            except Exception as problem:  # whatever a provider raises belongs to this symbol alone
                error = f"{type(problem).__name__}: {problem}"
            if attempt < self.attempts:
                time.sleep(self.delay * 2 ** attempt)
        return _without_bars(symbol, "error", self.attempts, error)


def _without_bars(symbol: str, status: str, attempts: int, error: str | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"symbol": symbol, "status": status, "attempts": attempts, "error_text": error}], _ARROW)


class QuoteSource(DataSource):
    """Options: provider, settings, symbols (JSON array), start, end, interval, lanes, delaySeconds, attempts."""

    @classmethod
    def name(cls) -> str:
        return "quotes"

    def schema(self) -> str:
        return QUOTES

    def reader(self, schema) -> QuoteReader:
        return QuoteReader(self.options)


def fetch_quotes(universe: DataFrame, provider: str, start: dt.date, end: dt.date, interval: str = "1m",
                 settings: dict | None = None, lanes: int = 4, delay_s: float = 1.0, attempts: int = 3) -> DataFrame:
    """The provider's bars for every distinct symbol of ``universe``, with the outcome of each symbol.

    At most ``lanes`` requests run at a time.  The symbols pass through the driver: as each costs a paced
    request, a universe that can be fetched at all is a short list.  The responses are written once to the
    shared checkpoint folder, so using the result again sends no further request; only a lost task asks again.
    """
    spark = universe.sparkSession
    ship_package(spark)
    spark.dataSource.register(QuoteSource)
    symbols = sorted(r["symbol"] for r in universe.where("symbol is not null").select("symbol").distinct().collect())
    fetched = spark.read.format("quotes").options(
        provider=provider, settings=json.dumps(settings or {}), symbols=json.dumps(symbols), start=start.isoformat(),
        end=end.isoformat(), interval=interval, lanes=lanes, delaySeconds=delay_s, attempts=attempts).load()
    path = scratch_path(spark, "quotes")
    fetched.write.parquet(path)
    return spark.read.schema(fetched.schema).parquet(path)


def record_responses(responses: DataFrame, bars: DataFrame, path: str) -> None:
    """Store logged responses (request_id, symbol, error_text) and their bars so that ``recorded`` can answer from them."""
    rows = responses.select("request_id", "symbol", "error_text").join(bars.drop("symbol"), "request_id", "left")
    rows = rows.withColumn("bucket", F.crc32(F.col("symbol").cast("binary")) % BUCKETS)
    rows.repartition("bucket").write.partitionBy("bucket").parquet(path)


def recorded(settings: dict) -> Callable:
    """A provider that answers from the responses stored at ``settings["path"]``, to rehearse a fetch without a network."""
    from pyarrow import dataset, fs

    files, root = fs.FileSystem.from_uri(settings["path"]) if ":" in settings["path"] else (fs.LocalFileSystem(), settings["path"])

    def answer(symbol: str, start: dt.date, end: dt.date, interval: str):
        folder = f"{root}/bucket={zlib.crc32(symbol.encode()) % BUCKETS}"
        if files.get_file_info(folder).type == fs.FileType.NotFound:
            return None
        rows = dataset.dataset(folder, filesystem=files, format="parquet").to_table(filter=dataset.field("symbol") == symbol).to_pandas()
        errors = rows["error_text"].dropna()
        if len(errors):
            raise RuntimeError(errors.iloc[0])
        rows = rows[rows["bar_time"].notna()].set_index("bar_time")
        offsets = rows["utc_offset_minutes"].unique()
        if len(offsets) == 1 and offsets[0] == offsets[0]:  # bars on both sides of a clock change stay without an offset
            rows.index = rows.index.tz_localize(dt.timezone(dt.timedelta(minutes=int(offsets[0]))))
        return rows[["open", "high", "low", "close", "volume"]]

    return answer
