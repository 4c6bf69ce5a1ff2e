"""Asset classes, listing segments and the instrument attribute rules, held as data.

The rules are plain Python data so that callers can extend them (a new
currency suffix, a new index exchange) without touching the expressions that
apply them.
"""

from __future__ import annotations

# Exchange listing segment labels, exactly as the listing publishes them.
MARKET_LABELS: dict[str, str] = {
    "prime": "プライム（内国株式）",
    "standard": "スタンダード（内国株式）",
    "growth": "グロース（内国株式）",
    "etf": "ETF・ETN",
}

# Accepted spellings of a market name that mean another market.
MARKET_ALIASES: dict[str, str] = {"eft": "etf"}

# Order in which an asset class claims a symbol seen in several datasets.
CLASS_PRECEDENCE: tuple[str, ...] = ("stock", "forex", "index")

# Lake dataset of each stock market, and of the currency-pair and index lists.
STOCK_DATASETS: dict[str, str] = {
    "prime": "stock/price/jp_prime",
    "standard": "stock/price/jp_standard",
    "growth": "stock/price/jp_growth",
    "etf": "stock/price/jp_etf",
}
FOREX_DATASET = "forex/price/main"
INDEX_DATASET = "index/value/main"

# Suffix of a stock symbol on the exchange; the listing code plus this is the provider symbol.
STOCK_SUFFIX = ".T"

# Currency of a currency pair, chosen by the first suffix (code followed by "=X") that matches.
FOREX_CURRENCY_SUFFIXES: tuple[str, ...] = ("USD", "JPY", "EUR", "GBP")

# (currency, exchange) of the indices that have one; any other index gets NULL for both.
INDEX_ATTRIBUTES: dict[str, tuple[str, str]] = {
    "^N225": ("JPY", "TSE"),
    "^TPX": ("JPY", "TSE"),
    "^GSPC": ("USD", "NYSE/NASDAQ"),
    "^DJI": ("USD", "NYSE/NASDAQ"),
    "^IXIC": ("USD", "NYSE/NASDAQ"),
}

# Stock attributes: market by suffix, fixed currency and exchange.
STOCK_MARKET_WITH_SUFFIX = "prime"
STOCK_MARKET_OTHER = "unknown"
STOCK_CURRENCY = "JPY"
STOCK_EXCHANGE = "TSE"
FOREX_EXCHANGE = "FX"

# Trading session of the Tokyo exchange, wall clock: [start, end) in minutes of the day.
TSE_SESSION_MINUTES: tuple[tuple[int, int], ...] = ((9 * 60, 11 * 60 + 30), (12 * 60 + 30, 15 * 60 + 30))


def market_label(market: str) -> str:
    """The listing segment label of a market name; unknown names raise ``ValueError``."""
    key = MARKET_ALIASES.get(market, market)
    if key not in MARKET_LABELS:
        raise ValueError(f"unknown market {market!r}; expected one of {sorted(MARKET_LABELS)}")
    return MARKET_LABELS[key]


def stock_dataset(market: str) -> str:
    """The lake dataset that holds one stock market's bars."""
    market_label(market)
    return STOCK_DATASETS[MARKET_ALIASES.get(market, market)]


def index_dataset(interval: str) -> str:
    """Index bars of the default interval land in the main dataset; other intervals get their own."""
    return INDEX_DATASET if interval == "1m" else f"index/value/{interval}"
