"""Expected-result SQL (DuckDB dialect) for the lake analytics in :mod:`analytics`.

Each constant is a complete query over the input tables registered as views
under their names.  The shared fragments spell out the typed rows, the clean
bars and the daily bars once; the tests run every constant and compare it
with the Spark job of the same name.
"""

TYPED_ROWS = r"""
typed AS (
  SELECT dataset, year, month, day, datetime_str, symbol, date_str, extra_field, landed_at,
    split_part(dataset, '/', 1) AS asset_class,
    CASE WHEN regexp_full_match(substr(coalesce(extra_field, date_str), 1, 10), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(coalesce(extra_field, date_str), 1, 10), '%Y-%m-%d') AS DATE) END AS bar_date,
    CASE WHEN regexp_matches(datetime_str, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(datetime_str, 1, 19), '%Y-%m-%d %H:%M:%S') END AS bar_time,
    try_cast(open AS DOUBLE) AS open, try_cast(high AS DOUBLE) AS high,
    try_cast(low AS DOUBLE) AS low, try_cast(close AS DOUBLE) AS close,
    CASE WHEN try_cast(volume AS DECIMAL(38, 6)) = floor(try_cast(volume AS DECIMAL(38, 6)))
         THEN CAST(try_cast(volume AS DECIMAL(38, 6)) AS BIGINT) END AS volume,
    CAST(try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) AS dir_date
  FROM lake_rows
)"""

CLEAN_BARS = r"""
clean AS (
  SELECT * FROM typed
  WHERE symbol IS NOT NULL AND bar_time IS NOT NULL AND close IS NOT NULL
    AND CAST(bar_time AS DATE) = bar_date AND bar_date = dir_date
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY landed_at DESC, close DESC,
    volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
    asset_class DESC, bar_date DESC, dataset DESC) = 1
)"""

DAILY = r"""
daily AS (
  SELECT symbol, bar_date, min(asset_class) AS asset_class,
    arg_min_null(open, bar_time) AS open, max(high) AS high, min(low) AS low,
    arg_max_null(close, bar_time) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
  FROM clean GROUP BY symbol, bar_date
)"""

RETURNS = r"""
rets AS (
  SELECT symbol, bar_date, asset_class, close, prev_close,
    CASE WHEN prev_close > 0 THEN close / prev_close - 1 END AS ret,
    CASE WHEN prev_close > 0 AND close / prev_close > 0 THEN ln(close / prev_close) END AS log_ret
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM daily)
)"""

WEEKLY = r"""
weekly AS (
  SELECT symbol, CAST(bar_date - CAST(isodow(bar_date) - 1 AS INTEGER) AS DATE) AS week_start,
    min(asset_class) AS asset_class,
    arg_min_null(open, bar_date) AS open, max(high) AS high, min(low) AS low,
    arg_max_null(close, bar_date) AS close, CAST(sum(volume) AS BIGINT) AS volume,
    count(*) AS days, CAST(sum(bars) AS BIGINT) AS bars
  FROM daily GROUP BY ALL
)"""

LISTING_SEGMENTS = r"""
seg AS (SELECT CAST(code AS VARCHAR) || '.T' AS symbol, segment FROM listing)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


TYPED_LAKE_BARS = _with(TYPED_ROWS) + """
SELECT dataset, asset_class, symbol, bar_date, bar_time, open, high, low, close, volume, dir_date FROM typed
"""

DAILY_BARS = _with(TYPED_ROWS, CLEAN_BARS, DAILY) + """
SELECT symbol, bar_date, asset_class, open, high, low, close, volume, bars FROM daily
"""

# Bars of the rows landed by the last load run, with the last run before which a usable row of the day landed.
DAILY_BARS_TABLE = _with(TYPED_ROWS.replace("FROM lake_rows", "FROM lake_rows WHERE landed_at <= (SELECT max(load_ts) FROM load_runs)"),
                         CLEAN_BARS, DAILY) + """,
landings AS (
  SELECT bar_date, max(landed_at) AS landed_at FROM typed
  WHERE symbol IS NOT NULL AND bar_time IS NOT NULL AND close IS NOT NULL
    AND CAST(bar_time AS DATE) = bar_date AND bar_date = dir_date
  GROUP BY bar_date
)
SELECT symbol, bar_date, asset_class, open, high, low, close, volume, bars,
  (SELECT min(load_ts) FROM load_runs WHERE load_ts >= landings.landed_at) AS loaded_at
FROM daily JOIN landings USING (bar_date)
"""

WEEKLY_BARS = _with(TYPED_ROWS, CLEAN_BARS, DAILY, WEEKLY) + """
SELECT symbol, week_start, open, high, low, close, volume, days, bars FROM weekly
"""

HOURLY_BARS = _with(TYPED_ROWS, CLEAN_BARS) + """
SELECT symbol, date_trunc('hour', bar_time) AS hour_start,
  arg_min_null(open, bar_time) AS open, max(high) AS high, min(low) AS low,
  arg_max_null(close, bar_time) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM clean GROUP BY ALL
"""

DAILY_VWAP = _with(TYPED_ROWS, CLEAN_BARS) + """
SELECT symbol, bar_date,
  sum(CASE WHEN c THEN (high + low + close) / 3 * volume END) / sum(CASE WHEN c THEN volume END) AS vwap,
  CAST(coalesce(sum(CASE WHEN c THEN volume END), 0) AS BIGINT) AS volume,
  count(CASE WHEN c THEN 1 END) AS bars
FROM (SELECT *, high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL AND volume > 0 AS c FROM clean)
GROUP BY symbol, bar_date
"""

DAILY_RETURNS = _with(TYPED_ROWS, CLEAN_BARS, DAILY, RETURNS) + """
SELECT symbol, bar_date, close, prev_close, ret, log_ret FROM rets
"""

ROLLING_VOLATILITY = _with(TYPED_ROWS, CLEAN_BARS, DAILY, RETURNS) + """
SELECT symbol, bar_date, n, CASE WHEN n >= 20 THEN v END AS vol20,
  CASE WHEN n >= 20 THEN v * sqrt(245) END AS annualized
FROM (
  SELECT symbol, bar_date,
    count(*) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
    stddev_samp(log_ret) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v
  FROM rets WHERE log_ret IS NOT NULL)
"""

MOVING_AVERAGES = _with(TYPED_ROWS, CLEAN_BARS, DAILY) + """
SELECT symbol, bar_date, close, ma5, ma20, CASE WHEN ma20 IS NOT NULL THEN close > ma20 END AS above_ma20
FROM (
  SELECT symbol, bar_date, close,
    CASE WHEN count(*) OVER w5 >= 5 THEN avg(close) OVER w5 END AS ma5,
    CASE WHEN count(*) OVER w20 >= 20 THEN avg(close) OVER w20 END AS ma20
  FROM daily
  WINDOW w5 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
"""

TOP_MOVERS_WEEKLY = _with(TYPED_ROWS, CLEAN_BARS, DAILY, WEEKLY) + """
SELECT week_start, asset_class, CAST(rnk AS INTEGER) AS rank, symbol, ret FROM (
  SELECT week_start, asset_class, symbol, close / open - 1 AS ret,
    row_number() OVER (PARTITION BY week_start, asset_class ORDER BY close / open - 1 DESC, symbol) AS rnk
  FROM weekly WHERE open IS NOT NULL AND open > 0)
WHERE rnk <= 10
"""

VOLUME_BY_SEGMENT = _with(TYPED_ROWS, CLEAN_BARS, LISTING_SEGMENTS) + """
SELECT bar_date, seg.segment, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS bars,
  count(DISTINCT clean.symbol) AS symbols
FROM clean LEFT JOIN seg ON clean.symbol = seg.symbol
WHERE asset_class = 'stock'
GROUP BY bar_date, seg.segment
"""

USD_CONVERTED_CLOSE = _with(TYPED_ROWS, CLEAN_BARS, DAILY) + """,
rates AS (SELECT bar_date AS rate_date, close AS rate FROM daily WHERE symbol = 'JPY=X')
SELECT d.symbol, d.bar_date, d.close, r.rate_date, r.rate,
  CASE WHEN r.rate IS NOT NULL AND r.rate <> 0 THEN d.close / r.rate END AS close_usd
FROM (SELECT * FROM daily WHERE asset_class = 'stock') d
ASOF LEFT JOIN rates r ON d.bar_date >= r.rate_date
"""

RETURN_CORRELATION = _with(TYPED_ROWS, CLEAN_BARS, DAILY, RETURNS) + """,
ix AS (SELECT symbol, bar_date, ret FROM rets WHERE asset_class = 'index' AND ret IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
  CASE WHEN stddev_samp(a.ret) <> 0 AND stddev_samp(b.ret) <> 0 THEN corr(a.ret, b.ret) END AS corr
FROM ix a JOIN ix b ON a.bar_date = b.bar_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 10
"""

INTRADAY_VOLUME_PROFILE = _with(TYPED_ROWS, CLEAN_BARS) + """
SELECT asset_class, minute_of_day, volume, bars,
  CASE WHEN sum(volume) OVER (PARTITION BY asset_class) <> 0
       THEN volume / sum(volume) OVER (PARTITION BY asset_class) END AS share
FROM (
  SELECT asset_class, CAST(hour(bar_time) * 60 + minute(bar_time) AS INTEGER) AS minute_of_day,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS bars
  FROM clean GROUP BY ALL)
"""

LATEST_BAR_PER_SYMBOL = _with(TYPED_ROWS, CLEAN_BARS) + """
SELECT symbol, asset_class, bar_time, close, volume, landed_at FROM clean
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) = 1
"""

OVERNIGHT_GAPS = _with(TYPED_ROWS, CLEAN_BARS, DAILY) + """
SELECT symbol, bar_date, prev_close, open, gap, gap > 0.02 AS gap_up, gap < -0.02 AS gap_down FROM (
  SELECT *, CASE WHEN open IS NOT NULL AND prev_close > 0 THEN open / prev_close - 1 END AS gap FROM (
    SELECT symbol, bar_date, open, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close
    FROM daily WHERE asset_class = 'stock'))
WHERE prev_close IS NOT NULL
"""

WEEKLY_COVERAGE = _with(TYPED_ROWS, CLEAN_BARS) + """
SELECT symbol, CAST(bar_date - CAST(isodow(bar_date) - 1 AS INTEGER) AS DATE) AS week_start,
  count(DISTINCT CASE WHEN isodow(bar_date) <= 5 THEN bar_date END) AS weekdays,
  count(DISTINCT CASE WHEN isodow(bar_date) > 5 THEN bar_date END) AS weekend_days,
  count(*) AS bars,
  symbol IN (SELECT symbol FROM watchlist) AS watched
FROM clean GROUP BY ALL
"""

MARKET_BREADTH = _with(TYPED_ROWS, CLEAN_BARS, DAILY, RETURNS, LISTING_SEGMENTS) + """
SELECT bar_date, segment, advancers, decliners, unchanged,
  CASE WHEN decliners <> 0 THEN advancers / decliners END AS ad_ratio
FROM (
  SELECT r.bar_date, s.segment, count(CASE WHEN ret > 0 THEN 1 END) AS advancers,
    count(CASE WHEN ret < 0 THEN 1 END) AS decliners, count(CASE WHEN ret = 0 THEN 1 END) AS unchanged
  FROM rets r LEFT JOIN seg s ON r.symbol = s.symbol
  WHERE r.asset_class = 'stock' AND r.ret IS NOT NULL
  GROUP BY r.bar_date, s.segment)
"""

BETA_TO_BENCHMARK = _with(TYPED_ROWS, CLEAN_BARS, DAILY, RETURNS) + """,
bench AS (SELECT bar_date, ret AS b FROM rets WHERE symbol = '^N225' AND ret IS NOT NULL)
SELECT s.symbol, count(*) AS n,
  CASE WHEN var_samp(b) <> 0 THEN covar_samp(s.ret, b) / var_samp(b) END AS beta,
  avg(s.ret - b) AS mean_excess
FROM rets s JOIN bench USING (bar_date)
WHERE s.asset_class = 'stock' AND s.ret IS NOT NULL
GROUP BY s.symbol HAVING count(*) >= 10
"""

SECTOR_INDEX = _with(TYPED_ROWS, CLEAN_BARS, DAILY, RETURNS) + """,
days AS (
  SELECT sector33, bar_date, count(*) AS symbols, avg(ret) AS ret
  FROM rets JOIN (SELECT DISTINCT code || '.T' AS symbol, sector33 FROM listing WHERE sector33 <> '-') USING (symbol)
  WHERE asset_class = 'stock' AND ret IS NOT NULL GROUP BY sector33, bar_date)
SELECT *, 100 * product(1 + ret) OVER (PARTITION BY sector33 ORDER BY bar_date) AS level FROM days
"""
