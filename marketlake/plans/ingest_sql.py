"""Expected-result SQL (DuckDB dialect) for the ingest jobs in :mod:`ingest_jobs`, default run
date 2024-08-12 (responses of the week starting Monday 2024-08-05)."""

LATEST_RESPONSE = """
resp AS (
  SELECT symbol, arg_max(request_id, (requested_at, request_id)) AS request_id
  FROM fetch_requests WHERE range_start = DATE '2024-08-05' AND bar_interval = '{interval}'
    AND symbol IN ({universe})
  GROUP BY symbol
)"""

LANDED = """
SELECT CASE WHEN b.utc_offset_minutes IS NULL THEN strftime(b.bar_time, '%Y-%m-%d')
            ELSE strftime(b.bar_time, '%Y-%m-%d %H:%M:%S')
                 || CASE WHEN b.utc_offset_minutes < 0 THEN '-' ELSE '+' END
                 || lpad(CAST(abs(b.utc_offset_minutes) // 60 AS VARCHAR), 2, '0') || ':'
                 || lpad(CAST(abs(b.utc_offset_minutes) % 60 AS VARCHAR), 2, '0') END AS datetime_str,
  b.close, b.high, b.low, b.open, b.volume, r.symbol, strftime(b.bar_time, '%Y-%m-%d') AS date_str,
  strftime(b.bar_time, '%Y') AS year, strftime(b.bar_time, '%m') AS month, strftime(b.bar_time, '%d') AS day
FROM resp r JOIN fetch_requests q USING (request_id) JOIN provider_bars b USING (request_id)
WHERE q.error_text IS NULL
"""

PRIME_UNIVERSE = "SELECT CAST(code AS VARCHAR) || '.T' FROM listing WHERE segment = 'プライム（内国株式）'"

INGEST_STOCK_WEEK = "WITH " + LATEST_RESPONSE.format(interval="1m", universe=PRIME_UNIVERSE) + LANDED
INGEST_FOREX_WEEK = "WITH " + LATEST_RESPONSE.format(
    interval="1m", universe="SELECT symbol FROM watchlist WHERE asset_class = 'forex'") + LANDED
INGEST_INDEX_WEEK = "WITH " + LATEST_RESPONSE.format(
    interval="1m", universe="SELECT symbol FROM watchlist WHERE asset_class = 'index'") + LANDED

LAKE_SNAPSHOT_WRITE = "WITH " + LATEST_RESPONSE.format(
    interval="1d", universe="SELECT symbol FROM watchlist WHERE asset_class = 'index'") + """,
landed AS (""" + LANDED + """)
SELECT '2024' AS year, '08' AS month, '12' AS day, symbol, datetime_str, date_str, close, volume FROM landed
"""
