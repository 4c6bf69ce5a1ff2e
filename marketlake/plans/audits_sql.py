"""Expected-result SQL (DuckDB dialect) for the audit jobs in :mod:`audits`.

Each constant is a complete query over the input tables registered as views
under their names; the typed-row and clean-bar fragments are shared with the
analytics SQL.
"""

from .analytics_sql import CLEAN_BARS, TYPED_ROWS, _with

# The instrument key: h = (31h + b) mod 2^32 over the signed UTF-8 bytes, read as signed 32-bit.
def instrument_key_sql(col: str) -> str:
    """DuckDB expression for the hashed instrument key of a text column (0 for NULL or empty)."""
    hx = f"hex(encode({col}))"
    return (f"(CASE WHEN {col} IS NULL OR {col} = '' THEN 0 ELSE (SELECT CASE WHEN v >= 2147483648 "
            f"THEN v - 4294967296 ELSE v END FROM (SELECT list_reduce(list_prepend(CAST(0 AS BIGINT), "
            f"list_transform(range(length({hx}) // 2), lambda i: CAST(('0x' || substr({hx}, 2 * i + 1, 2)) "
            f"AS BIGINT))), lambda acc, b: (acc * 31 + CASE WHEN b >= 128 THEN b - 256 ELSE b END "
            f"+ 274877906944) % 4294967296) AS v)) END)")


WINDOW_OF = r"""
win AS (
  SELECT CAST(DATE '{as_of}' - CAST(isodow(DATE '{as_of}') - 1 + 7 AS INTEGER) AS DATE) AS monday,
         CAST(DATE '{as_of}' - CAST(isodow(DATE '{as_of}') - 1 + 3 AS INTEGER) AS DATE) AS friday
)"""


def _window(as_of: str = "2024-08-12") -> str:
    return WINDOW_OF.format(as_of=as_of)


FETCH_STATUS_REPORT = """
WITH g AS (
  SELECT symbol, asset_class, bar_interval, range_start,
    arg_max(request_id, (requested_at, request_id)) AS request_id, count(*) AS attempts
  FROM fetch_requests GROUP BY ALL
), n AS (SELECT request_id, count(*) AS n FROM provider_bars GROUP BY request_id)
SELECT g.symbol, g.asset_class, g.bar_interval, g.range_start, g.request_id, g.attempts,
  CASE WHEN r.error_text IS NOT NULL THEN 'error' WHEN coalesce(n.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
  CAST(CASE WHEN r.error_text IS NULL THEN coalesce(n.n, 0) ELSE 0 END AS BIGINT) AS n_bars,
  r.error_text
FROM g JOIN fetch_requests r USING (request_id) LEFT JOIN n USING (request_id)
"""

STOCK_UNIVERSE = """
SELECT CAST(code AS VARCHAR) || '.T' AS symbol, code, segment FROM listing
WHERE segment = 'プライム（内国株式）'
"""

FETCH_WINDOW = """
SELECT run_id, as_of,
  CAST(as_of - CAST(isodow(as_of) - 1 + 7 AS INTEGER) AS DATE) AS week_start,
  CAST(as_of - CAST(isodow(as_of) - 1 + 3 AS INTEGER) AS DATE) AS load_end,
  CAST(as_of - CAST(isodow(as_of) - 1 + 1 AS INTEGER) AS DATE) AS fetch_end
FROM load_runs
"""

LOAD_WINDOW_SUMMARY = _with(TYPED_ROWS, _window()) + """
SELECT asset_class, count(*) AS bars, count(DISTINCT symbol) AS symbols,
  count(*) FILTER (WHERE bar_time IS NULL) AS null_datetime,
  CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume, min(bar_date) AS first_date, max(bar_date) AS last_date
FROM typed, win WHERE bar_date BETWEEN monday AND friday
GROUP BY asset_class
"""

SNAPSHOT_PARTITION_MISMATCH = _with(TYPED_ROWS) + """
SELECT dataset, dir_date,
  count(*) FILTER (WHERE bar_date IS NOT NULL AND bar_date <> dir_date) AS mismatched, count(*) AS total,
  min(bar_date) FILTER (WHERE bar_date IS NOT NULL AND bar_date <> dir_date) AS min_bar_date,
  max(bar_date) FILTER (WHERE bar_date IS NOT NULL AND bar_date <> dir_date) AS max_bar_date
FROM typed GROUP BY dataset, dir_date
HAVING count(*) FILTER (WHERE bar_date IS NOT NULL AND bar_date <> dir_date) > 0
"""

LAKE_DUPLICATE_ROWS = """
SELECT dataset, year, month, day, symbol, datetime_str, date_str, close, volume,
  count(*) AS copies, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM lake_rows
GROUP BY dataset, year, month, day, datetime_str, close, high, low, open, volume, symbol, date_str, extra_field
HAVING count(*) >= 2
"""

LATE_LANDED_BARS = _with(TYPED_ROWS) + """
SELECT dataset, week_start, count(*) AS late_rows, count(DISTINCT symbol) AS symbols,
  max(landed_at) AS last_landed, CAST(week_start + 7 AS DATE) AS reload_as_of
FROM (SELECT *, CAST(bar_date - CAST(isodow(bar_date) - 1 AS INTEGER) AS DATE) AS week_start FROM typed
      WHERE bar_date IS NOT NULL AND isodow(bar_date) <= 5)
WHERE landed_at > CAST(week_start + 7 AS TIMESTAMP) + INTERVAL 14 HOUR + INTERVAL 40 MINUTE
GROUP BY dataset, week_start
"""

OHLC_CONSISTENCY = _with(TYPED_ROWS) + """
SELECT dataset, symbol, dir_date, datetime_str, open, high, low, close, volume, rule FROM (
  SELECT *, CASE
    WHEN coalesce(high < low, false) THEN 'high_low'
    WHEN coalesce(high < open, false) OR coalesce(high < close, false)
      OR coalesce(low > open, false) OR coalesce(low > close, false) THEN 'price_range'
    WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
      OR coalesce(close <= 0, false) THEN 'non_positive'
    WHEN coalesce(volume < 0, false) THEN 'negative_volume' END AS rule
  FROM typed)
WHERE rule IS NOT NULL
"""

SESSION_GAPS = _with(TYPED_ROWS, CLEAN_BARS) + """
SELECT symbol, bar_date, minutes, 330 - minutes AS missing, outside, first_time, last_time, longest_gap FROM (
  SELECT symbol, bar_date,
    count(*) FILTER (WHERE m >= 540 AND m < 690 OR m >= 750 AND m < 930) AS minutes,
    count(*) FILTER (WHERE NOT (m >= 540 AND m < 690 OR m >= 750 AND m < 930)) AS outside,
    min(bar_time) AS first_time, max(bar_time) AS last_time, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
  FROM (SELECT symbol, bar_date, bar_time, hour(bar_time) * 60 + minute(bar_time) AS m,
          datediff('minute', lag(bar_time) OVER (PARTITION BY symbol, bar_date ORDER BY bar_time), bar_time) AS gap
        FROM clean WHERE asset_class = 'stock')
  GROUP BY symbol, bar_date)
"""

PROVIDER_LAKE_RECONCILE = _with(TYPED_ROWS, CLEAN_BARS) + """,
latest AS (
  SELECT symbol, range_start, arg_max(request_id, (requested_at, request_id)) AS request_id
  FROM fetch_requests WHERE bar_interval = '1m' GROUP BY symbol, range_start
), prov AS (SELECT l.symbol, l.range_start, b.bar_time, b.close AS p_close
            FROM latest l JOIN provider_bars b USING (request_id)),
lake AS (SELECT symbol, CAST(bar_date - CAST(isodow(bar_date) - 1 AS INTEGER) AS DATE) AS range_start,
           bar_time, close AS l_close FROM clean)
SELECT coalesce(p.symbol, l.symbol) AS symbol, coalesce(p.range_start, l.range_start) AS range_start,
  count(p.bar_time) AS provider_bars, count(l.bar_time) AS lake_bars,
  count(*) FILTER (WHERE p.bar_time IS NOT NULL AND l.bar_time IS NOT NULL) AS both,
  count(*) FILTER (WHERE p.bar_time IS NOT NULL AND l.bar_time IS NOT NULL
                   AND p.p_close IS DISTINCT FROM l.l_close) AS close_mismatch
FROM prov p FULL OUTER JOIN lake l ON p.symbol = l.symbol AND p.range_start = l.range_start
  AND p.bar_time = l.bar_time
GROUP BY ALL
"""

RERUN_REVISIONS = """
WITH g AS (
  SELECT symbol, bar_interval, range_start,
    arg_min(request_id, (requested_at, request_id)) AS first_request_id,
    arg_max(request_id, (requested_at, request_id)) AS last_request_id
  FROM fetch_requests GROUP BY ALL HAVING count(*) >= 2
)
SELECT g.symbol, g.bar_interval, f.bar_time, g.first_request_id, g.last_request_id,
  f.close AS first_close, l.close AS last_close, f.volume AS first_volume, l.volume AS last_volume
FROM g JOIN provider_bars f ON f.request_id = g.first_request_id
JOIN provider_bars l ON l.request_id = g.last_request_id AND l.bar_time = f.bar_time
WHERE f.close IS DISTINCT FROM l.close OR f.volume IS DISTINCT FROM l.volume
"""

LISTING_SEGMENT_AUDIT = """
WITH labels(market, label) AS (VALUES ('prime', 'プライム（内国株式）'), ('standard', 'スタンダード（内国株式）'),
  ('growth', 'グロース（内国株式）'), ('etf', 'ETF・ETN'))
SELECT s.segment, s.rows, e.market AS market, n.market AS near_market
FROM (SELECT segment, count(*) AS rows FROM listing GROUP BY segment) s
LEFT JOIN labels e ON e.label = s.segment
LEFT JOIN labels n ON n.label = replace(replace(regexp_replace(s.segment, '^\\s+|\\s+$', '', 'g'), '(', '（'), ')', '）')
"""

FETCH_ERROR_SUMMARY = """
SELECT range_start, asset_class, error_kind, count(*) AS requests, count(DISTINCT symbol) AS symbols,
  min(requested_at) AS first_at, max(requested_at) AS last_at
FROM (SELECT *, trim(regexp_replace(split_part(regexp_replace(split_part(error_text, chr(10), 1), '\\r$', ''),
                                                 ':', 1), '^\\s+|\\s+$', '', 'g')) AS error_kind
      FROM fetch_requests WHERE error_text IS NOT NULL)
GROUP BY ALL
"""

STALE_INSTRUMENTS = _with(TYPED_ROWS, _window()) + """,
pairs AS (SELECT DISTINCT symbol, instrument_type FROM held_instruments WHERE symbol IS NOT NULL),
w AS (SELECT typed.* FROM typed, win WHERE bar_date BETWEEN monday AND friday)
SELECT p.symbol, p.instrument_type,
  (SELECT max(bar_date) FROM typed t WHERE t.symbol = p.symbol AND t.asset_class = p.instrument_type)
    AS last_bar_date,
  (SELECT count(*) FROM w WHERE w.symbol = p.symbol) AS rows_in_window_any_class
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.symbol = p.symbol AND w.asset_class = p.instrument_type)
"""

DIMENSION_CONFLICTS = """
WITH held AS (
  SELECT symbol, count(*) AS n_rows, list_sort(list_distinct(list(instrument_type))) AS types
  FROM held_instruments GROUP BY symbol
), lake AS (
  SELECT symbol, list_sort(list_distinct(list(split_part(dataset, '/', 1)))) AS lake_classes
  FROM lake_rows WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT h.symbol, h.n_rows, h.types, coalesce(l.lake_classes, []::VARCHAR[]) AS lake_classes,
  h.n_rows > 1 AS repeated,
  len(coalesce(l.lake_classes, [])) > 0 AND len(list_filter(h.types, lambda t: NOT list_contains(l.lake_classes, t))) > 0
    AS type_mismatch
FROM held h LEFT JOIN lake l ON h.symbol = l.symbol
WHERE h.n_rows > 1 OR h.symbol IS NULL
  OR (len(coalesce(l.lake_classes, [])) > 0
      AND len(list_filter(h.types, lambda t: NOT list_contains(l.lake_classes, t))) > 0)
"""

INSTRUMENT_KEY_COLLISIONS = f"""
WITH syms AS (
  SELECT DISTINCT symbol FROM lake_rows WHERE symbol IS NOT NULL AND symbol <> ''
  UNION SELECT DISTINCT symbol FROM held_instruments WHERE symbol IS NOT NULL AND symbol <> ''
), keyed AS (SELECT symbol, CAST({instrument_key_sql('symbol')} AS BIGINT) AS instrument_key FROM syms),
counted AS (SELECT *, count(*) OVER (PARTITION BY instrument_key) AS n_symbols FROM keyed)
SELECT instrument_key, symbol, n_symbols,
  symbol IN (SELECT symbol FROM held_instruments WHERE symbol IS NOT NULL) AS held
FROM counted WHERE n_symbols > 1
"""

APPROX_HEAVY_SYMBOLS = """
WITH c AS (SELECT symbol, count(*) AS rows_est FROM lake_rows WHERE symbol IS NOT NULL GROUP BY symbol),
total AS (SELECT sum(rows_est) AS t FROM c)
SELECT symbol, rows_est, rows_est / t AS share FROM c JOIN total ON true WHERE rows_est / t >= 0.01
"""

FETCH_COVERAGE = """
WITH universe AS (
  SELECT code || '.T' AS symbol, 'stock' AS asset_class FROM listing
  WHERE segment IN ('プライム（内国株式）', 'スタンダード（内国株式）', 'グロース（内国株式）', 'ETF・ETN')
  UNION SELECT symbol, asset_class FROM watchlist WHERE asset_class IN ('forex', 'index')),
latest AS (
  SELECT range_start, asset_class, symbol, arg_max(request_id, (requested_at, request_id)) AS request_id
  FROM fetch_requests WHERE bar_interval = '1m' AND requested_at <= range_start + INTERVAL '7 days 14:40:00' GROUP BY ALL),
outcome AS (
  SELECT l.range_start, l.asset_class, l.symbol, CASE WHEN r.error_text IS NOT NULL THEN 'error'
    WHEN l.request_id IN (SELECT request_id FROM provider_bars) THEN 'ok' ELSE 'empty' END AS status
  FROM latest l JOIN (SELECT DISTINCT request_id, error_text FROM fetch_requests) r USING (request_id))
SELECT w.range_start, u.asset_class, count(*) AS universe, count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'empty') AS empty, count(*) FILTER (WHERE status = 'error') AS error,
  count(*) FILTER (WHERE status IS NULL) AS not_requested, count(*) FILTER (WHERE status = 'ok') / count(*) AS share
FROM (SELECT DISTINCT range_start FROM fetch_requests) w CROSS JOIN universe u
LEFT JOIN outcome o ON o.range_start = w.range_start AND o.asset_class = u.asset_class AND o.symbol = u.symbol
GROUP BY w.range_start, u.asset_class
"""
