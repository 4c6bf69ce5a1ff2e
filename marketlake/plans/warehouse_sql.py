"""Expected-result SQL (DuckDB dialect) for the warehouse jobs in :mod:`warehouse_jobs`.

The defaults are those of the jobs: run date 2024-08-12 (last week is
2024-07-29 to 2024-08-02) and load time 2024-08-12 14:40:00.
"""

from .analytics_sql import TYPED_ROWS, _with
from .audits_sql import _window, instrument_key_sql

DATE_COLUMNS = """
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  CAST(quarter(d) AS INTEGER) AS quarter, isodow(d) >= 6 AS is_weekend, false AS is_holiday"""


def instrument_columns_sql(sym: str = "symbol", cls: str = "asset_class") -> str:
    """The ten instrument-dimension columns for (symbol, class) rows."""
    return f"""
  CAST({instrument_key_sql(sym)} AS BIGINT) AS instrument_key, {sym} AS symbol, CAST(NULL AS VARCHAR) AS name,
  {cls} AS instrument_type,
  CASE {cls} WHEN 'stock' THEN CASE WHEN {sym} LIKE '%.T' THEN 'prime' ELSE 'unknown' END
             WHEN 'forex' THEN 'forex' WHEN 'index' THEN 'index' END AS market,
  CASE {cls} WHEN 'stock' THEN 'JPY'
             WHEN 'forex' THEN CASE WHEN {sym} LIKE '%USD=X' THEN 'USD' WHEN {sym} LIKE '%JPY=X' THEN 'JPY'
                                    WHEN {sym} LIKE '%EUR=X' THEN 'EUR' WHEN {sym} LIKE '%GBP=X' THEN 'GBP' END
             WHEN 'index' THEN CASE WHEN {sym} IN ('^N225', '^TPX') THEN 'JPY'
                                    WHEN {sym} IN ('^GSPC', '^DJI', '^IXIC') THEN 'USD' END END AS currency,
  CASE {cls} WHEN 'stock' THEN 'TSE' WHEN 'forex' THEN 'FX'
             WHEN 'index' THEN CASE WHEN {sym} IN ('^N225', '^TPX') THEN 'TSE'
                                    WHEN {sym} IN ('^GSPC', '^DJI', '^IXIC') THEN 'NYSE/NASDAQ' END END AS exchange,
  CAST(NULL AS DATE) AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date,
  CAST(NULL AS BOOLEAN) AS is_current"""


WINDOW_ROWS = """
w AS (SELECT typed.* FROM typed, win WHERE bar_date BETWEEN monday AND friday)"""

# Per present window symbol, its class by precedence stock, forex, index.
WINDOW_CLASSES = """
cand AS (
  SELECT symbol, CASE min(CASE asset_class WHEN 'stock' THEN 0 WHEN 'forex' THEN 1 WHEN 'index' THEN 2 END)
    WHEN 0 THEN 'stock' WHEN 1 THEN 'forex' WHEN 2 THEN 'index' END AS asset_class
  FROM w WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol
)"""

UPSERT_DIM_DATE = _with(TYPED_ROWS, _window(), WINDOW_ROWS) + f"""
SELECT {DATE_COLUMNS}
FROM (SELECT DISTINCT bar_date AS d FROM w WHERE bar_date IS NOT NULL)
WHERE CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) NOT IN (SELECT date_key FROM held_dates)
"""


def _upsert_instrument(cls: str) -> str:
    return _with(TYPED_ROWS, _window(), WINDOW_ROWS, WINDOW_CLASSES) + f"""
SELECT {instrument_columns_sql()}
FROM cand
WHERE asset_class = '{cls}'
  AND symbol NOT IN (SELECT symbol FROM held_instruments WHERE symbol IS NOT NULL)
"""


UPSERT_DIM_INSTRUMENT_STOCK = _upsert_instrument("stock")
UPSERT_DIM_INSTRUMENT_FOREX = _upsert_instrument("forex")
UPSERT_DIM_INSTRUMENT_INDEX = _upsert_instrument("index")

FACT_SELECT = """
SELECT dd.date_key, di.instrument_key, w.bar_time AS datetime, w.open, w.high, w.low, w.close, w.volume,
  TIMESTAMP '{load_ts}' AS load_timestamp, di.instrument_type,
  CAST(w.year AS INTEGER) AS year, CAST(w.month AS INTEGER) AS month, CAST(w.day AS INTEGER) AS day
FROM w JOIN {instruments} di ON di.symbol = w.symbol AND di.instrument_type = w.asset_class
JOIN {dates} dd ON dd.full_date = w.bar_date"""


def _load_fact(cls: str) -> str:
    return _with(TYPED_ROWS, _window(), WINDOW_ROWS) + FACT_SELECT.format(
        load_ts="2024-08-12 14:40:00", instruments="held_instruments", dates="held_dates") + \
        f"\nWHERE w.asset_class = '{cls}'\n"


LOAD_FACT_STOCK = _load_fact("stock")
LOAD_FACT_FOREX = _load_fact("forex")
LOAD_FACT_INDEX = _load_fact("index")

WEEKLY_LOAD = _with(TYPED_ROWS, _window(), WINDOW_ROWS, WINDOW_CLASSES) + f""",
new_dates AS (
  SELECT {DATE_COLUMNS}
  FROM (SELECT DISTINCT bar_date AS d FROM w WHERE bar_date IS NOT NULL)
  WHERE CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) NOT IN (SELECT date_key FROM held_dates)
), dates AS (SELECT date_key, full_date FROM held_dates UNION ALL SELECT date_key, full_date FROM new_dates),
new_instr AS (
  SELECT {instrument_columns_sql()} FROM cand
  WHERE symbol NOT IN (SELECT symbol FROM held_instruments WHERE symbol IS NOT NULL)
), instr AS (SELECT symbol, instrument_type, instrument_key FROM held_instruments
             UNION ALL SELECT symbol, instrument_type, instrument_key FROM new_instr)
""" + FACT_SELECT.format(load_ts="2024-08-12 14:40:00", instruments="instr", dates="dates") + "\n"

# The rerun ends as one clean run stamped with the second load time.
WEEKLY_LOAD_RERUN = WEEKLY_LOAD.replace("TIMESTAMP '2024-08-12 14:40:00'", "TIMESTAMP '2024-08-13 09:00:00'")

RESOLVE_FACT_KEYS = _with(TYPED_ROWS, _window(), WINDOW_ROWS) + """,
ic AS (SELECT symbol, instrument_type, count(*) AS n_i FROM held_instruments GROUP BY ALL),
dc AS (SELECT full_date, count(*) AS n_d FROM held_dates GROUP BY ALL)
SELECT w.asset_class, count(*) AS window_rows,
  count(*) FILTER (WHERE ic.n_i IS NULL) AS no_instrument,
  count(*) FILTER (WHERE dc.n_d IS NULL) AS no_date,
  count(*) FILTER (WHERE ic.n_i IS NOT NULL AND dc.n_d IS NOT NULL) AS resolved,
  CAST(coalesce(sum(ic.n_i * dc.n_d), 0) AS BIGINT) AS fact_rows
FROM w LEFT JOIN ic ON ic.symbol = w.symbol AND ic.instrument_type = w.asset_class
LEFT JOIN dc ON dc.full_date = w.bar_date
GROUP BY w.asset_class
"""

REBUILD_DIM_DATE = _with(TYPED_ROWS) + f"""
SELECT {DATE_COLUMNS} FROM (SELECT DISTINCT bar_date AS d FROM typed WHERE bar_date IS NOT NULL)
"""

ALL_CLASSES = """
allcls AS (
  SELECT symbol, CASE min(CASE split_part(dataset, '/', 1) WHEN 'stock' THEN 0 WHEN 'forex' THEN 1
                                                           WHEN 'index' THEN 2 END)
    WHEN 0 THEN 'stock' WHEN 1 THEN 'forex' WHEN 2 THEN 'index' END AS asset_class
  FROM lake_rows WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol
)"""

REBUILD_DIM_INSTRUMENT = _with(ALL_CLASSES) + f"""
SELECT {instrument_columns_sql()} FROM allcls
"""

REBUILD_FACT_ALL = _with(TYPED_ROWS, ALL_CLASSES) + f""",
dim AS (SELECT {instrument_columns_sql()} FROM allcls)
SELECT CAST(year(t.bar_date) * 10000 + month(t.bar_date) * 100 + day(t.bar_date) AS INTEGER) AS date_key,
  dim.instrument_key, t.bar_time AS datetime, t.open, t.high, t.low, t.close, t.volume,
  TIMESTAMP '2024-10-07 14:40:00' AS load_timestamp, dim.instrument_type,
  CAST(t.year AS INTEGER) AS year, CAST(t.month AS INTEGER) AS month, CAST(t.day AS INTEGER) AS day
FROM typed t JOIN dim ON dim.symbol = t.symbol AND dim.instrument_type = t.asset_class
WHERE isodow(t.bar_date) <= 5
"""

INSTRUMENT_DIM_REPAIR = """
SELECT instrument_key, symbol, name, instrument_type, market, currency, exchange, effective_start_date,
  effective_end_date, is_current
FROM held_instruments WHERE symbol IS NOT NULL AND symbol <> ''
QUALIFY row_number() OVER (PARTITION BY symbol, instrument_type ORDER BY name IS NULL, instrument_key,
  market NULLS LAST, currency NULLS LAST, exchange NULLS LAST, name, effective_start_date, effective_end_date,
  is_current) = 1
"""

VALIDATE_LAKE_ROWS = r"""
SELECT dataset, year, month, day, datetime_str, symbol, date_str, extra_field,
  CASE WHEN symbol IS NULL OR regexp_full_match(symbol, '\s*') THEN 'no_symbol'
       WHEN bd IS NULL THEN 'bad_date'
       WHEN datetime_str IS NOT NULL AND bt IS NULL
            AND NOT coalesce(regexp_full_match(datetime_str, '\d{4}-\d{2}-\d{2}')
                             AND try_strptime(datetime_str, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_time'
       WHEN (close IS NOT NULL AND try_cast(close AS DOUBLE) IS NULL)
         OR (high IS NOT NULL AND try_cast(high AS DOUBLE) IS NULL)
         OR (low IS NOT NULL AND try_cast(low AS DOUBLE) IS NULL)
         OR (open IS NOT NULL AND try_cast(open AS DOUBLE) IS NULL)
         OR (volume IS NOT NULL AND try_cast(volume AS DOUBLE) IS NULL) THEN 'bad_number' END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(substr(coalesce(extra_field, date_str), 1, 10), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(coalesce(extra_field, date_str), 1, 10), '%Y-%m-%d') AS DATE) END AS bd,
    CASE WHEN regexp_matches(datetime_str, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(datetime_str, 1, 19), '%Y-%m-%d %H:%M:%S') END AS bt
  FROM lake_rows)
"""


def _replay(runs_cte: str) -> str:
    """Fact table after applying a list of weekly runs in order to the held dimensions.

    ``runs_cte`` defines ``runs(run_no, week_start, load_ts)``.  A date or symbol is
    inserted by the first run whose window holds it (a symbol with the precedence
    class of its rows in that window); each fact partition keeps the rows of the
    last run that wrote to it.
    """
    return _with(TYPED_ROWS, runs_cte) + f""",
tagged AS (
  SELECT t.*, r.run_no, r.load_ts AS run_load_ts FROM typed t JOIN runs r
    ON isodow(t.bar_date) <= 5 AND CAST(t.bar_date - CAST(isodow(t.bar_date) - 1 AS INTEGER) AS DATE) = r.week_start
), new_dates AS (
  SELECT {DATE_COLUMNS} FROM (SELECT DISTINCT bar_date AS d FROM tagged)
  WHERE CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) NOT IN (SELECT date_key FROM held_dates)
), dates AS (SELECT date_key, full_date FROM held_dates UNION ALL SELECT date_key, full_date FROM new_dates),
first_class AS (
  SELECT symbol, CASE arg_min(CASE asset_class WHEN 'stock' THEN 0 WHEN 'forex' THEN 1 ELSE 2 END,
                              (run_no, CASE asset_class WHEN 'stock' THEN 0 WHEN 'forex' THEN 1 ELSE 2 END))
    WHEN 0 THEN 'stock' WHEN 1 THEN 'forex' ELSE 'index' END AS asset_class
  FROM tagged WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol
), new_instr AS (
  SELECT {instrument_columns_sql()} FROM first_class
  WHERE symbol NOT IN (SELECT symbol FROM held_instruments WHERE symbol IS NOT NULL)
), instr AS (SELECT symbol, instrument_type, instrument_key FROM held_instruments
             UNION ALL SELECT symbol, instrument_type, instrument_key FROM new_instr),
facts AS (
  SELECT dd.date_key, di.instrument_key, w.bar_time AS datetime, w.open, w.high, w.low, w.close, w.volume,
    w.run_load_ts AS load_timestamp, di.instrument_type,
    CAST(w.year AS INTEGER) AS year, CAST(w.month AS INTEGER) AS month, CAST(w.day AS INTEGER) AS day, w.run_no
  FROM tagged w JOIN instr di ON di.symbol = w.symbol AND di.instrument_type = w.asset_class
  JOIN dates dd ON dd.full_date = w.bar_date
), last_run AS (SELECT instrument_type, year, month, day, max(run_no) AS last_no FROM facts GROUP BY ALL)
SELECT date_key, instrument_key, datetime, open, high, low, close, volume, load_timestamp, instrument_type,
  year, month, day
FROM facts JOIN last_run USING (instrument_type, year, month, day) WHERE run_no = last_no
"""


BACKFILL_WEEKS = _replay("""
runs AS (
  SELECT row_number() OVER (ORDER BY load_ts, run_id) - 1 AS run_no,
    CAST(as_of - CAST(isodow(as_of) - 1 + 7 AS INTEGER) AS DATE) AS week_start, load_ts
  FROM load_runs
)""")

LATE_BAR_RELOAD = _replay("""
late AS (
  SELECT DISTINCT CAST(bar_date - CAST(isodow(bar_date) - 1 AS INTEGER) AS DATE) AS week_start FROM typed
  WHERE bar_date IS NOT NULL AND isodow(bar_date) <= 5
    AND landed_at > CAST(CAST(bar_date - CAST(isodow(bar_date) - 1 AS INTEGER) AS DATE) + 7 AS TIMESTAMP)
                    + INTERVAL 14 HOUR + INTERVAL 40 MINUTE
), runs AS (
  SELECT row_number() OVER (ORDER BY week_start) - 1 AS run_no, week_start,
    TIMESTAMP '2024-10-07 14:40:00' AS load_ts
  FROM late
)""")

INSTRUMENT_HISTORY = """
WITH repaired AS (""" + INSTRUMENT_DIM_REPAIR + """), listed AS (
  SELECT r.* REPLACE (coalesce(r.name, l.issue_name) AS name), l.listing_date,
    CASE l.segment WHEN 'プライム（内国株式）' THEN 'prime' WHEN 'スタンダード（内国株式）' THEN 'standard'
      WHEN 'グロース（内国株式）' THEN 'growth' WHEN 'ETF・ETN' THEN 'etf' END AS listed_market
  FROM repaired r LEFT JOIN listing l ON r.instrument_type = 'stock' AND CAST(l.code AS VARCHAR) || '.T' = r.symbol
), moved AS (SELECT *, coalesce(listed_market IS DISTINCT FROM market AND listed_market IS NOT NULL, false) AS moves FROM listed)
SELECT instrument_key, symbol, name, instrument_type, market, currency, exchange, CAST(NULL AS DATE) AS effective_start_date,
  CASE WHEN moves THEN CAST(listing_date - 1 AS DATE) END AS effective_end_date, NOT moves AS is_current FROM moved
UNION ALL
SELECT instrument_key, symbol, name, instrument_type, listed_market, currency, exchange, listing_date, NULL, true FROM moved WHERE moves
"""

WAREHOUSE_MONTHLY_REPORT = """
WITH facts AS (
  SELECT DISTINCT * FROM (""" + REBUILD_FACT_ALL + """) WHERE date_key = year * 10000 + month * 100 + day
), instruments AS (
  SELECT instrument_key, instrument_type, exchange, currency FROM (""" + REBUILD_DIM_INSTRUMENT + """)
  QUALIFY row_number() OVER (PARTITION BY instrument_key, instrument_type ORDER BY symbol) = 1)
SELECT year, month, instrument_type, exchange, currency, count(DISTINCT date_key) AS trading_days,
  count(DISTINCT instrument_key) AS instruments, count(*) AS bars, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
  coalesce(sum(close * volume), 0) AS traded_value
FROM facts JOIN instruments USING (instrument_key, instrument_type)
GROUP BY ALL
"""
