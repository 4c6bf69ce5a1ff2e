"""Column expressions that turn the lake's text into typed values.

All of them are native Catalyst expressions (no Python UDF), so they run inside
whole-stage code generation next to the scan.  Parsing is strict and never
raises: text that does not fit gives NULL, as the lake holds dirty rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_WALL_CLOCK_PREFIX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to DATE; anything else, including impossible days, gives NULL."""
    s = _col(text)
    # Once the text has the exact shape, the built-in string-to-date cast does the
    # calendar check (2024-02-30 gives NULL) without a pattern formatter per row.
    return F.when(s.rlike(_DATE_TEXT), s.try_cast("date"))


def bar_date(extra_field: ColumnOrName = "extra_field", date_str: ColumnOrName = "date_str") -> Column:
    """The bar's calendar date: the first ten characters of the ninth field when a row has
    one (older nine-field stock files), else of ``date_str``, read strictly as a date.

    A ticker such as ``1301.T`` in the date position therefore gives NULL.
    """
    return strict_date(F.substring(F.coalesce(_col(extra_field), _col(date_str)), 1, 10))


def bar_timestamp(datetime_str: ColumnOrName = "datetime_str") -> Column:
    """Wall-clock bar time: only text starting ``yyyy-MM-dd HH:mm:ss`` (with a space) parses.

    The first 19 characters are cast to ``TIMESTAMP_NTZ``; a trailing UTC offset is
    ignored so the exchange's wall clock is kept and no session time zone can shift
    it.  Date-only, ``T``-separated, impossible or bad text gives NULL.
    """
    s = _col(datetime_str)
    return F.when(s.rlike(_WALL_CLOCK_PREFIX), F.substring(s, 1, 19).try_cast("timestamp_ntz"))


#: Decimal text.  The cast alone would also take ``12d``, ``0x1p3``, ``NaN`` and ``Infinity``.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def price(text: ColumnOrName) -> Column:
    """Decimal text to DOUBLE, NULL when not numeric."""
    s = _col(text)
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def whole_number(text: ColumnOrName) -> Column:
    """Numeric text to BIGINT when it is a whole number (``1000.0`` gives 1000), else NULL.

    Plain integer text takes the fast integer cast; only other text (``1000.0``)
    goes through the exact decimal path.
    """
    s = _col(text)
    d = s.try_cast("decimal(38,6)")
    return F.coalesce(s.try_cast("bigint"), F.when(d == F.floor(d), d.try_cast("bigint")))


def is_number(text: ColumnOrName) -> Column:
    """True when the text parses as a number."""
    return price(text).isNotNull()


def asset_class(dataset: ColumnOrName = "dataset") -> Column:
    """The asset class of a lake dataset: the first part of its path (stock, forex, index)."""
    return F.substring_index(_col(dataset), "/", 1)


def dir_date(year: ColumnOrName = "year", month: ColumnOrName = "month",
             day: ColumnOrName = "day") -> Column:
    """The date named by a lake day directory's zero-padded parts."""
    return strict_date(F.concat_ws("-", _col(year), _col(month), _col(day)))


def blank(text: ColumnOrName) -> Column:
    """True when text is NULL or only white space."""
    s = _col(text)
    return s.isNull() | s.rlike(r"^\s*$")


def wall_clock_text(bar_time: ColumnOrName, utc_offset_minutes: ColumnOrName) -> Column:
    """Bar time as the lake writes it: ``yyyy-MM-dd HH:mm:ss±HH:MM``, or the date alone
    when the offset is unknown (daily bars).

    ``cast('string')`` is used rather than ``date_format`` so that no session time zone
    takes part in rendering a wall-clock time.
    """
    t = _col(bar_time)
    m = _col(utc_offset_minutes)
    sign = F.when(m < 0, F.lit("-")).otherwise(F.lit("+"))
    hh = F.lpad((F.abs(m) / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.abs(m) % 60).cast("string"), 2, "0")
    timed = F.concat(F.substring(t.cast("string"), 1, 19), sign, hh, F.lit(":"), mm)
    return F.when(m.isNull(), t.cast("date").cast("string")).otherwise(timed)


def date_text_between(lo, hi, extra_field: str = "extra_field", date_str: str = "date_str") -> Column:
    """A scan-level filter implied by ``bar_date() BETWEEN lo AND hi``.

    Strict ``yyyy-MM-dd`` text sorts like the date it names, so a row whose bar
    date lies in [lo, hi] has date text between ``lo`` and ``hi`` followed by
    anything.  Written on the raw columns with IS NULL tests, the predicate is
    pushed into the Parquet scan, where row-group statistics skip data outside
    the range; the exact ``bar_date`` test still runs afterwards.
    """
    lo_s, hi_s = lo.isoformat(), hi.isoformat() + "\uffff"
    x, d = F.col(extra_field), F.col(date_str)
    return (x.isNotNull() & (x >= lo_s) & (x <= hi_s)) | (x.isNull() & (d >= lo_s) & (d <= hi_s))


def wall_seconds(ts: ColumnOrName) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock ``TIMESTAMP_NTZ``, read as if in UTC.

    Built from the date and time fields, so no session time zone (and no
    daylight-saving gap) takes part; differences are exact wall-clock spans.
    """
    t = _col(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
            + F.second(t))
