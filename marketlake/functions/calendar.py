"""Calendar expressions: run windows, date keys and date-dimension attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import ColumnOrName, _col


def _as_date(value: ColumnOrName | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value.date())
    if isinstance(value, dt.date):
        return F.lit(value)
    return _col(value)


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    c = _col(d)
    return F.date_sub(c, F.weekday(c))


def previous_week(as_of: ColumnOrName | dt.date) -> dict[str, Column]:
    """Last week's ranges as every ingest and load derives them from a run date.

    With Monday as weekday 0: ``week_start`` is the previous week's Monday,
    ``load_end`` its Friday (loads cover start..end inclusive) and ``fetch_end``
    its Sunday (fetches cover start up to, not including, the end).
    """
    a = _as_date(as_of)
    w = F.weekday(a)
    return {
        "week_start": F.date_sub(a, w + 7),
        "load_end": F.date_sub(a, w + 3),
        "fetch_end": F.date_sub(a, w + 1),
    }


def previous_week_dates(as_of: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """Driver-side twin of :func:`previous_week` for one run date: (monday, friday, sunday)."""
    monday = as_of - dt.timedelta(days=as_of.weekday() + 7)
    return monday, monday + dt.timedelta(days=4), monday + dt.timedelta(days=6)


def to_date_value(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def to_timestamp_value(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def date_key(d: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def is_weekday(d: ColumnOrName) -> Column:
    return F.weekday(_col(d)) < 5


def date_dimension_columns(d: ColumnOrName) -> list[Column]:
    """The eleven date-dimension columns of a date, in table order.

    ``day_of_week`` runs from Monday 1 to Sunday 7 and ``week_of_year`` is the ISO
    week, while ``year`` stays the calendar year (2024-12-30 is year 2024, week 1).
    """
    c = _col(d)
    return [
        date_key(c).alias("date_key"),
        c.alias("full_date"),
        F.year(c).cast("int").alias("year"),
        F.month(c).cast("int").alias("month"),
        F.dayofmonth(c).cast("int").alias("day"),
        (F.weekday(c) + 1).cast("int").alias("day_of_week"),
        F.date_format(c, "EEEE").alias("day_name"),
        F.weekofyear(c).cast("int").alias("week_of_year"),
        F.quarter(c).cast("int").alias("quarter"),
        (F.weekday(c) >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]
