"""Provider-request logs: latest responses, fetch outcomes, errors, revisions, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import assets
from ..functions.calendar import previous_week

GROUP = ("symbol", "asset_class", "bar_interval", "range_start")


def latest_requests(fetch_requests: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Per group of requests, the latest one (greatest ``requested_at``, then ``request_id``)
    and the group's attempt count.  A max over a struct: one partially aggregated pass."""
    cols = [c for c in fetch_requests.columns if c not in group]
    g = fetch_requests.groupBy(*group).agg(
        F.max(F.struct("requested_at", "request_id", *[c for c in cols if c not in ("requested_at", "request_id")]))
        .alias("k"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return g.select(*group, "k.*", "attempts")


def bar_counts(provider_bars: DataFrame) -> DataFrame:
    """Number of bars each request returned."""
    return provider_bars.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_bars"))


def fetch_status(fetch_requests: DataFrame, provider_bars: DataFrame) -> DataFrame:
    """Outcome of every (symbol, class, interval, week): ok, empty or error, decided by the
    latest request, with its bar count and error text (kept unchanged)."""
    latest = latest_requests(fetch_requests)
    j = latest.join(bar_counts(provider_bars), "request_id", "left")
    status = (F.when(F.col("error_text").isNotNull(), F.lit("error"))
              .when(F.coalesce(F.col("n_bars"), F.lit(0)) == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return j.select(
        *GROUP, "request_id", "attempts", status.alias("status"),
        F.when(F.col("error_text").isNull(), F.coalesce(F.col("n_bars"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("n_bars"),
        "error_text",
    )


def fetch_coverage(listing: DataFrame, watchlist: DataFrame, fetch_requests: DataFrame, provider_bars: DataFrame,
                   load_time: dt.time = dt.time(14, 40)) -> DataFrame:
    """Per week and asset class, how much of the universe had an ok response when the week's load ran.

    The universe is every stock of the four markets and the watched pairs and indices.  Only one-minute
    requests made by ``load_time`` on the Monday after the week count; the latest one decides.
    """
    stocks = listing.where(F.col("segment").isin(list(assets.MARKET_LABELS.values()))).select(
        F.concat(F.col("code").cast("string"), F.lit(assets.STOCK_SUFFIX)).alias("symbol"), F.lit("stock").alias("asset_class"))
    watched = watchlist.where(F.col("asset_class").isin("forex", "index")).select("symbol", "asset_class")
    universe = stocks.unionByName(watched).distinct()
    deadline = F.date_add("range_start", 7).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(load_time.hour), F.lit(load_time.minute), F.lit(load_time.second))
    in_time = fetch_requests.where((F.col("bar_interval") == "1m") & (F.col("requested_at") <= deadline))
    status = fetch_status(in_time.join(universe, ["symbol", "asset_class"], "left_semi"), provider_bars)
    counts = status.groupBy("range_start", "asset_class").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("ok", "empty", "error")])
    classes = F.explode(F.array(*[F.lit(c) for c in assets.CLASS_PRECEDENCE])).alias("asset_class")
    weeks = fetch_requests.select("range_start").distinct().select("range_start", classes)
    sizes = universe.groupBy("asset_class").agg(F.count(F.lit(1)).alias("universe"))
    found = weeks.join(sizes, "asset_class").join(counts, ["range_start", "asset_class"], "left").fillna(0, ["ok", "empty", "error"])
    return found.select(
        "range_start", "asset_class", "universe", "ok", "empty", "error",
        (F.col("universe") - F.col("ok") - F.col("empty") - F.col("error")).alias("not_requested"),
        (F.col("ok") / F.col("universe")).alias("share"))


def error_kind(error_text: str = "error_text"):
    """Kind of a provider error: its first line up to the first colon, trimmed."""
    first_line = F.split(F.col(error_text), "\n", 2)[0]
    first_line = F.regexp_replace(first_line, "\r$", "")
    head = F.substring_index(first_line, ":", 1)
    return F.trim(F.regexp_replace(head, r"^\s+|\s+$", ""))


def fetch_error_summary(fetch_requests: DataFrame) -> DataFrame:
    """Provider failures per (week, class, kind of error), reruns included."""
    e = fetch_requests.where(F.col("error_text").isNotNull()).withColumn("error_kind", error_kind())
    return e.groupBy("range_start", "asset_class", "error_kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def rerun_revisions(fetch_requests: DataFrame, provider_bars: DataFrame) -> DataFrame:
    """Bars whose close or volume changed between the first and the last request of a
    (symbol, interval, week) group with at least two requests (NULL counts as a value)."""
    grp = ("symbol", "bar_interval", "range_start")
    ends = fetch_requests.groupBy(*grp).agg(
        F.min(F.struct("requested_at", "request_id")).alias("first"),
        F.max(F.struct("requested_at", "request_id")).alias("last"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2).select(
        *grp, F.col("first.request_id").alias("first_request_id"), F.col("last.request_id").alias("last_request_id"))
    first_bars = provider_bars.select(F.col("request_id").alias("first_request_id"), "bar_time",
                                      F.col("close").alias("first_close"), F.col("volume").alias("first_volume"))
    last_bars = provider_bars.select(F.col("request_id").alias("last_request_id"), "bar_time",
                                     F.col("close").alias("last_close"), F.col("volume").alias("last_volume"))
    j = ends.join(first_bars, "first_request_id").join(last_bars, ["last_request_id", "bar_time"])
    changed = ~F.col("first_close").eqNullSafe(F.col("last_close")) | ~F.col("first_volume").eqNullSafe(
        F.col("last_volume"))
    return j.where(changed).select("symbol", "bar_interval", "bar_time", "first_request_id", "last_request_id",
                                   "first_close", "last_close", "first_volume", "last_volume")


def latest_response_bars(fetch_requests: DataFrame, provider_bars: DataFrame,
                         group: tuple[str, ...] = ("symbol", "bar_interval", "range_start")) -> DataFrame:
    """The bars of each group's latest request, with the request's columns."""
    latest = latest_requests(fetch_requests, group)
    return latest.join(provider_bars, "request_id")


def provider_lake_reconcile(fetch_requests: DataFrame, provider_bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Per (symbol, week): bars the provider returned, bars the lake holds, and their agreement."""
    prov = (latest_response_bars(fetch_requests.where(F.col("bar_interval") == "1m"), provider_bars,
                                 ("symbol", "range_start"))
            .select("symbol", "range_start", "bar_time", F.col("close").alias("p_close"))
            .withColumn("p", F.lit(True)))
    lake = clean.select("symbol", F.date_sub("bar_date", F.weekday("bar_date")).alias("range_start"),
                        "bar_time", F.col("close").alias("l_close")).withColumn("l", F.lit(True))
    j = prov.join(lake, ["symbol", "range_start", "bar_time"], "full_outer")
    both = F.col("p").isNotNull() & F.col("l").isNotNull()
    return j.groupBy("symbol", "range_start").agg(
        F.count(F.col("p")).alias("provider_bars"),
        F.count(F.col("l")).alias("lake_bars"),
        F.count(F.when(both, 1)).alias("both"),
        F.count(F.when(both & ~F.col("p_close").eqNullSafe(F.col("l_close")), 1)).alias("close_mismatch"),
    )


def stock_universe(listing: DataFrame, market: str = "prime") -> DataFrame:
    """Provider symbols of one listing segment: code plus ``.T`` where the label matches exactly."""
    label = assets.market_label(market)
    return listing.where(F.col("segment") == label).select(
        F.concat(F.col("code").cast("string"), F.lit(assets.STOCK_SUFFIX)).alias("symbol"), "code", "segment")


def listing_segment_audit(listing: DataFrame) -> DataFrame:
    """Listing rows per segment text, with the market it matches exactly and after folding
    white space and half-width brackets."""
    by_label = {label: name for name, label in assets.MARKET_LABELS.items()}

    def market_of(c):
        out = F.lit(None).cast("string")
        for label, name in by_label.items():
            out = F.when(c == label, F.lit(name)).otherwise(out)
        return out

    folded = F.translate(F.regexp_replace(F.col("segment"), r"^\s+|\s+$", ""), "()", "（）")
    g = listing.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("segment", "rows", market_of(F.col("segment")).alias("market"),
                    market_of(folded).alias("near_market"))


def fetch_window(load_runs: DataFrame) -> DataFrame:
    """Each run date's fetch and load ranges."""
    w = previous_week("as_of")
    return load_runs.select("run_id", "as_of", w["week_start"].alias("week_start"),
                            w["load_end"].alias("load_end"), w["fetch_end"].alias("fetch_end"))

