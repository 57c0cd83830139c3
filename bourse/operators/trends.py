"""Report 3: groups of tickers whose rounded yearly changes are equal over the
same consecutive years, and its variants.

Everything works on ticker-year rows (one per ticker and year, never daily
rows): windows are row frames over each ticker's years, and a trend is one
aggregate over the window rows keyed by years and changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.expressions import percent_change, round2
from bourse.operators.cleaning import listing_dimension
from bourse.operators.columns import filter_min_year
from bourse.operators.joins import bounded_broadcast
from bourse.operators.ticker_year import ticker_year_summary

START_YEAR = 2000
WINDOW_YEARS = 3
MIN_TICKERS = 2


def yearly_changes_from_summary(summary: DataFrame, start_year: int = START_YEAR) -> DataFrame:
    """(ticker, year, change) with change = r2(pct(first close, last close)), from start_year."""
    return summary.filter(F.col("year") >= start_year).select(
        "ticker",
        F.col("year").cast("int").alias("year"),
        round2(percent_change("first_close", "last_close")).alias("change"),
    )


def yearly_changes(
    prices: DataFrame, listings: DataFrame, start_year: int = START_YEAR, unique_days: bool = False
) -> DataFrame:
    """Ticker-year changes of the merged table: priced tickers with a usable listing.

    The date filter reaches the Parquet scan as a pushed predicate.
    """
    recent = filter_min_year(prices, start_year)
    return listed_changes_from_summary(ticker_year_summary(recent, unique_days=unique_days), listings, start_year)


def listed_changes_from_summary(summary: DataFrame, listings: DataFrame, start_year: int = START_YEAR) -> DataFrame:
    """Ticker-year changes from a per-ticker-year summary, for tickers with a usable listing."""
    usable = listing_dimension(listings).select("ticker").distinct()
    listed = summary.join(bounded_broadcast(usable, listings.count()), "ticker", "left_semi")
    return yearly_changes_from_summary(listed, start_year)


def trend_windows(changes: DataFrame, length: int = WINDOW_YEARS, calendar: bool = True) -> DataFrame:
    """Each ticker's windows of ``length`` years: (ticker, start_year, years, pct_changes).

    With ``calendar`` a window needs the years y .. y+length-1 all present;
    otherwise it takes the next present years, jumping gaps. Windows holding a
    NULL change are dropped, and so are windows cut short at a ticker's end.
    """
    frame = Window.partitionBy("ticker").orderBy("year").rowsBetween(0, length - 1)
    w = changes.select(
        "ticker",
        F.col("year").alias("start_year"),
        F.collect_list(F.struct("year", "change")).over(frame).alias("_w"),
    )
    w = w.select(
        "ticker",
        "start_year",
        F.col("_w.year").alias("years"),
        F.col("_w.change").alias("pct_changes"),
    )
    keep = (F.size("years") == length) & F.forall("pct_changes", lambda c: c.isNotNull())
    if calendar:
        keep = keep & (F.col("years")[length - 1] - F.col("start_year") == length - 1)
    return w.filter(keep)


def trend_groups(windows: DataFrame, min_tickers: int = MIN_TICKERS) -> DataFrame:
    """Windows with equal years and changes form a trend; keep trends of ``min_tickers``+ tickers."""
    groups = windows.groupBy("years", "pct_changes").agg(
        F.sort_array(F.collect_set("ticker")).alias("tickers")
    )
    return groups.filter(F.size("tickers") >= min_tickers).select("tickers", "years", "pct_changes")


def order_trend_groups(groups: DataFrame) -> DataFrame:
    return groups.orderBy("tickers", "years")


def similar_trend_groups(
    prices: DataFrame,
    listings: DataFrame,
    start_year: int = START_YEAR,
    length: int = WINDOW_YEARS,
    min_tickers: int = MIN_TICKERS,
    calendar: bool = True,
    unique_days: bool = False,
) -> DataFrame:
    """Report 3 over the merged table, ordered by tickers, then years."""
    changes = yearly_changes(prices, listings, start_year, unique_days)
    return order_trend_groups(trend_groups(trend_windows(changes, length, calendar), min_tickers))


def sector_trend_groups(
    changes: DataFrame,
    listings: DataFrame,
    length: int = WINDOW_YEARS,
    min_tickers: int = MIN_TICKERS,
    levels: tuple[str, ...] = ("sector",),
) -> DataFrame:
    """Report 3 within each sector (or each value of the listing columns
    ``levels``, such as sector and industry): tickers of one group with equal
    changes over the same consecutive calendar years, ordered by the levels,
    tickers and years.

    Each market-wide trend is split by group and kept where at least
    ``min_tickers`` of its members share a group, so a sector-wide move is told
    apart from one that merely coincides across sectors. A ticker listed under
    several groups takes part in each (a NULL is a group of its own). The
    distinct (ticker, group) pairs are broadcast only when the listing master is
    proven small.
    """
    levels = list(levels)
    groups_of = listing_dimension(listings).select("ticker", *levels).distinct()
    windows = trend_windows(changes, length).join(bounded_broadcast(groups_of, listings.count()), "ticker")
    groups = windows.groupBy(*levels, "years", "pct_changes").agg(
        F.sort_array(F.collect_set("ticker")).alias("tickers")
    )
    return (
        groups.filter(F.size("tickers") >= min_tickers)
        .select(*levels, "tickers", "years", "pct_changes")
        .orderBy(*levels, "tickers", "years")
    )


def trend_groups_any_years(windows: DataFrame, min_tickers: int = MIN_TICKERS) -> DataFrame:
    """Match on the changes alone, whatever the years.

    A ticker counts once per trend with its latest window; the years shown are
    those of the smallest member's kept window.
    """
    latest = windows.groupBy("pct_changes", "ticker").agg(
        F.max_by("years", "start_year").alias("years")
    )
    groups = latest.groupBy("pct_changes").agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers"),
        F.min_by("years", "ticker").alias("years"),
    )
    return groups.filter(F.size("tickers") >= min_tickers).select("tickers", "years", "pct_changes")


def maximal_trend_runs(changes: DataFrame, min_years: int = WINDOW_YEARS, min_tickers: int = MIN_TICKERS) -> DataFrame:
    """Sets of tickers agreeing year by year over a maximal range of consecutive years.

    Every range of at least ``min_years`` consecutive years with non-NULL changes
    of every ticker is a candidate; tickers with equal changes over it form its
    full member set. A member set is kept for a range unless the same set also
    agrees over the range grown by one year on either side.
    """
    present = changes.filter(F.col("change").isNotNull())
    island = F.col("year") - F.row_number().over(Window.partitionBy("ticker").orderBy("year"))
    runs = (
        present.withColumn("_island", island)
        .groupBy("ticker", "_island")
        .agg(F.sort_array(F.collect_list(F.struct("year", "change"))).alias("_run"))
        .filter(F.size("_run") >= min_years)
    )
    n = F.size("_run")
    starts = runs.select(
        "ticker", "_run", F.explode(F.sequence(F.lit(0), n - min_years)).alias("_i")
    )
    ranges = starts.select(
        "ticker",
        "_run",
        "_i",
        F.explode(F.sequence(F.col("_i") + min_years - 1, F.size("_run") - 1)).alias("_j"),
    )
    spans = ranges.select(
        "ticker",
        F.col("_run")[F.col("_i")]["year"].alias("first_year"),
        F.col("_run")[F.col("_j")]["year"].alias("last_year"),
        F.slice(F.col("_run"), F.col("_i") + 1, F.col("_j") - F.col("_i") + 1)["change"].alias("pct_changes"),
    )
    classes = (
        spans.groupBy("first_year", "last_year", "pct_changes")
        .agg(F.sort_array(F.collect_list("ticker")).alias("tickers"))
        .filter(F.size("tickers") >= min_tickers)
    )
    grow_left = classes.select((F.col("first_year") + 1).alias("first_year"), "last_year", "tickers")
    grow_right = classes.select("first_year", (F.col("last_year") - 1).alias("last_year"), "tickers")
    keys = ["first_year", "last_year", "tickers"]
    kept = classes.join(grow_left, keys, "left_anti").join(grow_right, keys, "left_anti")
    return kept.select("tickers", "first_year", "last_year", "pct_changes")


def ticker_trend_partners(groups: DataFrame) -> DataFrame:
    """Ordered pairs of distinct tickers sharing at least one trend, with counts and year span.

    Trends are first combined per identical member list (how many, earliest
    first year, latest last year), so a pair of share classes that moves
    together for years is paired once, not once per trend. Pairs are then made
    per member list by an equi-join on the list and combined per pair. The
    result itself is one row per pair of co-members, so it grows with the
    square of the largest trend.
    """
    lists = groups.groupBy("tickers").agg(
        F.count(F.lit(1)).alias("_trends"),
        F.min(F.col("years")[0]).alias("_first"),
        F.max(F.element_at("years", -1)).alias("_last"),
    )
    members = lists.select("tickers", "_trends", "_first", "_last", F.explode("tickers").alias("ticker"))
    partners = lists.select("tickers", F.explode("tickers").alias("partner"))
    pairs = members.join(partners, "tickers").filter(F.col("ticker") != F.col("partner"))
    return pairs.groupBy("ticker", "partner").agg(
        F.sum("_trends").alias("shared_trends"),
        F.min("_first").cast("int").alias("first_year"),
        F.max("_last").cast("int").alias("last_year"),
    )


def consecutive_year_windows_by_join(changes: DataFrame, length: int = WINDOW_YEARS) -> DataFrame:
    """Calendar windows by self-joins on (ticker, year + k), the same rows as
    ``trend_windows(changes, length)``; the window version sorts each ticker's
    years once instead of joining the table with itself ``length - 1`` times."""
    present = changes.filter(F.col("change").isNotNull())
    out = present.select("ticker", F.col("year").alias("start_year"), F.array("year").alias("years"), F.array("change").alias("pct_changes"))
    for k in range(1, length):
        nxt = present.select("ticker", (F.col("year") - k).alias("start_year"), F.col("year").alias("_y"), F.col("change").alias("_c"))
        out = out.join(nxt, ["ticker", "start_year"]).select(
            "ticker", "start_year", F.concat("years", F.array("_y")).alias("years"),
            F.concat("pct_changes", F.array("_c")).alias("pct_changes"),
        )
    return out


def shared_trend_counts(windows: DataFrame, min_tickers: int = MIN_TICKERS) -> DataFrame:
    """Distinct tickers per (years, changes), kept from ``min_tickers`` up."""
    return (
        windows.groupBy("years", "pct_changes")
        .agg(F.count_distinct("ticker").alias("n_tickers"))
        .filter(F.col("n_tickers") >= min_tickers)
    )


def keep_shared_trends(windows: DataFrame, min_tickers: int = MIN_TICKERS) -> DataFrame:
    """Windows whose trend is held by at least ``min_tickers`` tickers (a semi-join)."""
    return windows.join(shared_trend_counts(windows, min_tickers), ["years", "pct_changes"], "left_semi")


def trend_group_stability(groups: DataFrame) -> DataFrame:
    """Per first year of the window: how many trend groups there are and how many
    persist, i.e. whose exact member set also forms a trend in the window that
    starts one year later.
    """
    starts = groups.select("tickers", F.col("years")[0].alias("start_year")).distinct()
    later = starts.select("tickers", (F.col("start_year") - 1).alias("start_year"), F.lit(True).alias("_next"))
    flagged = groups.select("tickers", F.col("years")[0].alias("start_year")).join(
        later, ["tickers", "start_year"], "left"
    )
    return flagged.groupBy("start_year").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("_next").isNotNull()).alias("persisting"),
    ).select(
        F.col("start_year").cast("int").alias("start_year"),
        "groups",
        "persisting",
        (F.col("persisting") / F.col("groups")).alias("persisting_share"),
    )
