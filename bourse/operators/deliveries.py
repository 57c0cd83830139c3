"""Re-delivered daily bars: exact repeats, revised versions, the latest version.

A bar (ticker, date) may be delivered several times, identical or revised.
All operators here first collapse rows to versions, one row per distinct
(ticker, date, open, close, adj_close, low, high, volume) with its delivery
count and earliest and latest delivery time. That hash aggregation combines
partially before the shuffle, so a heavily re-delivered ticker is reduced in
the tasks that read it; the per-bar step then works on a handful of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.joins import bounded_broadcast
from bourse.schema import BAR_VALUE_COLUMNS, FEED_COLUMNS, PRICE_COLUMNS


def bar_versions(prices: DataFrame) -> DataFrame:
    """One row per distinct bar version (NULL equal to NULL), with its deliveries."""
    return prices.groupBy("ticker", "date", *BAR_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("loaded_at"),
    )


def latest_delivery():
    """The values of a bar's latest delivery, as an aggregate over its rows.

    On equal times that of the largest close, volume, open, adj_close, low, high (NULL lowest).
    """
    return F.max(F.struct("loaded_at", "close", "volume", "open", "adj_close", "low", "high"))


def latest_price_bars(prices: DataFrame) -> DataFrame:
    """One row per (ticker, date): the latest delivered version, with delivery counts."""
    versions = bar_versions(prices)
    per_bar = versions.groupBy("ticker", "date").agg(
        latest_delivery().alias("_w"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_bar.select(
        "ticker",
        "date",
        *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUE_COLUMNS],
        F.col("_w.loaded_at").alias("loaded_at"),
        "first_loaded_at",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def latest_feed(prices: DataFrame) -> DataFrame:
    """The feed with each bar reduced to its latest delivered row, in the feed's own columns.

    One aggregate per (ticker, date), combined partially before its shuffle; a
    per-ticker-year aggregate on top reuses that shuffle's partitioning.
    """
    per_bar = prices.groupBy("ticker", "date").agg(latest_delivery().alias("_w"))
    return per_bar.select(
        "ticker", *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUE_COLUMNS], "date", F.col("_w.loaded_at").alias("loaded_at")
    )


def duplicate_price_rows(prices: DataFrame) -> DataFrame:
    """Rows occurring at least twice with all nine values equal, with their copy count."""
    return (
        prices.groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def revised_bars(prices: DataFrame) -> DataFrame:
    """Bars with at least two versions: counts and the first and latest delivered close."""
    versions = bar_versions(prices)
    per_bar = versions.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("deliveries").alias("deliveries"),
        F.min_by("close", F.struct("first_loaded_at", "close")).alias("first_close"),
        F.max_by("close", F.struct("loaded_at", "close")).alias("last_close"),
    )
    return per_bar.filter(F.col("versions") >= 2).select(
        "ticker",
        "date",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_close",
        "last_close",
    )


def upsert_candidates(prices: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Table rows and accepted delivered lines as one set of candidate bars."""
    table_rows = prices.select(
        *PRICE_COLUMNS,
        F.col("loaded_at").alias("updated_at"),
        F.lit("table").alias("source"),
        F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("bigint").alias("_line"),
    )
    line_rows = accepted_lines.select(
        *PRICE_COLUMNS,
        F.col("received_at").alias("updated_at"),
        F.lit("line").alias("source"),
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line"),
    )
    return table_rows.unionByName(line_rows)


def upsert_price_deliveries(prices: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Merge delivered lines into the price table: per (ticker, date) the latest delivery wins.

    On equal delivery times a line beats a table row; lines are then ordered by
    file name and line number, table rows by close and volume (largest wins,
    then the other values, so the choice never depends on row order).
    deliveries counts every candidate of the key, repeats included.
    """
    c = upsert_candidates(prices, accepted_lines)
    order = F.struct(
        "updated_at", F.col("source") == "line", "_file", "_line",
        "close", "volume", "open", "adj_close", "low", "high",
    )
    per_bar = c.groupBy("ticker", "date").agg(
        F.max_by(F.struct(*BAR_VALUE_COLUMNS, "updated_at", "source"), order).alias("_w"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return per_bar.select(
        "ticker",
        *[F.col(f"_w.{v}").alias(v) for v in BAR_VALUE_COLUMNS],
        "date",
        F.col("_w.updated_at").alias("updated_at"),
        F.col("_w.source").alias("source"),
        "deliveries",
    )


def first_feed(prices: DataFrame) -> DataFrame:
    """The feed with each bar reduced to its earliest delivered row (ties: smallest
    close, then volume, NULL lowest)."""
    order = F.struct("loaded_at", "close", "volume")
    per_bar = prices.groupBy("ticker", "date").agg(
        F.min_by(F.struct(*BAR_VALUE_COLUMNS, "loaded_at"), order).alias("_w")
    )
    return per_bar.select(
        "ticker", *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUE_COLUMNS], "date", F.col("_w.loaded_at").alias("loaded_at")
    )


def price_revision_impact(prices: DataFrame) -> DataFrame:
    """How much revised deliveries move each ticker-year's close-to-close change.

    Per ticker and year: the rounded change computed on each bar's first
    delivery, the same on each bar's latest delivery, their difference and the
    number of the year's bars delivered in more than one version.
    """
    from bourse.functions.expressions import percent_change, round2
    from bourse.operators.ticker_year import ticker_year_summary

    def changes(feed: DataFrame, name: str) -> DataFrame:
        return ticker_year_summary(feed, unique_days=True).select(
            "ticker", "year", round2(percent_change("first_close", "last_close")).alias(name)
        )

    revised = revised_bars(prices).groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("revised_bars")
    )
    joined = changes(first_feed(prices), "first_delivery_pct_change").join(
        changes(latest_feed(prices), "latest_pct_change"), ["ticker", "year"]
    ).join(revised, ["ticker", "year"], "left")
    return joined.select(
        "ticker",
        F.col("year").cast("int").alias("year"),
        "first_delivery_pct_change",
        "latest_pct_change",
        round2(F.col("latest_pct_change") - F.col("first_delivery_pct_change")).alias("revision_effect"),
        F.coalesce("revised_bars", F.lit(0)).cast("bigint").alias("revised_bars"),
    )


def delivered_bars(accepted_lines: DataFrame) -> DataFrame:
    """The bar that counts for each delivered (ticker, date): of the file received last, then by larger file name and line number."""
    order = F.struct("received_at", "file_name", "line_no")
    bars = accepted_lines.groupBy("ticker", "date").agg(
        F.max_by(F.struct(*BAR_VALUE_COLUMNS, "received_at", "file_name", "line_no"), order).alias("_bar")
    )
    return bars.select("ticker", "date", "_bar.*")


def reconcile_deliveries(prices: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Every delivered bar against the feed's latest version of it: equal, different (in which columns) or missing.

    The feed is first reduced to the delivered keys, broadcast if they are few, so
    that other bars are neither shuffled nor compared.
    """
    bars = delivered_bars(accepted_lines).checkpoint()
    keys = bounded_broadcast(bars.select("ticker", "date"), bars.count(), max_rows=1_000_000)
    feed = latest_feed(prices.join(keys, ["ticker", "date"], "left_semi"))
    feed = feed.select("ticker", "date", F.struct(*BAR_VALUE_COLUMNS).alias("feed"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"feed.{c}")), F.lit(c)) for c in BAR_VALUE_COLUMNS]
    differing = F.when(F.col("feed").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    status = F.when(F.col("feed").isNull(), "missing").when(F.size("differing") > 0, "different").otherwise("equal")
    joined = bars.join(feed, ["ticker", "date"], "left").withColumn("differing", differing)
    return joined.select(
        "ticker", "date", status.alias("status"), "differing", F.col("close").alias("delivered_close"),
        F.col("feed.close").alias("feed_close"), "file_name", "line_no",
    )
