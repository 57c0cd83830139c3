"""Profiling the listing master and the price feed: missing values, summaries,
counts per stage, orphans, quality rules, history gaps and skew.

Every profile aggregates per ticker or per column first (partial aggregation
before the shuffle) and joins the small listing side afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators import cleaning
from bourse.operators.joins import bounded_broadcast
from bourse.operators.ticker_year import ticker_year_summary
from bourse.schema import FEED_COLUMNS, LISTING_COLUMNS, NUMERIC_PRICE_COLUMNS


def _long_form(df: DataFrame, columns, value_type: str) -> DataFrame:
    """(column_name, value) for the given columns, as one row per cell."""
    return df.unpivot(
        [], [F.col(c).cast(value_type).alias(c) for c in columns], "column_name", "value"
    )


def _every_column(described: DataFrame, columns) -> DataFrame:
    """Adds a row for each column that has no value at all."""
    names = described.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(described, "column_name", "left")


def null_counts(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """NULLs per column of both tables (listing NULL spellings count), with row counts."""
    def per_table(df: DataFrame, table: str, columns) -> DataFrame:
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
        )
        return counts.unpivot(["rows"], list(columns), "column_name", "nulls").select(
            F.lit(table).alias("table_name"), "column_name", "nulls", "rows"
        )

    spelled = cleaning.read_null_spellings(listings.select(*LISTING_COLUMNS))
    return per_table(spelled, "listings", LISTING_COLUMNS).unionByName(
        per_table(prices.select(*FEED_COLUMNS), "stock_prices", FEED_COLUMNS)
    )


QUARTILES = (0.25, 0.5, 0.75)

# Estimated ranks are off by less than one in this many rows.
RANK_ACCURACY = 1000


def describe_numeric(prices: DataFrame, columns=NUMERIC_PRICE_COLUMNS) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    One pass gives all but the quartiles, and a range of values around each that
    holds it for certain. Only the cells in these ranges, under a hundredth of all,
    are counted by value to find the exact quartiles. Columns of few values are
    counted whole.
    """
    margin = 2 / RANK_ACCURACY
    sides = [p + side for p in QUARTILES for side in (-margin, margin)]
    value = lambda c: F.col(c).cast("double")
    facts = lambda c: F.struct(
        F.lit(c).alias("column_name"), F.count(c).alias("n"), F.avg(value(c)).alias("mean"), F.stddev_samp(value(c)).alias("std"),
        F.min(value(c)).alias("min"), F.max(value(c)).alias("max"), F.percentile_approx(value(c), sides, RANK_ACCURACY).alias("sides"),
    )
    # One row for each column.
    described = prices.agg(F.array(*map(facts, columns)).alias("facts")).first().facts
    ranges = []
    for of in (f for f in described if f.n):
        whole = of.n < 10 * RANK_ACCURACY
        for i in range(len(QUARTILES)):
            low, high = (of.min, of.max) if whole else of.sides[2 * i : 2 * i + 2]
            ranges.append((of.column_name, i, low, high, QUARTILES[i] * (of.n - 1)))

    spark = prices.sparkSession
    below = prices.agg(*[F.count_if(value(c) < low).alias(f"{c}{i}") for c, i, low, _, _ in ranges] or [F.lit(0)]).first()
    targets = [(c, i, position, below[f"{c}{i}"]) for c, i, _, _, position in ranges]
    targets = spark.createDataFrame(targets, "column_name string, quartile int, position double, below bigint")
    near = [
        F.when(value(c).between(low, high), F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("quartile"), value(c).alias("value")))
        for c, i, low, high, _ in ranges
    ]
    nothing = F.lit(None).cast("struct<column_name:string,quartile:int,value:double>")
    cells = prices.select(F.inline(F.array_compact(F.array(nothing, *near))))
    counts = cells.groupBy("column_name", "quartile", "value").agg(F.count("*").alias("count"))
    up_to = F.sum("count").over(Window.partitionBy("column_name", "quartile").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("up_to", up_to).join(F.broadcast(targets), ["column_name", "quartile"])
    at = lambda rank: F.min(F.when(F.col("below") + F.col("up_to") > rank, F.col("value")))
    found = ranked.groupBy("column_name", "quartile", "position").agg(at(F.floor("position")).alias("low"), at(F.ceil("position")).alias("high"))
    exact = F.col("low") + (F.col("high") - F.col("low")) * (F.col("position") - F.floor("position"))
    pick = lambda i: F.max(F.when(F.col("quartile") == i, exact))
    quartiles = found.groupBy("column_name").agg(pick(0).alias("p25"), pick(1).alias("p50"), pick(2).alias("p75"))
    rows = spark.createDataFrame([tuple(f)[:6] for f in described], "column_name string, n bigint, mean double, std double, min double, max double")
    return rows.join(F.broadcast(quartiles), "column_name", "left").select("column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_categorical(listings: DataFrame) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency."""
    spelled = cleaning.read_null_spellings(listings.select(*LISTING_COLUMNS))
    cells = _long_form(spelled, LISTING_COLUMNS, "string").filter(F.col("value").isNotNull())
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    top = F.min_by(F.struct("value", "freq"), F.struct(-F.col("freq"), F.col("value")))
    described = per_value.groupBy("column_name").agg(
        F.sum("freq").alias("n"),
        F.count(F.lit(1)).alias("distinct_values"),
        top.alias("_top"),
    )
    return _every_column(described, LISTING_COLUMNS).select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("_top.value").alias("top"),
        F.col("_top.freq").alias("freq"),
    )


def orphan_prices(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Price tickers with no listing row: their row count and date range."""
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = listings.select("ticker").distinct()
    return per_ticker.join(bounded_broadcast(listed, listings.count()), "ticker", "left_anti")


def unpriced_listings(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Listed tickers that no price row carries, with their listing row count."""
    per_ticker = listings.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("listing_rows")
    )
    priced = prices.select("ticker").distinct()
    return per_ticker.join(priced, "ticker", "left_anti")


def company_share_classes(listings: DataFrame) -> DataFrame:
    """Company names held by at least two distinct tickers."""
    spelled = cleaning.read_null_spellings(listings.select(*LISTING_COLUMNS), ("name",))
    groups = spelled.filter(F.col("name").isNotNull() & F.col("ticker").isNotNull()).groupBy("name").agg(
        F.sort_array(F.collect_set("ticker")).alias("tickers")
    )
    return groups.filter(F.size("tickers") >= 2).select(
        "name", "tickers", F.size("tickers").cast("int").alias("n_tickers")
    )


def quality_rules() -> dict[str, Column]:
    """Sanity rules on price rows, by name; a rule holds when the row breaks it."""
    return {
        "null_open": F.col("open").isNull(),
        "null_close": F.col("close").isNull(),
        "null_adj_close": F.col("adj_close").isNull(),
        "null_volume": F.col("volume").isNull(),
        "zero_close": F.col("close") == 0,
        "low_above_high": F.col("low") > F.col("high"),
        "close_outside_range": F.col("close").isNotNull()
        & ((F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))),
        "zero_volume": F.col("volume") == 0,
    }


def price_quality_audit(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Rows breaking each sanity rule, per rule and ticker (a row may break several)."""
    rules = quality_rules()
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("unlisted"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in rules.items()],
    )
    listed = listings.select("ticker").distinct().withColumn("_listed", F.lit(True))
    flagged = per_ticker.join(bounded_broadcast(listed, listings.count()), "ticker", "left")
    flagged = flagged.withColumn(
        "unlisted", F.when(F.col("_listed").isNull(), F.col("unlisted")).otherwise(F.lit(0))
    )
    return (
        flagged.unpivot(["ticker"], list(rules) + ["unlisted"], "rule", "rows")
        .filter(F.col("rows") > 0)
        .select("rule", "ticker", F.col("rows").cast("bigint").alias("rows"))
    )


def ticker_history_gaps(prices: DataFrame) -> DataFrame:
    """Calendar years strictly inside a ticker's history with no row at all."""
    years = prices.select("ticker", F.year("date").alias("year")).distinct()
    spans = years.groupBy("ticker").agg(F.min("year").alias("_a"), F.max("year").alias("_b"))
    inside = spans.filter(F.col("_b") - F.col("_a") >= 2).select(
        "ticker", F.explode(F.sequence(F.col("_a") + 1, F.col("_b") - 1)).alias("year")
    )
    return inside.join(years, ["ticker", "year"], "left_anti").select(
        "ticker", F.col("year").cast("int").alias("year")
    )


def ticker_row_counts(prices: DataFrame) -> DataFrame:
    """Rows per ticker and their share of all rows, in one pass over the price rows.

    The per-ticker counts (one row per ticker) are checkpointed and the total
    is summed from them, so the price rows are read once.
    """
    per_ticker = prices.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    total = per_ticker.agg(F.sum("rows")).first()[0]
    return per_ticker.select(
        "ticker", "rows", (F.col("rows") / F.lit(float(total) if total else None)).alias("share")
    )


def yearly_close_series(prices: DataFrame) -> DataFrame:
    """Each ticker-year's closes as one list in date order (same date: close ascending)."""
    rows = prices.filter(F.col("close").isNotNull()).select(
        "ticker", F.year("date").cast("int").alias("year"), F.struct("date", "close").alias("_dc")
    )
    return rows.groupBy("ticker", "year").agg(
        F.sort_array(F.collect_list("_dc")).getField("close").alias("closes")
    )


# Ticker-year rows (five narrow columns) below which the aggregate is shipped to
# every task, so the daily rows are joined where they are read.
SUMMARY_BROADCAST_MAX_ROWS = 2_000_000


def daily_year_context(prices: DataFrame) -> DataFrame:
    """Every row with a close, joined with its ticker-year's first and last close and total volume.

    The per-ticker-year aggregate is checkpointed and counted; when it is within
    a row bound it is broadcast and the daily rows are never shuffled. Larger
    aggregates are joined by shuffling both sides, where adaptive execution
    splits a hot ticker-year across tasks.
    """
    summary = ticker_year_summary(prices).select(
        "ticker",
        "year",
        F.col("first_close").alias("year_first_close"),
        F.col("last_close").alias("year_last_close"),
        F.col("total_volume").alias("year_total_volume"),
    ).checkpoint()
    summary = bounded_broadcast(summary, summary.count(), SUMMARY_BROADCAST_MAX_ROWS)
    rows = prices.filter(F.col("close").isNotNull()).withColumn("year", F.year("date"))
    return rows.join(summary, ["ticker", "year"]).select(
        *FEED_COLUMNS, "year_first_close", "year_last_close", "year_total_volume"
    )


def running_last_close(prices: DataFrame) -> DataFrame:
    """Every row with a close, with the close of its ticker's latest day up to that row.

    The running frame of a date ordering ends with the row's own day, so the
    value is that day's close; a day delivered more than once takes its largest
    close, the same rule as the year's last close, so on a year's last day it
    equals ``year_last_close``. The day closes are a partially combined
    aggregate joined back on (ticker, date): a hot day is split across tasks by
    the skew join instead of being buffered whole by one window task.
    """
    rows = prices.filter(F.col("close").isNotNull())
    day_close = rows.groupBy("ticker", "date").agg(F.max("close").alias("running_last_close"))
    return rows.join(day_close, ["ticker", "date"]).select(*FEED_COLUMNS, "running_last_close")


def preview_rows(prices: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in a fixed total order (all columns ascending, NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ("ticker", "date", "loaded_at", "open", "close", "adj_close", "low", "high", "volume")]
    return prices.select(*FEED_COLUMNS).orderBy(*order).limit(n)


def approx_distinct_tickers(prices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per calendar year (HyperLogLog++ sketches)."""
    return prices.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.approx_count_distinct("ticker", relative_error).cast("double").alias("tickers")
    )


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated close quartiles per year; rank error at most n / accuracy."""
    q = F.percentile_approx("close", [0.25, 0.5, 0.75], accuracy)
    return (
        prices.filter(F.col("close").isNotNull())
        .groupBy(F.year("date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def heavy_tickers(prices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of all rows, in one pass over the rows.

    Counts are combined per task before the shuffle, so the pass moves one row
    per ticker and task; the shares are exact, well inside any estimate bound.
    """
    return ticker_row_counts(prices).filter(F.col("share") >= min_share).select("ticker", "share")


def dataset_sizes(datasets: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named dataset, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_ticker_counts(datasets: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct non-NULL tickers of each named dataset."""
    parts = [
        df.agg(F.count_distinct("ticker").alias("tickers")).select(F.lit(name).alias("dataset"), "tickers")
        for name, df in datasets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
