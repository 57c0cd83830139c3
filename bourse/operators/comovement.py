"""How closely a ticker follows the rest of its sector from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.cleaning import listing_dimension
from bourse.operators.joins import bounded_broadcast

MIN_MONTHS = 12

# Returns are summed as decimals: taking a ticker's own return out of its sector's
# sum then leaves exactly the others', in whatever order they were added.
EXACT = "decimal(38,18)"


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Per ticker and month the close's change since the calendar month before, where both have one.

    A month's close is that of its latest date, the largest if the date repeats.
    """
    month = (F.year("date") * 12 + F.month("date")).alias("month")
    closes = prices.where("close IS NOT NULL").groupBy("ticker", month).agg(F.max(F.struct("date", "close"))["close"].alias("close"))
    before = Window.partitionBy("ticker").orderBy("month")
    closes = closes.withColumns({"_month": F.lag("month").over(before), "_close": F.lag("close").over(before)})
    known = closes.where((F.col("_month") == F.col("month") - 1) & (F.col("_close") != 0))
    return known.select("ticker", "month", (F.col("close") / F.col("_close") - 1).alias("change"))


def sector_comovement(prices: DataFrame, listings: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Slope and correlation of each ticker's monthly returns on the mean return of its sector's other tickers.

    Rows of a ticker's months without any other ticker do not count, and tickers
    with fewer than ``min_months`` have no row. ``beta`` and ``correlation`` are NULL
    if the others never move differently, ``correlation`` also if the ticker itself
    does not. No ticker is paired with another: a sector's sum less the own return
    gives the others' mean.
    """
    sectors = listing_dimension(listings).select("ticker", "sector").distinct()
    returns = monthly_returns(prices).join(bounded_broadcast(sectors, listings.count()), "ticker").checkpoint()
    exact = F.col("change").cast(EXACT)
    months = returns.groupBy("sector", "month").agg(F.sum(exact).alias("total"), F.count("*").alias("tickers")).checkpoint()
    joined = returns.join(bounded_broadcast(months, months.count()), ["sector", "month"]).where("tickers > 1")
    rest = (F.col("total") - exact).cast("double") / (F.col("tickers") - 1)
    moments = joined.withColumn("rest", rest).groupBy("sector", "ticker").agg(
        F.count("*").alias("months"),
        F.covar_pop("rest", "change").alias("both"),
        F.var_pop("rest").alias("others"),
        F.var_pop("change").alias("own"),
    )
    beta = F.when(F.col("others") > 0, F.col("both") / F.col("others"))
    correlation = F.when((F.col("others") > 0) & (F.col("own") > 0), F.col("both") / (F.sqrt("others") * F.sqrt("own")))
    return moments.where(F.col("months") >= min_months).select("sector", "ticker", "months", beta.alias("beta"), correlation.alias("correlation"))
