"""Cleaning the listing master and the price feed, and merging the two.

Listing cleaning reads missing-value spellings as NULL, fills a missing sector
or industry from another listing of the same company name, and drops rows that
are still incomplete. Tickers of dropped rows are "bad": their prices are
removed. The merged daily table joins the remaining prices with the kept
listings on the exact ticker text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.expressions import null_if_spelled
from bourse.operators.joins import bounded_broadcast
from bourse.schema import LISTING_COLUMNS, MERGED_COLUMNS, NULL_SPELLINGS, PRICE_COLUMNS


def read_null_spellings(df: DataFrame, columns=LISTING_COLUMNS, spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """Replace missing-value spellings by NULL in the given text columns."""
    return df.select(
        *[null_if_spelled(c, spellings).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def _any_null(columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def backfill_by_company(spelled: DataFrame) -> DataFrame:
    """Fill a missing sector or industry from another listing of the same company name.

    The donor for a column is the same-name row with the smallest ticker that
    has a sector and a value in that column (the value breaks ties between rows
    of one ticker). Present values are never overwritten; a NULL name matches
    nothing. Input must already have NULL spellings read as NULL. The donors come
    from windows over each company name: one small shuffle, no join.
    """
    everything = Window.unboundedPreceding, Window.unboundedFollowing
    by_name = Window.partitionBy("name")
    named = F.col("name").isNotNull()
    has_sector = named & F.col("sector").isNotNull()
    donor_sector = F.first(F.when(has_sector, F.col("sector")), ignorenulls=True).over(
        by_name.orderBy("ticker", "sector").rowsBetween(*everything)
    )
    donor_industry = F.first(
        F.when(has_sector & F.col("industry").isNotNull(), F.col("industry")), ignorenulls=True
    ).over(by_name.orderBy("ticker", "industry").rowsBetween(*everything))
    return spelled.select(
        "ticker",
        "exchange",
        "name",
        F.coalesce("sector", F.when(named, donor_sector)).alias("sector"),
        F.coalesce("industry", F.when(named, donor_industry)).alias("industry"),
        *[c for c in spelled.columns if c not in LISTING_COLUMNS],
    )


def flagged_listings(listings: DataFrame, spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """Listings after NULL spellings and backfill, with three flags.

    ``_had_null``: a NULL before backfill; ``_incomplete``: still a NULL after
    it; ``_bad``: some row of the same ticker is incomplete. The flag comes from
    a window over each ticker, so the whole cleaning takes two small shuffles.
    """
    spelled = read_null_spellings(listings.select(*LISTING_COLUMNS), spellings=spellings)
    filled = backfill_by_company(spelled.withColumn("_had_null", _any_null(LISTING_COLUMNS)))
    filled = filled.withColumn("_incomplete", _any_null(LISTING_COLUMNS))
    return filled.withColumn("_bad", F.max("_incomplete").over(Window.partitionBy("ticker")))


def filled_listings(listings: DataFrame) -> DataFrame:
    """Listings with NULL spellings read and backfill applied, incomplete rows kept."""
    return flagged_listings(listings).select(*LISTING_COLUMNS)


def clean_listings(listings: DataFrame, spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """Listings after NULL spellings and backfill, minus rows still holding a NULL."""
    return flagged_listings(listings, spellings).filter(~F.col("_incomplete")).select(*LISTING_COLUMNS)


def bad_tickers(listings: DataFrame, spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """Distinct tickers of listing rows that stay incomplete after backfill."""
    return (
        flagged_listings(listings, spellings)
        .filter(F.col("_incomplete") & F.col("ticker").isNotNull())
        .select("ticker")
        .distinct()
    )


def incomplete_listing_rows(listings: DataFrame) -> DataFrame:
    """Rows holding a NULL after spellings, shown as read, with completed = whether
    backfill fills them."""
    spelled = read_null_spellings(listings.select(*LISTING_COLUMNS))
    rows = spelled.select("*", *[F.col(c).alias(f"_read_{c}") for c in ("sector", "industry")])
    filled = backfill_by_company(rows.withColumn("_had_null", _any_null(LISTING_COLUMNS)))
    return filled.filter("_had_null").select(
        "ticker",
        "exchange",
        "name",
        F.col("_read_sector").alias("sector"),
        F.col("_read_industry").alias("industry"),
        (~_any_null(LISTING_COLUMNS)).alias("completed"),
    )


def listing_dimension(listings: DataFrame, spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """Kept listing rows whose ticker is not bad: the rows prices are joined with."""
    return flagged_listings(listings, spellings).filter(~F.col("_bad")).select(*LISTING_COLUMNS)


def clean_prices(prices: DataFrame, listings: DataFrame, spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """Price rows minus those of bad tickers; unlisted tickers' rows stay."""
    bad = bounded_broadcast(bad_tickers(listings, spellings), listings.count())
    return prices.join(bad, "ticker", "left_anti").select(*prices.columns)


def prepare_dataset(prices: DataFrame, listings: DataFrame, spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """The merged daily table: every price row of a good ticker with each of its kept listings.

    A ticker listed twice doubles its prices, as an inner join does. The listing
    side is broadcast only when the listing master is proven small.
    """
    dim = bounded_broadcast(listing_dimension(listings, spellings), listings.count())
    return prices.select(*PRICE_COLUMNS).join(dim, "ticker").select(*MERGED_COLUMNS)
