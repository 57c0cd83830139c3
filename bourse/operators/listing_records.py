"""Dated listing records: which record counts, each ticker's history, and prices under the record of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.cleaning import read_null_spellings
from bourse.operators.joins import bounded_broadcast
from bourse.schema import LISTING_COLUMNS, PRICE_COLUMNS

STATE_COLUMNS = LISTING_COLUMNS[1:]


def counting_records(listing_changes: DataFrame) -> DataFrame:
    """One record per ticker and ``effective_from``: the one delivered last, NULL spellings read as NULL.

    Of records delivered together the one with the larger name counts, then
    exchange, sector and industry (NULL lowest).
    """
    read = read_null_spellings(listing_changes, STATE_COLUMNS)
    order = F.struct("loaded_at", "name", "exchange", "sector", "industry")
    last = read.groupBy("ticker", "effective_from").agg(F.max(order).alias("_last"))
    return last.select("ticker", "effective_from", *[F.col(f"_last.{c}").alias(c) for c in STATE_COLUMNS])


def listing_history(listing_changes: DataFrame) -> DataFrame:
    """Each ticker's periods of one state: first and last day (NULL if it lasts) and the four values.

    A record that repeats the state before it continues the period; a state that
    returns later starts a new one.
    """
    by_day = Window.partitionBy("ticker").orderBy("effective_from")
    state = F.struct(*STATE_COLUMNS)
    records = counting_records(listing_changes).withColumn("_before", F.lag(state).over(by_day))
    starts = records.where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    until = F.date_sub(F.lead("effective_from").over(by_day), 1)
    return starts.select("ticker", F.col("effective_from").alias("valid_from"), until.alias("valid_to"), *STATE_COLUMNS)


def prices_as_listed(prices: DataFrame, listing_changes: DataFrame) -> DataFrame:
    """Every price row with the record in force on its day, all NULL where there is none.

    A ticker has few records, so price rows meet them on the ticker and keep the one
    whose days hold their date. Records too many to broadcast are shuffled with the
    prices, where adaptive execution splits a heavy ticker over several tasks.
    """
    by_day = Window.partitionBy("ticker").orderBy("effective_from")
    records = counting_records(listing_changes).withColumn("_next", F.lead("effective_from").over(by_day)).checkpoint()
    in_force = (F.col("date") >= F.col("effective_from")) & (F.col("_next").isNull() | (F.col("date") < F.col("_next")))
    records = bounded_broadcast(records.withColumnRenamed("ticker", "_ticker"), records.count())
    joined = prices.select(*PRICE_COLUMNS).join(records, (F.col("ticker") == F.col("_ticker")) & in_force, "left")
    return joined.select(*PRICE_COLUMNS, "effective_from", *STATE_COLUMNS)
