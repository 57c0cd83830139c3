"""Column names, Spark schemas and the spellings read as missing values."""

from pyspark.sql import types as T

# Text values read as missing, exactly as written (case-sensitive, untrimmed):
# the common spreadsheet and pandas spellings plus "n/a", "na" and "--".
NULL_SPELLINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
    "na",
    "--",
)

LISTING_COLUMNS = ("ticker", "exchange", "name", "sector", "industry")
BAR_VALUE_COLUMNS = ("open", "close", "adj_close", "low", "high", "volume")
PRICE_COLUMNS = ("ticker", "open", "close", "adj_close", "low", "high", "volume", "date")
FEED_COLUMNS = PRICE_COLUMNS + ("loaded_at",)
MERGED_COLUMNS = PRICE_COLUMNS + ("exchange", "name", "sector", "industry")
NUMERIC_PRICE_COLUMNS = ("open", "close", "adj_close", "low", "high", "volume")

LISTINGS = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])

PRICES = T.StructType(
    [T.StructField("ticker", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "close", "adj_close", "low", "high")]
    + [T.StructField("volume", T.LongType()), T.StructField("date", T.DateType())]
)

FEED = T.StructType(PRICES.fields + [T.StructField("loaded_at", T.TimestampType())])

MERGED = T.StructType(
    PRICES.fields + [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS[1:]]
)

LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

YEARLY_STATS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("avg_volume", T.DoubleType()),
    ]
)

INDUSTRY_REPORT = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("industry", T.StringType()),
        T.StructField("industry_pct_change", T.DoubleType()),
        T.StructField("top_gainer", T.StringType()),
        T.StructField("top_gainer_pct", T.DoubleType()),
        T.StructField("top_volume_ticker", T.StringType()),
        T.StructField("top_volume", T.LongType()),
    ]
)

TREND_GROUPS = T.StructType(
    [
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("years", T.ArrayType(T.IntegerType())),
        T.StructField("pct_changes", T.ArrayType(T.DoubleType())),
    ]
)
