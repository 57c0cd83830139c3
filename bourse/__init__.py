"""Daily stock-market analytics on Spark DataFrames.

The package cleans a listing master and a daily price feed, joins them, and
computes three yearly reports: per-ticker statistics, industry leaders, and
groups of tickers that moved identically over consecutive years. It also
parses delivered CSV files, keeps the latest delivery of each daily bar,
profiles the inputs, writes the reports in several text layouts, maintains the
reports incrementally or as streams, and enlarges datasets for scaling runs.
"""

__all__ = ["schema"]
