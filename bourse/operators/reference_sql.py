"""DuckDB reference SQL for the queries whose result SQL can state.

Each ``<query>.sql`` beside this module is a SELECT over views named after the
input tables. A file starting with ``,`` continues the common table expressions
of its base file (``merged_rows.sql``, optionally followed by a second stage).
The test suite runs these in DuckDB and compares them with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Which CTE chain each query continues.
_CHAINS = {
    "clean_listings": ("merged_rows",),
    "prepare_dataset": ("merged_rows",),
    "clean_prices": ("merged_rows",),
    "yearly_stock_stats": ("merged_rows",),
    "industry_yearly_report": ("merged_rows", "industry_ticker_years"),
    "industry_yearly_report_day_weighted": ("merged_rows", "industry_ticker_years"),
    "industry_rankings": ("merged_rows", "industry_ticker_years"),
    "industry_maxima": ("merged_rows", "industry_ticker_years"),
    "sector_yearly_report": ("merged_rows", "industry_ticker_years"),
    "similar_trend_groups": ("merged_rows", "ticker_changes"),
    "trend_windows": ("merged_rows", "ticker_changes"),
    "similar_trend_groups_present_years": ("merged_rows", "ticker_changes"),
    "similar_trend_groups_any_years": ("merged_rows", "ticker_changes"),
    "ticker_trend_partners": ("merged_rows", "ticker_changes"),
    "parameterized_trend_groups": ("merged_rows", "ticker_changes"),
    "trend_group_stability": ("merged_rows", "ticker_changes"),
    "sector_trend_groups": ("merged_rows", "ticker_changes"),
    "industry_trend_groups": ("merged_rows", "ticker_changes"),
    "incomplete_listing_rows": ("merged_rows",),
    "ticker_names": ("merged_rows",),
    "null_counts": ("merged_rows",),
    "describe_categorical": ("merged_rows",),
    "revised_bars": ("bar_versions",),
    "latest_price_bars": ("bar_versions",),
    "ticker_year_summary": ("feed_ticker_years",),
    "table_materialize": ("feed_ticker_years",),
    "daily_year_context": ("feed_ticker_years",),
    "listing_history": ("counting_records",),
    "merge_prices_as_listed": ("counting_records",),
    "quarantine_erroneous_prices": ("judged_prices",),
}

# CTE chains that are not queries of their own.
_BASES = {"merged_rows", "industry_ticker_years", "ticker_changes", "bar_versions", "feed_ticker_years", "counting_records", "judged_prices"}


def _read(name: str, folder: Path = _HERE) -> str:
    return (folder / f"{name}.sql").read_text()


def reference_sql(query: str, folder: Path = _HERE) -> str:
    parts = [_read(base, folder) for base in _CHAINS.get(query, ())]
    parts.append(_read(query, folder))
    return "\n".join(parts)


def queries_with_sql(folder: Path = _HERE) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql") if p.stem not in _BASES)
