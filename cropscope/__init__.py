"""cropscope: crop production, producer price and climate analytics on Spark.

The package turns raw statistical tables (long production elements, wide and
long producer prices, per-area climate files, an area code lookup and a JSON
area catalogue) into one country-crop-year panel, and computes rankings,
year-over-year changes, abnormal-period filters, correlations, weather heat
maps, per-series regressions and dashboard views from it.

Every step is a DataFrame -> DataFrame function; only the jobs in
``cropscope.plans`` write tables.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
