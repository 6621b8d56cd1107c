"""One study: raw inputs and the lazily built tables every analysis starts from.

Nothing here runs a Spark action. Each property is a DataFrame plan built
once per ``Study`` object, so queries that share a stage share its plan
(and Spark reuses identical exchanges within one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators import change, clean, climate, panel, rank, regression, stats
from cropscope.sources.raw import RawInputs


class Study:
    """Cleaned inputs, panel and change tables of the raw inputs in ``data_dir``, or of ``raw`` where given."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: RawInputs | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = raw or RawInputs.load(spark, data_dir)

    @cached_property
    def production(self) -> DataFrame:
        return clean.clean_production(self.raw.crop_elements)

    @cached_property
    def prices(self) -> DataFrame:
        return clean.clean_prices(self.raw.price_current, self.raw.price_archive)

    @cached_property
    def climate(self) -> DataFrame:
        return climate.clean_climate(self.raw.climate_lines)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.build_panel(self.production, self.prices, self.raw.area_codes, self.climate)

    @cached_property
    def totals(self) -> DataFrame:
        return rank.series_totals(self.panel)

    @cached_property
    def changes(self) -> DataFrame:
        return change.yoy_change(self.panel)

    @cached_property
    def flags(self) -> DataFrame:
        return change.flag_extreme_changes(self.changes)

    @cached_property
    def period_counts(self) -> DataFrame:
        return change.abnormal_period_counts(self.flags)

    @cached_property
    def normal(self) -> DataFrame:
        return change.normal_periods(self.period_counts)

    @cached_property
    def changes_clean(self) -> DataFrame:
        return change.drop_abnormal_periods(self.changes, self.normal)

    @cached_property
    def price_model(self) -> DataFrame:
        return regression.price_regression(self.changes_clean)

    @cached_property
    def yield_model(self) -> DataFrame:
        return regression.yield_regression(self.panel)

    @cached_property
    def price_scored(self) -> DataFrame:
        return regression.predict_price_change(self.changes_clean, self.price_model)

    @cached_property
    def price_mse(self) -> DataFrame:
        return regression.series_mse(self.price_scored)

    @cached_property
    def yield_correlation(self) -> DataFrame:
        return stats.corr_yield_weather(self.panel)

    @cached_property
    def heatmap(self) -> DataFrame:
        return stats.yield_heatmap(self.panel)
