"""A history of the weather-yield models: how each yearly data release moved them.

A release is a calendar year (UTC) in which production rows landed. Its panel holds what
was known at the end of that year. Rather than building a panel for each release, every
production row is built once for each time it changes, with the releases it holds in.
Rows are spread over their releases only within the task that adds them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropscope import schemas
from cropscope.operators import clean, climate, panel
from cropscope.operators.regression import SERIES, by_series, plane_mse, plane_sums, solve_plane
from cropscope.plans.yearly import YearlyTable
from cropscope.sources.raw import RawInputs

# Series with panel rows in fewer years get no model.
MIN_YEARS = 10
ELEMENTS = ("area_harvested", "yield", "production")
HISTORY = "release int, country string, crop string, panel_rows long, coefficient1 double, coefficient2 double, " \
    "intercept double, mse double, refitted boolean"
DAY = 86_400_000_000


def release_year() -> Column:
    """The UTC year of ``loaded_at``, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(DAY)).cast("int")))


def production_versions(crop_elements: DataFrame) -> DataFrame:
    """Cleaned production rows with the release they hold from and the one that replaces them (NULL if none)."""
    wanted = crop_elements.where(F.col("element_code").isin(*schemas.PRODUCTION_ELEMENTS)).withColumn("since", release_year())
    landed = clean.latest_elements(wanted, "since")
    by_release = Window.partitionBy(*clean.ELEMENT_KEY).orderBy("since")
    known = landed.select(*clean.ELEMENT_KEY, "since", F.lead("since").over(by_release).alias("until"),
                          *[F.max(c).over(by_release).alias(c) for c in ELEMENTS])
    return clean.parse_latest(known, "since", "until").where(clean.is_complete())


def release_models(rows: DataFrame, releases: list[int]) -> DataFrame:
    """The model of every series in each of the releases, with ``refitted``: whether its rows changed since the one before.

    All rows of a series are brought to one task first. A row holds in dozens of releases, and those copies never leave the task.
    """
    holds = F.filter(F.array(*map(F.lit, releases)), lambda r: (r >= F.col("since")) & (r < F.col("until")))
    # Of a year's rows that hold in a release, only the first in this order is not covered by those before it.
    earlier = Window.partitionBy(*SERIES, "year").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    held = by_series(rows).withColumn("until", F.coalesce("until", F.lit(releases[-1] + 1))) \
        .withColumn("covered", F.coalesce(F.max("until").over(earlier), F.lit(releases[0])))
    y, x1, x2 = "yield", "precipitation", "temperature"
    digest = F.sum(F.xxhash64("year", x1, x2, y).cast("decimal(38,0)"))
    sums = held.withColumn("release", F.explode(holds)).groupBy("release", *SERIES).agg(
        F.count("*").alias("panel_rows"), F.count_if(F.col("release") >= F.col("covered")).alias("years"), digest.alias("digest"),
        F.var_pop(y).alias("vyy"), *plane_sums(y, x1, x2)).where(F.col("years") >= MIN_YEARS)
    models = solve_plane(sums, "release", *SERIES, "panel_rows", "digest", "vyy", "s11", "s22", "s12", "s1y", "s2y") \
        .withColumn("mse", plane_mse(F.col("vyy"), F.col("panel_rows")))
    before = F.lag(F.struct("release", "panel_rows", "digest")).over(Window.partitionBy(*SERIES).orderBy("release"))
    previous = F.element_at(F.create_map(*[F.lit(r) for pair in zip(releases[1:], releases) for r in pair]), F.col("release")) \
        if len(releases) > 1 else F.lit(None).cast("int")
    same = F.struct(previous.alias("release"), "panel_rows", "digest").eqNullSafe(before)
    return models.withColumn("refitted", ~same).select("release", *SERIES, "panel_rows", "coefficient1", "coefficient2",
                                                       "intercept", "mse", "refitted")


def add_releases(spark: SparkSession, raw: RawInputs, folder: str) -> DataFrame:
    """Fit the models of all releases that the history in ``folder`` lacks, add them, and return the history.

    Later rows never change an earlier release, so what the history holds stays.
    """
    history = YearlyTable(spark, folder, HISTORY, by="release")
    number = history.newest()
    known = history.at(number)
    releases = sorted(r for (r,) in raw.crop_elements.select(release_year()).distinct().collect())  # calendar years
    new = [r for r in releases if r not in known.folders]
    if new:
        versions = production_versions(raw.crop_elements)
        rows = panel.build_panel(versions, clean.clean_prices(raw.price_current, raw.price_archive), raw.area_codes,
                                 climate.clean_climate(raw.climate_lines), "since", "until")
        # The release before the first new one tells whether that one changed anything.
        fitted = release_models(rows, releases[max(releases.index(new[0]) - 1, 0):])
        history.save(known.add(fitted.where(F.col("release").isin(new))), number + 1)
    return history.current().read()
