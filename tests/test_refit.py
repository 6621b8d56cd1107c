"""Models from saved sums against a fit of the whole panel, after rows are added, changed and removed."""

from __future__ import annotations

import tempfile

import pytest

from cropscope import schemas
from cropscope.operators import regression
from cropscope.plans.refit import SavedModels
from cropscope.plans.yearly import YearlyTable


def row(crop, year, value, rain, heat):
    return ("A", crop, year, 1.0, value, 2.0, None, rain, heat)


def test_refreshed_models_equal_a_full_fit_and_read_only_changed_years(spark):
    root = tempfile.mkdtemp(prefix="refit-")
    panel = YearlyTable(spark, f"{root}/panel", schemas.PANEL)
    models = SavedModels(spark, f"{root}/models", panel)

    def check(expected_years):
        assert models.refresh() == expected_years
        found = {r["crop"]: list(r)[2:] for r in models.read().collect()}
        full = {r["crop"]: list(r)[2:] for r in regression.yield_regression(panel.current().read()).collect()}
        assert found.keys() == full.keys()
        for crop, values in full.items():
            assert found[crop] == pytest.approx(values, rel=1e-9, abs=1e-6)

    assert models.refresh() == [] and models.read().isEmpty()
    rows = [row("Rye", 2000 + k, 31234.5 + 977.25 * k * k % 5000, 101.12345678 + 7.77 * k, 14.1 + k % 3) for k in range(9)]
    rows += [row("Dry", 2000 + k, 100.1 * k, 0.1, 3.3 + k % 4) for k in range(7)]  # constant precipitation
    rows += [row("Once", 2003, 5.5, 1.1, 2.2)]
    panel.save(panel.current().add(spark.createDataFrame(rows, schemas.PANEL)), 0)
    check(list(range(2000, 2009)))
    check([])
    # 2003 loses a series and gets a repeated row; 2020 is new.
    changed = [row("Rye", 2003, 1e6 + 0.25, 99.9, 11.0)] * 2 + [row("Rye", 2020, 7.5, 55.5, 9.0), row("New", 2020, 1.0, 2.0, 3.0)]
    panel.save(panel.current().replace(spark.createDataFrame(changed, schemas.PANEL), [2003, 2020]), 1)
    check([2003, 2020])
