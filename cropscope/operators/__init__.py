"""DataFrame -> DataFrame steps: cleaning, panel, changes, statistics, rankings, regressions."""
