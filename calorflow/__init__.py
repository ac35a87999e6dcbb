"""calorflow: Spark-native telemetry and energy-balance engine for heat-pump and boiler sites.

Data-logger files are parsed into long readings, snapped to a 15 s grid, densified,
repaired (gaps, counters, outliers), enriched with weather observations and rolled up to
minute, hour, day and week energy balances and daily data-quality findings.

Every operator is a function from DataFrames to a DataFrame, so they compose with
``DataFrame.transform`` and stay inside Catalyst's plan.
"""

from calorflow.session import build_session, ensure_utc, scratch_dir

__all__ = ["build_session", "ensure_utc", "scratch_dir"]
