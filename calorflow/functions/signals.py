"""Signal vocabulary: which logged channels are counters, gauges or metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Burner gas totalizer and the water meters' volume totals are cumulative counters.
GAS_COUNTER = "Itron Gas volume 1"
TOTAL_SUFFIX = "FlowTotal"
# The modem channel logs text (network names), never a measurement.
MODEM = "Modem Network"

AIR_TEMP = "Weather Temp Air"
AIR_PRESSURE = "Weather Abs Air Pressure"
HUMIDITY = "Weather Rel Humidity"
GAS_IN_PRESSURE = "PgasIn"
GAS_IN_TEMP = "TgasIn"
POWER_1 = "Eastron01 Total Power"
POWER_2 = "Eastron02 Total Power"

# Water-meter channel suffixes (after "BelimoNN ").
FLOW_RATE = "FlowRate"
TEMP_IN = "Temp1 external"
TEMP_OUT = "Temp2 internal"


def is_counter(signal: Column) -> Column:
    return (signal == F.lit(GAS_COUNTER)) | signal.endswith(TOTAL_SUFFIX)


def is_interpolable_gauge(signal: Column) -> Column:
    """Gauges that gap filling applies to: every non-counter except the modem channel."""
    return ~is_counter(signal) & (signal != F.lit(MODEM))


def belimo_number(signal: Column) -> Column:
    """Meter number of a water-meter channel (``Belimo04 FlowRate`` -> 4), else NULL."""
    digits = F.regexp_extract(signal, r"^Belimo0*(\d+)\b", 1)
    return F.when(digits != "", digits.cast("int"))


def meter_signal(meter: Column, suffix: str) -> Column:
    """Channel name of a water meter: 4, 'FlowRate' -> 'Belimo04 FlowRate'."""
    return F.format_string("Belimo%02d %s", meter, F.lit(suffix))


def bound_key(signal: Column) -> Column:
    """Name used to look up plausibility bounds: meter digits after 'Belimo' and a
    trailing ' NN' probe number removed ('Belimo03 FlowRate' -> 'Belimo FlowRate')."""
    no_meter = F.regexp_replace(signal, r"^Belimo\d+", "Belimo")
    return F.regexp_replace(no_meter, r" \d+$", "")
