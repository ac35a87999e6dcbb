"""Energy balance: heat flows, rated and measured COP, gas enthalpy and efficiencies.

Minute values arrive long (site, signal, minute, value) and are pivoted once into a wide
per-(site, minute) row whose water-meter columns are named by role (``hp_flow``,
``ov_temp_out`` …). Every formula after that is a projection on the wide row, so the
whole balance is one pivot shuffle plus whole-stage-codegen arithmetic. Divisions use
``try_divide`` so a zero denominator yields NULL under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calorflow.functions.dims import BROADCAST_ROWS, small
from calorflow.functions.signals import belimo_number
from calorflow.functions.timecols import epoch, exact_mean, hour_of, local_date
from calorflow.operators.enrich import ROLES

# Logged channel names and the wide column each one becomes.
PLAIN_SIGNALS = {
    "Weather Temp Air": "air_temp",
    "Weather Abs Air Pressure": "air_pressure",
    "Weather Rel Humidity": "humidity",
    "PgasIn": "gas_in_pressure",
    "TgasIn": "gas_in_temp",
    "Itron Gas volume 1": "gas_total",
    "Itron Gas volume 1_diff": "gas_delta",
    "Eastron01 Total Power": "power1",
    "Eastron02 Total Power": "power2",
    "ADAM PT1000 01": "probe1_temp",
    "ADAM PT1000 02": "probe2_temp",
    "ADAM PT1000 03": "probe3_temp",
    "ADAM PT1000 04": "probe4_temp",
}
# Water-meter channel suffixes and the role column suffix each one becomes.
METER_CHANNELS = {
    "FlowRate": "flow",
    "Temp1 external": "temp_in",
    "Temp2 internal": "temp_out",
    "FlowTotal": "total",
    "FlowTotal_diff": "total_delta",
}
ROLE_COLUMNS = [f"{r}_{c}" for r in ROLES for c in METER_CHANNELS.values()]
WIDE_COLUMNS = list(PLAIN_SIGNALS.values()) + ROLE_COLUMNS

WATER_HEAT_CAPACITY = 4.19  # kJ/(kg K), one litre of water taken as one kilogram
GAS_DENSITY = 0.8334  # kg per m3(n) of natural gas
GAS_HEATING_VALUE = 35.17  # MJ per m3 of natural gas
RATED_POWER_W = {1: 16000.0, 2: 23000.0}  # nominal electric power of heat pumps 1 and 2


def _lookup(mapping: dict, key: Column) -> Column:
    return F.try_element_at(F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]), key)


def wide_minutes(long: DataFrame, roles: DataFrame, ts: str = "minute") -> DataFrame:
    """One row per (site, minute) with a column per known channel (see ``WIDE_COLUMNS``).

    ``long`` holds (site, signal, ts, value); counter increments may be included with the
    ``_diff`` suffix. Water-meter channels are renamed by the meter's role(s) via a small
    broadcast of the roles table; a meter serving two roles fills both columns.
    """
    meter = belimo_number(F.col("signal"))
    channel = F.regexp_extract(F.col("signal"), r"^Belimo[0-9]+ (.+)$", 1)
    plain = long.select("site", ts, _lookup(PLAIN_SIGNALS, F.col("signal")).alias("name"), "value").where(
        F.col("name").isNotNull()
    )
    r = small(roles.where(F.col("role").isin(list(ROLES))).select("site", "role", "meter"))
    meters = (
        long.where(F.col("signal").startswith("Belimo"))
        .select("site", ts, meter.alias("meter"), _lookup(METER_CHANNELS, channel).alias("ch"), "value")
        .where(F.col("ch").isNotNull())
        .join(r, ["site", "meter"])
        .select("site", ts, F.concat_ws("_", "role", "ch").alias("name"), "value")
    )
    return (
        plain.unionByName(meters)
        .groupBy("site", ts)
        .pivot("name", WIDE_COLUMNS)
        .agg(F.first("value", ignorenulls=True))
    )


def sites_with_roles(roles: DataFrame) -> DataFrame:
    return roles.where(F.col("role").isin(list(ROLES))).select("site").distinct()


# ---------------------------------------------------------------- power and heat


def nullsafe_sum(*cols: Column) -> Column:
    """Sum of the non-null terms; NULL only when every term is NULL."""
    any_present = F.lit(False)
    total = F.lit(0.0)
    for c in cols:
        any_present = any_present | c.isNotNull()
        total = total + F.coalesce(c, F.lit(0.0))
    return F.when(any_present, total)


def total_power(wide: DataFrame) -> DataFrame:
    return wide.select("site", "minute", nullsafe_sum(F.col("power1"), F.col("power2")).alias("power_w"))


def water_heat_kw(flow: Column, t_in: Column, t_out: Column) -> Column:
    """kW carried by a water flow (l/h) heated from ``t_in`` to ``t_out`` °C."""
    return flow * F.lit(WATER_HEAT_CAPACITY) * (t_out - t_in) / F.lit(3600.0)


def with_site_flags(wide: DataFrame, sites: DataFrame) -> DataFrame:
    flags = small(sites.select("site", F.col("hp_sensors_swapped").alias("_swapped")))
    return wide.join(flags, "site", "left").withColumn("_swapped", F.coalesce("_swapped", F.lit(False)))


def heat_columns(swapped: Column) -> list[Column]:
    hp = water_heat_kw(F.col("hp_flow"), F.col("hp_temp_in"), F.col("hp_temp_out"))
    return [
        water_heat_kw(F.col("boiler_flow"), F.col("boiler_temp_in"), F.col("boiler_temp_out")).alias("boiler_kw"),
        water_heat_kw(F.col("ov_flow"), F.col("ov_temp_in"), F.col("ov_temp_out")).alias("ov_kw"),
        F.when(swapped, -hp).otherwise(hp).alias("hp_kw"),
    ]


def heat_flow(wide: DataFrame, sites: DataFrame, roles: DataFrame) -> DataFrame:
    """Boiler, boiler-output-circuit and heat-pump heat (kW) per (site, minute)."""
    w = with_site_flags(wide, sites).join(small(sites_with_roles(roles)), "site", "left_semi")
    return w.select("site", "minute", *heat_columns(F.col("_swapped")))


def flow_from_counter(long_minutes: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per (site, meter, minute): the flow rate, or the counter increment where the rate is
    missing and both temperatures and the increment exist."""
    meter = belimo_number(F.col("signal"))
    channel = F.regexp_extract(F.col("signal"), r"^Belimo[0-9]+ (.+)$", 1)
    vals = long_minutes.where(F.col("signal").startswith("Belimo")).select(
        "site", meter.alias("meter"), "minute", channel.alias("ch"), "value"
    )
    d = deltas.where(F.col("signal").startswith("Belimo")).select(
        "site", meter.alias("meter"), "minute", channel.alias("ch"), F.col("delta").alias("value")
    )
    wide = (
        vals.unionByName(d)
        .where(F.col("meter").isNotNull())
        .groupBy("site", "meter", "minute")
        .pivot("ch", ["FlowRate", "Temp1 external", "Temp2 internal", "FlowTotal_diff"])
        .agg(F.first("value", ignorenulls=True))
    )
    both = F.col("`Temp1 external`").isNotNull() & F.col("`Temp2 internal`").isNotNull()
    flow = F.coalesce(F.col("FlowRate"), F.when(both, F.col("FlowTotal_diff")))
    return wide.select("site", F.col("meter").cast("int").alias("meter"), "minute", flow.alias("flow"))


# ---------------------------------------------------------------- rated COP


def rated_cop_expr(t_amb: Column, t_out: Column, power_w: Column, rated_w: float) -> Column:
    """Manufacturer's COP from ambient and outlet temperature and part load."""
    capacity = F.lit(rated_w) * (F.lit(0.0053) * t_out * t_out + F.lit(0.1207) * t_out + F.lit(11.914)) / F.lit(35.6)
    load = F.try_divide(power_w, capacity)
    return (t_out - t_amb) * (
        (F.lit(-0.12466) - F.lit(0.00335) * t_amb) + load * (F.lit(0.062575) + F.lit(0.002186) * t_amb)
    ) + (F.lit(8.485073) + F.lit(0.13324) * t_amb) + load * (F.lit(-3.32107) - F.lit(0.06643) * t_amb)


def cop_inputs(wide: DataFrame, sites: DataFrame) -> DataFrame:
    w = with_site_flags(wide, sites)
    t_out = F.when(F.col("_swapped"), F.col("hp_temp_in")).otherwise(F.col("hp_temp_out"))
    return w.select("*", t_out.alias("_t_hp"))


def with_rated_cop(wide: DataFrame, sites: DataFrame) -> DataFrame:
    """``wide`` plus the rated COP of pumps 1 and 2 (``cop1``, ``cop2``)."""
    w = cop_inputs(wide, sites)
    w = w.withColumn("cop1", rated_cop_expr(F.col("air_temp"), F.col("_t_hp"), F.col("power1"), RATED_POWER_W[1]))
    w = w.withColumn("cop2", rated_cop_expr(F.col("air_temp"), F.col("_t_hp"), F.col("power2"), RATED_POWER_W[2]))
    return w.drop("_t_hp", "_swapped")


def rated_cop(wide: DataFrame, sites: DataFrame) -> DataFrame:
    return with_rated_cop(wide, sites).select("site", "minute", "cop1", "cop2")


def weighted_cop_columns(cop1: Column, cop2: Column, p1: Column, p2: Column) -> list[Column]:
    all_known = cop1.isNotNull() & cop2.isNotNull() & p1.isNotNull() & p2.isNotNull()
    weighted = F.when(all_known, F.try_divide(cop1 * p1 + cop2 * p2, p1 + p2)).otherwise(F.coalesce(cop1, cop2))
    q1 = cop1 * p1
    q2 = cop2 * p2
    return [
        weighted.alias("cop_weighted"),
        q1.alias("q1"),
        q2.alias("q2"),
        (F.coalesce(q1, F.lit(0.0)) + F.coalesce(q2, F.lit(0.0))).alias("q_total"),
    ]


def with_weighted_cop(wide: DataFrame, sites: DataFrame) -> DataFrame:
    """``wide`` plus rated COPs, the power-weighted COP and the expected heat columns."""
    w = with_rated_cop(wide, sites)
    return w.select("*", *weighted_cop_columns(F.col("cop1"), F.col("cop2"), F.col("power1"), F.col("power2")))


def weighted_cop(wide: DataFrame, sites: DataFrame) -> DataFrame:
    return with_weighted_cop(wide, sites).select("site", "minute", "cop_weighted", "q1", "q2", "q_total")


# ---------------------------------------------------------------- enthalpy


class EnthalpyGrid:
    """A full rectangular enthalpy table h(T, p) as cells with their four corners.

    Points find the number of their cell from the two axes, which are short, and are joined with it;
    the cells are broadcast if they are few.
    """

    def __init__(self, grid: DataFrame):
        points = grid.groupBy("pressure", "temperature").agg(F.first("enthalpy").alias("h"))
        axes = [F.array_sort(F.collect_set(c)).alias(c) for c in ("pressure", "temperature")]
        found = points.agg(*axes, F.count("*").alias("points")).head()
        self.pressures, self.temperatures = found.pressure, found.temperature
        if found.points != len(self.pressures) * len(self.temperatures):
            raise ValueError("enthalpy grid is not rectangular: some pairs of pressure and temperature are missing")
        up_p, up_t = Window.partitionBy("temperature").orderBy("pressure"), Window.partitionBy("pressure").orderBy("temperature")
        edges = points.select(
            F.row_number().over(up_p).alias("ip"), F.row_number().over(up_t).alias("it"), "pressure", "temperature",
            F.col("h").alias("h00"), F.lead("h").over(up_p).alias("h10"), F.lead("pressure").over(up_p).alias("p1"),
        )
        beyond = F.lead(F.struct("temperature", "h00", "h10")).over(up_t)
        cells = edges.withColumn("next", beyond).where("p1 IS NOT NULL AND next IS NOT NULL").select(
            "ip", "it", F.col("pressure").alias("p0"), "p1", F.col("temperature").alias("t0"), F.col("next.temperature").alias("t1"),
            "h00", "h10", F.col("next.h00").alias("h01"), F.col("next.h10").alias("h11"),
        )
        self.cells = F.broadcast(cells) if found.points <= BROADCAST_ROWS else cells

    @staticmethod
    def _cell(axis: list[float], x: Column) -> Column:
        """Number of a value's cell: how many axis values are below it, at least 1."""
        return F.greatest(F.size(F.filter(F.lit(axis), lambda edge: edge < x)), F.lit(1))

    def add(self, df: DataFrame, t: str, p: str, out: str) -> DataFrame:
        """``df`` with column ``out`` = bilinear h at (t, p): linear in p, then in T;
        extrapolated below the grid, NULL above the largest value on either axis or for a
        NULL input."""
        cell = F.struct("p0", "p1", "t0", "t1", "h00", "h10", "h01", "h11").alias("_cell")
        cells = self.cells.select(F.col("ip").alias("_ip"), F.col("it").alias("_it"), cell)
        placed = df.withColumns({"_ip": self._cell(self.pressures, F.col(p)), "_it": self._cell(self.temperatures, F.col(t))})

        def c(name: str) -> Column:
            return F.col(f"_cell.{name}")

        share = (F.col(p) - c("p0")) / (c("p1") - c("p0"))
        low, high = (c(a) + (c(b) - c(a)) * share for a, b in (("h00", "h10"), ("h01", "h11")))
        value = low + (high - low) * (F.col(t) - c("t0")) / (c("t1") - c("t0"))
        return placed.join(cells, ["_ip", "_it"], "left").withColumn(out, value).drop("_ip", "_it", "_cell")


def bilinear_lookup(points: DataFrame, grid: EnthalpyGrid, t: str = "gas_in_temp", p: str = "pgas_abs") -> DataFrame:
    return grid.add(points, t, p, "enthalpy").select("site", "minute", "enthalpy")


def stream_minutes(decoded: DataFrame) -> DataFrame:
    """Decoded register values averaged per (site, stream, UTC minute), one column per
    quantity (flow, pressure, temperature)."""
    return (
        decoded.select("site", "stream", F.date_trunc("minute", "ts_utc").alias("minute"), "quantity", "value")
        .groupBy("site", "stream", "minute")
        .pivot("quantity", ["flow", "pressure", "temperature"])
        .agg(F.avg("value"))
    )


def gas_heat_demand(streams: DataFrame, inlet_enthalpy: DataFrame, grid: EnthalpyGrid) -> DataFrame:
    """Per (site, stream, minute): mass flow, inlet and outlet enthalpy, rise and heat."""
    j = streams.join(inlet_enthalpy.select("site", "minute", F.col("enthalpy").alias("h_in")), ["site", "minute"], "left")
    j = grid.add(j, "temperature", "pressure", "h_out")
    h_out = F.col("h_out")
    diff = h_out - F.col("h_in")
    rise = F.when(diff < 0, F.lit(0.0)).otherwise(diff)
    mass = F.col("flow") * F.lit(GAS_DENSITY)
    return j.select(
        "site",
        F.col("stream").cast("int").alias("stream"),
        "minute",
        mass.alias("mass_kg_h"),
        "h_in",
        h_out.alias("h_out"),
        rise.alias("rise"),
        (mass * rise / F.lit(3600.0)).alias("heat_kjs"),
    )


STREAM_MEASURES = ("flow", "pressure", "temperature")
STREAM_GAP = 5


def fill_stream_gaps(streams: DataFrame, limit: int = STREAM_GAP) -> DataFrame:
    """``streams`` (see :func:`stream_minutes`) with each quantity's gaps of at most ``limit``
    minutes filled on the line between the values around them; longer gaps stay as they are.

    A value needs only the next one within reach, so each day is a window of its own that also
    holds the first minutes of the next day.
    """
    reach = F.expr(f"INTERVAL {limit + 1} MINUTES")
    day = F.to_date("minute")
    values = streams.unpivot(["site", "stream", "minute"], list(STREAM_MEASURES), "quantity", "value").where("value IS NOT NULL")
    near = values.withColumn("day", F.explode(F.array_distinct(F.array(day, F.to_date(F.col("minute") - reach)))))
    ahead = F.lead(F.struct("minute", "value")).over(Window.partitionBy("site", "stream", "quantity", "day").orderBy("minute"))
    steps = (epoch(F.col("next.minute")) - epoch(F.col("minute"))) / 60
    pairs = near.withColumn("next", ahead).where(F.col("day") == day).withColumn("steps", steps)
    last = F.when(F.col("steps") <= limit + 1, F.col("steps").cast("int") - 1).otherwise(0)
    filled = pairs.withColumn("step", F.explode(F.sequence(F.lit(0), last)))
    between = F.col("value") + (F.col("next.value") - F.col("value")) * F.col("step") / F.col("steps")
    return (
        filled.select(
            "site", "stream", "quantity",
            (F.col("minute") + F.make_dt_interval(mins=F.col("step"))).alias("minute"),
            F.when(F.col("step") == 0, F.col("value")).otherwise(between).alias("value"),
        )
        .groupBy("site", "stream", "minute")
        .pivot("quantity", list(STREAM_MEASURES))
        .agg(F.first("value"))
    )


def stream_columns(streams: DataFrame, demand: DataFrame) -> DataFrame:
    """Per (site, minute) what is measured and calculated of each gas stream, NULL for a stream that
    the site does not have."""
    s = streams.join(demand.drop("h_in"), ["site", "stream", "minute"], "left")
    cols = []
    for n in (1, 2, 3):
        for q in (*STREAM_MEASURES, "mass_kg_h", "h_out", "rise", "heat_kjs"):
            cols.append(F.first(F.when(F.col("stream") == n, F.col(q)), ignorenulls=True).alias(f"stream{n}_{q}"))
    return s.groupBy("site", "minute").agg(*cols)


def with_site_totals(balance: DataFrame, sites: DataFrame) -> DataFrame:
    """``balance`` plus the mass flow of all gas streams of the site together, NULL if one is, and the
    temperature rise over the boiler's circuit and over the heat pump, whose sensors are swapped at
    some sites."""
    counts = small(sites.select("site", F.col("n_streams").alias("_streams")))
    out = with_site_flags(balance, sites).join(counts, "site", "left")
    masses = [F.when(F.col("_streams") >= n, F.col(f"stream{n}_mass_kg_h")).otherwise(F.lit(0.0)) for n in (1, 2, 3)]
    pump = F.col("hp_temp_out") - F.col("hp_temp_in")
    return out.select(
        "*",
        F.when(F.col("_streams").isNotNull(), masses[0] + masses[1] + masses[2]).alias("gas_mass_kg_h"),
        (F.col("ov_temp_out") - F.col("ov_temp_in")).alias("ov_rise"),
        F.when(F.col("_swapped"), -pump).otherwise(pump).alias("hp_rise"),
    ).drop("_swapped", "_streams")


def gas_heat_per_minute(demand: DataFrame) -> DataFrame:
    """Heat absorbed by all gas streams of a site per minute (missing streams count 0)."""
    return demand.groupBy("site", "minute").agg(F.sum(F.coalesce("heat_kjs", F.lit(0.0))).alias("gas_heat_kjs"))


# ---------------------------------------------------------------- burner and efficiencies


def burner_kw_from_litres_per_hour(gas_l_h: Column) -> Column:
    return gas_l_h / F.lit(1000.0) * F.lit(GAS_HEATING_VALUE) / F.lit(3.6)


def burner_heat(gas_deltas: DataFrame) -> DataFrame:
    """Burner heat input from the per-minute gas increment (m3 per minute)."""
    gas_l_h = F.col("delta") * F.lit(1000.0) * F.lit(60.0)
    return gas_deltas.select("site", "minute", gas_l_h.alias("gas_l_h"), burner_kw_from_litres_per_hour(gas_l_h).alias("burner_kw"))


def efficiency_columns(ov_kw: Column, hp_kw: Column, burner_kw: Column, power_w: Column, gas_heat: Column) -> list[Column]:
    e = power_w / F.lit(1000.0)
    return [
        (F.lit(100.0) * F.try_divide(ov_kw, burner_kw)).alias("boiler_eff"),
        F.try_divide(hp_kw, e).alias("cop_measured"),
        (F.lit(100.0) * F.try_divide(ov_kw + hp_kw, burner_kw + e)).alias("water_eff"),
        (F.lit(100.0) * F.try_divide(gas_heat, burner_kw + e)).alias("total_eff"),
    ]


def minute_balance(wide: DataFrame, sites: DataFrame, gas_heat: DataFrame) -> DataFrame:
    """Per (site, minute): heat flows, burner heat, electric power, gas heat and the
    minute efficiencies (every input column of the hourly balance)."""
    w = with_site_flags(wide, sites).join(gas_heat, ["site", "minute"], "left")
    gas_l_h = F.col("gas_delta") * F.lit(1000.0) * F.lit(60.0)
    base = w.select(
        "*",
        *heat_columns(F.col("_swapped")),
        burner_kw_from_litres_per_hour(gas_l_h).alias("burner_kw"),
        nullsafe_sum(F.col("power1"), F.col("power2")).alias("power_w"),
        F.coalesce(F.col("gas_heat_kjs"), F.lit(0.0)).alias("_g"),
    ).drop("gas_heat_kjs")
    return base.select(
        "*",
        F.col("_g").alias("gas_heat_kjs"),
        *efficiency_columns(F.col("ov_kw"), F.col("hp_kw"), F.col("burner_kw"), F.col("power_w"), F.col("_g")),
    ).drop("_g", "_swapped")


# ---------------------------------------------------------------- hourly


NULL_RUN = 5


def _run_start(col: str, part: Sequence[str], ts: str, run: int = NULL_RUN) -> Column:
    ahead = Window.partitionBy(*part).orderBy(ts).rowsBetween(0, run - 1)
    return (F.count(F.col(col)).over(ahead) == 0) & (F.count(F.lit(1)).over(ahead) == run)


def hourly(
    wide: DataFrame,
    guarded_means: Sequence[str] = (),
    guarded_sums: dict[str, str] | None = None,
    means: Sequence[str] = (),
    ts: str = "minute",
) -> DataFrame:
    """Hourly aggregates of wide minute columns per (site, UTC hour) in one pass.

    ``guarded_means``: mean, NULL when the column holds ``NULL_RUN`` consecutive NULL
    minutes within the hour. ``guarded_sums``: {sum column: guard column}, the sum blanked
    by the guard column's NULL runs. ``means``: plain means of non-null minutes. The run
    flags are bounded look-ahead windows partitioned like the aggregation, so the hourly
    groupBy reuses that partitioning.
    """
    guarded_sums = guarded_sums or {}
    guards = sorted(set(guarded_means) | set(guarded_sums.values()))
    part = ["site", "hour"]
    w = wide.withColumn("hour", hour_of(F.col(ts)))
    w = w.select("*", *[_run_start(g, part, ts).alias(f"_run_{g}") for g in guards])
    aggs = [F.when(~F.bool_or(f"_run_{c}"), exact_mean(F.col(c))).alias(c) for c in guarded_means]
    aggs += [F.when(~F.bool_or(f"_run_{g}"), F.sum(c)).alias(c) for c, g in guarded_sums.items()]
    aggs += [exact_mean(F.col(c)).alias(c) for c in means if c not in guarded_means]
    return w.groupBy(*part).agg(*aggs)


def hourly_heat_and_cop(minute_heat: DataFrame) -> DataFrame:
    """Hourly heat-pump heat and electric power (guarded means) and their ratio."""
    h = hourly(minute_heat, guarded_means=["hp_kw", "power_w"])
    return h.select(
        "site", "hour", "hp_kw", "power_w", F.try_divide(F.col("hp_kw"), F.col("power_w") / F.lit(1000.0)).alias("cop")
    )


def hourly_energy_balance(balance: DataFrame) -> DataFrame:
    """Hourly balance: plain means of the minute heat flows, burner heat from the guarded
    hourly gas sum, invalid hours gated and efficiencies recomputed on hourly values."""
    h = hourly(
        balance,
        guarded_means=["ov_temp_in", "ov_temp_out"],
        guarded_sums={"gas_delta": "gas_total"},
        means=["ov_kw", "hp_kw", "power_w", "gas_heat_kjs", "cop_measured"],
    )
    t_in, t_out = F.col("ov_temp_in"), F.col("ov_temp_out")
    invalid = F.coalesce(F.col("gas_delta") == 0, F.lit(False)) | t_out.isNull() | t_in.isNull() | (t_out < t_in)
    valid = ~invalid
    h = h.withColumn("valid", valid)
    burner = F.when(F.col("valid"), burner_kw_from_litres_per_hour(F.col("gas_delta") * F.lit(1000.0)))
    h = h.withColumn("burner_kw", burner).withColumn("_ov", F.when(F.col("valid"), F.col("ov_kw")))
    e = F.col("power_w") / F.lit(1000.0)
    denom = nullsafe_sum(F.col("burner_kw"), e)
    return h.select(
        "site",
        "hour",
        "ov_kw",
        "hp_kw",
        "power_w",
        "gas_heat_kjs",
        "burner_kw",
        "valid",
        (F.lit(100.0) * F.try_divide(F.col("_ov"), F.col("burner_kw"))).alias("boiler_eff"),
        (F.lit(100.0) * F.try_divide(nullsafe_sum(F.col("_ov"), F.col("hp_kw")), denom)).alias("water_eff"),
        (F.lit(100.0) * F.try_divide(F.col("gas_heat_kjs"), denom)).alias("total_eff"),
        "cop_measured",
    )


# ---------------------------------------------------------------- heat pumps against their rating


def pump_performance(wide: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and local day, the heat pumps' delivered heat and COP beside the manufacturer's.

    Only minutes with heat, power and a rated COP count, so that both sides cover the same time.
    """
    rated = with_site_flags(with_weighted_cop(wide, sites), sites)
    power = nullsafe_sum(F.col("power1"), F.col("power2"))
    counted = rated.select(
        "site", local_date(F.col("minute")).alias("day"), *heat_columns(F.col("_swapped")), power.alias("power_w"), "cop1", "cop2", "q_total"
    ).where("hp_kw IS NOT NULL AND power_w IS NOT NULL AND coalesce(cop1, cop2) IS NOT NULL")
    sums = counted.groupBy("site", "day").agg(
        F.count("*").alias("minutes"),
        (F.sum("hp_kw") / 60).alias("heat_kwh"),
        (F.sum("power_w") / 60000).alias("power_kwh"),
        (F.sum("q_total") / 60000).alias("rated_kwh"),
    )
    return sums.select(
        "*",
        F.try_divide("heat_kwh", "power_kwh").alias("cop"),
        F.try_divide("rated_kwh", "power_kwh").alias("rated_cop"),
        F.try_divide(100 * F.col("heat_kwh"), F.col("rated_kwh")).alias("performance"),
    )
