"""The attack timeline: equal-width bins between the first and last event.

The bins depend on the minimum and maximum instant of all events, so the
timeline takes two passes: a global min/max aggregate (one row), then the
binned counts.  The one-row bounds reach every task as a scalar subquery,
evaluated once before the event scan, and the bin arithmetic is exact integer
arithmetic on epoch microseconds:

* ``bin = least((t - lo) * n div (hi - lo), n - 1)``
* ``bin_start = lo + b * (hi - lo) div n``, ``bin_end = lo + (b + 1) * (hi - lo) div n``

When all events share one instant the span widens by half a second each side.
Products use 64-bit arithmetic when ``n * (hi - lo)`` fits and 38-digit
decimals otherwise (spans of decades to millennia, depending on ``n``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.functions import (SEVERITY_LEVELS, epoch_micros, iso_instant_strict,
                                local_wall_clock)
from wafscope.operators.events import DEFAULT_DISPLAY_ZONE
from wafscope.operators.period import report_params
from wafscope.operators.ranking import COUNT, rank_order

HALF_SECOND_US = 500_000
_LONG_MAX = (1 << 63) - 1


def _mul_div(a: str, b: str, d: str, bound: str) -> Column:
    """Exact ``a * b div d`` over named non-negative columns, with ``a * b <= bound``.

    64-bit when ``bound`` fits, 38-digit decimals otherwise; both branches stay
    inside generated code.
    """
    return F.expr(
        f"CASE WHEN {bound} <= {_LONG_MAX} THEN ({a}) * ({b}) div ({d}) "
        f"ELSE CAST(CAST({a} AS DECIMAL(38,0)) * CAST({b} AS DECIMAL(38,0)) "
        f"div CAST({d} AS DECIMAL(38,0)) AS BIGINT) END")


def event_micros(raw: DataFrame, *keep: str) -> DataFrame:
    """``t``, the event instant in epoch microseconds, plus the ``keep`` columns.

    ``ts`` is the text of an export or an instant.
    """
    typed = isinstance(raw.schema["ts"].dataType, T.TimestampType)
    return raw.select(epoch_micros("ts" if typed else iso_instant_strict("ts", "line_no")).alias("t"), *keep)


def time_bounds(instants: DataFrame, params: DataFrame) -> DataFrame:
    """One row: ``lo``, ``hi``, ``span``, ``num_bins`` and ``limit`` of the timeline.

    ``instants`` has a column ``t``.  ``limit`` bounds every product in the bin
    arithmetic.  With no events the row is absent and the timeline is empty.
    """
    extent = instants.agg(F.min("t").alias("t_min"), F.max("t").alias("t_max"))
    same = F.col("t_min") == F.col("t_max")
    lo = F.when(same, F.col("t_min") - HALF_SECOND_US).otherwise(F.col("t_min"))
    hi = F.when(same, F.col("t_max") + HALF_SECOND_US).otherwise(F.col("t_max"))
    bounds = (extent.where(F.col("t_min").isNotNull())
              .withColumn("num_bins", params.select("num_bins").scalar())
              .select(lo.alias("lo"), hi.alias("hi"), "num_bins"))
    span = F.col("hi") - F.col("lo")
    limit = span.cast("decimal(38,0)") * F.col("num_bins")  # exact, no overflow
    return bounds.select("lo", "hi", span.alias("span"), "num_bins", limit.alias("limit"))


def with_scalars(df: DataFrame, one_row: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with the columns ``names`` of a one-row table added to every row.

    The row travels as one scalar subquery (a struct), computed once before
    ``df`` is scanned; no join is planned on ``df``'s side.
    """
    value = one_row.select(F.struct(*names).alias("_v")).scalar()
    return df.withColumns({name: value.getField(name) for name in names})


def assign_bins(instants: DataFrame, bounds: DataFrame, *keep: str) -> DataFrame:
    """``bin`` of every row of ``instants`` (column ``t``), plus the ``keep`` columns."""
    bounded = with_scalars(instants, bounds, ["lo", "span", "num_bins", "limit"])
    bin_no = F.least(_mul_div("t - lo", "num_bins", "span", "limit"),
                     F.col("num_bins") - 1).cast("int")
    # Never null: otherwise a join on it filters by it first, and each time text is parsed twice.
    return bounded.select(F.coalesce(bin_no, F.lit(-1)).alias("bin"), *keep)


def time_bins(bounds: DataFrame) -> DataFrame:
    """One row per bin: ``bin``, ``bin_start_us``, ``bin_end_us`` (epoch microseconds)."""
    bins = bounds.select("*", F.explode(F.sequence(F.lit(0), F.col("num_bins") - 1)).alias("bin"))
    return bins.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + _mul_div("bin", "span", "num_bins", "limit")).alias("bin_start_us"),
        (F.col("lo") + _mul_div("bin + 1", "span", "num_bins", "limit")).alias("bin_end_us"))


def _instant(micros: str) -> Column:
    return F.timestamp_micros(F.col(micros))


def attack_time_bins(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per timeline bin with its start and end instant."""
    bounds = time_bounds(event_micros(raw), report_params(meta))
    return time_bins(bounds).select(
        "bin", _instant("bin_start_us").alias("bin_start"), _instant("bin_end_us").alias("bin_end"))


def bin_labels(raw: DataFrame, meta: DataFrame,
               display_zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Bin start and end as wall-clock times in ``display_zone``, for axis labels."""
    bounds = time_bounds(event_micros(raw), report_params(meta))
    return time_bins(bounds).select(
        "bin",
        local_wall_clock(F.col("bin_start_us"), display_zone).alias("start_local"),
        local_wall_clock(F.col("bin_end_us"), display_zone).alias("end_local"))


def event_bin_assignment(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """The timeline bin of every event, on bins shared by all severities."""
    instants = event_micros(raw, "line_no")
    bounds = time_bounds(instants, report_params(meta))
    return assign_bins(instants, bounds, "line_no", "bin").select("line_no", "bin")


def attack_dynamics(raw: DataFrame, meta: DataFrame,
                    levels: tuple[str, ...] = SEVERITY_LEVELS) -> DataFrame:
    """Events per bin and severity level, zero-filled: ``len(levels) * n`` rows.

    Every event sets the bounds; only exact level matches are counted.  The
    counts are a partial aggregate per task (at most ``n * len(levels)`` rows),
    so the shuffle is tiny whatever the event volume.
    """
    return dynamics_of_instants(event_micros(raw, "severity"), report_params(meta), levels)


def dynamics_of_instants(instants: DataFrame, params: DataFrame,
                         levels: tuple[str, ...] = SEVERITY_LEVELS,
                         weight: str | None = None) -> DataFrame:
    """The attack timeline from instants ``t`` with ``severity``.

    With ``weight`` each row stands for that many events (running totals per
    instant kept by a stream); otherwise each row is one event.
    """
    bounds = time_bounds(instants, params)
    tally = F.sum(weight) if weight else F.count(F.lit(1))
    keep = ["severity"] + ([weight] if weight else [])
    counted = (assign_bins(instants.where(F.col("severity").isin(*levels)), bounds, *keep)
               .groupBy("bin", "severity").agg(tally.alias("_n")))
    grid = time_bins(bounds).select(
        "*", F.explode(F.array(*[F.lit(x) for x in levels])).alias("severity"))
    return (grid.join(counted, ["bin", "severity"], "left")
            .select("bin",
                    _instant("bin_start_us").alias("bin_start"),
                    _instant("bin_end_us").alias("bin_end"),
                    "severity",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(COUNT)))


def attack_type_dynamics(raw: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """Events per bin for each of the k leading attack types, zero-filled.

    Events are binned once for all types.  Each type then holds its counts per
    bin in a map of at most one entry per bin, from which the leading types
    are filled up, so the events are read for the bounds and the counts only.
    """
    instants = event_micros(raw, "attack_type")
    params = report_params(meta)
    per_bin = (assign_bins(instants, time_bounds(instants, params), "attack_type")
               .groupBy("attack_type", "bin").agg(F.count(F.lit(1)).alias("_n")))
    order = rank_order("attack_type")
    top = (per_bin.groupBy("attack_type")
           .agg(F.sum("_n").alias(COUNT), F.map_from_entries(F.collect_list(F.struct("bin", "_n"))).alias("_bins"))
           .orderBy(*order).limit(k)
           .select("attack_type", "_bins", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")))
    last = (params.select("num_bins").scalar() - 1).cast("int")
    return (top.select("attack_type", "rank", "_bins", F.explode(F.sequence(F.lit(0), last)).alias("bin"))
            .select("attack_type", "rank", "bin",
                    F.coalesce(F.try_element_at("_bins", F.col("bin")), F.lit(0)).cast("bigint").alias(COUNT)))


def hourly_severity_profile(raw: DataFrame, display_zone: str = DEFAULT_DISPLAY_ZONE,
                            levels: tuple[str, ...] = SEVERITY_LEVELS) -> DataFrame:
    """Events per hour of day (wall clock in ``display_zone``) and level, zero-filled.

    24 x len(levels) rows: when in the day each severity arrives.  Zone
    offsets and their changes fall on whole seconds, so events are first
    counted per (second, level) -- integer work only, folded map-side -- and
    each distinct second is converted to the display zone once.
    """
    second = F.expr("(t - pmod(t, 1000000)) div 1000000")  # floor, also before 1970
    per_second = (event_micros(raw, "severity").where(F.col("severity").isin(*levels))
                  .groupBy(second.alias("_s"), "severity").agg(F.count(F.lit(1)).alias("_n")))
    local = local_wall_clock(F.col("_s") * F.lit(1_000_000), display_zone)
    hours = (per_second.groupBy(F.hour(local).alias("hour"), "severity")
             .agg(F.sum("_n").alias("_n")))
    grid = (raw.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
            .select("hour", F.explode(F.array(*[F.lit(x) for x in levels])).alias("severity")))
    return (grid.join(hours, ["hour", "severity"], "left")
            .select("hour", "severity",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(COUNT)))


def events_outside_period(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """Events before, inside (both ends included) and after the report period."""
    instants = with_scalars(event_micros(raw), report_params(meta), ["start_us", "end_us"])
    before = F.col("t") < F.col("start_us")
    after = F.col("t") > F.col("end_us")
    return instants.agg(
        F.count_if(before).alias("before_start"),
        F.count_if(~before & ~after).alias("in_period"),
        F.count_if(after).alias("after_end"))


__all__ = ["attack_dynamics", "attack_time_bins", "dynamics_of_instants", "attack_type_dynamics", "assign_bins",
           "bin_labels", "event_bin_assignment", "event_micros", "events_outside_period",
           "hourly_severity_profile",
           "time_bins", "time_bounds"]
