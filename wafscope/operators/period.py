"""Report parameters: the first meta row, the period and the number of bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.functions import (epoch_micros, period_instant, period_local_date,
                                strict_int)
from wafscope.sources.exports import META_COLUMNS

# Four timeline bins per day of the period, and never fewer than 24.
BINS_PER_DAY = 4
MIN_BINS = 24


def meta_first_row(meta: DataFrame) -> DataFrame:
    """Exactly one row: the meta row with the smallest ``line_no``, unchanged.

    An empty meta export is an error: a report needs its parameters.
    """
    first = meta.agg(F.min_by(F.struct(*META_COLUMNS), "line_no").alias("row"))
    checked = F.when(F.col("row").isNull(),
                     F.raise_error(F.lit("the meta export has no data rows"))
                     ).otherwise(F.col("row"))
    return first.select(checked.alias("row")).select("row.*")


def meta_period_parse(meta: DataFrame) -> DataFrame:
    """Every meta row's period as instants, local dates and whole days."""
    return meta.select(
        "line_no", "webapp", *_period_columns())


def _period_columns():
    return [
        period_instant("start_date").alias("start_ts"),
        period_instant("end_date").alias("end_ts"),
        period_local_date("start_date").alias("start_date"),
        period_local_date("end_date").alias("end_date"),
        strict_int("range", "period range").alias("range_days"),
    ]


def typed_meta(meta: DataFrame) -> DataFrame:
    """Meta rows with typed period fields, ``webapp_id`` and ``policy`` kept."""
    return meta.select("line_no", "webapp_id", "webapp", "policy", *_period_columns())


def num_bins(range_days):
    return F.greatest(F.lit(BINS_PER_DAY) * range_days, F.lit(MIN_BINS)).cast("int")


def report_params(meta: DataFrame) -> DataFrame:
    """One row with what the report needs from its meta row.

    Columns: ``webapp``, ``start_us``, ``end_us`` (period instants in epoch
    microseconds), ``start_date``, ``end_date``, ``range_days``, ``num_bins``.
    """
    first = meta_first_row(meta)
    typed = first.select("webapp", *_period_columns())
    return typed.select(
        "webapp",
        epoch_micros("start_ts").alias("start_us"),
        epoch_micros("end_ts").alias("end_us"),
        "start_date", "end_date", "range_days",
        num_bins(F.col("range_days")).alias("num_bins"))


def bin_count(meta: DataFrame) -> DataFrame:
    """One row: the period length in days and the number of timeline bins."""
    return report_params(meta).select("range_days", "num_bins")


def report_header(meta: DataFrame) -> DataFrame:
    """Application name and the period printed as dd.MM.yyyy in its own offset."""
    return report_params(meta).select(
        "webapp",
        F.date_format("start_date", "dd.MM.yyyy").alias("start_date"),
        F.date_format("end_date", "dd.MM.yyyy").alias("end_date"))
