"""Queries that run a writing job over an export folder: ``(spark, folder)``.

Output goes to a new folder below the session's shared checkpoint folder
(:func:`wafscope.session.fresh_work_path`); callers with a fixed destination
use :mod:`wafscope.plans` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wafscope.plans.export import export_user_agent_stats
from wafscope.plans.report import report_tables, write_report
from wafscope.session import fresh_work_path
from wafscope.sources.exports import read_events, read_meta, read_protectors, read_rules


def waf_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole report job; one row per written table with its row count."""
    tables = report_tables(read_events(spark, folder), read_meta(spark, folder),
                           read_protectors(spark, folder), read_rules(spark, folder))
    return write_report(spark, tables, fresh_work_path(spark, "waf-report"))


def ua_stats_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user-agent export; returns its rows with their file position."""
    return export_user_agent_stats(read_events(spark, folder),
                                   fresh_work_path(spark, "ua-stats-export"))
