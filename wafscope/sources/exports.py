"""Readers for the four firewall exports stored as Parquet tables.

Each export is one table in a folder (``<folder>/<name>.parquet``) with every
value kept as the text of the export field, plus ``line_no``, the row's
position in its export.  Readers return lazy DataFrames; Catalyst prunes the
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENTS = "waf_events"
META = "webapp_meta"
PROTECTORS = "protectors"
RULES = "protector_rules"

# Text columns of the event export, in export order.
EVENT_TEXT_COLUMNS = ("ts", "attack_type", "severity", "client_ip", "country",
                      "browser", "user_agent")
EVENT_COLUMNS = ("line_no",) + EVENT_TEXT_COLUMNS
META_COLUMNS = ("line_no", "webapp_id", "end_date", "range", "policy", "webapp",
                "start_date")
PROTECTOR_COLUMNS = ("line_no", "enabled", "nickname", "name")
RULE_COLUMNS = ("line_no", "protector", "enabled", "name", "mode")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One export table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event rows: ``line_no`` and the seven text fields."""
    return read_export(spark, folder, EVENTS).select(*EVENT_COLUMNS)


def read_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report-parameter rows."""
    return read_export(spark, folder, META).select(*META_COLUMNS)


def read_protectors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw protection-module rows."""
    return read_export(spark, folder, PROTECTORS).select(*PROTECTOR_COLUMNS)


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rule rows."""
    return read_export(spark, folder, RULES).select(*RULE_COLUMNS)
