"""Writing small export tables for tests; every row here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

EVENT_SCHEMA = ("line_no bigint, ts string, attack_type string, severity string, "
                "client_ip string, country string, browser string, user_agent string")
META_SCHEMA = ("line_no bigint, webapp_id string, end_date string, range string, "
               "policy string, webapp string, start_date string")
PROTECTOR_SCHEMA = "line_no bigint, enabled string, nickname string, name string"
RULE_SCHEMA = "line_no bigint, protector string, enabled string, name string, mode string"

# One made-up application with a one-day period at +03:00.
ONE_DAY_META = [(1, "0123456789abcdef01234567", "2020-07-12 00:00:00+03:00", "1", "Default",
                 "shop.example", "2020-07-11 00:00:00+03:00")]
SOME_PROTECTORS = [(1, "True", "sql-shield", "SQL Shield")]
SOME_RULES = [(1, "sql-shield", "True", "Block tautologies", "block_request")]


def events(rows: list[tuple]) -> list[tuple]:
    """Number event rows (ts, type, severity, ip, country, browser, agent) from 1."""
    return [(i + 1, *row) for i, row in enumerate(rows)]


def write_exports(spark: SparkSession, folder: str, event_rows: list[tuple],
                  meta=None, protectors=None, rules=None) -> str:
    """Write the four exports into ``folder`` as Parquet tables; returns ``folder``."""
    for name, rows, schema in (
            ("waf_events", event_rows, EVENT_SCHEMA),
            ("webapp_meta", ONE_DAY_META if meta is None else meta, META_SCHEMA),
            ("protectors", SOME_PROTECTORS if protectors is None else protectors,
             PROTECTOR_SCHEMA),
            ("protector_rules", SOME_RULES if rules is None else rules, RULE_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
