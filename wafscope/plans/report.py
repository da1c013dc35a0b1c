"""The whole report job: every report section written as a table.

The sections are independent Spark jobs over the same exports; they are
submitted concurrently so small sections do not wait for large ones.  All
sections of a run are written to one new folder, and last of all their row
counts: a report with them is complete (see :mod:`wafscope.plans.runs`).  So a
failed run leaves no partly written report and a rerun replaces the previous one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.operators import counts, period, policy, ranking, timeline
from wafscope.plans import runs
from wafscope.plans.export import export_user_agent_stats
from wafscope.session import staged
from wafscope.sources import csv_exports

REPORT_TABLES = ("header", "severity_counts", "attack_dynamics", "attacks_by_type",
                 "top_ips", "top_countries", "top_browsers", "protector_rules",
                 "user_agent_stats")
ROW_COUNTS = "row_counts"


def report_tables(events: DataFrame, meta: DataFrame, protectors: DataFrame,
                  rules: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """Every report section as a DataFrame, keyed by table name.

    Two narrow tables are written to the shared checkpoint folder first: the
    counts of (attack type, severity) pairs, from which the severity counters
    and the attack types come, and the instants of the timeline, which reads
    them twice -- so that no time text is parsed more than once.
    """
    pairs = staged(counts.type_severity_pairs(events), "pairs")
    instants = timeline.event_micros(events, "severity")
    if isinstance(events.schema["ts"].dataType, T.StringType):
        instants = staged(instants, "instants")
    ips = counts.value_counts(events, "client_ip", "ip")
    cns = counts.value_counts(events, "country", "cn", drop_blank=True)
    uas = counts.value_counts(events, "browser", "ua", drop_blank=True)
    return {
        "header": period.report_header(meta),
        "severity_counts": counts.severity_counts_from_pairs(pairs),
        "attack_dynamics": timeline.dynamics_of_instants(instants, period.report_params(meta)),
        "attacks_by_type": ranking.attacks_by_type_from_pairs(pairs, top_n),
        "top_ips": ranking.top_k_with_share(ips, "ip", top_n),
        "top_countries": ranking.top_k_with_share(cns, "cn", top_n),
        "top_browsers": ranking.top_k_with_share(uas, "ua", top_n),
        "protector_rules": policy.protector_rules(protectors, rules),
        "user_agent_stats": counts.user_agent_stats(events),
    }


def write_report(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                 parallelism: int = 8) -> DataFrame:
    """Write all tables as one new report version; returns ``(table_name, num_rows)``."""
    staging = runs.new_run(spark, out_dir, ROW_COUNTS)

    def write(item):
        name, df = item
        path = f"{staging}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            written = dict(pool.map(write, tables.items()))
        rows = spark.createDataFrame([(name, int(written[name])) for name in tables],
                                     "table_name string, num_rows bigint")
        rows.write.parquet(f"{staging}/{ROW_COUNTS}")
    except BaseException:
        runs.remove_own(spark, staging)
        raise
    return rows


def read_report_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the latest complete report in ``out_dir``."""
    return spark.read.parquet(f"{runs.latest_run(spark, out_dir, ROW_COUNTS)}/{name}")


def report_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(table_name, num_rows)`` of the latest complete report."""
    return read_report_table(spark, out_dir, ROW_COUNTS).orderBy("table_name")


# Where the listing finds a section's position, name and detail, as SQL expressions.
_LISTED = {
    "attack_dynamics": ("bin", "severity", "''"),
    "attacks_by_type": ("rank", "attack_type", "severity"),
    "top_ips": ("rank", "ip", "''"),
    "top_countries": ("rank", "cn", "''"),
    "top_browsers": ("rank", "ua", "''"),
    "user_agent_stats": ("0", "EVENT_ID", "CLIENT_USERAGENT"),
    "protector_rules": ("position + 1", "nickname", "rule.name"),
}


def report_listing(spark: SparkSession, out_dir: str) -> DataFrame:
    """The listed sections of the latest report in one table, to search or compare reports.

    Columns: ``section, position, name, detail, num_of_events``.  A module's
    rules take a row each, without a count.
    """
    listing = None
    for section, (position, name, detail) in _LISTED.items():
        table = read_report_table(spark, out_dir, section)
        if section == "protector_rules":
            table = table.select("nickname", F.posexplode("rules").alias("position", "rule"),
                                 F.lit(None).cast("bigint").alias(ranking.COUNT))
        count = "count" if section == "user_agent_stats" else ranking.COUNT
        rows = table.select(F.lit(section).alias("section"), F.expr(position).cast("int").alias("position"),
                            F.expr(name).alias("name"), F.expr(detail).alias("detail"),
                            F.col(count).alias(ranking.COUNT))
        listing = rows if listing is None else listing.unionByName(rows)
    return listing


def read_csv_report_exports(spark: SparkSession, events: str, meta: str, protectors: str,
                            rules: str, multi_line: bool = False, encoding: str = "UTF-8",
                            source_zone: str = "UTC"
                            ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four CSV exports as tables with the canonical column names: event times typed, the rest as text.

    Columns are bound by header name; exports without a line column are
    numbered in file order.  ``multi_line`` reads line breaks inside quoted
    event fields (the other exports always may have them), at the price of one
    task per event file.  Event times without an offset are wall-clock times in
    ``source_zone``; an unreadable one fails here.  The events are written once
    to the shared checkpoint folder, so that the sections parse no text again.
    """
    def text(path: str, multi_line: bool = True) -> DataFrame:
        return csv_exports.read_csv_text(spark, path, multi_line, encoding)

    small = [csv_exports.bind_by_header(text(path), header) for path, header in (
        (meta, csv_exports.META_HEADER), (protectors, csv_exports.PROTECTOR_HEADER),
        (rules, csv_exports.RULE_HEADER))]
    return csv_exports.stage_events(text(events, multi_line), source_zone), *small


def run_report(spark: SparkSession, exports: tuple[DataFrame, DataFrame, DataFrame, DataFrame],
               out_dir: str, ua_csv: str | None = None, top_n: int = 10) -> DataFrame:
    """The whole report run: every section to ``out_dir``, then the optional agent export.

    ``exports`` are the events, meta, protectors and rules tables (from
    :func:`read_csv_report_exports` or :mod:`wafscope.sources.exports`).
    Returns ``(table_name, num_rows)`` of the committed report.
    """
    events, meta, protectors, rules = exports
    written = write_report(spark, report_tables(events, meta, protectors, rules, top_n), out_dir)
    if ua_csv:
        export_user_agent_stats(events, ua_csv)
    return written
