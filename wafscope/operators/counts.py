"""Exact counting operators over the event export.

Each is one aggregation that Spark runs as a partial (map-side) aggregate, a
shuffle of the partial results and a final aggregate.  The partial step folds
a hot key -- one client address may hold a large share of all rows -- inside
each task, so skew never reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.functions import SEVERITY_LEVELS
from wafscope.operators.events import is_blank


def value_counts(raw: DataFrame, column: str, alias: str | None = None,
                 drop_blank: bool = False) -> DataFrame:
    """Rows per distinct value of ``column`` (exact text), without limit.

    With ``drop_blank`` null and '' are left out; otherwise a null (a row cut
    short) counts as ''.
    """
    alias = alias or column
    if drop_blank:
        keyed = raw.where(~is_blank(column)).select(F.col(column).alias(alias))
    else:
        keyed = raw.select(F.coalesce(F.col(column), F.lit("")).alias(alias))
    return keyed.groupBy(alias).agg(F.count(F.lit(1)).alias("num_of_events"))


def severity_counts(raw: DataFrame) -> DataFrame:
    """One row: events at each of the four levels, exact match, 0 when absent."""
    return raw.agg(*[
        F.count_if(F.col("severity") == F.lit(level)).alias(f"num_of_{level}_attacks")
        for level in ("high", "medium", "low", "info")
    ])


def severity_counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`severity_counts` from the counts of (attack type, severity) pairs."""
    return pairs.agg(*[
        F.coalesce(F.sum(F.when(F.col("severity") == F.lit(level), F.col("num_rows"))), F.lit(0))
        .cast("bigint").alias(f"num_of_{level}_attacks")
        for level in ("high", "medium", "low", "info")
    ])


def unknown_severities(raw: DataFrame) -> DataFrame:
    """Rows per severity text outside the four levels ('HIGH', ' low', '' ...)."""
    return (raw.where(~F.col("severity").isin(*SEVERITY_LEVELS))
            .groupBy("severity").agg(F.count(F.lit(1)).alias("num_of_events")))


def country_severity_counts(raw: DataFrame) -> DataFrame:
    """Rows per (non-blank country, known level); absent pairs are absent."""
    return (raw.where(~is_blank("country") & F.col("severity").isin(*SEVERITY_LEVELS))
            .groupBy(F.col("country").alias("cn"), "severity")
            .agg(F.count(F.lit(1)).alias("num_of_events")))


def blank_field_counts(raw: DataFrame) -> DataFrame:
    """One row profiling missing client fields as the report's blank rules see them."""
    return raw.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(F.col("client_ip") == F.lit("")).alias("blank_ip"),
        F.count_if(is_blank("country")).alias("blank_country"),
        F.count_if(is_blank("browser")).alias("blank_browser"),
        F.count_if(is_blank("user_agent")).alias("blank_user_agent"),
        F.count_if(F.col("user_agent").isNull()).alias("short_rows"),
    )


def type_severity_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (attack_type, severity) pairs with first export position and size."""
    return raw.groupBy("attack_type", "severity").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("num_rows"))


def attack_type_severity(raw: DataFrame) -> DataFrame:
    """The severity shown for each attack type.

    Of a type's distinct (type, severity) pairs, the one whose first row comes
    last in the export wins: ``high, low, high`` gives ``low``.  The pairs are
    few, so the second aggregate runs over a tiny table.
    """
    pairs = type_severity_pairs(raw)
    return (pairs.groupBy("attack_type")
            .agg(F.max_by("severity", "first_line_no").alias("severity"))
            .withColumn("severity_label", F.upper("severity")))


def duplicate_event_rows(raw: DataFrame) -> DataFrame:
    """Groups of events equal in every field but ``line_no`` (null equals null, not '').

    Rows are compared by a SHA-256 digest of all fields, each written with its
    length, so the shuffle carries no texts.
    """
    fields = ["ts", "attack_type", "severity", "client_ip", "country", "browser",
              "user_agent"]
    written = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]
    return (raw.groupBy(F.unhex(F.sha2(F.concat(*written), 256)).alias("_row"))
            .agg(F.min("line_no").alias("first_line_no"),
                 F.count(F.lit(1)).alias("num_rows"))
            .where(F.col("num_rows") >= 2)
            .select("first_line_no", "num_rows"))


def user_agent_stats(raw: DataFrame) -> DataFrame:
    """Rows per (attack type, full user agent), null agent as '', no limit."""
    return (raw.select(F.col("attack_type").alias("EVENT_ID"),
                       F.coalesce(F.col("user_agent"), F.lit("")).alias("CLIENT_USERAGENT"))
            .groupBy("EVENT_ID", "CLIENT_USERAGENT")
            .agg(F.count(F.lit(1)).alias("count")))
