"""Row-level operators over the event export: typing, validation, filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope.functions import (epoch_micros, iso_instant, iso_instant_strict,
                                local_wall_clock)

# Zone the report shows wall-clock times in.
DEFAULT_DISPLAY_ZONE = "Europe/Moscow"

_TEXT_FIELDS = ("attack_type", "severity", "client_ip", "country", "browser",
                "user_agent")


def blank_as_empty(column: str) -> Column:
    """A text field with null (a row cut short) read as the empty string."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def is_blank(column: str) -> Column:
    """Null or the empty string; white space alone is not blank."""
    return F.col(column).isNull() | (F.col(column) == F.lit(""))


def typed_events(raw: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Typed event table: ``ts`` as an instant, text fields with null as ''.

    Nothing is trimmed or case-folded.  An unreadable ``ts`` fails the job,
    naming the line, because the report cannot place such an event in time.
    Times without an offset are read in ``source_zone``.
    """
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        iso_instant_strict("ts", "line_no", source_zone).alias("ts"),
        *[blank_as_empty(c) for c in _TEXT_FIELDS],
    )


def event_instants(raw: DataFrame) -> DataFrame:
    """``line_no`` and the instant of every event (fails on unreadable text)."""
    return raw.select("line_no", iso_instant_strict("ts", "line_no").alias("ts"))


def event_epoch_micros(raw: DataFrame) -> DataFrame:
    """``line_no`` and the event instant as microseconds since the epoch."""
    return raw.select("line_no",
                      epoch_micros(iso_instant_strict("ts", "line_no")).alias("epoch_us"))


def event_local_time(raw: DataFrame, display_zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """``line_no`` and the wall-clock time of the event in ``display_zone``."""
    micros = epoch_micros(iso_instant_strict("ts", "line_no"))
    return raw.select("line_no", local_wall_clock(micros, display_zone).alias("local_ts"))


def malformed_timestamps(raw: DataFrame) -> DataFrame:
    """Rows whose ``ts`` text is in no accepted form; empty means the report may run."""
    return raw.where(iso_instant("ts").isNull()).select("line_no", "ts")


def severity_filter(raw: DataFrame, level: str = "high") -> DataFrame:
    """Events of one severity level, by exact, case-sensitive match."""
    return (raw.where(F.col("severity") == F.lit(level))
            .select("line_no", "attack_type", "client_ip"))


def nonblank_events(raw: DataFrame, column: str) -> DataFrame:
    """Events whose ``column`` is neither null nor ''; white space is kept."""
    return raw.where(~is_blank(column)).select("line_no", column)
