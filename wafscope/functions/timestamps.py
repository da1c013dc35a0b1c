"""Time expressions: ISO-8601 event instants, report periods, wall clocks.

Every function returns a native Column, so parsing runs inside whole-stage
code generation and never depends on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time forms: extended or basic date-time, an optional fraction
# of the second (kept to the microsecond) and an optional offset.  The strict
# parser rejects hour 24, impossible dates, week and ordinal dates, white space
# and the empty string.
_EXTENDED = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"
_BASIC = "yyyyMMdd'T'HHmmss[.SSSSSSSSS]"

# Report period text: date, time and an offset such as +03:00 or +05:30.
PERIOD_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"

MICROS_PER_SECOND = 1_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _char(text: Column, pos: int) -> Column:
    return F.substring(text, pos, 1)


def iso_instant(text: Column | str, source_zone: str = "UTC") -> Column:
    """The instant an ISO-8601 text names, or null when it is not readable.

    Each text is sent to the one pattern its shape allows -- extended or
    basic; 'Z' or +HH:MM, +HHMM, or no offset -- using cheap character tests,
    so a valid text is parsed once and only malformed text pays for a failed
    parse.  The patterns are literals, so Spark builds each formatter once per
    task.  Text without an offset is wall-clock time in ``source_zone`` (UTC
    by default: the text is parsed with 'Z' appended), never the session's.
    Digits of the second beyond the ninth are cut off; only texts that have
    them are parsed a second time.  That parse stands in a lambda, which keeps it
    out of the generated code: the JVM compiles no method of more than 8,000
    bytes, and runs a larger one many times slower.
    """
    text = F.col(text) if isinstance(text, str) else text
    cut = F.array(F.regexp_replace(text, r"(\.[0-9]{9})[0-9]+", "$1"))
    return F.coalesce(_instant(text, source_zone), F.when(
        text.rlike(r"\.[0-9]{10}"), F.get(F.transform(cut, lambda t: _instant(t, source_zone)), F.lit(0))))


def _instant(text: Column, source_zone: str) -> Column:
    """The instant of a text with at most nine digits after the second."""
    extended = _char(text, 5) == F.lit("-")
    sign = F.lit("+"), F.lit("-")
    colon_offset = (_char(text, -1) == F.lit("Z")) | (
        (_char(text, -3) == F.lit(":")) & _char(text, -6).isin(*sign))
    plain_offset = _char(text, -5).isin(*sign)

    def parse(value: Column, suffix: str) -> Column:
        return F.when(extended, F.try_to_timestamp(value, F.lit(_EXTENDED + suffix))
                      ).otherwise(F.try_to_timestamp(value, F.lit(_BASIC + suffix)))

    as_utc = parse(F.concat(text, F.lit("Z")), "X")
    if source_zone.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        no_offset = as_utc
    else:
        # The written wall clock, moved from source_zone to UTC, back to an instant.
        written = utc_wall_clock(F.unix_micros(as_utc))
        moved = F.convert_timezone(F.lit(source_zone), F.lit("UTC"), written)
        no_offset = F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), moved))
    return (F.when(colon_offset, parse(text, "XXX"))
            .when(plain_offset, parse(text, "XX"))
            .otherwise(no_offset))


def iso_instant_strict(text: Column | str, line_no: Column | str,
                       source_zone: str = "UTC") -> Column:
    """Like :func:`iso_instant`, but an unreadable text fails the job."""
    text = F.col(text) if isinstance(text, str) else text
    line_no = F.col(line_no) if isinstance(line_no, str) else line_no
    message = F.concat(F.lit("unreadable event timestamp at line "),
                       line_no.cast("string"), F.lit(": '"),
                       F.coalesce(text, F.lit("<null>")), F.lit("'"))
    # coalesce evaluates the parse once and raises only when it gave null.
    return F.coalesce(iso_instant(text, source_zone), F.raise_error(message))


def epoch_micros(instant: Column | str) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.unix_micros(instant)


def utc_wall_clock(micros: Column) -> Column:
    """UTC wall-clock time (timestamp_ntz) of an epoch-microsecond value.

    Pure arithmetic on a zone-free timestamp, so the session zone plays no part.
    """
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def utc_text(text: Column | str, source_zone: str) -> Column:
    """An event time as ISO-8601 text in UTC; unreadable text stays as it is."""
    text = F.col(text) if isinstance(text, str) else text
    wall_clock = utc_wall_clock(F.unix_micros(iso_instant(text, source_zone))).cast("string")
    return F.coalesce(F.concat(F.translate(wall_clock, " ", "T"), F.lit("Z")), text)


def local_wall_clock(micros: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` at an epoch-microsecond instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(micros))


def period_instant(text: Column | str) -> Column:
    """Instant of a report-period text ``yyyy-MM-dd HH:mm:ss+HH:MM``; fails on other text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.try_to_timestamp(text, F.lit(PERIOD_PATTERN)),
                      F.raise_error(F.concat(F.lit("unreadable period date: '"),
                                             F.coalesce(text, F.lit("<null>")), F.lit("'"))))


def period_local_date(text: Column | str) -> Column:
    """Calendar date of a period text as written in its own offset (never shifted)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def strict_int(text: Column | str, what: str) -> Column:
    """A decimal integer with optional surrounding white space; other text fails the job."""
    text = F.col(text) if isinstance(text, str) else text
    value = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("int")
    return F.coalesce(value, F.raise_error(F.concat(F.lit(f"unreadable {what}: '"),
                                                    F.coalesce(text, F.lit("<null>")),
                                                    F.lit("'"))))
