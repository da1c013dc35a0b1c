"""Readers for the firewall's CSV exports, binding columns by header name.

The exports are comma-separated text with a header line; fields holding
commas, quotes or outer spaces are quoted with inner quotes doubled.  Every
field is read as text (no schema inference) and columns are picked by their
header name, so reordered or extra columns do not matter.  Spark reads an
empty field as null; text fields are turned back into ''.  Nothing is trimmed.

A row that ends early has blank fields after its end.

Quoted line breaks need ``multi_line=True``, which makes a file unsplittable,
so it is off by default for events and always on for the small exports.

Every loader takes an optional ``transform``: a DataFrame -> DataFrame
function applied to the bound text columns before they are typed (for
example to map an exporter's codes), written with Column expressions so it
stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafscope.functions import iso_instant_strict, mode_label, normalise_key, strict_flag
from wafscope.operators.events import typed_events
from wafscope.operators.period import typed_meta
from wafscope.session import staged

Transform = Callable[[DataFrame], DataFrame]

# Header names of the event export and the columns they become.
EVENT_HEADER = {
    "LINE_NO": "line_no",
    "TIMESTAMP": "ts",
    "EVENT_ID": "attack_type",
    "EVENT_SEVERITY": "severity",
    "CLIENT_IP": "client_ip",
    "CLIENT_COUNTRY_NAME": "country",
    "CLIENT_BROWSER": "browser",
    "CLIENT_USERAGENT": "user_agent",
}
META_HEADER = {c: c for c in ("line_no", "webapp_id", "end_date", "range", "policy",
                              "webapp", "start_date")}
PROTECTOR_HEADER = {c: c for c in ("line_no", "enabled", "nickname", "name")}
RULE_HEADER = {c: c for c in ("line_no", "protector", "enabled", "name", "mode")}


def _apply(bound: DataFrame, transform: Transform | None) -> DataFrame:
    return bound if transform is None else bound.transform(transform)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False,
                  encoding: str = "UTF-8") -> DataFrame:
    """All columns of a CSV export as text, named by the header."""
    return (spark.read
            .option("header", "true")
            .option("inferSchema", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", str(multi_line).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .option("encoding", encoding)
            .csv(path))


def bind_by_header(raw: DataFrame, header: dict[str, str], order_column: str | None = "line_no",
                   convert: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Select the ``header`` columns by name (case-insensitive) and rename them.

    ``convert`` may hold a function of the text for some of the new columns.

    Missing columns are an error, except the order column: an export without
    one gets ``line_no`` from file order (file, split, position).
    """
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for source, target in header.items():
        if source.lower() in present:
            text = F.col(f"`{present[source.lower()]}`")
            if target == order_column:
                cols.append(text.cast("bigint").alias(target))
            else:
                typed = (convert or {}).get(target, lambda c: c)
                cols.append(typed(F.coalesce(text, F.lit(""))).alias(target))
        elif target != order_column:
            raise ValueError(f"the export has no column {source!r}")
    bound = raw.select(*cols)
    if order_column and order_column not in bound.columns:
        bound = _with_file_order(raw, cols, order_column)
    return bound


def _with_file_order(raw: DataFrame, cols: list, name: str) -> DataFrame:
    """Bound columns plus ``name``, numbering rows 1..N in file order.

    File order is (file path, split start, position in split): one task reads
    a split front to back.  The rows are written once to the shared checkpoint
    folder, with their positions, and each split's rows begin after those of
    the splits before it.  Only one row per split is sorted, and sent to every
    task, so that readers of the rows don't shuffle them.
    """
    split = ["_file", "_start"]
    rows = staged(raw.select(*cols,
                             F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.file_block_start").alias("_start"),
                             F.monotonically_increasing_id().alias("_pos")), "numbered")
    splits = rows.groupBy(*split).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(F.struct(*split).alias("_split"), (F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                                                              - F.col("_first") + 1).alias("_offset"))
    fields = [c for c in rows.columns if c not in ("_file", "_start", "_pos")]
    return rows.join(F.broadcast(offsets), F.struct(*split) == F.col("_split")).select(
        (F.col("_pos") + F.col("_offset")).alias(name), *fields)


def stage_events(raw: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Events of a CSV export with ``ts`` as an instant, written once to the shared checkpoint folder.

    Other steps then neither parse the export nor its times again.  An export
    without line numbers gets them when the written rows are read.
    """
    line = next((F.col(f"`{c}`") for c in raw.columns if c.lower() == "line_no"), None)
    place = F.concat(F.lit("? of "), F.col("_metadata.file_name")) if line is None else line
    events = bind_by_header(raw, EVENT_HEADER, convert={
        "ts": lambda text: iso_instant_strict(text, place, source_zone)})
    return events if line is None else staged(events, "events")


def load_events_csv(spark: SparkSession, path: str, multi_line: bool = False,
                    transform: Transform | None = None, source_zone: str = "UTC",
                    encoding: str = "UTF-8") -> DataFrame:
    """An event CSV export as the typed event table (fails on an unreadable time)."""
    bound = bind_by_header(read_csv_text(spark, path, multi_line, encoding), EVENT_HEADER)
    return typed_events(_apply(bound, transform), source_zone)


def load_meta_csv(spark: SparkSession, path: str,
                  transform: Transform | None = None,
                  encoding: str = "UTF-8") -> DataFrame:
    """The report-parameter export with typed period fields; no data rows is an error."""
    bound = _apply(bind_by_header(read_csv_text(spark, path, True, encoding), META_HEADER), transform)
    # A filter, so the check cannot be pruned away: it raises on an empty export.
    guard = bound.agg(F.when(F.count(F.lit(1)) == 0,
                             F.raise_error(F.lit("the meta export has no data rows")))
                      .otherwise(F.lit(True))).scalar()
    return typed_meta(bound).where(guard)


def load_protectors_csv(spark: SparkSession, path: str,
                        transform: Transform | None = None,
                        encoding: str = "UTF-8") -> DataFrame:
    """The module export with normalised keys and strict flags."""
    bound = _apply(bind_by_header(read_csv_text(spark, path, True, encoding), PROTECTOR_HEADER), transform)
    return bound.select("line_no", normalise_key("nickname").alias("nickname"), "name",
                        strict_flag("enabled").alias("enabled"))


def load_rules_csv(spark: SparkSession, path: str, labels: dict[str, str] | None = None,
                   transform: Transform | None = None,
                   encoding: str = "UTF-8") -> DataFrame:
    """The rule export with normalised keys, strict flags and mode labels."""
    bound = _apply(bind_by_header(read_csv_text(spark, path, True, encoding), RULE_HEADER), transform)
    return bound.select("line_no", normalise_key("protector").alias("protector"), "name",
                        strict_flag("enabled").alias("enabled"), "mode",
                        mode_label("mode", labels).alias("mode_label"))
