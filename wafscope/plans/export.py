"""The user-agent export: counts per attack type and agent as ordered CSV text.

Rows are written in (type, agent) order, by code point, as semicolon-separated
UTF-8 text with a header line and CRLF line ends.  A field is quoted only when
it holds ``;``, a double quote, CR or LF (inner quotes doubled); outer spaces
are kept and a blank agent is an empty field.  The output is a folder of part
files whose names sort in row order; each part starts with the header.  The
rows are range-partitioned for the write, never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.operators.counts import user_agent_stats
from wafscope.operators.ranking import ordered_index

COLUMNS = ("EVENT_ID", "CLIENT_USERAGENT", "count")
PART_BYTES = 128 << 20      # a part is read back as one value, which must stay well below 2 GB
_HEADER = ";".join(COLUMNS)
# A row as it is written: two fields, quoted or plain, and the count.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^;"\r\n]*+)'
_ROW = rf"{_FIELD};{_FIELD};(count|[0-9]+)\r\n"


def _quoted(name: str) -> Column:
    """A field's text, quoted if it holds a separator, a quote or a line break."""
    text = F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(name).rlike('[;"\r\n]'), text).otherwise(F.col(name))


def export_user_agent_stats(events: DataFrame, path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write the export to ``path`` (replacing an earlier one) and return its rows.

    The returned rows carry ``seq``, each row's 1-based position in the file
    order.  Lines are built here, not by Spark's CSV writer, which would change
    the line breaks inside fields.  The text is cut into parts of about
    ``part_bytes``.  An export without rows is just the header.
    """
    stats = user_agent_stats(events)
    numbered = ordered_index(stats, [F.asc("EVENT_ID"), F.asc("CLIENT_USERAGENT")], "seq")
    line = F.concat_ws(";", _quoted("EVENT_ID"), _quoted("CLIENT_USERAGENT"), "count")
    size = numbered.agg(F.sum(F.octet_length("EVENT_ID") + F.octet_length("CLIENT_USERAGENT") + 12)).first()[0]
    parts = -(-(size or 1) // part_bytes)
    ordered = numbered.repartitionByRange(parts, "seq").sortWithinPartitions("seq")
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0  # of its part
    lines = ordered.select(F.when(first, F.concat(F.lit(f"{_HEADER}\r\n"), line)).otherwise(line))
    if size is None:
        lines = events.sparkSession.range(1).select(F.lit(_HEADER))
    lines.write.mode("overwrite").option("lineSep", "\r\n").text(path)
    return numbered


def read_user_agent_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back, with its texts exactly as they were written.

    Each part is read as a whole, for its fields may hold line breaks of any kind.
    """
    rows = (spark.read.text(path, wholetext=True)
            .select(F.explode(F.regexp_extract_all("value", F.lit(_ROW), F.lit(0))).alias("row"))
            .where(F.col("row") != f"{_HEADER}\r\n"))
    fields = [F.regexp_extract("row", _ROW, i) for i in (1, 2, 3)]
    texts = [F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
             .otherwise(f).alias(name) for f, name in zip(fields, COLUMNS[:2])]
    return rows.select(*texts, fields[2].cast("bigint").alias("count"))
