"""Comparing a Spark result with a DuckDB result as multisets of plain rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("waf_events", "waf_events_past", "webapp_meta", "protectors", "protector_rules")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
            return ("instant", delta.days * 86_400_000_000 + delta.seconds * 1_000_000
                    + delta.microseconds)
        return ("wall", value.isoformat(sep=" "))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if hasattr(value, "asDict"):
        return _plain(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def _spark_plain_columns(df: DataFrame):
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.struct(F.lit("instant"), F.unix_micros(c)).alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.struct(F.lit("wall"), c.cast("string")).alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.struct(F.lit("date"), c.cast("string")).alias(field.name))
        else:
            cols.append(c)
    return cols


def spark_rows(df: DataFrame) -> list[tuple]:
    rows = df.select(*_spark_plain_columns(df)).collect()
    out = []
    for row in rows:
        values = []
        for v in row:
            if hasattr(v, "asDict") and len(v) == 2 and v[0] in ("instant", "wall", "date"):
                if v[1] is None:
                    values.append(None)
                elif v[0] == "wall":
                    values.append(_plain(dt.datetime.fromisoformat(v[1])))
                else:
                    values.append((v[0], v[1]))
            else:
                values.append(_plain(v))
        out.append(tuple(values))
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    return names, [tuple(_plain(v) for v in row) for row in rel.fetchall()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    names, expected = duck_rows(con, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    key = repr
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted, exp_sorted = sorted(got, key=key), sorted(expected, key=key)
    for g, e in zip(got_sorted, exp_sorted):
        assert g == e, (g, e)
    return len(got)
