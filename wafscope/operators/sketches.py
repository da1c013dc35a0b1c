"""Approximate frequent items in bounded memory.

* :func:`approx_top_k` ranks the k most frequent keys with mergeable
  Misra-Gries summaries, described below; unlike Spark's frequent-items
  sketch, which reports only the items it is sure of, it always names
  min(k, distinct keys) keys.
* :func:`heavy_hitters` finds every key above a frequency threshold with
  Spark's own mergeable frequent-items sketch, entirely in the JVM.

For the summaries, each task folds its rows, one Arrow batch at a time, into
at most ``capacity`` counters: the batch's exact counts are added, and
whenever the summary grows past ``capacity`` the (capacity + 1)-th largest
counter is subtracted from all counters (floored at 0) and only the
``capacity`` largest are kept (Agarwal et al., "Mergeable Summaries", 2012).
A dropped key lost at most that subtracted amount, as in the classic
algorithm; keeping zero-valued counters means even evenly spread keys leave a
full summary.  A task's counters underestimate the true counts by at most
``rows / (capacity + 1)``.  The summaries -- at most ``capacity`` rows per
task, however many distinct keys exist -- are summed per key by an ordinary
Spark aggregate, so every estimate is within ``N / (capacity + 1)`` below the
true count, ``N`` being the row count.  Only the key columns cross into
Python, as Arrow batches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EST = "est_events"


def capacity_for(error: float) -> int:
    """Counters per task so that estimates are within ``error * N``."""
    if not 0 < error < 1:
        raise ValueError("error must lie strictly between 0 and 1")
    return math.ceil(1.0 / error)


def _summary_schema(df: DataFrame, keys: list[str]) -> T.StructType:
    fields = [T.StructField(k, df.schema[k].dataType, True) for k in keys]
    return T.StructType(fields + [T.StructField("_count", T.LongType(), False)])


def _misra_gries(keys: list[str], capacity: int):
    """Per-task summariser for ``mapInPandas``."""

    def summarise(batches):
        summary = None
        for batch in batches:
            if batch.empty:
                continue
            counts = batch.groupby(keys, dropna=False, sort=False).size()
            summary = counts if summary is None else summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = (summary - cut).clip(lower=0).nlargest(capacity)
        if summary is not None and len(summary):
            out = summary.rename("_count").reset_index()
            out["_count"] = out["_count"].astype("int64")
            yield out[keys + ["_count"]]

    return summarise


def approx_top_k(df: DataFrame, keys: list[str], k: int = 10, error: float = 0.0005) -> DataFrame:
    """The k keys with the largest estimated counts, with ``rank`` 1..k.

    Any key whose true count beats the k-th largest true count by more than
    ``2 * error * N`` is returned; estimates are within ``error * N``.
    """
    summaries = df.select(*keys).mapInPandas(_misra_gries(keys, capacity_for(error)), _summary_schema(df, keys))
    estimates = summaries.groupBy(*keys).agg(F.sum("_count").alias(_EST))
    order = [F.desc(_EST)] + [F.asc(key) for key in keys]
    top = estimates.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *keys, _EST)


# Largest tracking size Spark's frequent-items aggregate accepts.
_MAX_TRACKED = 1_000_000
_MERGE_GROUPS = 256   # groups in which the sketches of all tasks are merged first


def items_tracked(error: float, at_least: int = 1) -> int:
    """Items a frequent-items sketch tracks so its error stays within ``error * N``.

    The sketch's a-priori error is 3.5 / tracked of the row count; the size is
    rounded up to a power of two.
    """
    needed = max(math.ceil(3.5 / error), at_least)
    tracked = 1 << (needed - 1).bit_length()
    if tracked > _MAX_TRACKED:
        raise ValueError(f"error {error} needs more than {_MAX_TRACKED} tracked items")
    return tracked


def encode_keys(keys: list[str]) -> Column:
    """One text holding several key columns, each as ``<length>:<text>`` (no ambiguity)."""
    parts = []
    for key in keys:
        text = F.coalesce(F.col(key).cast("string"), F.lit(""))
        parts += [F.length(text).cast("string"), F.lit(":"), text]
    return F.concat(*parts)


def decode_keys(encoded: Column, keys: list[str]) -> list[Column]:
    """The key columns back from :func:`encode_keys`."""
    out = []
    position = F.lit(1)
    for key in keys:
        rest = encoded.substr(position, F.length(encoded))
        prefix = F.substring_index(rest, ":", 1)
        size = prefix.cast("int")
        start = position + F.length(prefix) + 1
        out.append(encoded.substr(start, size).alias(key))
        position = start + size
    return out


def heavy_hitters(df: DataFrame, keys: list[str], support: float = 0.01,
                  error: float = 0.0005) -> DataFrame:
    """Keys holding at least ``support * N`` rows, with estimated counts.

    All in the JVM, with Spark's mergeable frequent-items sketch, sized so
    every estimate is within ``error * N``.  Each task makes one sketch; they
    are merged in groups first, so no task receives those of all others.  Returns every key with a true count of at least
    ``support * N`` and none with fewer than ``(support - 2 * error) * N``.
    """
    if not 0 < 2 * error < support:
        raise ValueError("need 0 < 2 * error < support")
    wanted = math.ceil(1.0 / (support - 2 * error)) + 1
    tracked = items_tracked(error, wanted)
    found = (df.select(encode_keys(keys).alias("_item"), F.spark_partition_id().alias("_task")).groupBy("_task")
             .agg(F.call_function("approx_top_k_accumulate", "_item", F.lit(tracked)).alias("_sketch"),
                  F.count(F.lit(1)).alias("_rows")))
    merged = [F.call_function("approx_top_k_combine", "_sketch", F.lit(tracked)).alias("_sketch"),
              F.sum("_rows").alias("_rows")]
    found = found.groupBy((F.col("_task") % _MERGE_GROUPS).alias("_group")).agg(*merged).groupBy().agg(*merged)
    top = F.call_function("approx_top_k_estimate", "_sketch", F.lit(wanted))
    items = found.where("_rows > 0").select(F.explode(top).alias("_e"), "_rows")
    threshold = (support - error) * F.col("_rows")
    return (items.where(F.col("_e.count") >= threshold)
            .select(*decode_keys(F.col("_e.item"), keys),
                    F.col("_e.count").cast("bigint").alias(_EST)))
