"""Merging successive export batches into stored tables.

* :func:`upsert_events` -- typed events keyed on ``line_no``: an unseen key is
  inserted, a seen one replaced by the incoming row.  The merged table is
  written as a whole, next to the one before it, but only stored rows in the
  batch's range of keys are compared with it.  Applying a batch again leaves the
  same content.
* :func:`store_batch` -- totals of a batch, in a folder named after it.  A batch
  costs what it holds, and a batch that is already there adds nothing.  Readers
  add up the totals of all batches.

A stop at any point leaves what was complete before (see
:mod:`wafscope.plans.runs`), and the next run goes on from there.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.plans import runs


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current content of a table kept by :func:`upsert_events`."""
    return spark.read.parquet(runs.latest_run(spark, root))


def upsert_events(spark: SparkSession, root: str, batch: DataFrame, key: str = "line_no") -> None:
    """Merge a typed event batch into the table at ``root``."""
    merged = _merged(read_table(spark, root) if runs.complete_runs(spark, root) else None, batch, key)
    merged.write.parquet(runs.new_run(spark, root))


def _merged(stored: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows that the batch doesn't replace, and one row per key of the batch.

    Whole rows are shuffled only where keys repeat in the batch or stored ones lie in its range.
    """
    keys = batch.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    first, last, most = keys.agg(F.min(key), F.max(key), F.max("rows")).first()
    rows = batch.dropDuplicates([key]) if (most or 0) > 1 else batch
    if stored is None:
        return rows
    if first is None:   # the batch has no key that could be stored
        return stored.unionByName(rows)
    kept = stored.where(F.col(key).between(F.lit(first), F.lit(last))).join(rows.select(key), key, "left_anti")
    others = stored.where((F.col(key) < F.lit(first)) | (F.col(key) > F.lit(last)) | F.col(key).isNull())
    return others.unionByName(kept).unionByName(rows)


def _name(batch_id: str) -> str:
    """A folder name for any text: its plain characters to read, and all of it in hexadecimal."""
    return re.sub(r"[^A-Za-z0-9.]+", "_", batch_id)[:40] + "-" + batch_id.encode().hex()


def _batches(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every stored batch; of one that was written twice at once, the first."""
    found: dict[str, str] = {}
    for folder in runs.complete_runs(spark, f"{root}/batch-*"):
        found.setdefault(bytes.fromhex(folder.rsplit("/", 2)[1].rsplit("-", 1)[1]).decode(), folder)
    return found


def merged_batches(spark: SparkSession, root: str) -> list[str]:
    """Ids of the batches stored at ``root``."""
    return sorted(_batches(spark, root))


def store_batch(spark: SparkSession, root: str, totals: DataFrame, batch_id: str) -> bool:
    """Store the totals of a batch once; tells whether they are new."""
    folder = f"{root}/batch-{_name(batch_id)}"
    if batch_id in _batches(spark, root):
        return False
    totals.write.parquet(runs.new_run(spark, folder))
    return True


def read_batch(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """The totals of one stored batch."""
    return spark.read.parquet(_batches(spark, root)[batch_id])


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The totals of all stored batches, a key's totals of each batch in a row of their own."""
    folders = list(_batches(spark, root).values())
    if not folders:
        raise FileNotFoundError(f"no complete output in {root}")
    return spark.read.parquet(*folders)


def read_batch_counts(spark: SparkSession, root: str, keys: list[str], count: str = "count") -> DataFrame:
    """Counts per key, added up over all stored batches."""
    return read_batches(spark, root).groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))
