"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wafscope.session import checkpoint_root, fresh_work_path


def settled(table: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and continue from there.

    Later steps read the written rows, also after executors are lost.
    """
    context = table.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(table.sparkSession))
    return table.checkpoint()


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet below the shared checkpoint folder and read it from there."""
    path = fresh_work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
