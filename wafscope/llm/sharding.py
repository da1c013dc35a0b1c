"""Shuffled shards by a two-pass external shuffle.

The first pass scatters the records by seeded hashes into buckets that fit in
memory.  The second shuffles each bucket with a Fisher-Yates permutation and
writes it, so the whole order is random though no machine holds a whole shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafscope.llm.shared import settled

BUCKET_BYTES = 64 << 20


def shard_of(key: str, n_shards: int, seed: int = 0) -> Column:
    """The shard of a key; with one more shard, keys move only into the new one.

    Going from j to j + 1 shards, a key moves to the new one with probability
    1 / (j + 1); the last such move decides.
    """
    moves = F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)),
                     lambda j: F.pmod(F.xxhash64(F.lit(seed), F.col(key), j), j + 1) == 0)
    return F.array_max(moves)


def write_shards(docs: DataFrame, path: str, n_shards: int = 16, seed: int = 0,
                 doc_id: str = "doc_id", text: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all records to ``path`` in ``shard=<n>`` folders and return them as read back.

    Adds ``shard`` and ``slot``, the record's place in the shuffled shard
    (from 0, without gaps), replacing columns of those names.  ``path`` must not
    exist.  Records of one id share a shard, null ids included.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(total / (n_shards * bucket_bytes)))
    placed = docs.select(
        *columns, shard_of(doc_id, n_shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), doc_id, text), F.lit(buckets)).alias("__bucket"))
    bucket = ["shard", "__bucket"]
    sizes = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"))
    end = F.sum("n").over(Window.partitionBy("shard").orderBy("__bucket"))
    # A bucket's slots in random order; written down, for the order must not change when a task is run again.
    orders = settled(sizes.withColumn("end", end).select(
        *bucket, F.shuffle(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1), seed).alias("__slots")))
    number = F.row_number().over(Window.partitionBy(*bucket).orderBy(doc_id, F.xxhash64(text)))
    (placed.withColumn("__number", number).join(orders, bucket)
     .select(*columns, F.element_at("__slots", F.col("__number")).alias("slot"), "shard")
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(
        placed.select(*columns, F.lit(0).cast("long").alias("slot"), "shard").schema).parquet(path)
