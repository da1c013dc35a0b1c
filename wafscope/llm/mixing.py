"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
the rate that brings its source to its target share.  The number follows from
a hash of the document, so every run, and every machine, repeats it alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope.llm.shared import stored

TEMPERATURE = 0.7    # shares in proportion to size ** TEMPERATURE, if no weights are given
_PART = 8.0          # greater means are drawn as a sum of draws with a mean of at most this
_TERMS = 60          # counts above it have a probability below 2**-53 at that mean


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53)


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ..."""
    start = F.exp(-mean)
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(start.alias("term"), F.array(start).alias("sums")),
        lambda a, k: F.struct((a["term"] * mean / k).alias("term"), F.array_append(
            a["sums"], F.element_at(a["sums"], -1) + a["term"] * mean / k).alias("sums")))
    return steps["sums"]


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     source: str = "source", text: str = "text",
                     temperature: float = TEMPERATURE, total: int | None = None) -> DataFrame:
    """``(source, size, rate)``: the mean repetitions that bring each source to its weight.

    Sizes are UTF-8 bytes plus one per document, and ``total`` (that of
    the input, if not given) is the expected size of the mixture.  With
    ``weights``, sources that it doesn't name get the rate 0; a null source is
    one source, never named.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("size"))
    if weights is None:
        weight = F.col("size") ** temperature
    elif not weights:
        weight = F.lit(0.0)
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(table, F.coalesce(F.col("source"), F.lit(""))), F.lit(0.0))
        weight = F.when(F.col("source").isNotNull(), weight).otherwise(0.0)
    sums = sizes.agg(F.sum(weight).alias("weight"), F.sum("size").alias("size")).first()
    scale = (total or sums["size"] or 0) / (sums["weight"] or 1.0)
    # Once the table is written its size is known, and Spark sends it to the documents if it is small.
    return stored(sizes.select("source", "size", (weight * scale / F.col("size")).alias("rate")), "rates")


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, doc_id: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """Repeat every document as often as its source's rate asks, in random order.

    Adds ``copy`` (from 0), replacing a column of that name.  The order is a
    random permutation of all copies: a hash deals them out to the partitions
    and orders them there.  Rows alike in id and text are repeated alike.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / _PART)).cast("int")
    tables = rates.select(F.col("source").alias("__source"), parts.alias("__parts"),
                          _distribution(F.col("rate") / parts).alias("__sums"))
    identity = [F.lit(seed), F.col(doc_id), F.col(text)]
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("__parts")), F.lit(0),
        lambda n, j: n + F.size(F.filter("__sums", lambda below: below <= _uniform(j, F.col("__key")))))
    kept = [c for c in docs.columns if c.lower() != "copy"]
    repeated = (docs.withColumn("__key", F.xxhash64(*identity))
                .join(tables, F.col(source).eqNullSafe(F.col("__source")))
                .withColumn("__n", drawn).where("__n > 0")
                .select(*kept, "__key", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)).alias("copy")))
    place = F.xxhash64(F.lit("place"), "__key", "copy")
    return (repeated.withColumn("__place", place).repartition(F.col("__place"))
            .sortWithinPartitions(F.xxhash64(F.lit("order"), "__place")).select(*kept, "copy"))
