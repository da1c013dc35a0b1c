"""Structured Streaming over event exports landing in a folder.

New export files (Parquet, the raw event columns) dropped into a landing
folder are picked up as micro-batches.  Two kinds of streaming job build on it:

* :func:`start_ingest` appends typed rows to a Parquet table through Spark's
  file sink, whose commit log makes every micro-batch land exactly once, also
  across a stop and restart from the same checkpoint.
* :func:`start_running_aggregate` stores the totals per key of every micro-batch
  in a folder named after it, so a micro-batch replayed after a restart is not
  applied twice.  The report sections are then computed from the totals of all
  micro-batches with the batch operators.  No state is kept between them.

No watermark is used: late rows must still count, and the report's time bins
depend on the whole data, so no total can be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wafscope.operators.events import typed_events
from wafscope.plans import merge, runs

RAW_EVENT_SCHEMA = ("line_no bigint, ts string, attack_type string, severity string, "
                    "client_ip string, country string, browser string, user_agent string")


def event_stream(spark: SparkSession, landing: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw event rows of Parquet export files arriving in ``landing``."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def with_trigger(writer, available_now: bool, interval: str | None):
    """Run a stream over what has arrived, every ``interval``, or without a pause."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_ingest(events: DataFrame, target: str, checkpoint: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append typed events (ts parsed, blanks as '') to the Parquet table ``target``."""
    writer = (typed_events(events).writeStream
              .format("parquet")
              .outputMode("append")
              .option("path", target)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, interval).start()


def _store_totals(root: str, keys: list[Column | str], aggs: list[Column], checkpoint: str):
    """``foreachBatch`` function: store the totals of a micro-batch, once per batch id.

    Batch ids count from 0 for each checkpoint, so the stream's own id is
    stored with them; another stream writing to the same place is an error.
    """

    def apply(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        stream = runs.read_json(spark, f"{checkpoint}/metadata")["id"]
        if any(not b.startswith(f"{stream} ") for b in merge.merged_batches(spark, root)):
            raise ValueError(f"{root} holds the totals of another stream (new checkpoint {checkpoint}?)")
        merge.store_batch(spark, root, events.groupBy(*keys).agg(*aggs), f"{stream} {batch_id}")

    return apply


def start_running_aggregate(events: DataFrame, keys: list[Column | str], aggs: list[Column],
                            root: str, checkpoint: str, available_now: bool = False,
                            interval: str | None = None) -> StreamingQuery:
    """Store ``aggs`` per ``keys`` for every micro-batch of the stream below ``root``."""
    writer = (events.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_store_totals(root, keys, aggs, checkpoint)))
    return with_trigger(writer, available_now, interval).start()


def read_running(spark: SparkSession, root: str) -> DataFrame:
    """The stored totals: for each key a row per micro-batch that has it, to be added up."""
    return merge.read_batches(spark, root)
