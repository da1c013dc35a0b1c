"""Live alerts for clients that go from probing to a severe attack.

Every micro-batch stores its probes and severe attacks, then looks for
escalations around the time of its own rows, late ones included, among all that
is stored.  Both are written to a folder named after the micro-batch, so one
that is replayed after a restart adds nothing, and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wafscope.operators import clients
from wafscope.plans import merge, runs
from wafscope.streaming.events import with_trigger


def _around(new: DataFrame, steps: DataFrame, within_us: int) -> DataFrame:
    """The ``steps`` that may be in one escalation with ``new`` ones: of the same address, in their slot of time or the next.

    Looked up by slot, the steps of an address that is always busy are spread over many tasks.
    """
    first, last = new.agg(F.coalesce(F.min("t"), F.lit(0)), F.coalesce(F.max("t"), F.lit(0))).first()
    slot = clients.slot_of("t", within_us)
    slots = new.select("ip", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot")).distinct()
    return (steps.where(F.col("t").between(first - within_us, last + within_us))
            .withColumn("slot", slot).join(slots, ["ip", "slot"], "left_semi").select(*steps.columns))


def _alert_on(root: str, checkpoint: str, within_us: int):
    """``foreachBatch`` function: store the rows of a micro-batch and the alerts that they cause."""

    def apply(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        name = f"{runs.read_json(spark, f'{checkpoint}/metadata')['id']} {batch_id}"
        if name in merge.merged_batches(spark, f"{root}/alerts"):
            return
        merge.store_batch(spark, f"{root}/steps", clients.attack_steps(events), name)
        new = merge.read_batch(spark, f"{root}/steps", name)
        near = _around(new, merge.read_batches(spark, f"{root}/steps"), within_us)
        merge.store_batch(spark, f"{root}/alerts", clients.first_escalations(near, within_us), name)

    return apply


def start_escalation_alerts(events: DataFrame, root: str, checkpoint: str, within_us: int = clients.ESCALATION_US,
                            available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Write alerts below ``root`` while events arrive; :func:`escalation_alerts` reads them at any time."""
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_alert_on(root, checkpoint, within_us)))
    return with_trigger(writer, available_now, interval).start()


def escalation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The earliest escalation of every client, from the alerts given so far."""
    return clients.earliest_alerts(merge.read_batches(spark, f"{root}/alerts"))
