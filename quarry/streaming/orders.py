"""The table of current orders, kept from a stream of change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.json_text import is_json_object
from quarry.operators.orders import ORDER_COLUMNS, latest_messages
from quarry.streaming.sinks import BatchFolders, file_stream, latest_rows, read_batches, start

MESSAGES = (StructType().add("queue", "string").add("position", "long").add("sent_at", "timestamp")
            .add("order_id", "string").add("body", "string"))


def follow_orders(spark: SparkSession, source: str, out: str, glob: str | None = None, trigger: str | None = None) -> DataFrame:
    """Orders that exist after all messages so far; messages that aren't good go to a quarantine.

    The state is each order's latest message, which removed orders keep too: an older message
    that arrives late then can't bring them back. Calling the job again with the same ``out`` goes on.
    """
    messages = file_stream(spark, source, MESSAGES, glob)
    bad = messages.where(F.col("body").isNotNull() & ~is_json_object(F.col("body")))
    start(bad.writeStream.foreachBatch(BatchFolders(f"{out}/quarantine"))
          .option("checkpointLocation", f"{out}/checkpoint_quarantine"), trigger)
    latest = latest_messages(messages)
    start(latest.writeStream.outputMode("update").foreachBatch(BatchFolders(f"{out}/orders"))
          .option("checkpointLocation", f"{out}/checkpoint_orders"), trigger)
    rows = latest_rows(read_batches(spark, f"{out}/orders", latest.schema), ["order_id"])
    return rows.where("body is not null").select(*ORDER_COLUMNS)
