"""Car trips, reported as soon as a car has been out of sight for a while."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.runtime import ship_with_tasks
from quarry.sources.passages import RAW_COLUMNS, typed_passages
from quarry.streaming.jobs import PASSAGES_SCHEMA
from quarry.streaming.sinks import BatchFolders, file_stream, read_batches, start

ship_with_tasks(__name__)

LATENESS = 1  # seconds by which event time runs behind, so that rows of the latest second are never late
TRIP = "car string, start long, last long, passages long, monitors long, first_monitor string, last_monitor string"
STATE = "start long, last long, passages long, monitors array<string>, first_monitor string, last_monitor string, latest array<long>"


def _closed(car: str, trip: tuple) -> tuple:
    begin, last, passages, monitors, first_monitor, last_monitor, _ = trip
    return car, begin, last, passages, len(monitors), first_monitor, last_monitor


def _extended(trip: tuple | None, at: int, monitor: str, row: int) -> tuple:
    """The trip with one more passage. A row repeated exactly has the time of its first copy,
    so only the rows of the latest second are remembered."""
    if trip is None:
        return at, at, 1, [monitor], monitor, monitor, [row]
    begin, last, passages, monitors, first_monitor, last_monitor, latest = trip
    if at == last and row in latest:
        return trip
    return (begin, at, passages + 1, monitors if monitor in monitors else [*monitors, monitor],
            min(first_monitor, monitor) if at == begin else first_monitor,
            max(last_monitor, monitor) if at == last else monitor,
            [*latest, row] if at == last else [row])


def follow_cars(passages: DataFrame, gap_s: int = 30 * 60) -> DataFrame:
    """A stream of closed trips from a stream of typed passages in order of time.

    Each car has its open trip as state and a timer at its end. A trip closes, and leaves the
    state, when its car is seen again after more than ``gap_s`` or any car is that much later.
    """
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        car, done = key[0], []
        trip = state.get if state.exists else None
        if state.hasTimedOut:
            state.remove()
            done.append(_closed(car, trip))
        else:
            rows = pd.concat(frames).sort_values(["at", "monitor_id"])
            for at, monitor, row in zip(rows["at"].tolist(), rows["monitor_id"], rows["row"].tolist(), strict=True):
                if trip is not None and at - trip[1] > gap_s:
                    done.append(_closed(car, trip))
                    trip = None
                trip = _extended(trip, at, monitor, row)
            state.update(trip)
            state.setTimeoutTimestamp((trip[1] + gap_s - LATENESS) * 1000)
        yield pd.DataFrame(done, columns=[c.split()[0] for c in TRIP.split(", ")])

    timed = passages.withWatermark("action_time", f"{LATENESS} seconds").select(
        "car", "action_time", F.unix_seconds("action_time").alias("at"), "monitor_id", "row")
    return timed.groupBy("car").applyInPandasWithState(follow, TRIP, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def car_trips(spark: SparkSession, source: str, out: str, glob: str | None = None, max_files: int | None = None,
              trigger: str | None = None) -> DataFrame:
    """Each car's trips, once each: passages with at most 30 minutes from one to the next.

    Files must land in order of time. Repeated rows count once; rejected rows are left out. A
    trip that could still go on is not reported yet. Calling the job again with the same ``out``
    goes on where it stopped.
    """
    typed = typed_passages(file_stream(spark, source, PASSAGES_SCHEMA, glob, max_files)).where(F.col("reason").isNull())
    trips = follow_cars(typed.withColumn("row", F.xxhash64(*[f"_{c}" for c in RAW_COLUMNS])))
    start(trips.writeStream.outputMode("append").foreachBatch(BatchFolders(f"{out}/trips"))
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return read_batches(spark, f"{out}/trips", trips.schema).select(
        "car", F.timestamp_seconds("start").alias("start_time"), F.timestamp_seconds("last").alias("end_time"),
        "passages", "monitors", "first_monitor", "last_monitor")
