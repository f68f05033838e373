"""Road-camera passages as loaded from tab-separated text (every column a string)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import parse_utc
from quarry.functions.text import is_blank, strip_ws
from quarry.sources.tables import computed_once

RAW_COLUMNS = ["date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]
PASSAGE_COLUMNS = RAW_COLUMNS


def typed_passages(raw: DataFrame) -> DataFrame:
    """Type raw passages and add ``reason`` (null when the row is accepted).

    car is trimmed and upper-cased; speed is the trimmed text when it is only ASCII
    digits; date and action_time must parse (action_time is UTC); a blank area is null.
    """
    speed_text = strip_ws(F.col("speed"))
    typed = computed_once(
        raw.select(*[F.col(c).alias(f"_{c}") for c in RAW_COLUMNS]),
        date=F.try_to_date(F.col("_date"), "yyyy-MM-dd"),
        monitor_id=F.col("_monitor_id"),
        camera_id=F.col("_camera_id"),
        car=F.upper(strip_ws(F.col("_car"))),
        action_time=parse_utc(F.col("_action_time")),
        speed=F.when(strip_ws(F.col("_speed")).rlike(r"^[0-9]+$"), strip_ws(F.col("_speed")).try_cast("int")),
        road_id=F.col("_road_id"),
        area_id=F.when(is_blank(F.col("_area_id")), F.lit(None)).otherwise(F.col("_area_id")),
    )
    del speed_text
    reason = (F.when(is_blank(F.col("car")), F.lit("car"))
              .when(F.col("speed").isNull(), F.lit("speed"))
              .when(F.col("date").isNull(), F.lit("date"))
              .when(F.col("action_time").isNull(), F.lit("action_time")))
    return computed_once(typed, reason=reason)


def load_passages(raw: DataFrame) -> DataFrame:
    """Distinct raw rows, typed; rejected rows are left out."""
    t = typed_passages(raw.distinct())
    return t.where(F.col("reason").isNull()).select(*PASSAGE_COLUMNS)


def rejected_passages(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that fail typing, as given, with the reason."""
    t = typed_passages(raw.distinct())
    return t.where(F.col("reason").isNotNull()).select(*[F.col(f"_{c}").alias(c) for c in RAW_COLUMNS], "reason")
