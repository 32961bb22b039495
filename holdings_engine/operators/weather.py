"""Weather at headquarters places from the answers that a weather service gave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.functions.services import answer, at
from holdings_engine.operators.asof import latest_before


def observations(replies: DataFrame) -> DataFrame:
    """The valid answers, flattened; units are degrees Fahrenheit and miles per hour.

    An answer is valid if it tells the time of measurement; one without a temperature still tells the sky.
    """
    parsed = replies.withColumn("answer", answer(F.col("http_status"), F.col("body")))
    found = {
        "measured_at": F.timestamp_seconds(at(F.col("answer"), "$.dt", "bigint")),
        "condition": at(F.col("answer"), "$.weather[0].main"),
        "temperature": at(F.col("answer"), "$.main.temp", "double"),
        "humidity": at(F.col("answer"), "$.main.humidity", "double"),
        "wind_speed": at(F.col("answer"), "$.wind.speed", "double"),
    }
    rows = parsed.select("lat", "lon", "received_at", "reply_id", *[c.alias(name) for name, c in found.items()])
    return rows.where(F.col("measured_at").isNotNull())


def weather_at(places: DataFrame, replies: DataFrame, time: str) -> DataFrame:
    """Each place (``City, State, Country, lat, lon``) with the newest valid answer that had arrived at its ``time``.

    Failed answers are passed over, so an older valid one counts instead.  A place that was never answered by
    then keeps nulls.
    """
    joined = latest_before(places, observations(replies), ["lat", "lon"], time, "received_at", "reply_id")
    facts = ("condition", "temperature", "humidity", "wind_speed", "measured_at", "received_at")
    return joined.select(*KEYS, "lat", "lon", time, *[F.col(f"fact.{c}") for c in facts])
