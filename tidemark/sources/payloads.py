"""Price API payloads: JSON bodies holding ``prices`` as [epoch_ms, price] pairs.

Parsing is row-local (``from_json`` + ``posexplode``), so payloads are parsed
in parallel wherever they land; unusable payloads are routed to a rejects
frame with a reason instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import millis_to_timestamp

TICK_ROW_COLUMNS = ["payload_id", "pos", "coin_id", "vs_currency", "ts", "tick_time", "tick_date", "price"]


def _classified(payloads: DataFrame) -> DataFrame:
    body = F.col("body")
    is_object = F.json_object_keys(body).isNotNull()
    prices_text = F.get_json_object(body, "$.prices")
    prices = F.from_json(prices_text, "array<array<double>>")
    has_prices = prices_text.startswith("[") & prices.isNotNull()
    reason = (
        F.when(body.isNull(), "null body")
        .when(F.col("http_status") != 200, "bad status")
        .when(~F.coalesce(is_object, F.lit(False)), "unparseable")
        .when(~F.coalesce(has_prices, F.lit(False)), "no prices")
    )
    return payloads.withColumn("_prices", prices).withColumn("reason", reason)


def parse_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into (tick rows, rejects).

    Tick rows: one per ``[ms, price]`` pair of every usable payload (status
    200, a JSON object with a ``prices`` array), ``pos`` from 0.  Rejects:
    ``payload_id`` and a reason (null body, bad status, unparseable, no prices).
    """
    c = _classified(payloads)
    good = c.where(F.col("reason").isNull())
    rows = good.select("payload_id", "coin_id", "vs_currency", F.posexplode("_prices").alias("pos", "pair"))
    ts = F.get("pair", 0).cast("bigint")
    ticks = rows.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "coin_id",
        "vs_currency",
        ts.alias("ts"),
        millis_to_timestamp(ts).alias("tick_time"),
        F.to_date(millis_to_timestamp(ts)).alias("tick_date"),
        F.get("pair", 1).alias("price"),
    )
    rejects = c.where(F.col("reason").isNotNull()).select("payload_id", "coin_id", "requested_at", "http_status", "reason")
    return ticks, rejects
