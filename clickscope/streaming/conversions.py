"""Ad clicks that lead to a payment, known while both logs still arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions import times
from . import adclicks, billing

WINDOW_HOURS = 24
PAYMENT_DELAY_DAYS = 5
CLICKS = "click_time timestamp, province string, city string, user_id long, ad_id long"


def _slot_ends(payments: DataFrame) -> DataFrame:
    """The first and the last payment of each payer and slot in a batch."""
    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch.groupby(["payer", "slot"], as_index=False).agg(first=("paid", "min"), last=("paid", "max"))
                 for batch in batches]
        if found:
            yield pd.concat(found).groupby(["payer", "slot"], as_index=False).agg(first=("first", "min"), last=("last", "max"))

    return payments.repartition("payer", "slot").mapInPandas(ends, "payer long, slot long, first long, last long")


def paid_clicks(clicks: DataFrame, actions: DataFrame, hours: int = WINDOW_HOURS,
                delay_hours: int = billing.DELAY_HOURS, payment_delay_days: int = PAYMENT_DELAY_DAYS) -> DataFrame:
    """The clicks that the same user followed with a payment within ``hours``, each once.

    ``clicks`` are records of the billing stream. A payment at the click's own time
    counts, one exactly ``hours`` later doesn't. Clicks stamped over an hour after they
    were published are left out, and so are payments stamped over a day after the end of
    the day they arrived: one wrong clock must not move a stream's watermark ahead.

    Users meet in slots of ``hours``. What can follow a click lies in its own slot or in the
    next. If any payment of its own slot follows it, the slot's last one does; if any of the
    next slot does, that slot's first one does. So each batch joins only these two, and a
    very busy user's clicks are not compared with all of that user's payments.
    """
    slot_seconds = hours * 3600
    clicked = clicks.where(
        (F.col("kind") == billing.BILLABLE)
        & (F.unix_micros("click_time") - F.unix_micros("publish_time") <= 3_600_000_000)
    ).select(*billing.CLICK, "publish_time", F.floor(F.unix_millis("click_time") / (slot_seconds * 1000)).alias("slot")
             ).withWatermark("publish_time", f"{delay_hours} hours")
    seconds = times.epoch_seconds("action_time")
    paid = actions.where(
        F.col("user_id").isNotNull() & (F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull())
        & (seconds < (F.unix_date(times.strict_day("date")) + 2) * F.lit(86_400).cast("long"))
    ).select(F.col("user_id").alias("payer"), seconds.alias("paid"), F.floor(seconds / slot_seconds).alias("slot"))
    meeting = lambda slot, paid: F.struct(slot.alias("pay_slot"), F.timestamp_seconds(paid).alias("paid_at"))
    meets = F.array(meeting(F.col("slot"), "last"), meeting(F.col("slot") - 1, "first"))
    # The first payment stands for the later ones too, so it is only too late once the last one is.
    paid = _slot_ends(paid).select("payer", F.timestamp_seconds("last").alias("last_paid_at"), F.inline(meets)).withWatermark(
        "last_paid_at", f"{payment_delay_days} days")
    # The last two conditions follow from the others. They tell Spark from the watermarks which rows it can forget.
    follows = (
        (F.col("user_id") == F.col("payer")) & (F.col("slot") == F.col("pay_slot"))
        & (F.col("paid_at") >= F.col("click_time"))
        & (F.col("paid_at") < F.col("click_time") + F.expr(f"INTERVAL {hours} HOURS"))
        & (F.col("last_paid_at") >= F.col("publish_time") - F.expr(f"INTERVAL {delay_hours} HOURS"))
        & (F.col("last_paid_at") < F.col("publish_time") + F.expr(f"INTERVAL {2 * hours + 1} HOURS"))
    )
    return clicked.join(paid, follows, "left_semi").select(*billing.CLICK)


def conversion_stream(spark: SparkSession, billed: str, actions: str, target: str, checkpoint: str,
                      continuous: bool = False) -> StreamingQuery:
    """Append each click to ``target`` as soon as a payment follows it.

    ``billed`` is the folder that ``billing_stream`` keeps, so replayed clicks are gone
    already; ``actions`` holds the action log's Parquet files. A click is remembered until
    no payment can follow it any more, by the slower of both logs. Payments that arrive
    later than the payment delay may be missed. The file sink writes each click once,
    across restarts too.
    """
    clicks = adclicks.read_stream(spark, billed, spark.createDataFrame([], billing.RECORDS).schema)
    paid = paid_clicks(clicks, adclicks.read_stream(spark, actions, schemas.ACTIONS))
    writer = paid.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def read_paid_clicks(spark: SparkSession, target: str) -> DataFrame:
    """Every click that a payment followed, once."""
    return spark.read.schema(CLICKS).parquet(target)
