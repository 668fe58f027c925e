"""Structured Streaming job: the risk of a late arrival for each flight that takes off.

The model is trained on past flights and stored beforehand
(:func:`aeroflux.operators.ml.train_arrival_risk`); the stream scores with the
stored copy, so a restarted job gives the same scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.operators import messages as msg
from aeroflux.operators.ml import score_arrival_risk
from aeroflux.streaming.delay_job import dedup_stream, message_stream


def arrival_risks(messages: DataFrame, model_path: str) -> DataFrame:
    """MESSAGE_ID, flight, EVENT_TIME and PROB of every wheels-off message, each id once."""
    parsed = msg.parse_event_messages(dedup_stream(messages), ["FL_DATE", "CARRIER", "FL_NUM", "TAXI_OUT"])
    took_off = parsed.where("EVENT_TYPE = 'wheelsoff'").withColumns({
        "FL_DATE": F.try_to_date("FL_DATE", "yyyy-MM-dd"), "TAXI_OUT": msg.decimal_text(F.col("TAXI_OUT"))})
    return score_arrival_risk(took_off, model_path).select(
        "MESSAGE_ID", "FL_DATE", "CARRIER", "FL_NUM", "ORIGIN", "DEST", "EVENT_TIME", "PROB")


def run_arrival_risk_job(spark: SparkSession, source: str, model_path: str, table_path: str, checkpoint: str) -> None:
    """Score all messages now in ``source`` and append the scores to a table, created if absent.

    A run with the same ``checkpoint`` goes on where the last one stopped.
    """
    (arrival_risks(message_stream(spark, source, topics=None), model_path)
     .writeStream.format("parquet").outputMode("append").option("path", table_path)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
