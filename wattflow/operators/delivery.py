"""How much of what was sent arrived, and how good estimates were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import valid_uuid
from wattflow.functions.messages import parse_messages
from wattflow.session import use_utc
from wattflow.sources.stores import read_live, read_topic_table, read_warehouse


def delivery_audit(topic: DataFrame, live: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per day: readings sent, how many are in the keyed table and in the warehouse, and the first that isn't stored.

    The three tables are laid under each other and aggregated by id once, instead
    of being joined.  A reading belongs to the day of its earliest record.
    """
    sent = parse_messages(topic, keep=("timestamp",), fields=["id"]).where(valid_uuid("id"))

    def rows(df, sent_at, stored, loaded):
        return df.select(F.lower("id").alias("id"), sent_at.alias("sent_at"), F.lit(stored).alias("stored"), F.lit(loaded).alias("loaded"))

    never = F.lit(None).cast("timestamp")
    every = (rows(sent, F.col("timestamp"), False, False)
             .unionByName(rows(live.where("id IS NOT NULL"), never, True, False))
             .unionByName(rows(warehouse.where("id IS NOT NULL"), never, False, True)))
    readings = every.groupBy("id").agg(F.min("sent_at").alias("sent_at"), F.max("stored").alias("stored"), F.max("loaded").alias("loaded"))
    return readings.where("sent_at IS NOT NULL").groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count("*").alias("readings"), F.count_if("stored").alias("stored"), F.count_if("loaded").alias("loaded"),
        F.min(F.when(~F.col("stored"), F.col("sent_at"))).alias("first_unstored"))


def estimate_accuracy(topic: DataFrame) -> DataFrame:
    """Per zone and estimation method: how far estimates lay from the hour's last measured consumption.

    Equal estimates of an hour are counted first, so what meets the hour's one
    measured value is a short list of distinct estimates, not all records.
    """
    m = parse_messages(topic, keep=("timestamp", *S.TOPIC_POSITION),
                       fields=["zone", "datetime", "isEstimated", "estimationMethod", "powerConsumptionTotal"])
    kept = m.where("zone IS NOT NULL AND datetime IS NOT NULL AND isEstimated IS NOT NULL AND powerConsumptionTotal IS NOT NULL")
    hour = ["zone", "datetime"]
    measured = kept.where("NOT isEstimated").groupBy(*hour).agg(
        F.max_by("powerConsumptionTotal", F.struct("timestamp", *S.TOPIC_POSITION)).cast("bigint").alias("measured"))
    estimated = kept.where("isEstimated").groupBy(*hour, F.col("estimationMethod").alias("estimation_method"), "powerConsumptionTotal").agg(
        F.count("*").alias("n"))
    error = F.col("powerConsumptionTotal") - F.col("measured")
    sums = estimated.join(measured, hour).groupBy("zone", "estimation_method").agg(
        F.sum("n").alias("estimates"), F.sum(error * F.col("n")).alias("error"), F.sum(F.abs(error) * F.col("n")).alias("size"))
    return sums.select("zone", "estimation_method", "estimates", (F.col("error") / F.col("estimates")).alias("mean_error_mw"),
                       (F.col("size") / F.col("estimates")).alias("mean_absolute_error_mw"))


def delivery_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: readings sent to the topic, and how many reached the keyed table and the warehouse."""
    use_utc(spark)
    return delivery_audit(read_topic_table(spark, tables_dir), read_live(spark, tables_dir), read_warehouse(spark, tables_dir))


def estimate_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and estimation method: mean error of estimated consumption against the measured value."""
    use_utc(spark)
    return estimate_accuracy(read_topic_table(spark, tables_dir))
