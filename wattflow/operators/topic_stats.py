"""Operators over the raw topic: partition health, delays, repeats, estimates and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.checks import fetch_time, is_uuid, upstream_time, valid_uuid
from wattflow.functions.messages import parse_messages
from wattflow.session import use_utc
from wattflow.sources.stores import read_topic_table

TOPIC_COLS = ["topic", "partition", "offset", "timestamp", "value", "key"]


def topic_partition_summary(topic: DataFrame) -> DataFrame:
    """Per topic partition: records, offset and time range, NULL values and keyed records."""
    return topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.col("key")).alias("keyed_records"))


def _fetch_lag(topic: DataFrame, extra_fields=()) -> DataFrame:
    """Records with a zone and a valid fetch time, with their arrival delay in seconds."""
    m = parse_messages(topic, keep=("timestamp",), fields=["zone", "GetDataDateTime", *extra_fields])
    t = fetch_time(F.col("GetDataDateTime"))
    kept = m.select("*", t.alias("fetch_time")).where(F.col("zone").isNotNull() & F.col("fetch_time").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("fetch_time")) / F.lit(1_000_000.0)
    return kept.withColumn("lag", lag)


def ingestion_lag(topic: DataFrame, late_seconds: float = 300.0) -> DataFrame:
    """Per zone and fetch day: messages, mean and max delay to the topic, and late arrivals."""
    x = _fetch_lag(topic)
    return x.groupBy("zone", F.to_date("fetch_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"), F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_messages"))


def lag_percentiles_approx(topic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: approximate 50th, 95th and 99th percentile of arrival delay (rank error n/accuracy)."""
    x = _fetch_lag(topic)
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    agg = x.groupBy("zone").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return agg.select("zone", "messages", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def upstream_latency(topic: DataFrame) -> DataFrame:
    """Per zone: how old upstream data was at fetch time (fetch stamp minus update stamp)."""
    m = parse_messages(topic, keep=(), fields=["zone", "updatedAt", "GetDataDateTime"])
    ft = fetch_time(F.col("GetDataDateTime"))
    ut = upstream_time(F.col("updatedAt"))
    kept = m.select("zone", ft.alias("ft"), ut.alias("ut")).where(
        F.col("zone").isNotNull() & F.col("ft").isNotNull() & F.col("ut").isNotNull())
    lag = F.floor((F.unix_micros("ft") - F.unix_micros("ut")) / F.lit(1_000_000)).cast("bigint")
    x = kept.select("zone", lag.alias("lag"))
    return x.groupBy("zone").agg(F.count(F.lit(1)).alias("messages"), F.min("lag").alias("min_lag_seconds"),
                                 F.max("lag").alias("max_lag_seconds"), F.avg("lag").alias("avg_lag_seconds"))


def estimated_share(topic: DataFrame) -> DataFrame:
    """Per zone and fetch day: share of messages the upstream marked as estimated."""
    x = _fetch_lag(topic, extra_fields=("isEstimated",)).where(F.col("isEstimated").isNotNull())
    agg = x.groupBy("zone", F.to_date("fetch_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("isEstimated"), 1)).alias("estimated"))
    return agg.withColumn("estimated_share", F.col("estimated") / F.col("messages"))


def distinct_readings_approx(topic: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per zone and fetch day: exact messages and a HyperLogLog++ estimate of distinct ids.

    A relative standard deviation of 2% keeps 4,096 registers per group; 5% is
    then 2.5 standard deviations and 10% five, and small groups are counted
    almost exactly by the sketch's sparse mode.
    """
    m = parse_messages(topic, keep=(), fields=["zone", "GetDataDateTime", "id"])
    kept = m.select("zone", F.lower("id").alias("id"), fetch_time(F.col("GetDataDateTime")).alias("ft")).where(
        F.col("zone").isNotNull() & valid_uuid(F.col("id")) & F.col("ft").isNotNull())
    return kept.groupBy("zone", F.to_date("ft").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("id", rsd).alias("distinct_ids_est"))


def heavy_zones_approx(topic: DataFrame, share: float = 0.05) -> DataFrame:
    """Zones sending at least ``share`` of all records with a zone, with their record counts.

    Counts are exact (a partial aggregation per task, one row per zone shuffled),
    which is within any stated error; the total comes from a scalar subquery.
    """
    zones = parse_messages(topic, keep=(), fields=["zone"]).where(F.col("zone").isNotNull())
    counts = zones.groupBy("zone").agg(F.count(F.lit(1)).alias("records_est"))
    total = counts.agg(F.sum("records_est")).scalar()
    return counts.where(F.col("records_est") >= F.lit(share) * total)


def zone_coverage_calendar(topic: DataFrame) -> DataFrame:
    """Readings per zone for every clock hour of the topic's fetch-time range, 0 when none."""
    x = _fetch_lag(topic).select("zone", F.date_trunc("hour", "fetch_time").alias("hour_start"))
    counts = x.groupBy("zone", "hour_start").agg(F.count(F.lit(1)).alias("readings"))
    first = counts.agg(F.min("hour_start")).scalar()
    last = counts.agg(F.max("hour_start")).scalar()
    hours = counts.select("zone").distinct().select(
        "zone", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.join(counts, ["zone", "hour_start"], "left").select(
        "zone", "hour_start", F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"))


def replayed_messages(topic: DataFrame) -> DataFrame:
    """Reading ids carried by two or more records, with how many distinct value bytes they hold."""
    m = parse_messages(topic, keep=("timestamp", "value"), fields=["id"])
    kept = m.where(F.col("id").isNotNull() & (F.col("id") != ""))
    per_value = kept.groupBy("id", F.sha2("value", 256)).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    per_id = per_value.groupBy("id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_values"),
        F.min("t0").alias("first_timestamp"), F.max("t1").alias("last_timestamp"))
    return per_id.where(F.col("records") >= 2)


def _as_set(m):
    """A map as its sorted entries, so equal key/value sets compare equal."""
    return F.array_sort(F.map_entries(m))


def content_duplicates(topic: DataFrame) -> DataFrame:
    """Upstream readings (same zone, hour and breakdowns) published under two or more ids."""
    maps = ["powerConsumptionBreakdown", "powerProductionBreakdown", "powerImportBreakdown", "powerExportBreakdown"]
    m = parse_messages(topic, keep=(), fields=["zone", "datetime", "id", *maps])
    kept = m.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("zone").isNotNull()
                   & F.col("datetime").isNotNull())
    content = kept.select("zone", "datetime", *[_as_set(F.col(c)).alias(c) for c in maps], "id")
    # One shuffle: collect_set merges map-side, so repeated ids are dropped before it.
    groups = content.groupBy("zone", "datetime", *maps).agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return groups.where(F.size("ids") >= 2).select(
        "zone", "datetime", F.size("ids").cast("bigint").alias("n_ids"), "ids")


def percentage_check(topic: DataFrame) -> DataFrame:
    """Messages whose sent renewable or fossil-free percentage differs from the breakdown's."""
    m = parse_messages(topic, fields=["powerConsumptionBreakdown", "powerConsumptionTotal", "id",
                                      "renewablePercentage", "fossilFreePercentage"])
    cons = F.col("powerConsumptionBreakdown")
    kept = m.where(cons.isNotNull() & (F.col("powerConsumptionTotal") > 0))

    def part(s):
        return F.coalesce(cons[s].cast("bigint"), F.lit(0))

    renewable = part("geothermal") + part("biomass") + part("solar") + part("wind") + part("hydro")
    total = F.col("powerConsumptionTotal").cast("bigint")
    x = kept.select("topic", "partition", "offset", "id",
                    F.col("renewablePercentage").alias("sent_renewable"),
                    F.floor(F.lit(100) * renewable / total).alias("computed_renewable"),
                    F.col("fossilFreePercentage").alias("sent_fossil_free"),
                    F.floor(F.lit(100) * (renewable + part("nuclear")) / total).alias("computed_fossil_free"))
    differs = ((F.col("sent_renewable").isNotNull() & (F.col("sent_renewable") != F.col("computed_renewable")))
               | (F.col("sent_fossil_free").isNotNull() & (F.col("sent_fossil_free") != F.col("computed_fossil_free"))))
    # A share too large for the column is NULL; its row still counts as different.
    return x.where(differs).withColumns({c: F.col(c).try_cast("int") for c in ("computed_renewable", "computed_fossil_free")})


def keyed_rejects(topic: DataFrame) -> DataFrame:
    """Records the keyed table cannot store: id missing or not a UUID (unparsable values included)."""
    m = parse_messages(topic, keep=("topic", "partition", "offset", "timestamp", "value"), fields=["id"])
    return m.where(~F.coalesce(is_uuid(F.col("id")), F.lit(False))).select(
        "topic", "partition", "offset", "timestamp", "id", "value")


def _job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(read_topic_table(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


topic_partition_summary_job = _job(topic_partition_summary)
ingestion_lag_job = _job(ingestion_lag)
lag_percentiles_approx_job = _job(lag_percentiles_approx)
upstream_latency_job = _job(upstream_latency)
estimated_share_job = _job(estimated_share)
distinct_readings_approx_job = _job(distinct_readings_approx)
heavy_zones_approx_job = _job(heavy_zones_approx)
zone_coverage_calendar_job = _job(zone_coverage_calendar)
replayed_messages_job = _job(replayed_messages)
content_duplicates_job = _job(content_duplicates)
percentage_check_job = _job(percentage_check)
keyed_rejects_job = _job(keyed_rejects)


# SQL oracle over the topic as a view, for tests.
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(key) AS keyed_records
FROM power_topic GROUP BY 1, 2
"""
