"""Streaming aggregates: hourly trends, border flows, message counts, latest status, id dedupe.

Each runs in update mode and writes the changed groups of every micro-batch
to its own batch partition; reading resolves each group to its newest value.
State is kept per group (zone-hours, zones, or ids), never per record; state
that grows with the data (one row per id) lives in the RocksDB state store.  No watermark drops late records by default; for the
windowed aggregates ``allowed_lateness`` sets a watermark that lets Spark drop
finished windows from state on long-running streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import fetch_time, valid_uuid
from wattflow.functions.messages import parse_messages
from wattflow.functions.readings import flatten_messages
from wattflow.operators.flows import flow_entries
from wattflow.session import run_dir, use_utc
from wattflow.sources.topic import stream_topic
from wattflow.streaming.runner import (
    latest_per_key, require_matching_checkpoint, restore_state_provider, run_to_end, use_rocksdb_state,
    write_updates,
)


def _flat_stream(topic_stream: DataFrame, keep=()) -> DataFrame:
    return flatten_messages(topic_stream, keep=keep, fill=True, fetch_as="timestamp")


def _lateness(df: DataFrame, col: str, allowed_lateness: str | None) -> DataFrame:
    return df.withWatermark(col, allowed_lateness) if allowed_lateness else df


def zone_trend_updates(topic_stream: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Hourly per-zone count and mean totals of streamed readings."""
    r = _flat_stream(topic_stream).where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    r = _lateness(r, "getdatadatetime", allowed_lateness)
    agg = r.groupBy("zone", F.window("getdatadatetime", "1 hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("consumption_total").alias("consumption_avg"),
        F.avg("production_total").alias("production_avg"))
    return agg.select("zone", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "readings", "consumption_avg", "production_avg")


def border_flow_updates(topic_stream: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Hourly import and export sums per zone and neighbour key."""
    m = parse_messages(topic_stream, keep=(), fields=["zone", "GetDataDateTime", "powerImportBreakdown",
                                                     "powerExportBreakdown"])
    m = m.select("*", fetch_time(F.col("GetDataDateTime")).alias("ft")).where(
        F.col("zone").isNotNull() & F.col("ft").isNotNull())
    m = _lateness(m, "ft", allowed_lateness)
    both = m.select("zone", "ft", F.inline(flow_entries(F.col("powerImportBreakdown"), F.col("powerExportBreakdown"))))
    agg = both.groupBy("zone", "neighbour", F.window("ft", "1 hour")).agg(
        F.coalesce(F.sum(F.col("imp").cast("bigint")), F.lit(0)).alias("import_mw"),
        F.coalesce(F.sum(F.col("exp").cast("bigint")), F.lit(0)).alias("export_mw"))
    return agg.select("zone", "neighbour", F.col("window.start").alias("window_start"), "import_mw", "export_mw")


def message_count_updates(topic_stream: DataFrame) -> DataFrame:
    """Running messages and accepted readings per zone."""
    r = _flat_stream(topic_stream).where(F.col("zone").isNotNull())
    valid = valid_uuid(F.col("id")) & F.col("getdatadatetime").isNotNull()
    return r.groupBy("zone").agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(valid, 1)).alias("valid_readings"))


LATEST_COLUMNS = ["id", "getdatadatetime", "consumption_total", "production_total", "import_total", "export_total"]


def latest_status_updates(topic_stream: DataFrame) -> DataFrame:
    """The newest reading per zone by (fetch time, id); a late older reading never replaces it."""
    r = _flat_stream(topic_stream).where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull()
                                         & valid_uuid(F.col("id"))).withColumn("id", F.lower("id"))
    agg = r.groupBy("zone").agg(F.max_by(F.struct(*LATEST_COLUMNS), F.struct("getdatadatetime", "id")).alias("r"))
    return agg.select("zone", *[F.col("r").getField(c).alias(c) for c in LATEST_COLUMNS])


DEDUPE_COLUMNS = S.TOPIC_POSITION + S.FLAT_COLUMNS


def first_per_id_updates(topic_stream: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Per reading id, the record with the smallest (timestamp, partition, offset).

    State holds one row per id (use the RocksDB state store).  With
    ``allowed_lateness`` the stream instead keeps the first record to arrive per
    id and forgets an id once the watermark has passed it by that much, which
    bounds state for endless streams.
    """
    r = _flat_stream(topic_stream, keep=("topic", "partition", "offset", "timestamp")).where(valid_uuid(F.col("id")))
    r = r.withColumn("id", F.lower("id"))
    if allowed_lateness:
        return (r.withWatermark("timestamp", allowed_lateness).dropDuplicatesWithinWatermark(["id"])
                .select(*DEDUPE_COLUMNS))
    others = [c for c in DEDUPE_COLUMNS if c != "id"]
    agg = r.groupBy("id").agg(F.min_by(F.struct(*others), F.struct("timestamp", "partition", "offset")).alias("r"))
    return agg.select(*[F.col("r").getField(c).alias(c) if c != "id" else F.col("id") for c in DEDUPE_COLUMNS])


def run_updates(updates: DataFrame, sink: str, checkpoint: str, keys: list[str], large_state: bool = False) -> DataFrame:
    """Run an update-mode aggregate to the end of its input and return the resolved result.

    ``large_state`` (state that grows with the data, such as one row per id)
    moves state to RocksDB; small per-zone state stays in the default store.
    """
    spark = updates.sparkSession
    require_matching_checkpoint(spark, checkpoint, sink)
    previous = use_rocksdb_state(spark) if large_state else None
    writer = (updates.writeStream.outputMode("update").foreachBatch(write_updates(sink))
              .option("checkpointLocation", checkpoint))
    try:
        run_to_end(writer)
    finally:
        if large_state:
            restore_state_provider(spark, previous)
    return latest_per_key(updates.sparkSession, sink, keys, updates.schema).select(*updates.columns)


def _topic_job(build, keys, name, large_state=False):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        use_utc(spark)
        base = run_dir(spark, name)
        s = stream_topic(spark, f"{tables_dir.rstrip('/')}/power_topic.parquet")
        return run_updates(build(s), f"{base}/sink", f"{base}/checkpoint", keys, large_state)

    job.__name__ = f"{name}_job"
    job.__doc__ = build.__doc__
    return job


zone_trend_stream_job = _topic_job(zone_trend_updates, ["zone", "window_start"], "zone_trend_stream")
border_flows_stream_job = _topic_job(border_flow_updates, ["zone", "neighbour", "window_start"], "border_flows_stream")
zone_message_counts_stream_job = _topic_job(message_count_updates, ["zone"], "zone_message_counts_stream")
latest_status_stream_job = _topic_job(latest_status_updates, ["zone"], "latest_status_stream")
stream_dedupe_by_id_job = _topic_job(first_per_id_updates, ["id"], "stream_dedupe_by_id", large_state=True)
