"""Per-record streams: quarantine, zone enrichment and silence alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import int_text
from wattflow.functions.readings import flatten_messages
from wattflow.functions.validation import validated
from wattflow.plans.quarantine import QUARANTINE_COLUMNS, STORED_SCHEMA, write_split
from wattflow.session import run_dir, use_utc
from wattflow.sources.stores import read_manifest
from wattflow.sources.topic import spread, stream_topic
from wattflow.streaming.runner import batch_partition, require_matching_checkpoint, run_to_end


def quarantine_stream(topic_stream: DataFrame, manifest: DataFrame, root: str, checkpoint: str):
    """Valid records as archive rows (``state=clean``), invalid ones with their reason (``state=quarantine``), per batch."""
    def split(df: DataFrame, batch_id: int) -> None:
        write_split(validated(spread(df), manifest), batch_partition(root, batch_id), "overwrite")

    require_matching_checkpoint(topic_stream.sparkSession, checkpoint, root)
    return run_to_end(topic_stream.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint))


def manifest_zone_ids(manifest: DataFrame) -> DataFrame:
    """Zone to the smallest integer manifest id listing it exactly."""
    return (manifest.select(F.col("headers").getField("zone").alias("zone"), int_text(F.col("id")).alias("mid"))
            .where(F.col("zone").isNotNull()).groupBy("zone").agg(F.min("mid").alias("manifest_zoneid")))


def enrichment_stream(topic_stream: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each streamed reading with a zone, its sent zone id and the manifest's id for its zone."""
    r = flatten_messages(topic_stream, keep=S.TOPIC_POSITION, fill=True, fetch_as="timestamp").where(
        F.col("zone").isNotNull())
    # A stream-static join against the small manifest: broadcast, no state.
    j = r.join(F.broadcast(manifest_zone_ids(manifest)), "zone", "left")
    return j.select(*S.TOPIC_POSITION, "id", "zone", F.col("zoneid").alias("zoneid_sent"), "manifest_zoneid")


def silence_alerts(seen: DataFrame, silence_seconds: int = 1800) -> DataFrame:
    """Gaps longer than ``silence_seconds`` between adjacent fetch times of each zone."""
    from wattflow.operators.series import reading_gaps

    gaps = reading_gaps(seen.select("zone", "id", "getdatadatetime"), silence_seconds)
    return gaps.select("zone", F.col("gap_start").alias("last_seen"), F.col("gap_end").alias("resumed_at"),
                       F.col("gap_seconds").alias("silent_seconds"))


SEEN_SCHEMA = "zone string, id string, getdatadatetime timestamp, batch int, day date"
INDEX_SCHEMA = "zone string, day date, first timestamp, last timestamp, batch int"


def silence_stream(topic_stream: DataFrame, root: str, checkpoint: str, silence_seconds: int = 1800):
    """Raise silence alerts per micro-batch, reading only the history a batch can affect.

    Each batch stores its kept (zone, fetch time) rows by day and a per-zone,
    per-day index of first and last times.  A new record can only open or
    split gaps between its nearest earlier and later readings, which lie on
    the batch's own days or on the nearest earlier/later day with data; the
    index finds those days, so a batch reads only them (partition pruning on
    day).  Alerts raised by a batch are appended to ``root/alerts``; the
    current set is :func:`current_alerts`, the gaps over everything seen.
    """
    def step(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        kept = flatten_messages(spread(df), keep=S.TOPIC_POSITION, fill=True, fetch_as="timestamp").where(
            F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull()).select(
            "zone", F.concat_ws("/", *[F.col(c).cast("string") for c in S.TOPIC_POSITION]).alias("id"),
            "getdatadatetime", F.to_date("getdatadatetime").alias("day"))
        kept.write.mode("overwrite").partitionBy("day").parquet(batch_partition(f"{root}/seen", batch_id))
        # Explicit schemas: a batch whose records were all left out writes no data files.
        mine = spark.read.schema(SEEN_SCHEMA).parquet(batch_partition(f"{root}/seen", batch_id))
        (mine.groupBy("zone", "day").agg(F.min("getdatadatetime").alias("first"), F.max("getdatadatetime").alias("last"))
         .write.mode("overwrite").parquet(batch_partition(f"{root}/index", batch_id)))
        days_of_batch = mine.groupBy("zone").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        index = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index").select("zone", "day").distinct()
        # Days a touched zone needs: its batch days and the nearest earlier and later day with data.
        near = index.join(days_of_batch, "zone").groupBy("zone", "lo", "hi").agg(
            F.max(F.when(F.col("day") < F.col("lo"), F.col("day"))).alias("before"),
            F.min(F.when(F.col("day") > F.col("hi"), F.col("day"))).alias("after"))
        wanted = index.join(near, "zone").where(
            (F.col("day") >= F.coalesce("before", "lo")) & (F.col("day") <= F.coalesce("after", "hi"))).select(
            "zone", "day")
        # The index is one row per zone and day, so the list of days to read stays small.
        days = [r[0] for r in wanted.select("day").distinct().collect()]
        ctx = (spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/seen").where(F.col("day").isin(days))
               .join(wanted, ["zone", "day"], "left_semi"))
        gaps = silence_alerts(ctx, silence_seconds)
        new = mine.select("zone", F.col("getdatadatetime").alias("t")).distinct()
        raised = gaps.join(new, (gaps.zone == new.zone) & ((gaps.last_seen == new.t) | (gaps.resumed_at == new.t)),
                           "left_semi")
        raised.write.mode("overwrite").parquet(batch_partition(f"{root}/alerts", batch_id))

    require_matching_checkpoint(topic_stream.sparkSession, checkpoint, f"{root}/seen")
    return run_to_end(topic_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))


def current_alerts(spark: SparkSession, root: str, silence_seconds: int = 1800) -> DataFrame:
    """The alerts that hold now: gaps over every record the stream has seen."""
    return silence_alerts(spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/seen"), silence_seconds)


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised so far, with the micro-batch that raised it (a later record may have split it)."""
    return spark.read.parquet(f"{root}/alerts")


# Jobs over a folder of tables -------------------------------------------------------------


def _topic_path(tables_dir):
    return f"{tables_dir.rstrip('/')}/power_topic.parquet"


def stream_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through validation and return the quarantined records with reasons."""
    use_utc(spark)
    base = run_dir(spark, "stream-quarantine")
    quarantine_stream(stream_topic(spark, _topic_path(tables_dir)), read_manifest(spark, tables_dir),
                      f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(STORED_SCHEMA).parquet(f"{base}/out").where("state = 'quarantine'").select(*QUARANTINE_COLUMNS)


def stream_zone_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic and return each reading with its sent zone id and its manifest zone id."""
    use_utc(spark)
    base = run_dir(spark, "stream-enrichment")
    out = enrichment_stream(stream_topic(spark, _topic_path(tables_dir)), read_manifest(spark, tables_dir))
    run_to_end(out.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
               .option("path", f"{base}/out"))
    return spark.read.parquet(f"{base}/out")


def silent_zone_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic and return the gaps of more than 30 minutes in each zone's fetch times."""
    use_utc(spark)
    base = run_dir(spark, "silence")
    silence_stream(stream_topic(spark, _topic_path(tables_dir)), f"{base}/out", f"{base}/checkpoint")
    return current_alerts(spark, f"{base}/out")
