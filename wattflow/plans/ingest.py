"""Ingest: turning fetch answers into stamped reading messages on the topic.

An answer is published when its status is 2xx, its body is a JSON object and
its manifest id names a manifest entry with a zone.  The message is the body
exactly as sent with three stamps in front: the fetch time, a fresh random id
and the manifest id as a JSON string.  Keeping the body's own text means
unknown fields, nulls and number formats reach the topic untouched; a stamp
field that the body already holds is cut out of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattflow.functions.members import without_members
from wattflow.functions.messages import decode
from wattflow.schemas import TOPIC_SCHEMA
from wattflow.session import run_dir, use_utc
from wattflow.sources.stores import read_api_responses, read_manifest
from wattflow.sources.topic import read_topic

TOPIC_NAME = "grid.zone-power-mix"
STAMPS = ["GetDataDateTime", "id", "zoneid"]
_WS = "[ \\t\\n\\r]"


def classify_answers(answers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Fetch answers with ``reason`` (NULL when publishable) and the top-level keys of the body.

    Reasons, first that applies: unknown_zone, no_response, http_status, not_json_object.
    """
    # The manifest is a small hand-edited list; one row per id that names a zone.
    known = (manifest.where(F.col("headers").getField("zone").isNotNull())
             .select(F.col("id").alias("manifest_id")).distinct().withColumn("_known", F.lit(True)))
    a = answers.join(F.broadcast(known), "manifest_id", "left")
    keys = F.json_object_keys(F.col("body"))
    whole = decode(F.col("body"), T.StructType([T.StructField("zone", T.StringType())])).isNotNull()
    reason = (F.when(F.col("_known").isNull(), "unknown_zone")
              .when(F.col("status").isNull(), "no_response")
              .when((F.col("status") < 200) | (F.col("status") > 299), "http_status")
              .when(keys.isNull() | ~F.coalesce(whole, F.lit(False)), "not_json_object"))
    return a.select(*answers.columns, reason.alias("reason"), keys.alias("_keys"))


def failure_report(answers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every answer that is not published, with the reason it was refused."""
    return refused(classify_answers(answers, manifest))


def refused(classified: DataFrame) -> DataFrame:
    """The report's rows among answers that :func:`classify_answers` has seen."""
    return classified.where(F.col("reason").isNotNull()).select(
        "response_id", "manifest_id", "requested_at", "status", "error", "reason")


def stamped_messages(accepted: DataFrame) -> DataFrame:
    """The UTF-8 JSON message of each accepted answer: the body as sent, with its stamps in front.

    Members of the body that are named like a stamp are cut out of its text.  An
    answer that already has a column ``message_id`` keeps it as the message's id,
    so that the same answer always gives the same message.
    """
    message_id = F.col("message_id") if "message_id" in accepted.columns else F.expr("uuid()")
    stamps = F.to_json(F.struct(F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss").alias("GetDataDateTime"),
                                message_id.alias("id"), F.col("manifest_id").alias("zoneid")))
    has_stamp = F.arrays_overlap(F.col("_keys"), F.array(*[F.lit(s) for s in STAMPS]))
    body = F.ltrim(F.when(has_stamp, without_members(F.col("body"), STAMPS)).otherwise(F.col("body")), F.lit(" \t\n\r"))
    x = accepted.withColumn("_stamps", F.rtrim(stamps, F.lit("}"))).withColumn("_body", body)
    rest = F.substring("_body", F.lit(2), F.length("_body"))
    message = F.concat("_stamps", F.when(F.col("_body").rlike(f"^\\{{{_WS}*\\}}"), "").otherwise(","), rest)
    return x.withColumn("message", message).drop("_stamps", "_body")


def topic_records(messages: DataFrame, partitions: int = 12, topic: str = TOPIC_NAME) -> DataFrame:
    """Messages as topic records: partition by zone id, offset increasing with fetch time.

    A broker assigns offsets itself; for a file-backed topic the offset is the
    fetch time in seconds, then the answer's id, so it grows per partition and no
    two answers share one.
    """
    return messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("message").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("manifest_id"), F.lit(partitions)).cast("int").alias("partition"),
        (F.unix_seconds("requested_at") * (1 << 30) + F.pmod(F.col("response_id"), F.lit(1 << 30))).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish(records: DataFrame, path: str | None = None, fmt: str = "parquet", **options) -> int:
    """Append topic records: to a Kafka topic (``fmt="kafka"``) or to a file-backed topic folder."""
    from wattflow.plans.archive import write_counted

    if fmt == "kafka":
        return write_counted(records.select("key", "value"),
                             lambda d: d.write.format("kafka").options(**options).save())
    return write_counted(records.select(*TOPIC_SCHEMA.names), lambda d: d.write.mode("append").format(fmt).save(path))


def sweep(answers: DataFrame, manifest: DataFrame, topic_path: str | None = None, partitions: int = 12,
          fmt: str = "parquet", **options) -> tuple[int, DataFrame]:
    """Publish every accepted answer once; return (messages published, refused answers).

    Answers are written down first, with what became of them: a live fetch
    happens once, and the report describes the same answers that were published.  ``fmt`` and ``options``
    are those of :func:`publish`.
    """
    spark = answers.sparkSession
    kept = f"{run_dir(spark, 'answers')}/answers"
    classified = classify_answers(answers, manifest)
    classified.write.parquet(kept)
    classified = spark.read.schema(classified.schema).parquet(kept)
    accepted = classified.where(F.col("reason").isNull())
    n = publish(topic_records(stamped_messages(accepted), partitions), topic_path, fmt, **options)
    return n, refused(classified)


def published_readings(topic: DataFrame) -> DataFrame:
    """Published messages read back: ids, stamps, zone, upstream hour and consumption total."""
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("id", T.StringType()), ("zoneid", T.StringType()), ("GetDataDateTime", T.StringType()),
        ("zone", T.StringType()), ("datetime", T.StringType()), ("powerConsumptionTotal", T.IntegerType())]])
    m = F.from_json(F.col("value").cast("string"), schema)
    return topic.select(m.getField("id").alias("id"), m.getField("zoneid").alias("zoneid"),
                        m.getField("GetDataDateTime").alias("getdatadatetime"), m.getField("zone").alias("zone"),
                        m.getField("datetime").alias("datetime"),
                        m.getField("powerConsumptionTotal").alias("consumption_total"))


def ingest_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the accepted recorded answers to a fresh topic folder and read the messages back."""
    use_utc(spark)
    path = f"{run_dir(spark, 'topic')}/power_topic"
    sweep(read_api_responses(spark, tables_dir), read_manifest(spark, tables_dir), path)
    return published_readings(read_topic(spark, path))


def fetch_failure_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch answer that was not published, with the reason it was refused."""
    use_utc(spark)
    return failure_report(read_api_responses(spark, tables_dir), read_manifest(spark, tables_dir))



# SQL oracle over the tables as views, for tests.
FETCH_FAILURE_REPORT_SQL = """
WITH known AS (SELECT DISTINCT id FROM zone_manifest WHERE headers.zone IS NOT NULL AND id IS NOT NULL)
SELECT response_id, manifest_id, requested_at, status, error, reason FROM (
  SELECT *, CASE WHEN manifest_id NOT IN (SELECT id FROM known) THEN 'unknown_zone'
                 WHEN status IS NULL THEN 'no_response'
                 WHEN status < 200 OR status > 299 THEN 'http_status'
                 WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json_object'
            END AS reason
  FROM api_responses) WHERE reason IS NOT NULL
"""
