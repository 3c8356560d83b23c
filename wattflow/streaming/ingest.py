"""The live path as one continuous job: answers, messages on the topic, rows of the keyed table.

Three streams hand over to each other through stored tables:

1. answers are stored as they come in, with what became of them and with the id
   that their message will have;
2. accepted answers become messages on the topic;
3. messages are upserted into the keyed table.

An answer gets its message id when it is stored, and the file sink lists only files
of finished micro-batches.  So wherever the job stops, a repeated micro-batch makes
the same messages again; files of the broken-off one are not read, a broker may get a
message twice, and the keyed table keeps one row per id either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattflow import schemas as S
from wattflow.plans.ingest import classify_answers, published_readings, refused, stamped_messages, topic_records
from wattflow.plans.keyed import create_keyed_table, read_keyed
from wattflow.session import make_folder, run_dir, use_utc
from wattflow.sources.stores import read_live, read_manifest
from wattflow.sources.topic import read_topic, source_folder, stream_topic
from wattflow.streaming.live import upsert_stream
from wattflow.streaming.runner import require_matching_checkpoint, run_to_end

#: What a stored answer has besides its own columns.
STORED = T.StructType([T.StructField("reason", T.StringType()), T.StructField("_keys", T.ArrayType(T.StringType())),
                       T.StructField("message_id", T.StringType())])


def store_answers(answers: DataFrame, manifest: DataFrame, root: str, checkpoint: str, bounded: bool = True) -> StreamingQuery:
    """Write streamed answers to ``root/answers``, each with a message id and why it is refused, if it is."""
    require_matching_checkpoint(answers.sparkSession, f"{checkpoint}/answers", f"{root}/answers/_spark_metadata")
    stored = classify_answers(answers, manifest).withColumn("message_id", F.expr("uuid()"))
    return run_to_end(stored.writeStream.format("parquet").option("path", f"{root}/answers")
                      .option("checkpointLocation", f"{checkpoint}/answers"), bounded)


def publish_answers(spark: SparkSession, root: str, checkpoint: str, answers_schema: T.StructType, bounded: bool = True,
                    partitions: int = 12, fmt: str = "parquet", **options) -> StreamingQuery:
    """Publish the accepted answers of ``root/answers`` to ``root/topic``, or to a broker with ``fmt="kafka"``."""
    make_folder(spark, f"{root}/answers")
    schema = T.StructType([*answers_schema.fields, *STORED.fields])
    accepted = spark.readStream.schema(schema).parquet(f"{root}/answers").where(F.col("reason").isNull())
    records = topic_records(stamped_messages(accepted), partitions)
    if fmt == "kafka":
        writer = records.select("key", "value").writeStream.format("kafka")
    else:
        writer = records.writeStream.format(fmt).option("path", f"{root}/topic")
    return run_to_end(writer.options(**options).option("checkpointLocation", f"{checkpoint}/topic"), bounded)


def refused_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every stored answer that was not published, with the reason."""
    return refused(spark.read.parquet(f"{root}/answers"))


def live_ingest(answers: DataFrame, manifest: DataFrame, root: str, checkpoint: str, initial: DataFrame | None = None,
                bounded: bool = True) -> list[StreamingQuery]:
    """Run all three streams; the keyed table is ``root/keyed`` and starts with ``initial`` rows.

    ``bounded`` takes what is there and ends; otherwise the streams run side by
    side until they are stopped.  A restart with the same folders goes on where
    they stopped.
    """
    spark = answers.sparkSession
    create_keyed_table(spark, f"{root}/keyed", initial)
    queries = [store_answers(answers, manifest, root, checkpoint, bounded),
               publish_answers(spark, root, checkpoint, answers.schema, bounded)]
    make_folder(spark, f"{root}/topic")
    return [*queries, upsert_stream(stream_topic(spark, f"{root}/topic"), f"{root}/keyed", f"{checkpoint}/keyed", bounded)]


def stream_answers(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Recorded fetch answers as a stream (each row one poll answer)."""
    folder, name = source_folder(spark, path)
    reader = spark.readStream.schema(S.API_RESPONSE_SCHEMA).format("parquet")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


# Jobs over a folder of tables -------------------------------------------------------------


def zone_poll_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recorded fetch answers through the publisher; return the published readings."""
    use_utc(spark)
    base = run_dir(spark, "poll")
    answers = stream_answers(spark, f"{tables_dir.rstrip('/')}/api_responses.parquet")
    store_answers(answers, read_manifest(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")
    publish_answers(spark, f"{base}/out", f"{base}/checkpoint", answers.schema)
    return published_readings(read_topic(spark, f"{base}/out/topic"))


def live_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after the recorded fetch answers went through the whole live path."""
    use_utc(spark)
    base = run_dir(spark, "live-ingest")
    answers = stream_answers(spark, f"{tables_dir.rstrip('/')}/api_responses.parquet")
    live_ingest(answers, read_manifest(spark, tables_dir), f"{base}/out", f"{base}/checkpoint", read_live(spark, tables_dir))
    return read_keyed(spark, f"{base}/out/keyed")
