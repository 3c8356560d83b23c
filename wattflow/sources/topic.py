"""Topic readers, batch and streaming.

With a broker the topic is read with Spark's Kafka source.  Offline, a topic is
a Parquet table with the same columns (key, value, topic, partition, offset,
timestamp, timestampType), which both readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattflow.schemas import TOPIC_SCHEMA


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet", min_partitions: int | None = None,
               **options) -> DataFrame:
    """Bounded read of every retained record.

    For ``fmt="kafka"`` pass e.g. ``subscribe`` and ``kafka.bootstrap.servers``;
    the read starts at the earliest offset and tolerates expired offsets.
    ``min_partitions`` (default: the cluster's parallelism) plays the role of the
    Kafka source's ``minPartitions`` for file-backed topics: a topic stored in
    fewer splits than that is spread out before decoding, since decoding JSON is
    the expensive step.  Large topics already have more splits and are left as read.
    """
    wanted = min_partitions if min_partitions is not None else spark.sparkContext.defaultParallelism
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "false", "minPartitions": str(wanted), **options}
        return spark.read.format("kafka").options(**opts).load()
    return spread(spark.read.options(**options).schema(TOPIC_SCHEMA).format(fmt).load(path), wanted)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """A batch of records in at least ``min_partitions`` partitions (default: the cluster's parallelism).

    Decoding JSON dominates the cost, so a batch read in fewer splits than there
    are cores is spread out first; larger batches are left as read.
    """
    wanted = min_partitions if min_partitions is not None else df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df


def source_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a path that may name one file of a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def stream_topic(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Unbounded read of the topic.

    For ``fmt="kafka"`` the stream starts at the earliest offset unless
    ``startingOffsets`` says otherwise.  A file-backed topic may be a folder
    that grows with new files, or a single file.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "false", **options}
        return spark.readStream.format("kafka").options(**opts).load()
    folder, name = source_folder(spark, path)
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**options)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
