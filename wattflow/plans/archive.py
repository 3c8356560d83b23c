"""The Parquet archive of flat readings.

``refresh_archive`` replaces the archive with every retained topic record,
flattened to 28 columns with missing numbers as 0.  It is one narrow stage:
scan, decode, project, write; no shuffle.  Variants append only new records
(``append_new_records``) or partition the archive by fetch date
(``refresh_archive_by_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.readings import fetch_date, flatten_messages
from wattflow.session import path_exists, run_dir, use_utc
from wattflow.sources.topic import read_topic

ARCHIVE_VIEW = "data"


def archive_rows(topic: DataFrame, legacy: bool = False) -> DataFrame:
    """One 28-column archive row per topic record, repeats and unparsable records included."""
    return flatten_messages(topic, fill=True, fetch_as="text", legacy=legacy)


def unfilled_rows(topic: DataFrame) -> DataFrame:
    """Archive rows with their topic position and missing numbers left NULL."""
    return flatten_messages(topic, keep=S.TOPIC_POSITION, fill=False, fetch_as="text")


def write_counted(df: DataFrame, writer_fn) -> int:
    """Run a write and return the number of rows it wrote."""
    obs = Observation("rows_written")
    writer_fn(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def refresh_archive(topic: DataFrame, path: str, legacy: bool = False) -> int:
    """Replace the archive folder with the flat rows of every record; return rows written."""
    return write_counted(archive_rows(topic, legacy), lambda d: d.write.mode("overwrite").parquet(path))


def read_archive(spark: SparkSession, path: str, view: str | None = ARCHIVE_VIEW) -> DataFrame:
    """Read the archive back and register it as a SQL view (``data`` by default)."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def archive_sql(spark: SparkSession, path: str, query: str = f"SELECT * FROM {ARCHIVE_VIEW}") -> DataFrame:
    """Run SQL over the archive, registered as view ``data``."""
    read_archive(spark, path)
    return spark.sql(query)


def preview(archive: DataFrame, n: int = 20) -> DataFrame:
    """The first n archive rows ordered by id (NULLs last), then every other column."""
    order = [F.col(c).asc_nulls_last() for c in archive.columns]
    return archive.orderBy(*order).limit(n)


def sample_records(topic: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each record's archive row independently with probability ``fraction``.

    A record is drawn by a hash of its position and the seed, so the same seed
    draws the same records however the input is split, and only they are decoded.
    """
    steps = 1 << 30
    drawn = F.pmod(F.xxhash64(*S.TOPIC_POSITION, F.lit(seed)), F.lit(steps)) < int(fraction * steps)
    return archive_rows(topic.where(drawn))


def refresh_archive_by_date(topic: DataFrame, path: str) -> int:
    """Replace the archive partitioned by fetch date; unparsable times go to the NULL partition.

    Rows are range-partitioned by (fetch date, topic partition, offset) before
    the write, so each task writes a contiguous slice of one or two dates:
    the file count follows the shuffle partitioning instead of tasks x dates,
    and a busy date is split over several tasks by the range boundaries.
    """
    flat = flatten_messages(topic, keep=("partition", "offset"), fill=True, fetch_as="text")
    rows = flat.withColumn("fetch_date", fetch_date(F.col("getdatadatetime")))
    rows = rows.repartitionByRange("fetch_date", "partition", "offset").drop("partition", "offset")
    return write_counted(
        rows, lambda d: d.write.mode("overwrite").partitionBy("fetch_date").parquet(path)
    )


def append_new_records(topic: DataFrame, path: str) -> None:
    """Append to the archive exactly the records it does not hold yet, by (topic, partition, offset).

    It does not matter which files brought a record, or whether a file grew or
    was copied since.  The write commits as a whole, so a run that broke off
    is simply run again.
    """
    spark = topic.sparkSession
    fresh = topic.dropDuplicates(S.TOPIC_POSITION)
    if path_exists(spark, f"{path}/_SUCCESS"):
        fresh = fresh.join(spark.read.parquet(path).select(*S.TOPIC_POSITION), S.TOPIC_POSITION, "left_anti")
    flatten_messages(fresh, keep=S.TOPIC_POSITION, fill=True, fetch_as="text").write.mode("append").parquet(path)


# Jobs over a folder of tables -------------------------------------------------------------


def _topic(spark, tables_dir):
    return read_topic(spark, f"{tables_dir.rstrip('/')}/power_topic.parquet")


def archive_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the archive with the topic's flat rows; return it read back as view ``data``."""
    use_utc(spark)
    path = run_dir(spark, "archive")
    refresh_archive(_topic(spark, tables_dir), path)
    return archive_sql(spark, path)


def archive_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 archive rows ordered by id (NULLs last), then by every other column."""
    use_utc(spark)
    return preview(archive_rows(_topic(spark, tables_dir)))


def archive_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 1% of archive rows, each record drawn independently with a fixed seed."""
    use_utc(spark)
    scanned = read_topic(spark, f"{tables_dir.rstrip('/')}/power_topic.parquet", min_partitions=1)
    return sample_records(scanned)


def archive_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the archive partitioned by fetch date and return it read back with fetch_date."""
    use_utc(spark)
    path = run_dir(spark, "archive-by-date")
    refresh_archive_by_date(_topic(spark, tables_dir), path)
    return spark.read.parquet(path).select(
        *S.FLAT_COLUMNS, F.col("fetch_date").cast("date").alias("fetch_date"))  # untyped if no record has a time


def archive_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append to an archive only the records no earlier run archived; return the archive."""
    use_utc(spark)
    base = run_dir(spark, "archive-incremental")
    append_new_records(_topic(spark, tables_dir), f"{base}/archive")
    return spark.read.parquet(f"{base}/archive")


def message_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's 19 declared fields, with its topic position."""
    from wattflow.functions.messages import parse_messages

    use_utc(spark)
    return parse_messages(_topic(spark, tables_dir))


def unfilled_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as 28 reading columns plus its position, missing numbers left NULL."""
    use_utc(spark)
    return unfilled_rows(_topic(spark, tables_dir))
