"""The keyed live table: one row per reading id, latest message wins.

Parquet cannot update rows in place, so the table is log-structured: every
write adds its own partition (a micro-batch, a backfill run, or the initial
load) holding at most one row per id, and readers resolve each id to its
winning row in one aggregation.  Micro-batch partitions are named after the
stream's checkpoint and batch number: re-running a batch overwrites only its
own partition, which makes replays harmless, and a stream on another
checkpoint never touches them.

``compact`` folds the log into a new version of the table: one resolved row per
id, and the list of partitions it stands for.  A version appears in one step, by
renaming its finished folder, so a stream can go on writing meanwhile; readers
take the newest version and the partitions it does not cover.  Rows keep their
record's position, so an older record that arrives later still loses.

Within the stream the winner for an id is the record with the greatest
(timestamp, partition, offset); any streamed record beats a row that was in
the table before the stream started.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import valid_uuid
from wattflow.functions.messages import parse_messages
from wattflow.functions.readings import flatten_messages
from wattflow.session import folder_names, path_exists, rename_new

META = ["_src", "_ts", "_partition", "_offset"]
REJECT_COLUMNS = ["topic", "partition", "offset", "timestamp", "id", "value"]


def keyed_rows(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of topic records.

    Accepted rows have a UUID id (lower-cased) and carry their record's
    (timestamp, partition, offset); rejected records keep their raw value.
    """
    flat = flatten_messages(topic, keep=("partition", "offset", "timestamp"), fill=True, fetch_as="timestamp")
    accepted = flat.where(valid_uuid(F.col("id"))).select(
        F.lower("id").alias("id"), *S.FLAT_COLUMNS[1:],
        F.lit(1).alias("_src"), F.col("timestamp").alias("_ts"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"))
    ids = parse_messages(topic, keep=("topic", "partition", "offset", "timestamp", "value"), fields=["id"])
    return accepted, ids.where(~valid_uuid(F.col("id"))).select(*REJECT_COLUMNS)


def resolve(rows: DataFrame) -> DataFrame:
    """One row per id: the greatest (_src, _ts, _partition, _offset).  Partial aggregation per task."""
    row = F.struct(*[F.col(c) for c in S.FLAT_COLUMNS[1:]], *[F.col(c) for c in META])
    win = rows.groupBy("id").agg(F.max_by(row, F.struct(*[F.col(c) for c in META])).alias("r"))
    return win.select("id", *[F.col("r").getField(c).alias(c) for c in S.FLAT_COLUMNS[1:] + META])


def create_keyed_table(spark: SparkSession, root: str, initial: DataFrame | None = None) -> None:
    """Create the table unless it is complete, optionally loading existing keyed rows as its first partition.

    A first load that broke off is done again.
    """
    if any(path_exists(spark, f"{root}/data/part={part}/_SUCCESS") for part in ("seed", "compacted")):
        return
    if initial is None:
        initial = spark.createDataFrame([], S.KEYED_SCHEMA)
    seed = initial.select(
        F.col("id"), *[F.col(c) for c in S.FLAT_COLUMNS[1:]], F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("_ts"), F.lit(None).cast("int").alias("_partition"),
        F.lit(None).cast("bigint").alias("_offset"))
    seed.write.mode("overwrite").parquet(f"{root}/data/part=seed")


def write_batch(topic_batch: DataFrame, root: str, part: str) -> tuple[int, int]:
    """Upsert one batch of topic records under partition ``part``; return (rows written, rejected).

    Rejected records are found in a second pass that decodes nothing but the id,
    so no decoded or raw copy of the batch is kept.
    """
    from wattflow.plans.archive import write_counted

    accepted, rejected = keyed_rows(topic_batch)
    n_ok = write_counted(resolve(accepted), lambda d: d.write.mode("overwrite").parquet(f"{root}/data/part={part}"))
    n_bad = write_counted(rejected, lambda d: d.write.mode("overwrite").parquet(f"{root}/rejects/part={part}"))
    return n_ok, n_bad


def backfill(topic: DataFrame, root: str) -> tuple[int, int]:
    """Load the topic's whole retained history in one batch; return (rows written, rejected)."""
    return write_batch(topic, root, f"backfill-{uuid.uuid4().hex}")


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Finished compactions, oldest first."""
    return sorted(name for name in folder_names(spark, f"{root}/compacted") if name.startswith("v"))


def _parts(spark: SparkSession, root: str) -> set[str]:
    """Partitions of the log whose write has finished."""
    names = (name.removeprefix("part=") for name in folder_names(spark, f"{root}/data"))
    return {name for name in names if path_exists(spark, f"{root}/data/part={name}/_SUCCESS")}


def _covered(spark: SparkSession, root: str, version: str) -> set[str]:
    """Names of the partitions that a version stands for: one per micro-batch or backfill."""
    return {row[0] for row in spark.read.schema("part string").parquet(f"{root}/compacted/{version}/covers").collect()}


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows that count: the newest version and the partitions written since; ids may repeat."""
    rows = spark.read.parquet(f"{root}/data")
    columns = ["id", *S.FLAT_COLUMNS[1:], *META]
    versions = _versions(spark, root)
    if not versions:
        return rows.select(*columns)
    later = rows.where(~F.col("part").isin(*_covered(spark, root, versions[-1])))
    return spark.read.parquet(f"{root}/compacted/{versions[-1]}/rows").select(*columns).unionByName(later.select(*columns))


def read_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The current keyed table: 28 columns, one row per id."""
    return resolve(stored_rows(spark, root)).select(*S.FLAT_COLUMNS)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/rejects").select(*REJECT_COLUMNS)


def compact(spark: SparkSession, root: str) -> str | None:
    """Fold all finished partitions into a new version and return its name; None if there is nothing new.

    Reads give the same rows before and after.  A run that breaks off leaves an
    unnamed folder that no reader looks at.  Folded partitions stay on disk for
    readers that planned with them; a retention job may remove them later.
    """
    versions, parts = _versions(spark, root), _parts(spark, root)
    covered = _covered(spark, root, versions[-1]) if versions else set()
    if parts <= covered:
        return None
    columns = ["id", *S.FLAT_COLUMNS[1:], *META]
    rows = spark.read.parquet(f"{root}/data").where(F.col("part").isin(*(parts - covered))).select(*columns)
    if versions:
        rows = rows.unionByName(spark.read.parquet(f"{root}/compacted/{versions[-1]}/rows").select(*columns))
    building = f"{root}/compacted/building-{uuid.uuid4().hex}"
    resolve(rows).write.parquet(f"{building}/rows")
    spark.createDataFrame([(part,) for part in sorted(parts | covered)], "part string").coalesce(1).write.parquet(f"{building}/covers")
    version = f"v{len(versions) + 1:09d}"
    rename_new(spark, building, f"{root}/compacted/{version}")
    return version


def keyed_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the topic's history into a keyed table that starts as the given live table."""
    from wattflow.session import run_dir, use_utc
    from wattflow.sources.stores import read_live, read_topic_table

    use_utc(spark)
    root = run_dir(spark, "keyed")
    create_keyed_table(spark, root, read_live(spark, tables_dir))
    backfill(read_topic_table(spark, tables_dir), root)
    return read_keyed(spark, root)

