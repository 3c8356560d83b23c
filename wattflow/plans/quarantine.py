"""Validation: valid records to a clean table, the rest to quarantine with a reason.

Both tables share one folder and are written at once, ``version=0/state=clean`` and
``version=0/state=quarantine``.  Repairing the quarantine adds a version: the records
that became valid, and the quarantine as it is from then on.  A version appears in
one step, so each record is in exactly one of the tables, wherever a run breaks off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattflow import schemas as S
from wattflow.functions.validation import reason_counts, repaired, validated
from wattflow.session import folder_names, rename_new, run_dir, use_utc
from wattflow.sources.stores import read_manifest, read_topic_table

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "reason", "value"]
RECORDS_SCHEMA = T.StructType([
    *[S.TOPIC_SCHEMA[c] for c in S.TOPIC_POSITION], T.StructField("reason", T.StringType()), S.TOPIC_SCHEMA["value"],
    *S.ARCHIVE_SCHEMA.fields])
STORED_SCHEMA = T.StructType([*RECORDS_SCHEMA.fields, T.StructField("version", T.IntegerType()), T.StructField("state", T.StringType())])


def write_split(checked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records with ``reason`` and archive columns as ``state=clean`` and ``state=quarantine``, in one pass.

    Clean rows don't keep the raw value.
    """
    valid = F.col("reason").isNull()
    rows = checked.withColumns({"value": F.when(~valid, F.col("value")), "state": F.when(valid, "clean").otherwise("quarantine")})
    rows.select(*RECORDS_SCHEMA.names, "state").write.mode(mode).partitionBy("state").parquet(path)


def split_records(topic: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Write valid records as archive rows and invalid ones with their reason; return counts per reason.

    Both tables keep each record's topic position, so every record can be
    traced to exactly one of them.
    """
    write_split(validated(topic, manifest), f"{root}/version=0")
    return reason_counts(record_reasons(topic.sparkSession, root))


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """All stored rows, and the number of the newest version."""
    versions = [int(name.removeprefix("version=")) for name in folder_names(spark, root) if name.startswith("version=")]
    return spark.read.schema(STORED_SCHEMA).parquet(root), max(versions)


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of valid records, with their topic positions."""
    rows, _ = _stored(spark, root)
    return rows.where("state = 'clean'").select(*S.TOPIC_POSITION, *S.FLAT_COLUMNS)


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Invalid records with their raw value and the reason."""
    rows, newest = _stored(spark, root)
    return rows.where((F.col("state") == "quarantine") & (F.col("version") == newest)).select(*QUARANTINE_COLUMNS)


def record_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every record's topic position with its reason (NULL when valid), read back from both tables."""
    clean = clean_records(spark, root).select(*S.TOPIC_POSITION, F.lit(None).cast("string").alias("reason"))
    return clean.unionByName(quarantined_records(spark, root).select(*S.TOPIC_POSITION, "reason"))


def replay_quarantine(spark: SparkSession, root: str, manifest: DataFrame) -> int:
    """Repair the quarantine and move records that became valid to the clean table; return their number.

    The others stay, with the reason that remains.  Running it again moves nothing twice.
    """
    _, newest = _stored(spark, root)
    checked = repaired(quarantined_records(spark, root), manifest)
    # Readers pass over folders that start with an underscore.
    building = f"{root}/_building-{uuid.uuid4().hex}"
    write_split(checked.withColumn("reason", F.col("reason_after")), building)
    moved = spark.read.schema(T.StructType([*RECORDS_SCHEMA.fields, STORED_SCHEMA["state"]])).parquet(building).where("state = 'clean'").count()
    if moved:
        rename_new(spark, building, f"{root}/version={newest + 1}")
    return moved


def message_validation_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the given topic; write clean and quarantine tables; return every record's reason."""
    use_utc(spark)
    root = run_dir(spark, "validation")
    write_split(validated(read_topic_table(spark, tables_dir), read_manifest(spark, tables_dir)), f"{root}/version=0")
    return record_reasons(spark, root)


def quarantine_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that validation rejects: why, what still fails after repairs, and its repaired zone and fetch time."""
    use_utc(spark)
    root, manifest = run_dir(spark, "replay"), read_manifest(spark, tables_dir)
    write_split(validated(read_topic_table(spark, tables_dir), manifest), f"{root}/version=0")
    rejected = quarantined_records(spark, root)
    replay_quarantine(spark, root, manifest)
    return repaired(rejected, manifest).select(*S.TOPIC_POSITION, "reason", "reason_after", "zone", "getdatadatetime")
