"""The warehouse's hourly table: the last revision of each zone and upstream hour.

The upstream corrects hours after the fact, so an hour is sent many times.  The table
keeps, beside the winning values, what is needed to go on from there: the position of
the winning record and the set of revision times.  Both merge in any order, so portions
of the topic may be loaded as they come, again after a failure, or all at once.

There is one row per zone and hour, however many messages there were, so a load writes
the merged table to a new place and points the catalog at it in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import upstream_time
from wattflow.functions.messages import parse_messages
from wattflow.session import run_dir, use_utc
from wattflow.sources.stores import read_topic_table

KEYS = ["zone", "upstream_time"]
VALUES = ["updated_at", "is_estimated", *S.COUNT_COLUMNS]
COLUMNS = [*KEYS, "updated_at", "is_estimated", "revisions", *S.COUNT_COLUMNS]


def _merged(states: DataFrame) -> DataFrame:
    """One state per zone and hour from any number of them; aggregated in part before the shuffle."""
    winner = F.max_by(F.struct(*VALUES, "position"), F.struct("updated_at", "position")).alias("w")
    times = F.array_distinct(F.flatten(F.collect_set("revision_times"))).alias("revision_times")
    merged = states.groupBy(*KEYS).agg(winner, times)
    return merged.select(*KEYS, *[F.col("w").getField(c).alias(c) for c in [*VALUES, "position"]], "revision_times")


def hour_states(topic: DataFrame) -> DataFrame:
    """The state of each zone and hour that the records speak of, with missing numbers as 0."""
    m = parse_messages(topic, keep=("timestamp", *S.TOPIC_POSITION),
                       fields=["zone", "datetime", "updatedAt", "isEstimated", "powerConsumptionBreakdown", "powerProductionBreakdown",
                               *S.TOTAL_FIELDS])
    values = {f"{prefix}_{source}": F.col(field)[source] for prefix, field in
              (("cons", "powerConsumptionBreakdown"), ("prod", "powerProductionBreakdown")) for source in S.SOURCES}
    values |= {column: F.col(field) for field, column in S.TOTAL_FIELDS.items()}
    rows = m.select("zone", upstream_time("datetime").alias("upstream_time"), upstream_time("updatedAt").alias("updated_at"),
                    F.col("isEstimated").alias("is_estimated"), F.struct("timestamp", *S.TOPIC_POSITION).alias("position"),
                    *[F.coalesce(value.cast("bigint"), F.lit(0)).cast("bigint").alias(name) for name, value in values.items()])
    kept = rows.where("zone IS NOT NULL AND upstream_time IS NOT NULL AND updated_at IS NOT NULL")
    winner = F.max_by(F.struct(*VALUES, "position"), F.struct("updated_at", "position")).alias("w")
    hours = kept.groupBy(*KEYS).agg(winner, F.collect_set("updated_at").alias("revision_times"))
    return hours.select(*KEYS, *[F.col("w").getField(c).alias(c) for c in [*VALUES, "position"]], "revision_times")


def load_hours(spark: SparkSession, topic: DataFrame, table: str, location: str) -> None:
    """Bring the hourly table up to date with a portion of the topic; create it if needed."""
    states = hour_states(topic)
    new = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    if not spark.catalog.tableExists(table):
        states.write.parquet(new)
        spark.catalog.createTable(table, path=new, source="parquet", schema=states.schema)
        return
    columns = states.columns
    _merged(spark.table(table).select(*columns).unionByName(states)).write.parquet(new)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)


def settled_hours(spark: SparkSession, table: str) -> DataFrame:
    """The hourly table without its working columns, and with the number of revisions."""
    rows = spark.table(table)
    return rows.withColumn("revisions", F.size("revision_times").cast("bigint")).select(*COLUMNS)


def settled_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the given topic into a fresh hourly table and return the table."""
    use_utc(spark)
    table = f"settled_hours_{uuid.uuid4().hex[:12]}"
    load_hours(spark, read_topic_table(spark, tables_dir), table, run_dir(spark, "settled-hours"))
    return settled_hours(spark, table)
