"""As-of lookup: each fetch answer with the keyed table's latest reading of its zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.operators.ordered import carry
from wattflow.session import use_utc
from wattflow.sources.stores import read_api_responses, read_live, read_manifest


def manifest_zones(manifest: DataFrame) -> DataFrame:
    """Manifest id to zone: the smallest non-NULL zone among entries with that id."""
    return (manifest.groupBy(F.col("id").alias("manifest_id"))
            .agg(F.min(F.col("headers").getField("zone")).alias("zone"))
            .where(F.col("zone").isNotNull()))


def asof_upstream_status(answers: DataFrame, manifest: DataFrame, live: DataFrame) -> DataFrame:
    """Per fetch answer: the latest live reading of its zone at or before the request time.

    Answers and readings are merged into one time line per zone; each answer
    carries forward the last reading before it (readings at the same instant
    sort first).  The carry is bucketed, so a busy zone is spread over tasks.
    """
    zones = manifest_zones(manifest)
    # The manifest is a hand-edited list of zones; it does not grow with the data.
    a = answers.join(F.broadcast(zones), "manifest_id").select(
        "zone", F.col("requested_at").alias("t"), F.lit(1).alias("kind"), "response_id",
        F.lit(None).cast("string").alias("rid"))
    r = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull()).select(
        "zone", F.col("getdatadatetime").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("response_id"), F.col("id").alias("rid"))
    line = a.unionByName(r)
    reading = F.when(F.col("kind") == 0, F.struct(F.col("t").alias("t"), F.col("rid").alias("id")))
    x = carry(line, ["zone"], "t", ["kind", "rid"], {"hit": reading}, "previous")
    x = x.where(F.col("kind") == 1)
    staleness = F.floor((F.unix_micros("t") - F.unix_micros("hit.t")) / F.lit(1_000_000)).cast("bigint")
    return x.select("response_id", "zone", F.col("hit.id").alias("reading_id"), F.col("hit.t").alias("reading_time"),
                    staleness.alias("staleness_seconds"))


def asof_upstream_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return asof_upstream_status(read_api_responses(spark, tables_dir), read_manifest(spark, tables_dir),
                                read_live(spark, tables_dir))


# SQL oracle over the tables as views, for tests (a plain join and ranking states the result).
ASOF_UPSTREAM_STATUS_SQL = """
WITH m AS (SELECT id AS manifest_id, min(headers.zone) AS zone FROM zone_manifest GROUP BY id
           HAVING min(headers.zone) IS NOT NULL),
a AS (SELECT r.response_id, m.zone, r.requested_at FROM api_responses r JOIN m USING (manifest_id)),
c AS (SELECT a.response_id, a.zone, a.requested_at, l.id, l.getdatadatetime,
             row_number() OVER (PARTITION BY a.response_id ORDER BY l.getdatadatetime DESC, l.id DESC) AS rn
      FROM a LEFT JOIN live_readings l ON l.zone = a.zone AND l.getdatadatetime <= a.requested_at)
SELECT response_id, zone, id AS reading_id, getdatadatetime AS reading_time,
       CAST(floor((epoch_us(requested_at) - epoch_us(getdatadatetime)) / 1000000) AS BIGINT) AS staleness_seconds
FROM c WHERE rn = 1
"""
