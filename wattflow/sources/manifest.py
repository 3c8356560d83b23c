"""The zone manifest: which zones to poll and with which token.

Entries file the zone under ``headers`` and the token under ``params``; a
fetch sends the zone as the query parameter and the token as a header.  The
token never leaves this module except inside a fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.checks import int_text
from wattflow.schemas import MANIFEST_SCHEMA
from wattflow.session import use_utc
from wattflow.sources.stores import read_manifest


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest written as a JSON array of {id, headers: {zone}, params: {auth-token}}."""
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)


def manifest_entries(manifest: DataFrame, with_token: bool = False) -> DataFrame:
    """One normalised row per entry: manifest id, int zone id, zone, whether a token exists."""
    token = F.col("params").getField("auth-token")
    cols = [F.col("id").alias("manifest_id"), int_text(F.col("id")).alias("zoneid"),
            F.col("headers").getField("zone").alias("zone"),
            (token.isNotNull() & (token != "")).alias("has_token")]
    if with_token:
        cols.append(token.alias("token"))
    return manifest.select(*cols)


def zone_manifest_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalised row per manifest entry: id, int zone id, zone and whether a token exists."""
    use_utc(spark)
    return manifest_entries(read_manifest(spark, tables_dir))


# SQL oracle over the manifest as a view, for tests.
ZONE_MANIFEST_SCAN_SQL = """
SELECT id AS manifest_id,
       CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS zoneid,
       headers.zone AS zone,
       coalesce(params."auth-token" <> '', false) AS has_token
FROM zone_manifest
"""
