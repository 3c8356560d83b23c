"""Health of the upstream API: answers, failures and response times per zone and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.operators.asof import manifest_zones
from wattflow.session import use_utc
from wattflow.sources.stores import read_api_responses, read_manifest


def fetch_health_report(answers: DataFrame, manifest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone and request day: answers, failures by kind, and response times.

    The zone is NULL for manifest ids the manifest lacks.  Columns: answers; ok (2xx); http_errors (other statuses); no_response (no status);
    error_share, the share of answers that were not 2xx; and the mean and
    approximate 50th/95th percentile of elapsed milliseconds over answers that
    arrived.
    """
    # The manifest is a hand-edited list of zones; it does not grow with the data.
    a = answers.join(F.broadcast(manifest_zones(manifest)), "manifest_id", "left")
    ok = (F.col("status") >= 200) & (F.col("status") <= 299)
    agg = a.groupBy("zone", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(F.col("status").isNotNull() & ~ok, 1)).alias("http_errors"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("no_response"),
        F.avg("elapsed_ms").alias("elapsed_avg_ms"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("q"))
    return agg.select("zone", "day", "answers", "ok", "http_errors", "no_response",
                      ((F.col("answers") - F.col("ok")) / F.col("answers")).alias("error_share"),
                      "elapsed_avg_ms", F.col("q")[0].alias("elapsed_p50_ms"), F.col("q")[1].alias("elapsed_p95_ms"))


FETCH_HEALTH_COUNTS_SQL = """
WITH m AS (SELECT id AS manifest_id, min(headers.zone) AS zone FROM zone_manifest GROUP BY id HAVING min(headers.zone) IS NOT NULL)
SELECT m.zone, CAST(a.requested_at AS DATE) AS day, count(*) AS answers,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND NOT status BETWEEN 200 AND 299) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS no_response
FROM api_responses a LEFT JOIN m ON a.manifest_id = m.manifest_id
GROUP BY 1, 2
"""


def fetch_health_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return fetch_health_report(read_api_responses(spark, tables_dir), read_manifest(spark, tables_dir))
