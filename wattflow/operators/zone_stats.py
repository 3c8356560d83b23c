"""Per-zone aggregations over flat readings: summaries, trends, profiles and roll-ups.

All of them are single hash aggregations with map-side partial aggregation, so
a hot zone is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.session import use_utc
from wattflow.sources.stores import read_live, read_topic_table


def _sum_bigint(c: str):
    return F.sum(F.col(c).cast("bigint"))


def zone_history_summary(archive: DataFrame) -> DataFrame:
    """Per zone: row count, and the sum and average of the four totals."""
    totals = [("consumption", "consumption_total"), ("production", "production_total"),
              ("import", "import_total"), ("export", "export_total")]
    agg = archive.where(F.col("zone").isNotNull()).groupBy("zone").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.coalesce(_sum_bigint(c), F.lit(0)).alias(f"{n}_sum") for n, c in totals],
    )
    return agg.select(
        "zone", "readings", *[f"{n}_sum" for n, _ in totals],
        *[(F.col(f"{n}_sum") / F.col("readings")).alias(f"{n}_avg") for n, _ in totals],
    )


def latest_zone_status(live: DataFrame) -> DataFrame:
    """Per zone, the row with the greatest fetch time, ties broken by the greatest id."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    row = F.struct(*[F.col(c) for c in S.FLAT_COLUMNS])
    latest = kept.groupBy("zone").agg(F.max_by(row, F.struct("getdatadatetime", "id")).alias("r"))
    return latest.select(*[F.col("r").getField(c).alias(c) for c in S.FLAT_COLUMNS])


def bucket_start(ts, seconds: int):
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def zone_trend(live: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Average consumption and production per zone and time bucket."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    return (kept.groupBy("zone", bucket_start(F.col("getdatadatetime"), bucket_seconds).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("consumption_total").alias("consumption_avg"),
                 F.avg("production_total").alias("production_avg")))


def hourly_load_profile(live: DataFrame) -> DataFrame:
    """Average consumption and production per zone and UTC hour of day."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    return (kept.groupBy("zone", F.hour("getdatadatetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("consumption_total").alias("consumption_avg"),
                 F.avg("production_total").alias("production_avg")))


def daily_zone_profile(live: DataFrame) -> DataFrame:
    """Per zone and UTC day: count, min/avg/max consumption and the time of the peak."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull()
                      & F.col("consumption_total").isNotNull())
    # The peak row is the greatest consumption, then the earliest time, then the smallest id.
    peak_rank = F.struct(F.negative(F.col("consumption_total").cast("bigint")), F.col("getdatadatetime"), F.col("id"))
    return (kept.groupBy("zone", F.to_date("getdatadatetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("consumption_total").alias("consumption_min"),
                 F.avg("consumption_total").alias("consumption_avg"),
                 F.max("consumption_total").alias("consumption_max"),
                 F.min_by("getdatadatetime", peak_rank).alias("peak_time")))


def with_null_row(df: DataFrame) -> DataFrame:
    """df and one row of nulls, which gives a grand total its row even without input."""
    return df.unionByName(df.sparkSession.range(1).drop("id"), allowMissingColumns=True)


def zone_day_rollup(live: DataFrame) -> DataFrame:
    """Readings and consumption per zone and day, with zone subtotals and a grand total, which is always there."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    rows = with_null_row(kept.select("zone", F.to_date("getdatadatetime").alias("day"), "consumption_total", F.lit(1).alias("reading")))
    agg = (rows.rollup("zone", "day")
           .agg(F.count("reading").alias("readings"),
                F.coalesce(_sum_bigint("consumption_total"), F.lit(0)).alias("consumption_sum"),
                F.grouping_id().alias("_g"))
           .where("_g = 3 or zone is not null"))
    level = F.when(F.col("_g") == 0, "zone_day").when(F.col("_g") == 1, "zone").otherwise("all")
    return agg.select(level.alias("level"), "zone", "day", "readings", "consumption_sum")


def hourly_mix_pivot(live: DataFrame) -> DataFrame:
    """Per zone and clock hour, the average of each consumption source in its own column."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    return (kept.groupBy("zone", F.date_trunc("hour", "getdatadatetime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[F.avg(f"cons_{s}").alias(f"cons_{s}_avg") for s in S.SOURCES]))


def net_exporter_hours(live: DataFrame) -> DataFrame:
    """Per zone and day, the hours observed and those with average production above consumption."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull()
                      & F.col("production_total").isNotNull() & F.col("consumption_total").isNotNull())
    hourly = (kept.groupBy("zone", F.date_trunc("hour", "getdatadatetime").alias("hour"))
              .agg(F.avg(F.col("production_total").cast("bigint") - F.col("consumption_total").cast("bigint"))
                   .alias("net")))
    return (hourly.groupBy("zone", F.to_date("hour").alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("observed_hours"),
                 F.count(F.when(F.col("net") > 0, 1)).cast("int").alias("exporter_hours")))


def peak_readings_top_k(live: DataFrame, k: int = 10) -> DataFrame:
    """Per zone, the k readings with the highest consumption (ties by id).

    The row-number filter lets Spark insert a partial per-partition group limit
    before the shuffle, so at most k rows per zone leave each task.
    """
    kept = live.where(F.col("zone").isNotNull() & F.col("consumption_total").isNotNull())
    w = Window.partitionBy("zone").orderBy(F.col("consumption_total").desc(), F.col("id").asc())
    ranked = kept.select("zone", "id", "getdatadatetime", "consumption_total",
                         F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "zone", F.col("rank").cast("int").alias("rank"), "id", "getdatadatetime", "consumption_total")


def net_balance(live: DataFrame) -> DataFrame:
    """Per reading: production minus consumption, and imports minus exports."""
    return live.select(
        "id", "zone", "getdatadatetime",
        (F.col("production_total").cast("bigint") - F.col("consumption_total").cast("bigint")).alias("net_generation_mw"),
        (F.col("import_total").cast("bigint") - F.col("export_total").cast("bigint")).alias("net_import_mw"),
    )


def totals_consistency(live: DataFrame) -> DataFrame:
    """Readings whose copied total differs from the sum of its ten source columns."""
    def gap(total, parts):
        s = F.col(parts[0]).cast("bigint")
        for p in parts[1:]:
            s = s + F.col(p).cast("bigint")
        return F.col(total).cast("bigint") - s

    out = live.select("id", "zone", gap("consumption_total", S.CONS_COLUMNS).alias("consumption_gap"),
                      gap("production_total", S.PROD_COLUMNS).alias("production_gap"))
    def differs(c):
        return F.coalesce(F.col(c) != 0, F.lit(False))

    return out.where(differs("consumption_gap") | differs("production_gap"))


# Jobs over a folder of tables -------------------------------------------------------------


def zone_history_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattflow.plans.archive import archive_rows

    use_utc(spark)
    return zone_history_summary(archive_rows(read_topic_table(spark, tables_dir)))


def latest_zone_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return latest_zone_status(read_live(spark, tables_dir))


def zone_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return zone_trend(read_live(spark, tables_dir))


def hourly_load_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return hourly_load_profile(read_live(spark, tables_dir))


def daily_zone_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_zone_profile(read_live(spark, tables_dir))


def zone_day_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return zone_day_rollup(read_live(spark, tables_dir))


def hourly_mix_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return hourly_mix_pivot(read_live(spark, tables_dir))


def net_exporter_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return net_exporter_hours(read_live(spark, tables_dir))


def peak_readings_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return peak_readings_top_k(read_live(spark, tables_dir))


def net_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return net_balance(read_live(spark, tables_dir))


def totals_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return totals_consistency(read_live(spark, tables_dir))


def consumption_quantiles_approx(live: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: exact count and approximate 50th, 90th and 99th percentile of consumption.

    ``percentile_approx`` keeps a bounded sketch per zone (rank error at most
    n / accuracy) and merges sketches across tasks, so a hot zone never needs
    its values in one place.
    """
    kept = live.where(F.col("zone").isNotNull() & F.col("consumption_total").isNotNull())
    agg = kept.groupBy("zone").agg(F.count(F.lit(1)).alias("readings"),
                                   F.percentile_approx("consumption_total", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("zone", "readings", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def consumption_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return consumption_quantiles_approx(read_live(spark, tables_dir))


# SQL oracles: the same results stated in DuckDB SQL over the tables as views, for tests.
_KEPT = "zone IS NOT NULL AND getdatadatetime IS NOT NULL"
_COLS = ", ".join(S.FLAT_COLUMNS)

LATEST_ZONE_STATUS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY getdatadatetime DESC, id DESC) AS rn
  FROM live_readings WHERE {_KEPT}) WHERE rn = 1
"""

ZONE_TREND_SQL = f"""
SELECT zone, date_trunc('hour', getdatadatetime) AS bucket_start, count(*) AS readings,
       avg(consumption_total) AS consumption_avg, avg(production_total) AS production_avg
FROM live_readings WHERE {_KEPT} GROUP BY 1, 2
"""

HOURLY_LOAD_PROFILE_SQL = f"""
SELECT zone, CAST(hour(getdatadatetime) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(consumption_total) AS consumption_avg, avg(production_total) AS production_avg
FROM live_readings WHERE {_KEPT} GROUP BY 1, 2
"""

DAILY_ZONE_PROFILE_SQL = f"""
WITH k AS (SELECT * FROM live_readings WHERE {_KEPT} AND consumption_total IS NOT NULL),
peak AS (SELECT zone, CAST(getdatadatetime AS DATE) AS day, getdatadatetime AS peak_time,
           row_number() OVER (PARTITION BY zone, CAST(getdatadatetime AS DATE)
                              ORDER BY consumption_total DESC, getdatadatetime, id) AS rn FROM k)
SELECT k.zone, CAST(k.getdatadatetime AS DATE) AS day, count(*) AS readings,
       min(consumption_total) AS consumption_min, avg(consumption_total) AS consumption_avg,
       max(consumption_total) AS consumption_max, any_value(peak.peak_time) AS peak_time
FROM k JOIN peak ON peak.zone = k.zone AND peak.day = CAST(k.getdatadatetime AS DATE) AND peak.rn = 1
GROUP BY 1, 2
"""

ZONE_DAY_ROLLUP_SQL = f"""
SELECT CASE grouping(zone, CAST(getdatadatetime AS DATE)) WHEN 0 THEN 'zone_day' WHEN 1 THEN 'zone' ELSE 'all' END
         AS level,
       zone, CAST(getdatadatetime AS DATE) AS day, count(*) AS readings,
       CAST(coalesce(sum(consumption_total), 0) AS BIGINT) AS consumption_sum
FROM live_readings WHERE {_KEPT}
GROUP BY ROLLUP (zone, CAST(getdatadatetime AS DATE))
"""

HOURLY_MIX_PIVOT_SQL = (
    "SELECT zone, date_trunc('hour', getdatadatetime) AS hour_start, count(*) AS readings, "
    + ", ".join(f"avg(cons_{s}) AS cons_{s}_avg" for s in S.SOURCES)
    + f" FROM live_readings WHERE {_KEPT} GROUP BY 1, 2"
)

NET_EXPORTER_HOURS_SQL = f"""
WITH h AS (
  SELECT zone, date_trunc('hour', getdatadatetime) AS hour,
         avg(CAST(production_total AS BIGINT) - CAST(consumption_total AS BIGINT)) AS net
  FROM live_readings
  WHERE {_KEPT} AND production_total IS NOT NULL AND consumption_total IS NOT NULL GROUP BY 1, 2)
SELECT zone, CAST(hour AS DATE) AS day, CAST(count(*) AS INTEGER) AS observed_hours,
       CAST(count(*) FILTER (WHERE net > 0) AS INTEGER) AS exporter_hours
FROM h GROUP BY 1, 2
"""

PEAK_READINGS_TOP_K_SQL = """
SELECT zone, CAST(rn AS INTEGER) AS rank, id, getdatadatetime, consumption_total FROM (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY consumption_total DESC, id) AS rn
  FROM live_readings WHERE zone IS NOT NULL AND consumption_total IS NOT NULL) WHERE rn <= 10
"""

NET_BALANCE_SQL = """
SELECT id, zone, getdatadatetime,
       CAST(production_total AS BIGINT) - CAST(consumption_total AS BIGINT) AS net_generation_mw,
       CAST(import_total AS BIGINT) - CAST(export_total AS BIGINT) AS net_import_mw
FROM live_readings
"""

TOTALS_CONSISTENCY_SQL = (
    "SELECT id, zone, consumption_gap, production_gap FROM (SELECT id, zone, "
    "CAST(consumption_total AS BIGINT) - (" + " + ".join(f"CAST({c} AS BIGINT)" for c in S.CONS_COLUMNS)
    + ") AS consumption_gap, CAST(production_total AS BIGINT) - ("
    + " + ".join(f"CAST({c} AS BIGINT)" for c in S.PROD_COLUMNS)
    + ") AS production_gap FROM live_readings) "
    "WHERE coalesce(consumption_gap <> 0, false) OR coalesce(production_gap <> 0, false)"
)

CONSUMPTION_QUANTILES_EXACT_SQL = """
SELECT zone, count(*) AS readings,
       quantile_disc(consumption_total, 0.5) AS p50, quantile_disc(consumption_total, 0.9) AS p90,
       quantile_disc(consumption_total, 0.99) AS p99
FROM live_readings WHERE zone IS NOT NULL AND consumption_total IS NOT NULL GROUP BY 1
"""
