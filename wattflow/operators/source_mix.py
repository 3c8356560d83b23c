"""Breakdowns by generation source: mix, shares, rankings, long format, cube, carbon.

Wide rows are aggregated first (one pass, partial aggregation per task) and
only the small per-group result is unpivoted, so no operator multiplies the
input rows before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.operators.zone_stats import with_null_row
from wattflow.session import use_utc
from wattflow.sources.stores import read_live

DIRECTIONS = {"consumption": "cons", "production": "prod"}


def _unpivot(sums: DataFrame, keys: list[str], direction_prefixes: dict[str, str], value: str) -> DataFrame:
    """One row per key, direction and source from columns named ``<prefix>_<source>``."""
    entries = [F.struct(F.lit(d).alias("direction"), F.lit(s).alias("source"), F.col(f"{p}_{s}").alias(value))
               for d, p in direction_prefixes.items() for s in S.SOURCES]
    return sums.select(*keys, F.inline(F.array(*entries)))


def source_mix(live: DataFrame) -> DataFrame:
    """Per zone, direction and source: summed MW and its share of the ten-source sum."""
    kept = live.where(F.col("zone").isNotNull())
    cols = S.CONS_COLUMNS + S.PROD_COLUMNS
    sums = kept.groupBy("zone").agg(*[F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(c) for c in cols])
    long = _unpivot(sums, ["zone"], DIRECTIONS, "mw")
    total = F.sum("mw").over(Window.partitionBy("zone", "direction"))
    return long.select("zone", "direction", "source", "mw",
                       F.when(total != 0, F.col("mw") / total).alias("share"))


def clean_energy_share(live: DataFrame) -> DataFrame:
    """Per zone: renewable and fossil-free share of consumption, NULL cells counting as 0."""
    kept = live.where(F.col("zone").isNotNull())

    def total(c):
        return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0))

    renewable = total(f"cons_{S.RENEWABLE_SOURCES[0]}")
    for s in S.RENEWABLE_SOURCES[1:]:
        renewable = renewable + total(f"cons_{s}")
    agg = kept.groupBy("zone").agg(renewable.alias("renewable_mw"), total("cons_nuclear").alias("nuclear_mw"),
                                   total("consumption_total").alias("consumption_mw"))
    denom = F.when(F.col("consumption_mw") != 0, F.col("consumption_mw").cast("double"))
    return agg.select("zone", "renewable_mw", "nuclear_mw", "consumption_mw",
                      (F.col("renewable_mw") / denom).alias("renewable_share"),
                      ((F.col("renewable_mw") + F.col("nuclear_mw")) / denom).alias("fossil_free_share"))


def source_share_ranking(live: DataFrame) -> DataFrame:
    """Per zone and UTC day, the ten consumption sources ranked by summed MW (ties by name)."""
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    sums = kept.groupBy("zone", F.to_date("getdatadatetime").alias("day")).agg(
        *[F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(c) for c in S.CONS_COLUMNS])
    long = _unpivot(sums, ["zone", "day"], {"consumption": "cons"}, "mw").drop("direction")
    w = Window.partitionBy("zone", "day").orderBy(F.col("mw").desc(), F.col("source").asc())
    return long.select("zone", "day", "source", "mw", F.row_number().over(w).cast("int").alias("rank"))


def source_long_format(live: DataFrame) -> DataFrame:
    """One row per reading, direction and source, with that column's value (NULL kept)."""
    return _unpivot(live.select("id", "zone", "getdatadatetime", *S.CONS_COLUMNS, *S.PROD_COLUMNS),
                    ["id", "zone", "getdatadatetime"], DIRECTIONS, "mw")


def mix_cube(live: DataFrame) -> DataFrame:
    """Consumption by zone and source with every subtotal (NULL meaning 'all'); the grand total is always there."""
    kept = live.where(F.col("zone").isNotNull())
    sums = kept.groupBy("zone").agg(
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in S.CONS_COLUMNS])
    long = _unpivot(sums, ["zone"], {"consumption": "cons"}, "mw").drop("direction")
    return (with_null_row(long).cube("zone", "source").agg(F.coalesce(F.sum("mw"), F.lit(0)).alias("mw"), F.grouping_id().alias("_g"))
            .where("_g = 3 or zone is not null or source is not null")
            .select("zone", "source", "mw"))


# Life-cycle emission factors in gCO2eq/kWh (IPCC AR5 WG3 Annex III medians; oil and
# unknown use commonly published estimates), in source order.
EMISSION_FACTORS = {
    "nuclear": 12.0,
    "geothermal": 38.0,
    "biomass": 230.0,
    "coal": 820.0,
    "solar": 45.0,
    "wind": 11.0,
    "hydro": 24.0,
    "gas": 490.0,
    "oil": 650.0,
    "unknown": 700.0,
}


def carbon_intensity_estimate(live: DataFrame, factors: dict[str, float] | None = None) -> DataFrame:
    """Estimated carbon intensity (gCO2eq/kWh) of each zone's consumption per UTC hour.

    Each hour's consumption by source is averaged over the hour's readings; the
    intensity is the MW-weighted mean of the source factors.  NULL when the hour
    has no source MW at all.
    """
    factors = factors or EMISSION_FACTORS
    kept = live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())
    hourly = kept.groupBy("zone", F.date_trunc("hour", "getdatadatetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.coalesce(F.avg(f"cons_{s}"), F.lit(0.0)).alias(s) for s in S.SOURCES])
    mw: Column = sum((F.col(s) for s in S.SOURCES), F.lit(0.0))
    emitted: Column = sum((F.col(s) * F.lit(factors[s]) for s in S.SOURCES), F.lit(0.0))
    fossil: Column = F.col("coal") + F.col("gas") + F.col("oil")
    return hourly.select(
        "zone", "hour_start", "readings", mw.alias("consumption_mw"),
        F.when(mw > 0, emitted / mw).alias("carbon_intensity_g_per_kwh"),
        F.when(mw > 0, fossil / mw).alias("fossil_share"),
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_mix(read_live(spark, tables_dir))


def clean_energy_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_energy_share(read_live(spark, tables_dir))


def source_share_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_share_ranking(read_live(spark, tables_dir))


def source_long_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_long_format(read_live(spark, tables_dir))


def mix_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return mix_cube(read_live(spark, tables_dir))


def carbon_intensity_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return carbon_intensity_estimate(read_live(spark, tables_dir))


# SQL oracles over the tables as views, for tests.
SOURCE_MIX_SQL = (
    "WITH s AS (SELECT zone, "
    + ", ".join(f"CAST(coalesce(sum({p}_{s}), 0) AS BIGINT) AS {p}_{s}" for p in ("cons", "prod") for s in S.SOURCES)
    + " FROM live_readings WHERE zone IS NOT NULL GROUP BY zone), l AS ("
    + " UNION ALL ".join(
        f"SELECT zone, '{d}' AS direction, '{s}' AS source, {p}_{s} AS mw FROM s"
        for d, p in DIRECTIONS.items() for s in S.SOURCES)
    + ") SELECT zone, direction, source, mw, CASE WHEN sum(mw) OVER (PARTITION BY zone, direction) <> 0 "
    "THEN mw / sum(mw) OVER (PARTITION BY zone, direction) END AS share FROM l"
)

CLEAN_ENERGY_SHARE_SQL = (
    "WITH a AS (SELECT zone, "
    + " + ".join(f"CAST(coalesce(sum(cons_{s}), 0) AS BIGINT)" for s in S.RENEWABLE_SOURCES)
    + " AS renewable_mw, CAST(coalesce(sum(cons_nuclear), 0) AS BIGINT) AS nuclear_mw, "
    "CAST(coalesce(sum(consumption_total), 0) AS BIGINT) AS consumption_mw "
    "FROM live_readings WHERE zone IS NOT NULL GROUP BY zone) "
    "SELECT *, CASE WHEN consumption_mw <> 0 THEN renewable_mw / consumption_mw END AS renewable_share, "
    "CASE WHEN consumption_mw <> 0 THEN (renewable_mw + nuclear_mw) / consumption_mw END AS fossil_free_share FROM a"
)

SOURCE_SHARE_RANKING_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT zone, CAST(getdatadatetime AS DATE) AS day, '{s}' AS source, cons_{s} AS v FROM live_readings "
        "WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL" for s in S.SOURCES)
    + "), a AS (SELECT zone, day, source, CAST(coalesce(sum(v), 0) AS BIGINT) AS mw FROM l GROUP BY 1, 2, 3) "
    "SELECT zone, day, source, mw, CAST(row_number() OVER (PARTITION BY zone, day ORDER BY mw DESC, source) "
    "AS INTEGER) AS rank FROM a"
)

SOURCE_LONG_FORMAT_SQL = " UNION ALL ".join(
    f"SELECT id, zone, getdatadatetime, '{d}' AS direction, '{s}' AS source, {p}_{s} AS mw FROM live_readings"
    for d, p in DIRECTIONS.items() for s in S.SOURCES)

MIX_CUBE_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(f"SELECT zone, '{s}' AS source, cons_{s} AS v FROM live_readings WHERE zone IS NOT NULL"
                         for s in S.SOURCES)
    + ") SELECT zone, source, CAST(coalesce(sum(v), 0) AS BIGINT) AS mw FROM l GROUP BY CUBE (zone, source)"
)
