"""Operators over each zone's time series: gaps, sessions, ramps, integration, rolling means.

Neighbouring rows come from :mod:`wattflow.operators.ordered`, which splits each
zone's series into time buckets, so no operator sorts a whole zone in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.operators.ordered import bucket_of, carry, with_previous
from wattflow.session import ship_package, use_utc
from wattflow.sources.stores import read_live

ZONE = ["zone"]


def _seconds_between(a, b):
    """Whole seconds from timestamp a to timestamp b."""
    return F.floor((F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000)).cast("bigint")


def _timed(live: DataFrame) -> DataFrame:
    return live.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull())


def daily_energy_estimate(live: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Energy (MWh) per zone and day by the trapezoid rule between adjacent readings.

    Pairs count when both readings fall on the same UTC day and are at most
    ``max_gap_seconds`` apart.
    """
    kept = _timed(live).where(F.col("consumption_total").isNotNull()).select(
        "zone", "id", "getdatadatetime", "consumption_total")
    pairs = with_previous(kept, ZONE, "getdatadatetime", ["id"], ["getdatadatetime", "consumption_total"])
    hours = (F.unix_micros("getdatadatetime") - F.unix_micros("prev_getdatadatetime")) / F.lit(3_600_000_000.0)
    valid = (F.col("prev_getdatadatetime").isNotNull()
             & (F.to_date("prev_getdatadatetime") == F.to_date("getdatadatetime"))
             & ((F.unix_micros("getdatadatetime") - F.unix_micros("prev_getdatadatetime"))
                <= F.lit(max_gap_seconds * 1_000_000)))
    p = pairs.where(valid).select(
        "zone", F.to_date("getdatadatetime").alias("day"), hours.alias("hours"),
        ((F.col("prev_consumption_total") + F.col("consumption_total").cast("double")) / 2 * hours).alias("mwh"))
    return p.groupBy("zone", "day").agg(F.count(F.lit(1)).alias("pairs"), F.sum("hours").alias("covered_hours"),
                                        F.sum("mwh").alias("consumption_mwh"))


def reading_gaps(live: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Adjacent readings of a zone more than ``gap_seconds`` apart."""
    kept = _timed(live).select("zone", "id", "getdatadatetime")
    pairs = with_previous(kept, ZONE, "getdatadatetime", ["id"], ["getdatadatetime"])
    gap = F.unix_micros("getdatadatetime") - F.unix_micros("prev_getdatadatetime")
    return pairs.where(gap > F.lit(gap_seconds * 1_000_000)).select(
        "zone", F.col("prev_getdatadatetime").alias("gap_start"), F.col("getdatadatetime").alias("gap_end"),
        _seconds_between(F.col("prev_getdatadatetime"), F.col("getdatadatetime")).alias("gap_seconds"))


def _grouped_by_gap(rows: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Add the number of the session in keys: a row opens one when it starts over the gap after the row before it ends."""
    w = Window.partitionBy(*keys).orderBy(start)
    since = F.unix_micros(start) - F.unix_micros(F.lag(end).over(w))
    x = rows.withColumn("_opens", F.coalesce((since > F.lit(gap_seconds * 1_000_000)).cast("int"), F.lit(1)))
    return x.withColumn("_session", F.sum("_opens").over(w)).drop("_opens")


def polling_sessions(live: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Runs of a zone's readings with no step longer than ``gap_seconds``.

    Readings are first joined to sessions within each hour, which leaves at most
    one row per gap length and zone; only those rows are then joined across hours.
    """
    hours = _timed(live).select("zone", bucket_of(F.col("getdatadatetime"), 3600).alias("_hour"), "getdatadatetime")
    ends = {"session_start": F.min, "session_end": F.max}
    parts = _grouped_by_gap(hours, ["zone", "_hour"], "getdatadatetime", "getdatadatetime", gap_seconds).groupBy(
        "zone", "_hour", "_session").agg(*[pick("getdatadatetime").alias(name) for name, pick in ends.items()],
                                         F.count(F.lit(1)).alias("readings"))
    whole = _grouped_by_gap(parts.drop("_hour", "_session"), ZONE, "session_start", "session_end", gap_seconds)
    return whole.groupBy("zone", "_session").agg(*[pick(name).alias(name) for name, pick in ends.items()],
                                                 F.sum("readings").alias("readings")).drop("_session")


def source_ramp_rates(live: DataFrame) -> DataFrame:
    """Per zone and consumption source: pairs, largest rise and largest fall between readings.

    Each source has its own series of non-NULL values; every row looks up the
    value before it in all of them at once, so rows are shuffled once and as they are.
    """
    values = {s: F.col(f"cons_{s}").cast("bigint") for s in S.SOURCES}
    kept = _timed(live).select("zone", "id", "getdatadatetime", *[f"cons_{s}" for s in S.SOURCES])
    x = carry(kept, ZONE, "getdatadatetime", ["id"], {f"_before_{s}": value for s, value in values.items()})
    changes = {s: value - F.col(f"_before_{s}") for s, value in values.items()}
    per = x.groupBy("zone").agg(*[
        F.struct(F.lit(s).alias("source"), F.count(change).alias("pairs"), F.max(change).alias("max_ramp_up"),
                 F.min(change).alias("max_ramp_down")).alias(s) for s, change in changes.items()])
    return per.select("zone", F.inline(F.array(*S.SOURCES)))


def rolling_consumption_avg(live: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Per reading: count and mean consumption of the zone's rows in (t - window, t].

    Rows are bucketed by the window length; each bucket also sees a copy of the
    previous bucket's rows as context, so every frame lies inside one
    (zone, bucket) partition.
    """
    kept = _timed(live).select("zone", "id", "getdatadatetime", "consumption_total")
    b = bucket_of(F.col("getdatadatetime"), window_seconds)
    # Each row once in its own bucket and once as context of the next, from a single scan.
    both = kept.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")).select(
        "zone", "id", "getdatadatetime", "consumption_total", (b + F.col("_shift")).alias("_b"),
        (F.col("_shift") == 1).alias("_context"))
    micros = F.unix_micros("getdatadatetime")
    w = Window.partitionBy("zone", "_b").orderBy(micros).rangeBetween(-(window_seconds * 1_000_000 - 1), 0)
    out = both.select("id", "zone", "getdatadatetime", "_context",
                      F.count(F.lit(1)).over(w).alias("rolling_readings"),
                      F.avg("consumption_total").over(w).alias("rolling_avg"))
    return out.where(~F.col("_context")).drop("_context")


PAIR_SUMS_SCHEMA = ("zone_a string, zone_b string, n double, sa double, sb double, saa double, sbb double, "
                    "sab double, min_a double, max_a double, min_b double, max_b double")


def _gram(hours: "pd.DataFrame"):
    """Pair sums over complete hours: one row per zone pair present together in them."""
    import numpy as np
    import pandas as pd

    wide = hours.pivot_table(index="hour", columns="zone", values="v", aggfunc="first")
    zones = sorted(wide.columns, key=lambda z: z.encode("utf-8"))
    if len(zones) < 2:
        return None
    x = wide[zones].to_numpy(dtype="float64")
    m = ~np.isnan(x)
    x0 = np.where(m, x, 0.0)
    mf = m.astype("float64")
    n, sa, saa, sab = mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0
    nz = len(zones)
    mins, maxs = np.full((nz, nz), np.inf), np.full((nz, nz), -np.inf)
    for j in range(nz):
        both = m & m[:, [j]]
        mins[:, j] = np.min(np.where(both, x, np.inf), axis=0)
        maxs[:, j] = np.max(np.where(both, x, -np.inf), axis=0)
    ia, ib = np.triu_indices(nz, k=1)
    keep = n[ia, ib] > 0
    ia, ib = ia[keep], ib[keep]
    return pd.DataFrame({
        "zone_a": [zones[i] for i in ia], "zone_b": [zones[j] for j in ib],
        "n": n[ia, ib], "sa": sa[ia, ib], "sb": sa[ib, ia], "saa": saa[ia, ib], "sbb": saa[ib, ia],
        "sab": sab[ia, ib], "min_a": mins[ia, ib], "max_a": maxs[ia, ib], "min_b": mins[ib, ia],
        "max_b": maxs[ib, ia]})


def _pair_sums(batches):
    """mapInPandas body: rows sorted by hour in, pair sums of complete hours out.

    The hour that continues into the next Arrow batch is held back, so every
    hour is pivoted whole and memory stays at one batch.
    """
    import pandas as pd

    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf["hour"].iloc[-1]
        done, pending = pdf[pdf["hour"] != last], pdf[pdf["hour"] == last]
        out = _gram(done) if not done.empty else None
        if out is not None and not out.empty:
            yield out
    if pending is not None and not pending.empty:
        out = _gram(pending)
        if out is not None and not out.empty:
            yield out


def zone_pair_correlation(live: DataFrame, min_common_hours: int = 24) -> DataFrame:
    """Pearson correlation of hourly mean consumption for every pair of zones.

    Each task receives whole hours (repartitioned and sorted by hour), pivots
    them locally and adds up the pairwise sums with matrix products; one
    aggregation combines the tasks.  No pair of rows is ever joined and no
    zone list passes through the Spark driver.
    """
    ship_package(live.sparkSession)
    kept = _timed(live).where(F.col("consumption_total").isNotNull())
    hourly = kept.groupBy("zone", F.date_trunc("hour", "getdatadatetime").alias("hour")).agg(
        F.avg("consumption_total").alias("v"))
    ordered = hourly.repartition("hour").sortWithinPartitions("hour")
    sums = ordered.mapInPandas(_pair_sums, PAIR_SUMS_SCHEMA)
    tot = sums.groupBy("zone_a", "zone_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("min_a").alias("min_a"), F.max("max_a").alias("max_a"),
        F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b"))
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    constant = (F.col("min_a") == F.col("max_a")) | (F.col("min_b") == F.col("max_b"))
    corr = F.when(constant | (va <= 0) | (vb <= 0), F.lit(None)).otherwise(
        F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
    return tot.where(n >= min_common_hours).select(
        "zone_a", "zone_b", n.cast("bigint").alias("common_hours"), corr.cast("double").alias("correlation"))


def daily_energy_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_energy_estimate(read_live(spark, tables_dir))


def reading_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return reading_gaps(read_live(spark, tables_dir))


def polling_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return polling_sessions(read_live(spark, tables_dir))


def source_ramp_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_ramp_rates(read_live(spark, tables_dir))


def rolling_consumption_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return rolling_consumption_avg(read_live(spark, tables_dir))


def zone_pair_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return zone_pair_correlation(read_live(spark, tables_dir))


# SQL oracles over the tables as views, for tests (a plain window per zone states the result).
READING_GAPS_SQL = """
SELECT zone, prev AS gap_start, getdatadatetime AS gap_end,
       CAST(floor(epoch_us(getdatadatetime) - epoch_us(prev)) // 1000000 AS BIGINT) AS gap_seconds
FROM (SELECT zone, getdatadatetime,
             lag(getdatadatetime) OVER (PARTITION BY zone ORDER BY getdatadatetime, id) AS prev
      FROM live_readings WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL)
WHERE epoch_us(getdatadatetime) - epoch_us(prev) > 900000000
"""

DAILY_ENERGY_ESTIMATE_SQL = """
WITH p AS (
  SELECT zone, getdatadatetime AS t2, consumption_total AS x2,
         lag(getdatadatetime) OVER w AS t1, lag(consumption_total) OVER w AS x1
  FROM live_readings
  WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL AND consumption_total IS NOT NULL
  WINDOW w AS (PARTITION BY zone ORDER BY getdatadatetime, id))
SELECT zone, CAST(t2 AS DATE) AS day, count(*) AS pairs,
       sum((epoch_us(t2) - epoch_us(t1)) / 3600000000.0) AS covered_hours,
       sum((x1 + x2) / 2.0 * (epoch_us(t2) - epoch_us(t1)) / 3600000000.0) AS consumption_mwh
FROM p WHERE t1 IS NOT NULL AND CAST(t1 AS DATE) = CAST(t2 AS DATE) AND epoch_us(t2) - epoch_us(t1) <= 3600000000
GROUP BY 1, 2
"""

ROLLING_CONSUMPTION_AVG_SQL = """
SELECT a.id, a.zone, a.getdatadatetime, count(*) AS rolling_readings, avg(b.consumption_total) AS rolling_avg
FROM live_readings a JOIN live_readings b
  ON a.zone = b.zone AND b.getdatadatetime <= a.getdatadatetime
 AND b.getdatadatetime > a.getdatadatetime - INTERVAL 1 HOUR
WHERE a.zone IS NOT NULL AND a.getdatadatetime IS NOT NULL
GROUP BY a.id, a.zone, a.getdatadatetime
"""

POLLING_SESSIONS_SQL = """
WITH o AS (
  SELECT zone, getdatadatetime AS t,
         CASE WHEN lag(getdatadatetime) OVER w IS NULL
                OR epoch_us(getdatadatetime) - epoch_us(lag(getdatadatetime) OVER w) > 900000000 THEN 1 ELSE 0 END
           AS opens
  FROM live_readings WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL
  WINDOW w AS (PARTITION BY zone ORDER BY getdatadatetime, id)),
s AS (SELECT zone, t, sum(opens) OVER (PARTITION BY zone ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT zone, min(t) AS session_start, max(t) AS session_end, count(*) AS readings FROM s GROUP BY zone, sid
"""

SOURCE_RAMP_RATES_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT zone, id, getdatadatetime, '{s}' AS source, CAST(cons_{s} AS BIGINT) AS mw FROM live_readings "
        "WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL" for s in S.SOURCES)
    + "), p AS (SELECT zone, source, mw - lag(mw) OVER (PARTITION BY zone, source ORDER BY getdatadatetime, id) "
    "AS change FROM l WHERE mw IS NOT NULL), a AS (SELECT zone, source, count(change) AS pairs, "
    "max(change) AS max_ramp_up, min(change) AS max_ramp_down FROM p GROUP BY 1, 2), "
    "g AS (SELECT DISTINCT zone FROM live_readings WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL), "
    "s AS (SELECT unnest(['" + "', '".join(S.SOURCES) + "']) AS source) "
    "SELECT g.zone, s.source, coalesce(a.pairs, 0) AS pairs, a.max_ramp_up, a.max_ramp_down "
    "FROM g CROSS JOIN s LEFT JOIN a ON a.zone = g.zone AND a.source = s.source"
)

ZONE_PAIR_CORRELATION_SQL = """
WITH h AS (
  SELECT zone, date_trunc('hour', getdatadatetime) AS hour, avg(consumption_total) AS v
  FROM live_readings WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL AND consumption_total IS NOT NULL
  GROUP BY 1, 2)
SELECT a.zone AS zone_a, b.zone AS zone_b, count(*) AS common_hours,
       CASE WHEN min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL ELSE corr(a.v, b.v) END AS correlation
FROM h a JOIN h b ON a.hour = b.hour AND a.zone < b.zone
GROUP BY 1, 2 HAVING count(*) >= 24
"""
