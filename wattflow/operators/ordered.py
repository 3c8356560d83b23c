"""Neighbours in time order without putting a whole zone into one task.

Many questions look at a row's neighbours in a zone's time order: the previous
reading (gaps, ramps, energy integration), the last non-NULL value before it
(interpolation, as-of lookups) or its position.  A window partitioned by zone
alone would sort all of a zone's rows in one task, and one zone may hold a
third of the data.  Instead rows are windowed per (key, time bucket); the rows
at a bucket's edge take their neighbour from a small per-bucket summary, which
is windowed per key (one row per bucket, so tiny).  The summary is joined back
on (key, bucket), the partitioning the row window already has, so the big side
is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600

_B = "_bucket"


def bucket_of(ts: Column, bucket_seconds: int) -> Column:
    """Index of the time bucket holding a timestamp, aligned to the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def carry(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: list[str],
    items: dict[str, Column] | None = None,
    direction: str = "previous",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    following: dict[str, Column] | None = None,
) -> DataFrame:
    """For each row, the closest non-NULL value of each item strictly before or after it.

    Rows are ordered by ``ts`` then ``order`` within each ``keys`` group.  Each
    item is a column expression that is NULL where a row should not count, so
    ``F.struct(...)`` carries the neighbouring row and a bare column carries the
    nearest non-NULL value.  ``items`` look in ``direction`` ("previous" or
    "next"); ``following`` items always look at later rows, so one call (one
    shuffle) can serve both directions.  Adds one column per item name.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    items = dict(items or {})
    plan = [(n, c, direction == "previous") for n, c in items.items()]
    plan += [(n, c, False) for n, c in (following or {}).items()]
    tmp = {n: f"_item_{i}" for i, (n, _, _) in enumerate(plan)}
    x = df.withColumn(_B, bucket_of(F.col(ts), bucket_seconds))
    x = x.select("*", *[c.alias(tmp[n]) for n, c, _ in plan])

    ordering = [F.col(ts)] + [F.col(c) for c in order]
    w_up = Window.partitionBy(*keys, _B).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    w_down = Window.partitionBy(*keys, _B).orderBy(*[c.desc() for c in ordering]).rowsBetween(
        Window.unboundedPreceding, -1)
    x = x.select("*", *[F.last(F.col(tmp[n]), ignorenulls=True).over(w_up if back else w_down).alias(f"_in_{tmp[n]}")
                        for n, _, back in plan])

    rank = F.struct(F.col(ts), *[F.col(c) for c in order])
    summary = x.groupBy(*keys, _B).agg(*[
        (F.max_by if back else F.min_by)(F.col(tmp[n]), F.when(F.col(tmp[n]).isNotNull(), rank)).alias(f"_edge_{tmp[n]}")
        for n, _, back in plan])
    b_up = Window.partitionBy(*keys).orderBy(F.col(_B)).rowsBetween(Window.unboundedPreceding, -1)
    b_down = Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _B, *[
        F.last(F.col(f"_edge_{tmp[n]}"), ignorenulls=True).over(b_up if back else b_down).alias(f"_from_{tmp[n]}")
        for n, _, back in plan])
    out = x.join(summary, on=[*keys, _B], how="left")
    return out.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in_{tmp[n]}"), F.col(f"_from_{tmp[n]}")).alias(n) for n, _, _ in plan],
    )


def with_previous(df, keys, ts, order, columns, prefix="prev_", bucket_seconds=DEFAULT_BUCKET_SECONDS):
    """Adds ``prefix + c`` for each column: its value on the preceding row of the same keys."""
    item = F.struct(*[F.col(c).alias(c) for c in columns])
    out = carry(df, keys, ts, order, {"_prev": item}, "previous", bucket_seconds)
    return out.select(*df.columns, *[F.col("_prev").getField(c).alias(prefix + c) for c in columns])


def with_position(df, keys, ts, order, name="position", bucket_seconds=DEFAULT_BUCKET_SECONDS):
    """Adds the 1-based position of each row in its keys group's (ts, order) ordering."""
    b = bucket_of(F.col(ts), bucket_seconds)
    x = df.withColumn(_B, b)
    w = Window.partitionBy(*keys, _B).orderBy(F.col(ts), *[F.col(c) for c in order])
    x = x.withColumn("_rn", F.row_number().over(w))
    counts = x.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = x.join(counts, on=[*keys, _B], how="left")
    return out.select(*df.columns, (F.col("_before") + F.col("_rn")).cast("bigint").alias(name))
