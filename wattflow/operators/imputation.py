"""Filling missing source values by linear interpolation in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.readings import flatten_messages
from wattflow.operators.ordered import carry
from wattflow.session import use_utc
from wattflow.sources.stores import read_topic_table

SOURCE_COLUMNS = S.CONS_COLUMNS + S.PROD_COLUMNS


def interpolate(rows: DataFrame, keys: list[str], ts: str, order: list[str], columns: list[str]) -> DataFrame:
    """Replace NULLs in ``columns`` by linear interpolation in time within each keys group.

    The nearest earlier and later non-NULL values (with their times) come from
    bucketed neighbour lookups.  With both sides the value is
    a + (b - a) * (t - ta) / (tb - ta), the mean when ta = tb, rounded half away
    from zero in exact integer arithmetic; with one side that side's value.
    """
    secs = F.unix_seconds(F.col(ts))
    prev_items = {f"_p_{c}": F.when(F.col(c).isNotNull(), F.struct(secs.alias("t"), F.col(c).cast("bigint").alias("v")))
                  for c in columns}
    next_items = {f"_n_{c}": F.when(F.col(c).isNotNull(), F.struct(secs.alias("t"), F.col(c).cast("bigint").alias("v")))
                  for c in columns}
    x = carry(rows, keys, ts, order, prev_items, "previous", following=next_items)
    t = F.unix_seconds(F.col(ts))
    out = []
    for c in columns:
        a, ta = F.col(f"_p_{c}.v"), F.col(f"_p_{c}.t")
        b, tb = F.col(f"_n_{c}.v"), F.col(f"_n_{c}.t")
        num = F.when(ta == tb, a + b).otherwise(a * (tb - t) + b * (t - ta))
        den = F.when(ta == tb, F.lit(2).cast("bigint")).otherwise(tb - ta)
        both = _half_away(num, den)
        filled = (F.when(F.col(c).isNotNull(), F.col(c).cast("bigint"))
                  .when(a.isNotNull() & b.isNotNull(), both)
                  .when(a.isNotNull(), a).otherwise(b))
        out.append(filled.cast("int").alias(c))
    return x.select(*[F.col(c) for c in rows.columns if c not in columns], *out).select(*rows.columns)


def _half_away(num: Column, den: Column) -> Column:
    """num / den (den > 0) rounded half away from zero using integer division only."""
    two_num = F.lit(2) * num
    two_den = F.lit(2) * den
    up = two_num + den
    down = F.negative(two_num) + den
    return F.when(num >= 0, _idiv(up, two_den)).otherwise(F.negative(_idiv(down, two_den)))


def _idiv(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs (floor)."""
    # The remainder goes first: a decimal quotient is itself rounded after some places.
    return ((a - a % b).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def missing_value_imputation(topic: DataFrame) -> DataFrame:
    """Each record's 20 source values with NULLs interpolated from the same zone's neighbours."""
    rows = flatten_messages(topic, keep=S.TOPIC_POSITION, fill=False, fetch_as="timestamp")
    rows = rows.where(F.col("zone").isNotNull() & F.col("getdatadatetime").isNotNull()).select(
        *S.TOPIC_POSITION, "zone", "getdatadatetime", *SOURCE_COLUMNS)
    return interpolate(rows, ["zone"], "getdatadatetime", S.TOPIC_POSITION, SOURCE_COLUMNS)


def missing_value_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return missing_value_imputation(read_topic_table(spark, tables_dir))
