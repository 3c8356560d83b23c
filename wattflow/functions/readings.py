"""Flattening parsed messages into 28-column readings, and type conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import fetch_time, int_text
from wattflow.functions.messages import legacy_zoneid, message_text, number_as_sent, with_decoded


def flat_columns(m: Column, fetch_as: str = "text", zoneid: Column | None = None,
                 text: Column | None = None) -> list[Column]:
    """The 28 reading columns of a parsed message struct, missing numbers left NULL.

    ``fetch_as`` is "text" for the producer's fetch stamp as sent (archive rows)
    or "timestamp" for it parsed from 'yyyy-MM-dd HH:mm:ss' in UTC (keyed rows).
    Given the message ``text``, a number held by a text field keeps its written form.
    """
    def as_sent(name):
        c = m.getField(name)
        return number_as_sent(name, c, text) if text is not None else c

    cons = m.getField("powerConsumptionBreakdown")
    prod = m.getField("powerProductionBreakdown")
    stamp = as_sent("GetDataDateTime")
    cols = [
        as_sent("id").alias("id"),
        (zoneid if zoneid is not None else int_text(m.getField("zoneid"))).alias("zoneid"),
        as_sent("zone").alias("zone"),
        (fetch_time(stamp) if fetch_as == "timestamp" else stamp).alias("getdatadatetime"),
    ]
    cols += [cons.getItem(s).alias(f"cons_{s}") for s in S.SOURCES]
    cols += [prod.getItem(s).alias(f"prod_{s}") for s in S.SOURCES]
    cols += [m.getField(f).alias(c) for f, c in S.TOTAL_FIELDS.items()]
    return cols


def flatten_messages(
    topic: DataFrame,
    keep=(),
    fill: bool = True,
    fetch_as: str = "text",
    legacy: bool = False,
) -> DataFrame:
    """Flatten topic records into reading rows, one per record.

    ``fill`` turns every NULL int into 0 as the archive and keyed table store
    them; ``legacy`` reproduces the strict zoneid parse that turns quoted ids into 0.
    """
    # Parse once into a struct column, then take fields from it.  Taking each field from
    # its own from_json would let the optimizer prune each to a one-field parse: one
    # JSON parse per output column instead of one per message.
    extra = [legacy_zoneid("value").alias("_zid")] if legacy else []
    x = topic.select(*keep, message_text("value").alias("_t"), *extra)
    x = with_decoded(x, list(keep) + (["_zid"] if legacy else []), "_t", S.message_schema(S.FLAT_MESSAGE_FIELDS))

    def sent(m: Column) -> Column:
        written = {f: number_as_sent(f, m.getField(f), F.col("_t")) for f in ("id", "zone", "GetDataDateTime")}
        return F.struct(*[written.get(f, m.getField(f)).alias(f) for f in S.FLAT_MESSAGE_FIELDS])

    # The generator keeps later filters above the decode, as in decoded_once.  The long expressions
    # for text fields stand in a lambda and the map lookups behind the generator: in one generated
    # method they would exceed the size up to which the JVM compiles, and run several times slower.
    x = x.select(*keep, *(["_zid"] if legacy else []), F.inline(F.transform(F.array("_m"), sent)))
    flat = x.select(*keep, *flat_columns(F.struct(*S.FLAT_MESSAGE_FIELDS), fetch_as, F.col("_zid") if legacy else None))
    return fill_counts(flat) if fill else flat


def fill_counts(df: DataFrame, columns=None) -> DataFrame:
    """Replace NULL with 0 in zoneid and the 24 count columns; strings stay NULL."""
    cols = columns if columns is not None else ["zoneid"] + S.COUNT_COLUMNS
    return df.fillna(0, subset=[c for c in cols if c in df.columns])


def to_warehouse_rows(df: DataFrame) -> DataFrame:
    """Readings conformed to the warehouse schema by name: text id, 64-bit ints."""
    cols = [F.lower(F.col("id").cast("string")).alias("id")]
    cols += [F.col("zoneid").cast("bigint").alias("zoneid"), F.col("zone"),
             F.col("getdatadatetime").cast("timestamp").alias("getdatadatetime")]
    cols += [F.col(c).cast("bigint").alias(c) for c in S.COUNT_COLUMNS]
    return df.select(*cols)


def fetch_date(stamp: Column) -> Column:
    """UTC date of a valid fetch stamp text, else NULL."""
    return F.to_date(fetch_time(stamp))
