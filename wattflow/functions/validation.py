"""Record validation: why a topic record is not a storable reading.

Checks, first failing wins:

1. ``not_json``: value NULL, empty, not UTF-8, not JSON or not a JSON object;
2. ``error_body``: the object has a top-level ``error`` field;
3. ``bad_id``: id missing or not a UUID (any case);
4. ``bad_zone``: zone missing or not exactly a zone of the manifest;
5. ``bad_fetch_time``: GetDataDateTime missing or not 'yyyy-MM-dd HH:mm:ss';
6. ``bad_breakdown``: consumption or production breakdown missing or unparsable;
7. ``bad_total``: a total is present and not null, yet not a 32-bit JSON integer.

One typed parse feeds every check and the flat row.  The costlier checks (the
error key, the total's raw text) run only for the few records whose typed
fields leave the answer open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattflow import schemas as S
from wattflow.functions.checks import FETCH_TIME_FORMAT, fetch_time, int_text, valid_uuid, zoned_fetch_time
from wattflow.functions.messages import message_text, number_as_sent, with_decoded
from wattflow.functions.readings import fill_counts, flat_columns

REASONS = ["not_json", "error_body", "bad_id", "bad_zone", "bad_fetch_time", "bad_breakdown", "bad_total"]


def _typed_schema() -> T.StructType:
    fields = list(S.message_schema(S.FLAT_MESSAGE_FIELDS).fields)
    return T.StructType(fields + [T.StructField("error", T.StringType())])


def _totals_text_schema() -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in S.TOTAL_FIELDS])


def _reason(m: Column, text: Column, zone_known: Column, fetched: Column) -> Column:
    """The first check that fails, given the decoded message, whether its zone is known, and its fetch time as text."""
    has_error = (F.when(m.getField("error").isNotNull(), True)
                 .when(~(F.instr(text, "error") > 0) & ~(F.instr(text, "\\u") > 0), False)
                 .otherwise(F.coalesce(F.array_contains(F.json_object_keys(text), "error"), F.lit(False))))
    typed_totals_ok = F.lit(True)
    for f in S.TOTAL_FIELDS:
        typed_totals_ok = typed_totals_ok & m.getField(f).isNotNull()
    raw = F.from_json(text, _totals_text_schema())
    bad_total_any = F.lit(False)
    for f in S.TOTAL_FIELDS:
        bad_total_any = bad_total_any | (raw.getField(f).isNotNull() & m.getField(f).isNull())
    bad_total = F.when(typed_totals_ok, False).otherwise(bad_total_any)
    # The decoded struct is NULL unless the text is a whole JSON object.
    return (F.when(m.isNull(), "not_json")
            .when(has_error, "error_body")
            .when(~valid_uuid(m.getField("id")), "bad_id")
            .when(~zone_known, "bad_zone")
            .when(fetch_time(fetched).isNull(), "bad_fetch_time")
            .when(m.getField("powerConsumptionBreakdown").isNull() | m.getField("powerProductionBreakdown").isNull(),
                  "bad_breakdown")
            .when(bad_total, "bad_total"))


def manifest_zones(manifest: DataFrame, name: str) -> DataFrame:
    """The manifest's zones.  It is a small hand-edited file, so the set can be broadcast."""
    return manifest.select(F.col("headers").getField("zone").alias(name)).where(F.col(name).isNotNull()).distinct()


def _decoded(records: DataFrame, keep) -> DataFrame:
    x = records.select(*keep, message_text("value").alias("_text"))
    return with_decoded(x, list(keep), "_text", _typed_schema())


def validated(topic: DataFrame, manifest: DataFrame, keep=("topic", "partition", "offset", "timestamp", "value")) -> DataFrame:
    """Topic records with ``reason`` (NULL when valid) and their 28 archive columns."""
    m = F.col("_m")
    x = _decoded(topic, keep).join(F.broadcast(manifest_zones(manifest, "_zone")), m.getField("zone") == F.col("_zone"), "left")
    reason = _reason(m, F.col("_text"), F.col("_zone").isNotNull(), m.getField("GetDataDateTime"))
    return fill_counts(x.select(*keep, reason.alias("reason"), *flat_columns(m, "text")))


def repaired(records: DataFrame, manifest: DataFrame, keep=("topic", "partition", "offset", "reason", "value")) -> DataFrame:
    """Records with two repairs made: ``reason_after``, what still fails, and their 28 archive columns.

    A missing zone is taken from the manifest entry that the record's zone id
    names (several: the smallest zone).  A zone that is one of the manifest's but
    for spaces around it and small letters becomes that one.  A fetch time written
    as 'yyyy-MM-ddTHH:mm:ssZ' is written as 'yyyy-MM-dd HH:mm:ss'.
    """
    m, text = F.col("_m"), F.col("_text")
    by_id = (manifest.select(int_text(F.col("id")).alias("_id"), F.col("headers").getField("zone").alias("_by_id"))
             .where("_id IS NOT NULL").groupBy("_id").agg(F.min("_by_id").alias("_by_id")))
    x = (_decoded(records, keep)
         .join(F.broadcast(manifest_zones(manifest, "_zone")), m.getField("zone") == F.col("_zone"), "left")
         .join(F.broadcast(manifest_zones(manifest, "_tidied")), F.upper(F.trim(m.getField("zone"))) == F.col("_tidied"), "left")
         .join(F.broadcast(by_id), int_text(m.getField("zoneid")) == F.col("_id"), "left"))
    sent = number_as_sent("zone", m.getField("zone"), text)
    zone = F.when(sent.isNull(), F.col("_by_id")).otherwise(F.coalesce("_zone", "_tidied", sent))
    known = F.coalesce(F.when(sent.isNull(), F.col("_by_id")).otherwise(F.coalesce("_zone", "_tidied"))).isNotNull()
    stamp = number_as_sent("GetDataDateTime", m.getField("GetDataDateTime"), text)
    fetched = F.coalesce(F.date_format(zoned_fetch_time(stamp), FETCH_TIME_FORMAT), stamp)
    flat = {c: F.col(c) for c in S.FLAT_COLUMNS} | {"zone": F.col("_repaired_zone"), "getdatadatetime": F.col("_fetched")}
    x = x.select(*keep, zone.alias("_repaired_zone"), fetched.alias("_fetched"),
                 _reason(m, text, known, fetched).alias("reason_after"), *flat_columns(m, "text", text=text))
    return fill_counts(x.select(*keep, "reason_after", *[c.alias(name) for name, c in flat.items()]))


def reason_counts(v: DataFrame) -> DataFrame:
    """Records per reason ('valid' for NULL)."""
    return v.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")).agg(
        F.count(F.lit(1)).alias("records"))
