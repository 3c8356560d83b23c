"""Which fields and sources messages carry, with their JSON types, declared or not.

Names are not known beforehand and a parser with a schema would drop them, so each task
reads its messages as plain JSON and counts as it goes.  It hands on one row per field,
source and type, not one per message.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.messages import message_text
from wattflow.session import ship_package, use_utc
from wattflow.sources.stores import read_topic_table

BREAKDOWNS = ("powerConsumptionBreakdown", "powerProductionBreakdown")
COUNTS_SCHEMA = "field string, source string, type string, records bigint, first_timestamp timestamp, last_timestamp timestamp"


class Members(dict):
    """A JSON object; a repeated name keeps its first value."""

    def __init__(self, pairs: list):
        super().__init__(reversed(pairs))


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


#: Numbers are only told apart by how they are written.
READER = json.JSONDecoder(object_pairs_hook=Members, parse_int=lambda _: 0, parse_float=lambda _: 0.5, parse_constant=_refuse)
TYPES = {str: "string", bool: "boolean", type(None): "null", Members: "object", list: "array", int: "integer", float: "number"}


def fields_of(text: str | None) -> list[tuple[str, str | None, str]]:
    """(field, source, type) of everything a message carries; empty unless it is a JSON object."""
    try:
        # Only JSON's own white space may stand around the object.
        message = READER.decode(text.strip(" \t\n\r")) if text else None
    except (ValueError, RecursionError):
        return []
    if type(message) is not Members:
        return []
    found = [(name, None, TYPES[type(value)]) for name, value in message.items()]
    for field in BREAKDOWNS:
        if type(message.get(field)) is Members:
            found += [(field, source, TYPES[type(value)]) for source, value in message[field].items()]
    return found


def message_field_census(topic: DataFrame) -> DataFrame:
    """One row per field, source (NULL for the field itself) and JSON type: whether it is declared, records, and when it was seen."""
    ship_package(topic.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple, list] = {}
            # Times as numbers: cheaper to compare, and exact.
            times = batch.column(1).cast(pa.int64()).to_pylist()
            for text, time in zip(batch.column(0).to_pylist(), times):
                for key in fields_of(text):
                    seen = counts.setdefault(key, [0, time, time])
                    seen[0] += 1
                    seen[1], seen[2] = min(seen[1], time), max(seen[2], time)
            columns = list(zip(*[(*key, *seen) for key, seen in counts.items()])) or [[]] * 6
            moment = batch.schema.field(1).type
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, pa.string()) for c in columns[:3]], pa.array(columns[3], pa.int64()),
                 *[pa.array(c, pa.int64()).cast(moment) for c in columns[4:]]],
                ["field", "source", "type", "records", "first_timestamp", "last_timestamp"])

    counts = topic.select(message_text("value").alias("text"), "timestamp").mapInArrow(count, COUNTS_SCHEMA)
    declared = F.when(F.col("source").isNull(), F.col("field").isin(*S.MESSAGE_FIELD_NAMES)).otherwise(F.col("source").isin(*S.SOURCES))
    return counts.groupBy("field", "source", "type").agg(
        F.sum("records").alias("records"), F.min("first_timestamp").alias("first_timestamp"), F.max("last_timestamp").alias("last_timestamp")
    ).select("field", "source", "type", declared.alias("declared"), "records", "first_timestamp", "last_timestamp")


def message_field_census_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and source name in the topic's messages, with JSON types and counts."""
    use_utc(spark)
    return message_field_census(read_topic_table(spark, tables_dir))
