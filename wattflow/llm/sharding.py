"""Contiguous shards of nearly equal byte size.

Documents keep their order by id.  Sizes are summed per id range first; the
ranges' totals give each range its start, a running sum inside the range gives
each document its place in the whole corpus, and the corpus is cut at equal
targets.  A document belongs to the shard that holds its middle byte, so shards
differ from the target by less than one document.

Null texts have size 1 like empty ones; rows without an id come first; rows with
the same id follow each other by checksum; an empty table gives an empty result.
Equal texts are spread like any others: keeping them together could put most
of a corpus into one shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wattflow.llm.ordering import order_key, with_ranges, written
from wattflow.session import read_table


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, start (bytes before the document), shard, slot (place in the shard)."""
    sized = documents.select(
        "doc_id", order_key().alias("order"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = written(with_ranges(sized, "order"), "shard-sizes")
    # One row per range, and their number is fixed by the number of partitions.
    totals = sorted(placed.groupBy("range").agg(F.sum("size"), F.count("*")).collect())
    starts, bytes_before, rows_before = [], 0, 0
    for number, size, rows in totals:
        starts.append((number, bytes_before, rows_before))
        bytes_before, rows_before = bytes_before + size, rows_before + rows
    spark = documents.sparkSession
    starts = F.broadcast(spark.createDataFrame(starts, "range int, bytes_before bigint, rows_before bigint"))
    ordered = Window.partitionBy("range").orderBy("order", "text_crc32", "size")
    middle = F.col("start") + F.col("size") / 2
    rows = (placed.join(starts, "range")
            .withColumn("start", F.col("bytes_before") + F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .withColumn("row", F.col("rows_before") + F.row_number().over(ordered) - 1)
            .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(bytes_before, 1)).cast("int")))
            .select("doc_id", "size", "text_crc32", "start", "row", "shard"))
    rows = written(rows, "shard-rows")
    firsts = F.broadcast(rows.groupBy("shard").agg(F.min("row").alias("first")))
    return rows.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "start", "shard", (F.col("row") - F.col("first")).alias("slot"))


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    placed = balanced_shards(read_table(spark, tables_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "start")
