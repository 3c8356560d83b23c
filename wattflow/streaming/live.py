"""The live stream: topic records upserted into the keyed table by reading id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattflow.plans.keyed import compact, create_keyed_table, read_keyed, write_batch
from wattflow.session import run_dir, use_utc
from wattflow.sources.stores import read_live
from wattflow.sources.topic import spread, stream_topic
from wattflow.streaming.runner import checkpoint_tag, require_matching_checkpoint, run_to_end


def upsert_stream(topic_stream: DataFrame, root: str, checkpoint: str, bounded: bool = True,
                  processing_time: str | None = None, compact_every: int | None = None):
    """Upsert every micro-batch into the keyed table at ``root``; rejected records go to its rejects.

    With ``compact_every`` the table is compacted after so many micro-batches, before the next is written.

    Each batch lands in partition ``b<batch id>``: a batch replayed after a stop
    rewrites the same partition, and readers resolve ids across partitions.
    """
    # Partitions carry the checkpoint's tag: a restart rewrites its own batches, while a
    # stream on a new checkpoint (whose batch numbers start again at 0) cannot collide.
    tag = checkpoint_tag(checkpoint)
    # A lost checkpoint would start again at batch 0 under the same tag and replace old batches.
    require_matching_checkpoint(topic_stream.sparkSession, checkpoint, f"{root}/data/part=s{tag}-b{0:012d}")

    def upsert(df: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id and batch_id % compact_every == 0:
            compact(df.sparkSession, root)
        write_batch(spread(df), root, f"s{tag}-b{batch_id:012d}")

    writer = topic_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if processing_time and not bounded:
        writer = writer.trigger(processingTime=processing_time)
    return run_to_end(writer, trigger_once=bounded)


def run_live_stream(spark: SparkSession, topic_path: str, root: str, checkpoint: str, initial: DataFrame | None = None,
                    max_files_per_trigger: int | None = None, compact_every: int | None = None) -> DataFrame:
    """Drain the topic into the keyed table (created with ``initial`` rows if absent); return the table."""
    create_keyed_table(spark, root, initial)
    upsert_stream(stream_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger), root, checkpoint,
                  compact_every=compact_every)
    return read_keyed(spark, root)


def live_upsert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the given topic into a keyed table that starts as the given live table."""
    use_utc(spark)
    base = run_dir(spark, "live")
    return run_live_stream(spark, f"{tables_dir.rstrip('/')}/power_topic.parquet", f"{base}/keyed",
                           f"{base}/checkpoint", read_live(spark, tables_dir))
