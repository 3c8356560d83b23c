"""Starting queries, and sinks that keep the latest value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.session import path_exists


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> str | None:
    """Keep streaming state in RocksDB (on local disk, changes checkpointed) unless a provider was chosen.

    The default provider holds every state row in executor memory, which does
    not survive state that grows with the number of reading ids.  Returns the
    previous setting so the caller can restore it once its query has started;
    a query keeps the provider it started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    if (previous or DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return previous


def restore_state_provider(spark: SparkSession, previous: str | None) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if previous is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, previous)


def require_matching_checkpoint(spark: SparkSession, checkpoint: str, *outputs: str) -> None:
    """Refuse to start a new checkpoint against outputs an earlier checkpoint wrote.

    Outputs are partitioned by micro-batch number, and numbers restart with a
    new checkpoint, so the new stream would overwrite the old one's batches.
    """
    if path_exists(spark, f"{checkpoint}/offsets"):
        return
    for out in outputs:
        if path_exists(spark, out):
            raise ValueError(f"{out} holds output of another checkpoint; use that checkpoint or a new output folder")


def checkpoint_tag(checkpoint: str) -> str:
    """A short stable name for a checkpoint location, used to keep its output partitions apart."""
    import hashlib

    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:10]


def run_to_end(writer, trigger_once: bool = True):
    """Start a stream writer and, for bounded runs, wait until it has consumed all input."""
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def batch_partition(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_updates(root: str):
    """foreachBatch function writing each micro-batch's rows under its own batch partition."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_partition(root, batch_id))

    return write


def latest_per_key(spark: SparkSession, root: str, keys: list[str], schema=None) -> DataFrame:
    """Each key's row from the newest batch that emitted it (an update-mode sink resolved on read)."""
    if schema is not None and not path_exists(spark, root):  # no micro-batch has written anything
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(root)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_r"))
    return latest.select(*keys, *[F.col("_r").getField(c).alias(c) for c in values])
