"""The daily chain: one ingest sweep, drain the live stream, reload the warehouse.

Each step starts only after the previous one finished: the sweep's messages are
on the topic before the stream drains it (bounded, ``availableNow``), and the
warehouse is loaded from the keyed table only after the stream committed.  If
the sweep fails, the exception stops the chain before the later steps run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattflow.plans.ingest import sweep
from wattflow.plans.keyed import read_keyed
from wattflow.plans.warehouse import reload_warehouse
from wattflow.streaming.live import run_live_stream


@dataclass
class DailyResult:
    published: int
    refused: DataFrame
    warehouse_rows: int


def daily_refresh(spark: SparkSession, answers: DataFrame, manifest: DataFrame, topic_path: str, keyed_root: str,
                  checkpoint: str, warehouse_table: str, warehouse_location: str,
                  initial_keyed: DataFrame | None = None) -> DailyResult:
    """Run the three steps in order and report messages published and warehouse rows loaded."""
    published, refused = sweep(answers, manifest, topic_path)
    run_live_stream(spark, topic_path, keyed_root, checkpoint, initial_keyed)
    loaded = reload_warehouse(spark, read_keyed(spark, keyed_root), warehouse_table, warehouse_location)
    return DailyResult(published, refused, loaded)
