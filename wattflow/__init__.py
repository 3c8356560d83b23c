"""wattflow: Spark jobs for electricity-grid zone readings.

Readings are per-zone snapshots of power flows (MW) fetched from an HTTP API,
published as JSON to a topic, flattened into typed rows and kept in a Parquet
archive, a keyed live table and a warehouse table.  Every job here is a plain
DataFrame / SQL / Structured Streaming plan so that it scales with the cluster.
"""

__version__ = "0.1.0"
