"""A streaming source that polls every manifest zone once per sweep.

Registered as ``zone_poll``, it is a Python data source whose offset is the
sweep number: one sweep per ``interval_seconds`` of wall-clock time since the
epoch.  Each micro-batch fetches every manifest zone once, spread over
``partitions`` tasks, so the request rate is bounded by the partition count and
the trigger interval sets the pace.  The endpoint only serves the latest value,
so a micro-batch covering several sweeps fetches once, for its last sweep.

Options: ``url`` (template with ``{zone}``, or a base URL that gets ``?zone=``),
``manifest_path`` (the manifest as Parquet, read when a batch is planned, so
tokens never appear in options or plans), ``interval_seconds`` (sweep length,
default 60), ``partitions`` (default 4), ``timeout`` (seconds, default 10) and
``max_sweeps`` (stop advancing after that many sweeps, for bounded runs).
"""

from __future__ import annotations

import time

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

POLL_SCHEMA = ("response_id bigint, sweep bigint, manifest_id string, zone string, requested_at timestamp, status int, "
               "content_type string, body string, error string, elapsed_ms int")


class _Sweep(InputPartition):
    def __init__(self, sweep: int, entries: list):
        self.sweep = sweep
        self.entries = entries


class ZonePollReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.manifest_path = options["manifest_path"]
        self.interval = float(options.get("interval_seconds", 60))
        self.partitions_n = int(options.get("partitions", 4))
        self.timeout = float(options.get("timeout", 10))
        self.max_sweeps = int(options["max_sweeps"]) if "max_sweeps" in options else None
        self.first = None

    def _now_sweep(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        self.first = self._now_sweep() - 1
        return {"sweep": self.first}

    def latestOffset(self) -> dict:
        now = self._now_sweep()
        if self.max_sweeps is not None:
            start = self.first if self.first is not None else now - 1
            now = min(now, start + self.max_sweeps)
        return {"sweep": now}

    def partitions(self, start: dict, end: dict):
        if end["sweep"] <= start["sweep"]:
            return []
        import pyarrow.parquet as pq

        entries = []
        for r in pq.read_table(self.manifest_path).to_pylist():
            zone = (r.get("headers") or {}).get("zone")
            if zone is None:
                continue
            entries.append((len(entries), r.get("id"), zone, (r.get("params") or {}).get("auth-token")))
        n = max(1, min(self.partitions_n, len(entries)))
        return [_Sweep(end["sweep"], entries[i::n]) for i in range(n)]

    def read(self, partition: _Sweep):
        from wattflow.sources.fetch import answer_id, http_get

        for entry, manifest_id, zone, token in partition.entries:
            res = http_get(self.url, zone, token, self.timeout)
            yield (answer_id(partition.sweep, entry), partition.sweep, manifest_id, zone, res["requested_at"], res["status"], res["content_type"],
                   res["body"], res["error"], res["elapsed_ms"])

    def commit(self, end: dict) -> None:
        pass


class ZonePollSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "zone_poll"

    def schema(self) -> str:
        return POLL_SCHEMA

    def streamReader(self, schema):
        return ZonePollReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.readStream.format("zone_poll")`` available in this session."""
    from wattflow.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ZonePollSource)
