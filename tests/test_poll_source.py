"""The polling stream source, fed by file URLs standing in for the HTTP endpoint."""

import json
import os
import tempfile
import uuid

from wattflow.plans.ingest import classify_answers
from wattflow.sources import poll_source


def test_poll_source_fetches_every_zone_once_per_sweep(spark):
    folder = tempfile.mkdtemp(prefix="wattflow-poll-")
    # Made-up upstream answers, one file per zone; tokens are dummies.
    for zone, total in (("DE", 100), ("FR", 200)):
        with open(os.path.join(folder, f"{zone}.json"), "w") as f:
            json.dump({"zone": zone, "powerConsumptionTotal": total}, f)
    manifest = spark.createDataFrame(
        [("1", ("DE",), ("tok-a",)), ("2", ("FR",), ("tok-b",)), ("3", ("XX",), (None,)), ("4", (None,), ("",))],
        "id string, headers struct<zone: string>, params struct<`auth-token`: string>")
    mpath = os.path.join(folder, "manifest.parquet")
    manifest.coalesce(1).write.parquet(mpath)
    poll_source.register(spark)
    stream = (spark.readStream.format("zone_poll").option("url", f"file://{folder}/{{zone}}.json")
              .option("manifest_path", mpath).option("interval_seconds", "1").option("max_sweeps", "2").load())
    name = f"polls_{uuid.uuid4().hex[:8]}"
    q = stream.writeStream.format("memory").queryName(name).trigger(processingTime="1 second").start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    rows = spark.table(name)
    assert rows.count() == rows.select("sweep").distinct().count() * 3
    ok = rows.where("zone IN ('DE', 'FR')").collect()
    assert ok and all(r["status"] == 200 and json.loads(r["body"])["zone"] == r["zone"] for r in ok)
    missing = rows.where("zone = 'XX'").collect()
    assert missing and all(r["status"] is None and r["error"] for r in missing)
    classified = classify_answers(rows, manifest)
    assert rows.select("response_id").distinct().count() == rows.count()
    assert classified.where("reason IS NULL").count() == len(ok)
