"""Streaming jobs: each final result equals the batch computation over the same records."""

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import valid_uuid
from wattflow.functions.readings import flatten_messages
from wattflow.plans.archive import archive_rows
from wattflow.plans.keyed import backfill, create_keyed_table, read_keyed
from wattflow.sources.topic import read_topic
from wattflow.streaming import aggregates
from wattflow.streaming.live import run_live_stream
from wattflow.streaming.records import current_alerts, enrichment_stream, raised_alerts, silence_stream


def _scratch(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex}"


def _split_topic(spark, tables_dir, pieces=3):
    """The topic rewritten as several files in time order, one micro-batch each."""
    base = _scratch(spark)
    topic = read_topic(spark, f"{tables_dir}/power_topic.parquet")
    piece = F.ntile(pieces).over(Window.orderBy("timestamp", "partition", "offset"))
    staged = topic.withColumn("_p", piece)
    for i in range(pieces):
        staged.where(F.col("_p") == i + 1).drop("_p").coalesce(1).write.mode("append").parquet(f"{base}/topic")
    return f"{base}/topic", topic


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_live_stream_equals_backfill_and_rules(spark, odd):
    path, topic = _split_topic(spark, odd)
    base = _scratch(spark)
    live = spark.read.parquet(f"{odd}/live_readings.parquet")
    streamed = run_live_stream(spark, path, f"{base}/s", f"{base}/c", live, max_files_per_trigger=1)
    create_keyed_table(spark, f"{base}/b", live)
    backfill(topic, f"{base}/b")
    batch = read_keyed(spark, f"{base}/b")
    _same(streamed, batch)
    # Running the backfill again changes nothing.
    backfill(topic, f"{base}/b")
    _same(read_keyed(spark, f"{base}/b"), batch)
    # Brute force: per id the greatest (timestamp, partition, offset) record wins over the table.
    flat = flatten_messages(topic, keep=("timestamp", "partition", "offset"), fetch_as="timestamp")
    flat = flat.where(valid_uuid("id")).withColumn("id", F.lower("id"))
    w = Window.partitionBy("id").orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset"))
    winners = flat.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(*S.FLAT_COLUMNS)
    kept = live.join(winners.select("id"), "id", "left_anti")
    _same(batch, winners.unionByName(kept.select(*S.FLAT_COLUMNS)))
    assert batch.groupBy("id").count().where("count > 1").count() == 0


def test_aggregate_streams_equal_batch(spark, odd):
    path, topic = _split_topic(spark, odd)
    flat = flatten_messages(topic, fetch_as="timestamp").where("zone IS NOT NULL AND getdatadatetime IS NOT NULL")
    base = _scratch(spark)
    s = spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    trend = aggregates.run_updates(aggregates.zone_trend_updates(s), f"{base}/t", f"{base}/tc", ["zone", "window_start"])
    want = flat.groupBy("zone", F.date_trunc("hour", "getdatadatetime").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("consumption_total").alias("consumption_avg"), F.avg("production_total").alias("production_avg"))
    want = want.select("zone", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                       "readings", "consumption_avg", "production_avg")
    _same(trend, want)
    s = spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    latest = aggregates.run_updates(aggregates.latest_status_updates(s), f"{base}/l", f"{base}/lc", ["zone"])
    f2 = flat.where(valid_uuid("id")).withColumn("id", F.lower("id"))
    w = Window.partitionBy("zone").orderBy(F.desc("getdatadatetime"), F.desc("id"))
    want = f2.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("zone", *aggregates.LATEST_COLUMNS)
    _same(latest, want)
    s = spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    first = aggregates.run_updates(aggregates.first_per_id_updates(s), f"{base}/d", f"{base}/dc", ["id"])
    f3 = flatten_messages(topic, keep=("topic", "partition", "offset", "timestamp"), fetch_as="timestamp").where(
        valid_uuid("id")).withColumn("id", F.lower("id"))
    w = Window.partitionBy("id").orderBy("timestamp", "partition", "offset")
    want = f3.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(*aggregates.DEDUPE_COLUMNS)
    _same(first, want)


def test_silence_alerts_equal_batch_gaps(spark, odd):
    path, topic = _split_topic(spark, odd)
    base = _scratch(spark)
    s = spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    silence_stream(s, f"{base}/o", f"{base}/c")
    got = current_alerts(spark, f"{base}/o")
    raised = raised_alerts(spark, f"{base}/o").select("zone", "last_seen", "resumed_at", "silent_seconds")
    # Every gap that holds at the end was raised by the micro-batch that made its two readings adjacent.
    assert got.exceptAll(raised.distinct()).count() == 0
    flat = flatten_messages(topic, fetch_as="timestamp").where("zone IS NOT NULL AND getdatadatetime IS NOT NULL")
    w = Window.partitionBy("zone").orderBy("getdatadatetime")
    p = flat.select("zone", "getdatadatetime", F.lag("getdatadatetime").over(w).alias("prev"))
    want = p.where(F.unix_seconds("getdatadatetime") - F.unix_seconds("prev") > 1800).select(
        "zone", F.col("prev").alias("last_seen"), F.col("getdatadatetime").alias("resumed_at"),
        (F.unix_seconds("getdatadatetime") - F.unix_seconds("prev")).alias("silent_seconds"))
    _same(got, want)


def test_enrichment_repairs_zone_ids(spark, odd):
    manifest = spark.read.parquet(f"{odd}/zone_manifest.parquet")
    topic = read_topic(spark, f"{odd}/power_topic.parquet")
    out = enrichment_stream(topic, manifest)
    assert out.count() == archive_rows(topic).where("zone IS NOT NULL").count()
    expected = {}
    for r in manifest.collect():
        z = r["headers"]["zone"] if r["headers"] else None
        ident = r["id"]
        if z is None or ident is None or not ident.lstrip("-").isdigit():
            continue
        expected[z] = min(expected.get(z, int(ident)), int(ident))
    for r in out.select("zone", "manifest_zoneid").distinct().collect():
        assert r["manifest_zoneid"] == expected.get(r["zone"]), r


def test_border_counts_and_quarantine_streams_equal_batch(spark, odd):
    from wattflow.functions.validation import validated
    from wattflow.operators.flows import border_flows
    from wattflow.plans.quarantine import QUARANTINE_COLUMNS
    from wattflow.streaming.records import quarantine_stream

    path, topic = _split_topic(spark, odd)
    base = _scratch(spark)

    def stream():
        return spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)

    flows_s = aggregates.run_updates(aggregates.border_flow_updates(stream()), f"{base}/f", f"{base}/fc",
                                     ["zone", "neighbour", "window_start"])
    totals = flows_s.groupBy("zone", "neighbour").agg(F.sum("import_mw").alias("i"), F.sum("export_mw").alias("e"))
    kept = topic.join(flatten_messages(topic, keep=S.TOPIC_POSITION, fetch_as="timestamp")
                      .where("getdatadatetime IS NOT NULL").select(*S.TOPIC_POSITION), S.TOPIC_POSITION, "left_semi")
    want = border_flows(kept).select("zone", "neighbour", F.col("import_mw").alias("i"), F.col("export_mw").alias("e"))
    _same(totals, want)

    counts = aggregates.run_updates(aggregates.message_count_updates(stream()), f"{base}/m", f"{base}/mc", ["zone"])
    flat = flatten_messages(topic, fetch_as="timestamp").where("zone IS NOT NULL")
    want = flat.groupBy("zone").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(valid_uuid("id") & F.col("getdatadatetime").isNotNull(), 1)).alias("valid_readings"))
    _same(counts, want)

    manifest = spark.read.parquet(f"{odd}/zone_manifest.parquet")
    quarantine_stream(stream(), manifest, f"{base}/q", f"{base}/qc")
    quarantine_stream(stream(), manifest, f"{base}/q", f"{base}/qc")
    v = validated(topic, manifest)
    _same(spark.read.parquet(f"{base}/q").where("state = 'quarantine'").select(*QUARANTINE_COLUMNS),
          v.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS))
    _same(spark.read.parquet(f"{base}/q").where("state = 'clean'").select(*S.FLAT_COLUMNS),
          v.where("reason IS NULL").select(*S.FLAT_COLUMNS))


def test_new_checkpoints_never_overwrite_earlier_batches(spark, odd):
    import pytest

    path, topic = _split_topic(spark, odd)
    base = _scratch(spark)
    first = run_live_stream(spark, path, f"{base}/k", f"{base}/c1", max_files_per_trigger=1)
    again = run_live_stream(spark, path, f"{base}/k", f"{base}/c2", max_files_per_trigger=1)
    _same(first, again)
    parts = {p.name for p in __import__("pathlib").Path(f"{base}/k/data").iterdir() if p.name.startswith("part=")}
    assert len([p for p in parts if "-b" in p]) == 6
    s = spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    aggregates.run_updates(aggregates.message_count_updates(s), f"{base}/m", f"{base}/mc1", ["zone"])
    with pytest.raises(ValueError):
        aggregates.run_updates(aggregates.message_count_updates(s), f"{base}/m", f"{base}/mc2", ["zone"])


def test_allowed_lateness_paths(spark, odd):
    path, topic = _split_topic(spark, odd)
    base = _scratch(spark)

    def stream():
        return spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)

    # With lateness longer than any record's delay, the watermarked trend still equals batch.
    trend = aggregates.run_updates(aggregates.zone_trend_updates(stream(), allowed_lateness="400 days"),
                                   f"{base}/t", f"{base}/tc", ["zone", "window_start"])
    flat = flatten_messages(topic, fetch_as="timestamp").where("zone IS NOT NULL AND getdatadatetime IS NOT NULL")
    want = flat.groupBy("zone", F.date_trunc("hour", "getdatadatetime").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"))
    _same(trend.select("zone", "window_start", "readings"), want)
    # The watermarked dedupe passes each valid id exactly once.
    q = (aggregates.first_per_id_updates(stream(), allowed_lateness="400 days").writeStream
         .format("parquet").option("checkpointLocation", f"{base}/dc").trigger(availableNow=True).start(f"{base}/d"))
    q.awaitTermination()
    out = spark.read.parquet(f"{base}/d")
    ids = flatten_messages(topic).where(valid_uuid("id")).select(F.lower("id").alias("id")).distinct()
    assert out.count() == out.select("id").distinct().count() == ids.count()


def test_silence_stream_survives_batches_without_kept_records(spark, odd):
    base = _scratch(spark)
    topic = read_topic(spark, f"{odd}/power_topic.parquet")
    # First file: only records without a zone (nothing kept); second file: everything.
    no_zone = flatten_messages(topic, keep=S.TOPIC_POSITION).where("zone IS NULL").select(*S.TOPIC_POSITION)
    topic.join(no_zone, S.TOPIC_POSITION, "left_semi").coalesce(1).write.parquet(f"{base}/topic")
    topic.coalesce(1).write.mode("append").parquet(f"{base}/topic")
    s = spark.readStream.schema(S.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/topic")
    silence_stream(s, f"{base}/o", f"{base}/c")
    assert current_alerts(spark, f"{base}/o").count() > 0
