"""Side effects that jobs promise: counts, partitions, appends, reruns, compaction, chain order."""

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.plans import archive, keyed, warehouse
from wattflow.plans.daily import daily_refresh
from wattflow.sources import fetch, manifest
from wattflow.sources.topic import read_topic


def _scratch(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/s-{uuid.uuid4().hex}"


def _same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_refresh_counts_replaces_and_registers_view(spark, odd):
    topic = read_topic(spark, f"{odd}/power_topic.parquet")
    path = _scratch(spark)
    n = archive.refresh_archive(topic, path)
    assert n == topic.count()
    archive.refresh_archive(topic.limit(3), path)
    assert archive.read_archive(spark, path).count() == 3
    assert spark.sql("SELECT count(*) FROM data").first()[0] == 3
    assert archive.refresh_archive(topic.limit(0), path) == 0


def test_legacy_zoneid_turns_quoted_ids_into_zero(spark):
    # Made-up messages: one quoted zone id, one bare.
    rows = [(b'{"zone":"DE","zoneid":"4"}', "t", 0, 0), (b'{"zone":"FR","zoneid":2}', "t", 0, 1)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    assert [r.zoneid for r in archive.archive_rows(df).orderBy("zone").collect()] == [4, 2]
    assert [r.zoneid for r in archive.archive_rows(df, legacy=True).orderBy("zone").collect()] == [0, 2]


def test_archive_by_date_partitions_and_keeps_unparsable_times(spark, odd):
    topic = read_topic(spark, f"{odd}/power_topic.parquet")
    path = _scratch(spark)
    archive.refresh_archive_by_date(topic, path)
    full = spark.read.parquet(path)
    assert full.count() == topic.count()
    day = full.where(F.col("fetch_date").isNotNull()).select("fetch_date").first()[0]
    one = spark.read.parquet(f"{path}/fetch_date={day.isoformat()}")
    assert one.count() == full.where(F.col("fetch_date") == F.lit(day)).count()
    assert full.where(F.col("fetch_date").isNull()).count() > 0


def test_archive_incremental_appends_only_new_records(spark, odd):
    topic = read_topic(spark, f"{odd}/power_topic.parquet")
    base = _scratch(spark)
    src = f"{base}/topic"
    topic.where("partition % 2 = 0").write.parquet(src)
    archive.append_new_records(read_topic(spark, src), f"{base}/archive")
    archive.append_new_records(read_topic(spark, src), f"{base}/archive")
    assert spark.read.parquet(f"{base}/archive").count() == topic.where("partition % 2 = 0").count()
    topic.where("partition % 2 = 1").write.mode("append").parquet(src)
    archive.append_new_records(read_topic(spark, src), f"{base}/archive")
    got = spark.read.parquet(f"{base}/archive")
    want = archive.flatten_messages(topic, keep=S.TOPIC_POSITION)
    _same(got.select(*want.columns), want)


def test_subtables_rerun_replaces_with_identical_contents(spark, odd):
    wh = spark.read.parquet(f"{odd}/warehouse_readings.parquet")
    base, prefix = _scratch(spark), f"t{uuid.uuid4().hex[:8]}_"
    names = warehouse.write_subtables(spark, wh, base, prefix=prefix)
    first = {k: spark.table(v).collect() for k, v in names.items()}
    names = warehouse.write_subtables(spark, wh, base, prefix=prefix)
    for k, v in names.items():
        assert sorted(map(tuple, spark.table(v).collect())) == sorted(map(tuple, first[k]))
    assert set(names) == {"zone_daily_consumption", "zone_daily_production"}


def test_compaction_keeps_the_resolved_table(spark, odd):
    topic = read_topic(spark, f"{odd}/power_topic.parquet")
    root = _scratch(spark)
    keyed.create_keyed_table(spark, root, spark.read.parquet(f"{odd}/live_readings.parquet"))
    keyed.backfill(topic, root)
    keyed.backfill(topic, root)
    before = keyed.read_keyed(spark, root)
    assert keyed.compact(spark, root)
    _same(keyed.read_keyed(spark, root), before)


def test_manifest_json_and_http_fetch_over_file_urls(spark):
    folder = tempfile.mkdtemp(prefix="wattflow-fetch-")
    # Made-up manifest and upstream answer; the token is a dummy.
    with open(os.path.join(folder, "manifest.json"), "w") as f:
        json.dump([{"id": "1", "headers": {"zone": "DE"}, "params": {"auth-token": "dummy"}},
                   {"id": "2", "headers": {"zone": "NOPE"}, "params": {"auth-token": None}}], f)
    with open(os.path.join(folder, "DE.json"), "w") as f:
        json.dump({"zone": "DE", "powerConsumptionTotal": 5}, f)
    m = manifest.read_manifest_json(spark, os.path.join(folder, "manifest.json"))
    entries = {r.manifest_id: r for r in manifest.manifest_entries(m).collect()}
    assert entries["1"].has_token and not entries["2"].has_token and entries["1"].zoneid == 1
    assert "dummy" not in str(manifest.manifest_entries(m).collect())
    out = {r.zone: r for r in fetch.fetch_zones(m, f"file://{folder}/{{zone}}.json", partitions=2).collect()}
    assert out["DE"].status == 200 and json.loads(out["DE"].body)["powerConsumptionTotal"] == 5
    assert out["NOPE"].status is None and out["NOPE"].error


def test_daily_refresh_stops_when_the_sweep_fails(spark, odd):
    base = _scratch(spark)
    answers = spark.read.parquet(f"{odd}/api_responses.parquet").drop("body")
    with pytest.raises(Exception):
        daily_refresh(spark, answers, spark.read.parquet(f"{odd}/zone_manifest.parquet"), f"{base}/topic",
                      f"{base}/keyed", f"{base}/cp", f"w_{uuid.uuid4().hex[:8]}", f"{base}/w")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{base}/keyed")
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def test_archive_sample_is_repeatable_and_sized(spark, sf001):
    a = archive.archive_sample_job(spark, sf001)
    b = archive.archive_sample_job(spark, sf001)
    _same(a, b)
    n = read_topic(spark, f"{sf001}/power_topic.parquet").count()
    mean = 0.01 * n
    assert abs(a.count() - mean) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1
    full = archive.archive_rows(read_topic(spark, f"{sf001}/power_topic.parquet"))
    assert a.exceptAll(full).count() == 0


def test_stamped_messages_keep_the_body_and_replace_stamps(spark):
    from wattflow.plans.ingest import classify_answers, stamped_messages

    # Made-up answers: a stamp field already present, an empty object, leading white space,
    # unknown fields and nulls, and a plain-text body that is refused.
    bodies = ['{"zone":"DE","id":"old","_note":"h\\u00e9","x":null,"n":1.50}', "{}", ' \n {"zone":"FR"}',
              "not json"]
    rows = [(i, "1", 200, b) for i, b in enumerate(bodies)]
    answers = spark.createDataFrame(rows, "response_id bigint, manifest_id string, status int, body string") \
        .withColumn("requested_at", F.to_timestamp(F.lit("2025-04-01 10:00:00")))
    manifest = spark.createDataFrame([("1", ("DE",), ("dummy",))],
                                     "id string, headers struct<zone: string>, params struct<`auth-token`: string>")
    c = classify_answers(answers, manifest)
    assert [r.reason for r in c.orderBy("response_id").collect()] == [None, None, None, "not_json_object"]
    msgs = {r.response_id: json.loads(r.message) for r in
            stamped_messages(c.where("reason IS NULL")).collect()}
    assert msgs[0]["id"] != "old" and len(msgs[0]["id"]) == 36
    assert msgs[0]["_note"] == "hé" and "x" in msgs[0] and msgs[0]["x"] is None
    assert msgs[0]["GetDataDateTime"] == "2025-04-01 10:00:00" and msgs[0]["zoneid"] == "1"
    assert set(msgs[1]) == {"GetDataDateTime", "id", "zoneid"}
    assert msgs[2]["zone"] == "FR"
    raw = {r.response_id: r.message for r in stamped_messages(c.where("reason IS NULL")).collect()}
    assert raw[2].endswith('"zone":"FR"}') and "dummy" not in "".join(raw.values())


def test_quarantine_split_covers_every_record_once(spark, odd):
    from wattflow.functions.validation import validated
    from wattflow.plans.quarantine import record_reasons, split_records

    topic = read_topic(spark, f"{odd}/power_topic.parquet")
    manifest = spark.read.parquet(f"{odd}/zone_manifest.parquet")
    base = _scratch(spark)
    counts = {r.reason: r.records for r in split_records(topic, manifest, base).collect()}
    assert sum(counts.values()) == topic.count()
    got = record_reasons(spark, base)
    _same(got, validated(topic, manifest).select(*S.TOPIC_POSITION, "reason"))


def test_warehouse_load_matches_columns_by_name(spark, odd):
    live = spark.read.parquet(f"{odd}/live_readings.parquet")
    cols = list(live.columns)
    i, j = cols.index("cons_solar"), cols.index("cons_wind")
    cols[i], cols[j] = cols[j], cols[i]
    shuffled = live.select(*reversed(cols))
    base, name = _scratch(spark), f"w_{uuid.uuid4().hex[:8]}"
    warehouse.reload_warehouse(spark, shuffled, name, f"{base}/w")
    got = spark.table(name)
    assert got.columns == S.WAREHOUSE_SCHEMA.names
    want = live.select(F.lower("id").alias("id"), F.col("cons_solar").cast("bigint").alias("s"),
                       F.col("cons_wind").cast("bigint").alias("w"))
    _same(got.select("id", F.col("cons_solar").alias("s"), F.col("cons_wind").alias("w")), want)
