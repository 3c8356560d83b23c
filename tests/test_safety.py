"""Nothing is lost, repeated or accepted by mistake: broken-off runs, grown inputs and malformed text."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.checks import valid_uuid
from wattflow.functions.messages import parsed
from wattflow.operators.flows import interconnection_components
from wattflow.operators.imputation import _half_away
from wattflow.plans import archive, ingest, keyed
from wattflow.session import run_dir
from wattflow.sources.fetch import fetch_zones
from wattflow.sources.topic import read_topic
from wattflow.streaming.live import run_live_stream
from wattflow.streaming.runner import latest_per_key

UUID = "0a1b2c3d-0000-4000-8000-000000000001"  # made up for the tests


def _messages(spark, values):
    rows = [(None, v if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, S.TOPIC_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1_743_500_000))


@pytest.mark.parametrize("text,zone", [
    ('{"zone":"DE"}', "DE"), (' {"zone":"DE","powerConsumptionTotal":"x"} \n', "DE"), ("{'zone':'DE'}", None), ('{"zone":"DE"}}', None),
    ('{"zone":"DE"}{"zone":"FR"}', None), ('{"zone":"DE"} {}', None), ('{"zone":"DE"},{"zone":"FR"}', None), ('{"zone":"DE",', None),
    ('{"powerConsumptionTotal":1.5,"zone":"D', None), ('[{"zone":"DE"}]', None), ("null", None), ("", None), ("<html>", None),
])
def test_only_a_whole_json_object_is_a_message(spark, text, zone):
    got = _messages(spark, [text]).select(parsed().getField("zone")).first()[0]
    assert got == zone


def test_an_id_has_no_line_break_after_it(spark):
    rows = spark.createDataFrame([(UUID,), (UUID + "\n",)], "id string")
    assert [r[0] for r in rows.select(valid_uuid("id")).collect()] == [True, False]


def test_offsets_of_one_second_differ(spark):
    answers = spark.range(3000).select(F.col("id").alias("response_id"), F.lit("1").alias("manifest_id"), F.lit("{}").alias("message"),
                                       F.timestamp_seconds(F.lit(1_743_500_000)).alias("requested_at"))
    assert ingest.topic_records(answers).select("offset").distinct().count() == 3000


def test_fetched_answers_are_published_once(spark, tmp_path):
    for zone in ("DE", "FR"):
        (tmp_path / zone).write_text(json.dumps({"zone": zone, "powerConsumptionTotal": 5}))
    (tmp_path / "ES").write_text("{'zone':'ES'}")
    manifest = spark.createDataFrame([(str(i), (z,), (None,)) for i, z in enumerate(["DE", "FR", "ES", None], 1)],
                                     "id string, headers struct<zone:string>, params struct<`auth-token`:string>")
    topic = f"{run_dir(spark, 'topic')}/t"
    n, refused = ingest.sweep(fetch_zones(manifest, f"file://{tmp_path}/{{zone}}"), manifest, topic)
    for zone in ("DE", "FR", "ES"):
        (tmp_path / zone).unlink()  # the report must not fetch again
    assert n == 2
    assert [(r.manifest_id, r.reason) for r in refused.collect()] == [("3", "not_json_object")]
    assert sorted(r.zone for r in ingest.published_readings(read_topic(spark, topic)).collect()) == ["DE", "FR"]


def test_a_first_load_that_broke_off_is_repeated(spark):
    root = run_dir(spark, "keyed")
    rows = spark.createDataFrame([(UUID, *[None] * 27)], S.KEYED_SCHEMA)
    rows.limit(0).write.parquet(f"{root}/data/part=seed")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/data/part=seed/_SUCCESS")
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, False)
    keyed.create_keyed_table(spark, root, rows)
    assert keyed.read_keyed(spark, root).count() == 1


def test_a_lost_checkpoint_stops_the_stream(spark):
    base = run_dir(spark, "lost")
    _messages(spark, [json.dumps({"id": UUID, "zone": "DE"})]).write.parquet(f"{base}/topic")
    assert run_live_stream(spark, f"{base}/topic", f"{base}/keyed", f"{base}/checkpoint").count() == 1
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/checkpoint")
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)
    with pytest.raises(ValueError, match="another checkpoint"):
        run_live_stream(spark, f"{base}/topic", f"{base}/keyed", f"{base}/checkpoint")


def test_a_damaged_sink_is_an_error(spark, tmp_path):
    (tmp_path / "batch=0").mkdir()
    (tmp_path / "batch=0" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        latest_per_key(spark, str(tmp_path), ["k"], "k int, v int").collect()
    assert latest_per_key(spark, f"{tmp_path}/none", ["k"], "k int, v int").count() == 0


def test_grown_and_copied_files_add_only_new_records(spark):
    rows = _messages(spark, [json.dumps({"id": str(i)}) for i in range(20)])
    path = f"{run_dir(spark, 'grown')}/archive"
    for part in (rows.where("offset < 8"), rows, rows.union(rows)):
        archive.append_new_records(part, path)
    assert sorted(r.offset for r in spark.read.parquet(path).collect()) == list(range(20))


def test_the_sample_does_not_depend_on_splits(spark):
    rows = _messages(spark, [json.dumps({"id": str(i)}) for i in range(2000)])
    ids = [sorted(r.id for r in archive.sample_records(rows.repartition(n), 0.1).collect()) for n in (1, 7)]
    assert ids[0] == ids[1] and 100 < len(ids[0]) < 300


def test_rounding_is_exact(spark):
    rows = spark.createDataFrame([(1999999, 4000000), (2000000, 4000000), (-2000000, 4000000), (-1999999, 4000000)], "a bigint, b bigint")
    want = [int((Decimal(a) / b).quantize(Decimal(1), "ROUND_HALF_UP")) for a, b in rows.collect()]
    assert [r[0] for r in rows.select(_half_away(F.col("a"), F.col("b"))).collect()] == want


def test_a_long_chain_of_zones_is_one_grid(spark):
    links = [json.dumps({"zone": f"Z{i:03}", "powerExportBreakdown": {f"Z{i + 1:03}": 1}}) for i in range(130)]
    got = interconnection_components(_messages(spark, links)).collect()
    assert len(got) == 131 and {r.component for r in got} == {"Z000"}
