"""The live path under failures: stops between and inside micro-batches, compaction while a stream goes on, secrets in errors."""

import email.message
import io
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.plans import archive, keyed
from wattflow.plans.ingest import classify_answers, published_readings, stamped_messages
from wattflow.plans.keyed import compact, create_keyed_table, read_keyed
from wattflow.sources import fetch
from wattflow.sources.topic import read_topic
from wattflow.streaming import ingest
from wattflow.streaming.live import run_live_stream


def _scratch(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex}"


def _in_files(df, order, path, pieces=3):
    staged = df.withColumn("_p", F.ntile(pieces).over(Window.orderBy(*order)))
    for i in range(pieces):
        staged.where(F.col("_p") == i + 1).drop("_p").coalesce(1).write.mode("append").parquet(path)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, module, name, calls):
    """Make a function do its work and then fail, once, at the given call."""
    real, seen = getattr(module, name), []

    def failing(*args, **kwargs):
        out = real(*args, **kwargs)
        seen.append(1)
        if len(seen) == calls:
            raise Stopped
        return out

    monkeypatch.setattr(module, name, failing)


@pytest.fixture(scope="module")
def answers_path(spark, odd):
    path = _scratch(spark)
    _in_files(spark.read.parquet(f"{odd}/api_responses.parquet"), ["requested_at"], path)
    return path


def _expected(spark, odd):
    """Accepted answers as keyed rows without ids, in one batch."""
    accepted = classify_answers(spark.read.parquet(f"{odd}/api_responses.parquet"), spark.read.parquet(f"{odd}/zone_manifest.parquet"))
    records = stamped_messages(accepted.where("reason IS NULL")).select(
        F.encode("message", "UTF-8").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("response_id").alias("offset"), F.col("requested_at").alias("timestamp"))
    return keyed.keyed_rows(records)[0].select(*S.FLAT_COLUMNS).drop("id")


@pytest.mark.parametrize("calls", [1, 2])
def test_live_ingest_loses_and_repeats_nothing(spark, odd, answers_path, monkeypatch, calls):
    """Stopped inside a micro-batch: 1: its rows are written but not its rejects; 2: both are, but progress isn't saved."""
    manifest, live = spark.read.parquet(f"{odd}/zone_manifest.parquet"), spark.read.parquet(f"{odd}/live_readings.parquet")
    base = _scratch(spark)

    def run():
        ingest.live_ingest(ingest.stream_answers(spark, answers_path, 1), manifest, f"{base}/out", f"{base}/c", live)

    _stop_after(monkeypatch, archive, "write_counted", calls)
    with pytest.raises(Exception, match="Stopped"):
        run()
    monkeypatch.undo()
    published = published_readings(read_topic(spark, f"{base}/out/topic"))
    ids = {r.id for r in published.collect()}
    run()
    run()
    assert {r.id for r in published_readings(read_topic(spark, f"{base}/out/topic")).collect()} == ids
    got = read_keyed(spark, f"{base}/out/keyed")
    before = live.select(*S.FLAT_COLUMNS)
    _same(got.join(live.select("id"), "id", "left_semi").select(*S.FLAT_COLUMNS), before)
    new = got.join(live.select("id"), "id", "left_anti")
    assert {r.id for r in new.select("id").collect()} == ids and len(ids) == published.count()
    _same(new.select(*S.FLAT_COLUMNS).drop("id"), _expected(spark, odd))
    refused = ingest.refused_answers(spark, f"{base}/out")
    assert refused.count() + len(ids) == spark.read.parquet(f"{odd}/api_responses.parquet").count()


def test_answers_stored_before_a_stop_keep_their_message_ids(spark, odd, answers_path, monkeypatch):
    manifest = spark.read.parquet(f"{odd}/zone_manifest.parquet")
    base, answers = _scratch(spark), ingest.stream_answers(spark, answers_path, 1)
    ingest.store_answers(answers, manifest, base, f"{base}-c")
    for topic in ("a", "b"):  # two publishers, as after a lost checkpoint
        ingest.publish_answers(spark, base, f"{base}-c/{topic}", answers.schema, path=f"{base}/{topic}")
    _same(*(published_readings(read_topic(spark, f"{base}/{topic}")) for topic in ("a", "b")))


def test_compaction_under_a_running_stream(spark, odd, monkeypatch):
    topic, live = spark.read.parquet(f"{odd}/power_topic.parquet"), spark.read.parquet(f"{odd}/live_readings.parquet")
    base = _scratch(spark)
    # Newest first: later files hold older records, which must lose against compacted rows.
    _in_files(topic, [F.desc("timestamp"), F.desc("partition"), F.desc("offset")], f"{base}/topic", 4)
    want = run_live_stream(spark, f"{base}/topic", f"{base}/plain", f"{base}/plain-c", live)
    root = f"{base}/keyed"
    got = run_live_stream(spark, f"{base}/topic", root, f"{base}/c", live, max_files_per_trigger=1, compact_every=1)
    _same(got, want)
    monkeypatch.setattr(keyed, "rename_new", lambda *_: (_ for _ in ()).throw(Stopped()))
    with pytest.raises(Stopped):  # broken off just before the new version counts
        compact(spark, root)
    monkeypatch.undo()
    _same(read_keyed(spark, root), want)
    assert compact(spark, root) and compact(spark, root) is None
    _same(read_keyed(spark, root), want)
    stored = keyed.stored_rows(spark, root)
    assert stored.count() == stored.select("id").distinct().count()
    _in_files(topic.limit(50), ["offset"], f"{base}/topic", 1)  # the stream goes on, with records it has seen
    _same(run_live_stream(spark, f"{base}/topic", root, f"{base}/c", live), want)


def test_an_empty_keyed_table_compacts(spark):
    root = _scratch(spark)
    create_keyed_table(spark, root)
    assert compact(spark, root)
    assert read_keyed(spark, root).collect() == []


# Made-up tokens, among them some that no header can carry.
TOKENS = ["secret-a\n", "secret-b\r\nx: y", "secret-ü€", " secret-c", "secret-d"]


def test_no_token_shows_in_an_error(spark, tmp_path):
    manifest = spark.createDataFrame([(str(i), (z,), (t,)) for i, (z, t) in enumerate(zip(["DE", None, "DE", "FR", "X Y"], TOKENS))] * 2,
                                     "id string, headers struct<zone:string>, params struct<`auth-token`:string>")
    answers = fetch.fetch_zones(manifest, f"file://{tmp_path}/none/{{zone}}", without_zone=True).collect()
    assert len(answers) == 10
    for answer in answers:
        assert answer.status is None and answer.body is None and answer.error
        assert "secret" not in str(answer) and "x: y" not in str(answer)


def test_http_requests(monkeypatch):
    """A stand-in for the network notes requests and gives made-up answers."""
    seen = []

    class Opener:
        def open(self, request, timeout):
            seen.append((request.full_url, request.get_header("Auth-token")))
            headers = email.message.Message()
            headers["Content-Type"] = "text/plain; charset=latin-1"
            if "down" in request.full_url:
                raise urllib.error.URLError(ConnectionRefusedError(111, request.get_header("Auth-token")))
            if "limit" in request.full_url:
                raise urllib.error.HTTPError(request.full_url, 429, "slow down", headers, io.BytesIO(b"caf\xe9"))
            out = urllib.request.addinfourl(io.BytesIO(b"caf\xe9"), headers, request.full_url, 200)
            return out

    monkeypatch.setattr(urllib.request, "build_opener", lambda *_: Opener())
    ok = fetch.http_get("http://api/latest", " pl", "tok")
    assert (ok["status"], ok["body"], ok["error"]) == (200, "café", None)
    assert fetch.http_get("http://api/limit?v=3", "DE", "")["status"] == 429
    down = fetch.http_get("http://api/down", None, "tok")
    assert (down["status"], down["body"], down["error"]) == (None, None, "ConnectionRefusedError (ECONNREFUSED)")
    assert seen == [("http://api/latest?zone=+pl", "tok"), ("http://api/limit?v=3&zone=DE", ""), ("http://api/down", "tok")]
