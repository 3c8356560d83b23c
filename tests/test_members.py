"""JSON texts as sent: what counts as an object, raw members, and bodies that reach the topic unchanged."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattflow.functions.members import members, without_members
from wattflow.functions.messages import decode, parse_messages
from wattflow.plans.ingest import classify_answers, stamped_messages

OBJECTS = ['{}', ' {"a":1} ', '{"a":[{"b":"]}"}],"c":{"d":{}}}', '{"a":1e400}', '{"a":"x\\"y","a":2}', '{"a":null}\n']
OTHERS = ['{"a":1}]', '{"a":1},{"b":2}', '{"a":1}{"b":2}', '{"a":NaN}', '{"a":-Infinity}', '[{"a":1}]', '[]', '', ' ', 'null', '1', '"a"',
          '{"a":1} x', '{"a":1', '{"a":1},', ',{"a":1}', "{'a':1}", '{"a":01}', '{"a":1}],[{}']


def test_only_whole_objects_count(spark):
    df = spark.createDataFrame([(t,) for t in OBJECTS + OTHERS + [None]], "t string")
    found = {r.t for r in df.select("t", decode(F.col("t"), T.StructType([T.StructField("a", T.StringType())])).alias("m")).collect() if r.m is not None}
    assert found == set(OBJECTS)


@pytest.mark.parametrize("text", [*OBJECTS, '{ "x" : { "id" : 9.50 } , "\\u0069d" : 1.5 , "n" : [ 1 , { } ] }', '{"long":"' + "\\n{[" * 3000 + '"}'])
def test_members_are_kept_as_written(spark, text):
    df = spark.createDataFrame([(text,)], "t string").repartition(2)
    got = df.select(members(F.col("t")).alias("m"), without_members(F.col("t"), ["a"]).alias("w")).first()
    pairs = json.loads(text, object_pairs_hook=lambda p: p)
    assert [m.name for m in got.m] == [name for name, _ in pairs]
    assert [json.loads(m.value, object_pairs_hook=lambda p: p) for m in got.m] == [value for _, value in pairs]
    assert [m.written.strip() in text for m in got.m] == [True] * len(pairs)
    assert json.loads(got.w, object_pairs_hook=lambda p: p) == [(n, v) for n, v in pairs if n != "a"]


def test_a_text_field_takes_the_number_of_the_outermost_object(spark):
    texts = ['{"x":{"id":9.50},"id":1.5}', ' { "x" : [[{"id":[{}]}], ",\\"id\\":7.50"], "id" : 2.0 ,"zone":",{["}', '{"id":1.50,"zone":"1.50"}', '{"id":1e7}', '{"id":12}']
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "n int, value binary")
    rows = sorted(parse_messages(df, keep=("n",), fields=["id", "zone"]).collect())
    assert [(r.id, r.zone) for r in rows] == [("1.5", None), ("2.0", ",{["), ("1.50", "1.50"), ("1e7", None), ("12", None)]


def test_bodies_are_published_as_sent(spark):
    bodies = ['{"id":"old","a":1.50,"b":1E5,"c":1e400,"id":2}', '{"a":1.50,"d":{"id":7}}', ' { } ', '{"zoneid":1}', '{"GetDataDateTime":{"x":1},"z":null}']
    answers = spark.createDataFrame([(i, "1", 200, b) for i, b in enumerate(bodies)], "response_id bigint, manifest_id string, status int, body string")
    answers = answers.withColumn("requested_at", F.lit("2025-03-01 10:00:00").cast("timestamp"))
    manifest = spark.createDataFrame([("1", ("DE",), ("secret",))], "id string, headers struct<zone:string>, params struct<`auth-token`:string>")
    rows = sorted((r.response_id, r.message) for r in stamped_messages(classify_answers(answers, manifest)).collect())
    raw = dict(object_pairs_hook=lambda p: p, parse_float=str, parse_int=str)
    for (_, message), body in zip(rows, bodies):
        got = json.loads(message, **raw)
        assert [name for name, _ in got[:3]] == ["GetDataDateTime", "id", "zoneid"]
        assert got[0][1] == "2025-03-01 10:00:00" and len(got[1][1]) == 36 and got[2][1] == "1"
        assert got[3:] == [(n, v) for n, v in json.loads(body, **raw) if n not in ("GetDataDateTime", "id", "zoneid")]
