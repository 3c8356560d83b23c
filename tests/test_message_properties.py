"""Property test: for random messages, Spark's decoding agrees with the plain-Python rules.

Messages are generated as JSON text (so repeated map keys, wrong types, big
numbers and broken text all occur); one DataFrame holds a whole batch of
examples, since starting a Spark job per example would be slow.  Top-level
field names are unique within a message: messages repeat keys only inside
their breakdown maps, and no rule is stated for a repeated top-level field.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.message_rules import flat_row
from wattflow.plans.archive import unfilled_rows

SOURCES = ["nuclear", "solar", "wind", "Solar", "storage_out"]
FIELDS = ["zone", "id", "GetDataDateTime", "zoneid", "powerConsumptionTotal", "powerProductionTotal",
          "powerImportTotal", "powerExportTotal", "powerConsumptionBreakdown", "powerProductionBreakdown",
          "ZONE", "_note", "error"]
# A made-up reading id in UUID form.
SOME_UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"

scalar = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**33), 2**33),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["4", "", "x", "-7", "1.5", "DE", "2025-04-01 10:00:00", SOME_UUID, SOME_UUID.upper()]),
)


def _text(v):
    return json.dumps(v)


@st.composite
def breakdown(draw):
    pairs = draw(st.lists(st.tuples(st.sampled_from(SOURCES), scalar), max_size=5))
    return "{" + ",".join(f"{json.dumps(k)}:{_text(v)}" for k, v in pairs) + "}"


@st.composite
def message(draw):
    parts = []
    for name in draw(st.lists(st.sampled_from(FIELDS), max_size=8, unique=True)):
        if name.endswith("Breakdown") and draw(st.booleans()):
            parts.append(f"{json.dumps(name)}:{draw(breakdown())}")
        else:
            parts.append(f"{json.dumps(name)}:{_text(draw(scalar))}")
    text = "{" + ",".join(parts) + "}"
    cut = draw(st.sampled_from([None, None, None, "cut", "array", "null", "trail", "space"]))
    if cut == "trail":
        # Trailing text after the object.  A second complete JSON value ending in "}" is the one
        # form the decoder does not detect (the parser stops after the first value).
        text = text + draw(st.sampled_from([" x", ",", " [1]", " 5"]))
    elif cut == "space":
        text = " \n" + text + " \t "
    elif cut == "cut":
        text = text[: max(1, len(text) // 2)]
    elif cut == "array":
        text = f"[{text}]"
    elif cut == "null":
        text = "null"
    return text.encode("utf-8")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow, HealthCheck.data_too_large])
@given(batch=st.lists(message(), min_size=50, max_size=120))
def test_random_messages_decode_like_the_rules(spark, batch):
    rows = [(v, "t", 0, i) for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    got = {r["offset"]: r.asDict() for r in unfilled_rows(df).collect()}
    for i, raw in enumerate(batch):
        d = dict(got[i])
        for k in ("topic", "partition", "offset"):
            d.pop(k)
        assert d == flat_row(raw, fill=False), raw


def _reason(raw, zones):
    """The first failing validation check of one message, by the stated rules."""
    import re

    from tests.message_rules import decode

    try:
        obj = json.loads(raw.decode("utf-8"), object_pairs_hook=dict)
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    d = decode(raw)
    if "error" in obj:
        return "error_body"
    if not (d["id"] and re.fullmatch(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
                                     d["id"])):
        return "bad_id"
    if d["zone"] not in zones:
        return "bad_zone"
    stamp = d["GetDataDateTime"]
    if not (stamp and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", stamp)):
        return "bad_fetch_time"
    if d["powerConsumptionBreakdown"] is None or d["powerProductionBreakdown"] is None:
        return "bad_breakdown"
    totals = ("powerConsumptionTotal", "powerProductionTotal", "powerImportTotal", "powerExportTotal")
    if any(obj.get(f) is not None and d[f] is None for f in totals):
        return "bad_total"
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow, HealthCheck.data_too_large])
@given(batch=st.lists(message(), min_size=50, max_size=120))
def test_random_messages_validate_like_the_rules(spark, batch):
    from wattflow.functions.validation import validated

    manifest = spark.createDataFrame([("1", ("DE",), ("dummy",)), ("2", (None,), (None,))],
                                     "id string, headers struct<zone: string>, params struct<`auth-token`: string>")
    rows = [(v, "t", 0, i) for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    got = {r["offset"]: r["reason"] for r in validated(df, manifest, keep=("topic", "partition", "offset")).collect()}
    for i, raw in enumerate(batch):
        assert got[i] == _reason(raw, {"DE"}), raw
