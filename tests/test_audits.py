"""Hourly table, field census, quarantine replay, delivery audit and estimates against plain-Python versions."""

import json
import re
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.messages import parse_messages
from wattflow.functions.validation import validated
from wattflow.operators.delivery import delivery_audit, estimate_accuracy
from wattflow.operators.field_census import message_field_census
from wattflow.plans import quarantine
from wattflow.plans.settled import load_hours, settled_hours
from wattflow.session import run_dir

UUID = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)


@pytest.fixture(scope="module")
def topic(spark, odd):
    return spark.read.parquet(f"{odd}/power_topic.parquet")


@pytest.fixture(scope="module")
def parsed(topic):
    return [r.asDict() for r in parse_messages(topic, keep=("timestamp", *S.TOPIC_POSITION)).collect()]


def _position(r):
    return r["timestamp"], r["topic"], r["partition"], r["offset"]


def _time(text):
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text, re.A):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_settled_hours_in_portions_of_any_order(spark, topic, parsed):
    hours = defaultdict(list)
    for r in parsed:
        hour, updated = _time(r["datetime"]), _time(r["updatedAt"])
        if r["zone"] is not None and hour and updated:
            hours[r["zone"], hour].append((updated, _position(r), r))
    want = {}
    for key, rows in hours.items():
        updated, _, r = max(rows, key=lambda row: row[:2])
        cells = [(r[f] or {}).get(s) or 0 for f in ("powerConsumptionBreakdown", "powerProductionBreakdown") for s in S.SOURCES]
        want[key] = (updated, r["isEstimated"], len({row[0] for row in rows}), *cells, *[r[f] or 0 for f in S.TOTAL_FIELDS])
    base = run_dir(spark, "t")
    part = F.pmod(F.xxhash64("offset", "partition"), F.lit(3))
    for portions in ([None], [2, 0, 1, 0]):  # at once; in portions, one of them again
        table = f"hours_{uuid.uuid4().hex[:8]}"
        for portion in portions:
            load_hours(spark, topic if portion is None else topic.where(part == portion), table, f"{base}/{table}")
        got = {(r[0], r[1]): tuple(r[2:]) for r in settled_hours(spark, table).collect()}
        assert got == want and len(want) > 100


def _json_type(value):
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "array"}
    return value[0] if isinstance(value, tuple) and len(value) == 1 else "object" if isinstance(value, tuple) else kinds[type(value)]


def test_field_census_counts_what_is_there(spark, odd, topic):
    made_up = ['{"a":1,"a":"x","b":1.0,"c":1e2,"d":-5,"powerConsumptionBreakdown":{"Solar":null,"solar":2.5,"solar":1}}', '{"a":NaN}', '{"a":1}]',
               '{"powerProductionBreakdown":[1],"é":{},"":[]}', '[{"a":1}]', '\u00a0{"a":1}', '{"a":1}\n']
    stamp = datetime(2025, 4, 1)
    extra = spark.createDataFrame([(t.encode(), "t", 0, i, stamp + timedelta(hours=i)) for i, t in enumerate(made_up)],
                                  "value binary, topic string, partition int, offset bigint, timestamp timestamp")
    rows = topic.select(*extra.columns).unionByName(extra)
    accepted = validated(rows, spark.read.parquet(f"{odd}/zone_manifest.parquet")).where("reason IS NULL OR reason <> 'not_json'").collect()
    want = defaultdict(list)
    for r in accepted:
        pairs = json.loads(r.value.decode(), object_pairs_hook=lambda p: ("pairs", p), parse_int=lambda _: ("integer",), parse_float=lambda _: ("number",))[1]
        first = dict(reversed(pairs))
        for name, value in first.items():
            want[name, None, _json_type(value)].append(r.timestamp)
        for field in ("powerConsumptionBreakdown", "powerProductionBreakdown"):
            if _json_type(first.get(field)) == "object":
                for source, value in dict(reversed(first[field][1])).items():
                    want[field, source, _json_type(value)].append(r.timestamp)
    got = {(r.field, r.source, r.type): (r.records, r.first_timestamp, r.last_timestamp) for r in message_field_census(rows).collect()}
    assert got == {key: (len(times), min(times), max(times)) for key, times in want.items()}
    declared = {(r.field, r.source): r.declared for r in message_field_census(rows).collect()}
    assert declared["zone", None] and not declared["é", None] and declared["powerConsumptionBreakdown", "solar"]
    assert not declared["powerConsumptionBreakdown", "Solar"]


def test_quarantine_replay_moves_each_record_once(spark, odd, topic):
    manifest = spark.read.parquet(f"{odd}/zone_manifest.parquet")
    entries = [(r.id, r.headers and r.headers.zone) for r in manifest.collect()]
    zones = {z for _, z in entries if z is not None}
    root = run_dir(spark, "t")
    counts = {r.reason: r.records for r in quarantine.split_records(topic, manifest, root).collect()}
    before = {r[:3]: r for r in quarantine.quarantined_records(spark, root).collect()}
    clean = quarantine.clean_records(spark, root).count()
    assert counts["valid"] == clean and clean + len(before) == topic.count()
    moved = quarantine.replay_quarantine(spark, root, manifest)
    assert moved > 0 and quarantine.replay_quarantine(spark, root, manifest) == 0
    assert quarantine.clean_records(spark, root).count() == clean + moved
    left = {r[:3]: r for r in quarantine.quarantined_records(spark, root).collect()}
    assert len(left) == len(before) - moved and all(r.value == before[key].value for key, r in left.items())

    # Plain repairs of the message's text, then the same checks again.
    def repair(r, m):
        zone, stamp = m["zone"], m["GetDataDateTime"]
        if zone is None:
            zone = min((z for i, z in entries if z is not None and i and re.fullmatch("-?[0-9]+", i) and int(i) == m["zoneid"]), default=None)
        elif zone not in zones and zone.strip(" ").upper() in zones:
            zone = zone.strip(" ").upper()
        if stamp and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", stamp, re.A):
            stamp = stamp.replace("T", " ").removesuffix("Z")
        return zone, stamp

    parsed = {(r.topic, r.partition, r.offset): r.asDict() for r in parse_messages(topic).collect()}
    rows = quarantine.repaired(quarantine.quarantined_records(spark, root).where("false").unionByName(
        spark.createDataFrame(list(before.values()), quarantine.quarantined_records(spark, root).schema)), manifest).collect()
    assert len(rows) == len(before)
    for r in rows:
        zone, stamp = repair(r, parsed[r.topic, r.partition, r.offset])
        assert (r.zone, r.getdatadatetime) == (zone, stamp)
        if r.reason == "bad_zone":
            assert (r.reason_after == "bad_zone") == (zone not in zones)
        elif r.reason == "bad_fetch_time":
            assert (r.reason_after == "bad_fetch_time") == (stamp is None or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", stamp))
        else:
            assert r.reason_after == r.reason


def test_delivery_audit_by_hand(spark, odd, topic, parsed):
    live, warehouse = (spark.read.parquet(f"{odd}/{t}_readings.parquet") for t in ("live", "warehouse"))
    stored, loaded = ({r.id.lower() for r in t.select("id").collect() if r.id is not None} for t in (live, warehouse))
    sent = {}
    for r in parsed:
        if r["id"] and UUID.fullmatch(r["id"]):
            sent[r["id"].lower()] = min(r["timestamp"], sent.get(r["id"].lower(), r["timestamp"]))
    want = defaultdict(lambda: [0, 0, 0, None])
    for key, at in sorted(sent.items(), key=lambda item: item[1]):
        day = want[at.date()]
        day[0] += 1
        day[1] += key in stored
        day[2] += key in loaded
        if key not in stored and day[3] is None:
            day[3] = at
    got = {r.day: list(r[1:]) for r in delivery_audit(topic, live, warehouse).collect()}
    assert got == dict(want) and sum(day[0] for day in got.values()) == len(sent)


def test_estimate_accuracy_by_hand(topic, parsed):
    kept = [r for r in parsed if None not in (r["zone"], r["datetime"], r["isEstimated"], r["powerConsumptionTotal"])]
    measured = {}
    for r in sorted(kept, key=_position):
        if not r["isEstimated"]:
            measured[r["zone"], r["datetime"]] = r["powerConsumptionTotal"]
    errors = defaultdict(list)
    for r in kept:
        if r["isEstimated"] and (r["zone"], r["datetime"]) in measured:
            errors[r["zone"], r["estimationMethod"]].append(r["powerConsumptionTotal"] - measured[r["zone"], r["datetime"]])
    got = {(r[0], r[1]): tuple(r[2:]) for r in estimate_accuracy(topic).collect()}
    assert got.keys() == errors.keys() and got
    for key, values in errors.items():
        assert got[key] == pytest.approx((len(values), sum(values) / len(values), sum(map(abs, values)) / len(values)))
