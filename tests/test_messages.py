"""Message decoding and flattening, checked row by row against a plain-Python statement of the rules."""

import pytest

from tests.message_rules import decode, flat_row
from wattflow import schemas as S
from wattflow.functions.messages import parse_messages
from wattflow.plans.archive import archive_rows, unfilled_rows
from wattflow.sources.topic import read_topic


def _topic(spark, d):
    return read_topic(spark, f"{d}/power_topic.parquet")


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_archive_rows_match_rules(spark, data_root, which):
    topic = _topic(spark, f"{data_root}/{which}")
    got = archive_rows(topic.orderBy("topic", "partition", "offset")).collect()
    values = [r["value"] for r in topic.orderBy("topic", "partition", "offset").select("value").collect()]
    assert len(got) == len(values)
    for row, v in zip(got, values):
        want = flat_row(bytes(v) if v is not None else None)
        assert row.asDict() == want, (v, row.asDict(), want)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_unfilled_rows_fill_to_archive_rows(spark, data_root, which):
    topic = _topic(spark, f"{data_root}/{which}")
    unfilled = unfilled_rows(topic).orderBy(*S.TOPIC_POSITION).collect()
    values = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in topic.collect()}
    for r in unfilled:
        d = r.asDict()
        raw = values[(d.pop("topic"), d.pop("partition"), d.pop("offset"))]
        assert d == flat_row(bytes(raw) if raw is not None else None, fill=False)


def test_message_fields_match_rules(spark, data_root):
    topic = _topic(spark, f"{data_root}/odd")
    parsed = parse_messages(topic, keep=("topic", "partition", "offset", "value")).collect()
    for r in parsed:
        d = r.asDict()
        raw = d.pop("value")
        for k in ("topic", "partition", "offset"):
            d.pop(k)
        want = decode(bytes(raw) if raw is not None else None)
        if want is None:
            assert all(v is None for v in d.values()), d
            continue
        for k in want:
            if want[k] == "<nested>":
                continue
            assert d[k] == want[k], (k, raw, d[k], want[k])


# The messages below are made up for the test; each exercises one decoding rule.
EDGE_CASES = [
    b'{"zone":"FR","powerConsumptionBreakdown":{"nuclear":600,"solar":50,"coal":null,"other_storage":10},'
    b'"powerConsumptionTotal":1000,"zoneid":"2","id":"x"}',
    b'{"zone":"DE","powerConsumptionBreakdown":{"nuclear":1,"nuclear":2},"zoneid":4}',
    b'{"zone":"DE","powerConsumptionBreakdown":{"nuclear":2.5},"powerConsumptionTotal":"5"}',
    b'{"zone":"DE","powerProductionTotal":3000000000,"powerImportTotal":1.5,"zoneid":""}',
    b'{"zone":7,"Zone":"x","powerConsumptionBreakdown":{"Solar":3}}',
    b'[{"zone":"DE"}]',
    b'null',
    b'',
    b'{"zone":"DE","powerConsumptionBreakdown":',
    b'<html>oops</html>',
    b'{"zone":"\xff\xfe"}',
    None,
]


def test_edge_cases(spark):
    rows = [(v, "t", 0, i) for i, v in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    flat = df.select("offset", "value").join(
        unfilled_rows(df), ["offset"]).orderBy("offset").collect()
    for r in flat:
        d = r.asDict()
        raw = d.pop("value")
        for k in ("offset", "topic", "partition"):
            d.pop(k)
        assert d == flat_row(raw, fill=False), (raw, d)
    first = unfilled_rows(df).where("offset = 0").first()
    assert (first.cons_nuclear, first.cons_solar, first.cons_coal, first.zoneid) == (600, 50, None, 2)
    assert unfilled_rows(df).where("offset = 1").first().cons_nuclear == 1
    assert unfilled_rows(df).where("offset = 2").first().cons_nuclear is None
