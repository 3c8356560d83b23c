"""Operators without a SQL statement, checked against brute force, exact counts or stated bounds."""

import math
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.message_rules import decode, flat_row
from wattflow.operators import flows, imputation, source_mix, topic_stats, zone_stats
from wattflow.operators.ordered import carry, with_position
from wattflow.plans import ingest, warehouse
from wattflow.sources.stores import read_live
from wattflow.sources.topic import read_topic


def _topic(spark, d):
    return read_topic(spark, f"{d}/power_topic.parquet")


def _decoded(spark, d):
    rows = _topic(spark, d).select("topic", "partition", "offset", "timestamp", "value").collect()
    return [(r, decode(bytes(r["value"]) if r["value"] is not None else None)) for r in rows]


def test_grand_totals_have_a_row_without_readings(spark, sf001):
    none = read_live(spark, sf001).where("false")
    assert [tuple(r) for r in zone_stats.zone_day_rollup(none).collect()] == [("all", None, None, 0, 0)]
    assert [tuple(r) for r in source_mix.mix_cube(none).collect()] == [(None, None, 0)]


def test_ordered_carry_matches_plain_window(spark):
    # Made-up series: several zones, ties in time, NULL values, buckets of 10 seconds.
    rows = []
    rng = np.random.default_rng(3)
    for i in range(400):
        rows.append((f"z{i % 3}", f"id{i:04d}", int(rng.integers(0, 200)), None if i % 4 == 0 else int(i)))
    df = spark.createDataFrame(rows, "zone string, id string, s int, v int").withColumn(
        "t", F.timestamp_seconds("s"))
    got = carry(df, ["zone"], "t", ["id"], {"p": F.col("v"), "n": F.col("v")}, "previous", bucket_seconds=10)
    got = carry(got.drop("n"), ["zone"], "t", ["id"], {"n": F.col("v")}, "next", bucket_seconds=10)
    got = with_position(got, ["zone"], "t", ["id"], bucket_seconds=10)
    by_zone = defaultdict(list)
    for z, ident, s, v in rows:
        by_zone[z].append((s, ident, v))
    want = {}
    for z, items in by_zone.items():
        items.sort()
        for pos, (s, ident, v) in enumerate(items):
            prev = next((x[2] for x in reversed(items[:pos]) if x[2] is not None), None)
            nxt = next((x[2] for x in items[pos + 1:] if x[2] is not None), None)
            want[ident] = (prev, nxt, pos + 1)
    for r in got.collect():
        assert (r["p"], r["n"], r["position"]) == want[r["id"]], r


def test_consumption_quantiles_within_rank_error(spark, sf001):
    live = spark.read.parquet(f"{sf001}/live_readings.parquet")
    got = {r["zone"]: r for r in zone_stats.consumption_quantiles_approx(live).collect()}
    values = defaultdict(list)
    for r in live.where("zone IS NOT NULL AND consumption_total IS NOT NULL").collect():
        values[r["zone"]].append(r["consumption_total"])
    for z, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[z]["readings"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got[z][name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (z, name)


def test_heavy_zones_and_distinct_ids(spark, sf001):
    topic = _topic(spark, sf001)
    counts = defaultdict(int)
    for r, d in _decoded(spark, sf001):
        if d and d["zone"] is not None:
            counts[d["zone"]] += 1
    n = sum(counts.values())
    heavy = {r["zone"]: r["records_est"] for r in topic_stats.heavy_zones_approx(topic).collect()}
    assert set(heavy) == {z for z, c in counts.items() if c >= 0.05 * n}
    for z, c in heavy.items():
        assert abs(c - counts[z]) <= 0.001 * n
    est = topic_stats.distinct_readings_approx(topic).collect()
    assert all(r["distinct_ids_est"] <= r["messages"] * 1.1 for r in est)


def test_border_flows_brute_force(spark, odd):
    got = {(r["zone"], r["neighbour"]): (r["import_mw"], r["export_mw"]) for r in
           flows.border_flows(_topic(spark, odd)).collect()}
    want = defaultdict(lambda: [0, 0])
    for _, d in _decoded(spark, odd):
        if not d or d["zone"] is None:
            continue
        for i, m in enumerate((d["powerImportBreakdown"], d["powerExportBreakdown"])):
            for k, v in (m or {}).items():
                want[(d["zone"], k)][i] += v or 0
    assert got == {k: tuple(v) for k, v in want.items()}


def test_components_brute_force(spark, odd):
    got = {r["zone"]: r["component"] for r in flows.interconnection_components(_topic(spark, odd)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, d in _decoded(spark, odd):
        if not d or d["zone"] is None:
            continue
        find(d["zone"])
        for m in (d["powerImportBreakdown"], d["powerExportBreakdown"]):
            for k, v in (m or {}).items():
                find(k)
                if v is not None and v > 0:
                    a, b = find(d["zone"]), find(k)
                    if a != b:
                        parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for node in group:
            want[node] = smallest
    assert got == want


def test_import_origin_shares_sum_to_one(spark, odd):
    out = flows.import_origin_tracing(_topic(spark, odd))
    sums = out.groupBy("zone", "datetime").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1) < 1e-6 for r in sums)


def test_import_origin_two_zone_system(spark):
    # Made-up readings: A produces 100 and imports 50 from B; B produces 50 and imports nothing.
    def msg(zone, prod, imports, ident):
        import json
        return json.dumps({"zone": zone, "datetime": "2025-04-01T10:00:00.000Z", "GetDataDateTime": "2025-04-01 10:05:00",
                           "id": ident, "powerProductionTotal": prod, "powerImportBreakdown": imports}).encode()
    rows = [(msg("A", 100, {"B": 50}, "1"), "t", 0, 0), (msg("B", 50, {}, "2"), "t", 0, 1)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    got = {(r["zone"], r["origin_zone"]): r["share"] for r in flows.import_origin_tracing(df).collect()}
    assert got[("A", "A")] == pytest.approx(100 / 150)
    assert got[("A", "B")] == pytest.approx(50 / 150)
    assert got[("B", "B")] == pytest.approx(1.0)


def test_imputation_brute_force(spark, odd):
    topic = _topic(spark, odd)
    got = {(r["partition"], r["offset"]): r for r in imputation.missing_value_imputation(topic).collect()}
    import datetime as dt
    series = defaultdict(list)
    for r, d in _decoded(spark, odd):
        f = flat_row(bytes(r["value"]) if r["value"] is not None else None, fill=False)
        stamp = f["getdatadatetime"]
        try:
            t = dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S") if stamp and len(stamp) == 19 and stamp[10] == " " else None
        except ValueError:
            t = None
        if f["zone"] is None or t is None:
            continue
        series[f["zone"]].append((t, r["topic"], r["partition"], r["offset"], f))
    for z, items in series.items():
        items.sort(key=lambda x: x[:4])
        for c in imputation.SOURCE_COLUMNS:
            for i, (t, _, p, o, f) in enumerate(items):
                v = f[c]
                if v is None:
                    before = next(((x[0], x[4][c]) for x in reversed(items[:i]) if x[4][c] is not None), None)
                    after = next(((x[0], x[4][c]) for x in items[i + 1:] if x[4][c] is not None), None)
                    if before and after:
                        (ta, a), (tb, b) = before, after
                        if ta == tb:
                            num, den = a + b, 2
                        else:
                            num = a * (tb - t).total_seconds() + b * (t - ta).total_seconds()
                            den = (tb - ta).total_seconds()
                        x = abs(num) / den
                        v = int(math.floor(x + 0.5)) * (1 if num >= 0 else -1)
                    elif before:
                        v = before[1]
                    elif after:
                        v = after[1]
                assert got[(p, o)][c] == v, (z, c, p, o)


def test_ingest_publishes_accepted_answers_once(spark, odd):
    answers = spark.read.parquet(f"{odd}/api_responses.parquet")
    manifest = spark.read.parquet(f"{odd}/zone_manifest.parquet")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex}/topic"
    n, refused = ingest.sweep(answers, manifest, path)
    published = ingest.published_readings(read_topic(spark, path))
    assert published.count() == n
    assert n + refused.count() == answers.count()
    assert published.select("id").distinct().count() == n
    values = " ".join(r[0] for r in read_topic(spark, path).select(F.col("value").cast("string")).collect())
    for r in manifest.collect():
        token = r["params"]["auth-token"] if r["params"] else None
        if token:
            assert token not in values


def test_warehouse_reload_replaces_rows(spark, odd):
    base = f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex}"
    name = f"w_{uuid.uuid4().hex[:10]}"
    live = spark.read.parquet(f"{odd}/live_readings.parquet")
    assert warehouse.reload_warehouse(spark, live, name, f"{base}/w") == live.count()
    assert warehouse.reload_warehouse(spark, live.limit(0), name, f"{base}/w") == 0
    assert spark.table(name).count() == 0
    warehouse.reload_warehouse(spark, live, name, f"{base}/w")
    assert spark.table(name).count() == live.count()
    n1 = warehouse.merge_into_warehouse(spark, live, name)
    n2 = warehouse.merge_into_warehouse(spark, live, name)
    assert n1 == n2 == live.count()


def test_carbon_intensity_stays_within_the_factors(spark, sf001):
    from wattflow.operators.source_mix import EMISSION_FACTORS, carbon_intensity_estimate

    live = spark.read.parquet(f"{sf001}/live_readings.parquet")
    lo, hi = min(EMISSION_FACTORS.values()), max(EMISSION_FACTORS.values())
    rows = carbon_intensity_estimate(live).collect()
    assert rows
    for r in rows:
        if r.carbon_intensity_g_per_kwh is not None:
            assert lo - 1e-9 <= r.carbon_intensity_g_per_kwh <= hi + 1e-9
            assert 0 <= r.fossil_share <= 1 + 1e-9
