"""Topic queries checked against brute force over the decoded messages (plain Python)."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from tests.message_rules import decode, flat_row
from wattflow.operators import asof, flows, topic_stats, zone_stats
from wattflow.plans import ingest
from wattflow.plans.archive import archive_rows
from wattflow.functions.validation import validated
from wattflow.sources.topic import read_topic

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
UTC = dt.timezone.utc


def fetch_time(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def upstream_time(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def _utc(t):
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    topic = read_topic(spark, f"{d}/power_topic.parquet")
    recs = []
    for r in topic.collect():
        raw = bytes(r["value"]) if r["value"] is not None else None
        recs.append((r, decode(raw), raw))
    return d, topic, recs


def _close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_zone_history_summary(spark, case):
    _, topic, recs = case
    got = {r["zone"]: r for r in zone_stats.zone_history_summary(archive_rows(topic)).collect()}
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    for _, _, raw in recs:
        f = flat_row(raw)
        if f["zone"] is None:
            continue
        a = acc[f["zone"]]
        a[0] += 1
        for i, c in enumerate(["consumption_total", "production_total", "import_total", "export_total"]):
            a[i + 1] += f[c]
    assert set(got) == set(acc)
    for z, a in acc.items():
        g = got[z]
        assert (g["readings"], g["consumption_sum"], g["production_sum"], g["import_sum"], g["export_sum"]) == tuple(a)
        assert _close(g["consumption_avg"], a[1] / a[0])


def test_ingestion_lag_and_estimated_share(spark, case):
    _, topic, recs = case
    lag = {(r["zone"], r["day"]): r for r in topic_stats.ingestion_lag(topic).collect()}
    est = {(r["zone"], r["day"]): r for r in topic_stats.estimated_share(topic).collect()}
    want, want_est = defaultdict(list), defaultdict(list)
    for r, d, _ in recs:
        if not d or d["zone"] is None:
            continue
        ft = fetch_time(d["GetDataDateTime"])
        if ft is None:
            continue
        key = (d["zone"], ft.date())
        want[key].append((_utc(r["timestamp"]) - ft).total_seconds())
        if d["isEstimated"] is not None:
            want_est[key].append(d["isEstimated"])
    assert set(lag) == set(want)
    for k, v in want.items():
        g = lag[k]
        assert g["messages"] == len(v) and g["late_messages"] == sum(1 for x in v if x > 300)
        assert _close(g["max_lag_seconds"], max(v)) and _close(g["avg_lag_seconds"], sum(v) / len(v))
    assert set(est) == set(want_est)
    for k, v in want_est.items():
        assert (est[k]["messages"], est[k]["estimated"]) == (len(v), sum(v))


def test_upstream_latency(spark, case):
    _, topic, recs = case
    got = {r["zone"]: r for r in topic_stats.upstream_latency(topic).collect()}
    want = defaultdict(list)
    for _, d, _ in recs:
        if not d or d["zone"] is None:
            continue
        ft, ut = fetch_time(d["GetDataDateTime"]), upstream_time(d["updatedAt"])
        if ft and ut:
            want[d["zone"]].append(math.floor((ft - ut).total_seconds()))
    assert set(got) == set(want)
    for z, v in want.items():
        assert (got[z]["messages"], got[z]["min_lag_seconds"], got[z]["max_lag_seconds"]) == (len(v), min(v), max(v))


def test_replays_duplicates_and_rejects(spark, case):
    _, topic, recs = case
    got = {r["id"]: r for r in topic_stats.replayed_messages(topic).collect()}
    by_id = defaultdict(list)
    for r, d, raw in recs:
        if d and d["id"]:
            by_id[d["id"]].append((r["timestamp"], raw))
    want = {i: v for i, v in by_id.items() if len(v) >= 2}
    assert set(got) == set(want)
    for i, v in want.items():
        assert (got[i]["records"], got[i]["distinct_values"]) == (len(v), len({x[1] for x in v}))
    rejects = {(r["partition"], r["offset"]) for r in topic_stats.keyed_rejects(topic).collect()}
    want_rej = {(r["partition"], r["offset"]) for r, d, _ in recs if not (d and d["id"] and UUID.fullmatch(d["id"]))}
    assert rejects == want_rej
    content = defaultdict(set)
    for _, d, _ in recs:
        if not d or not d["id"] or d["zone"] is None or d["datetime"] is None:
            continue
        maps = tuple(None if d[m] is None else tuple(sorted(d[m].items())) for m in
                     ("powerConsumptionBreakdown", "powerProductionBreakdown", "powerImportBreakdown",
                      "powerExportBreakdown"))
        content[(d["zone"], d["datetime"], maps)].add(d["id"])
    want_dup = defaultdict(list)
    for (z, t, _), ids in content.items():
        if len(ids) >= 2:
            want_dup[(z, t)].append(sorted(ids))
    got_dup = defaultdict(list)
    for r in topic_stats.content_duplicates(topic).collect():
        got_dup[(r["zone"], r["datetime"])].append(list(r["ids"]))
    assert {k: sorted(v) for k, v in got_dup.items()} == {k: sorted(v) for k, v in want_dup.items()}


def test_percentage_check(spark, case):
    _, topic, recs = case
    got = {(r["partition"], r["offset"]): r for r in topic_stats.percentage_check(topic).collect()}
    want = {}
    for r, d, _ in recs:
        if not d or d["powerConsumptionBreakdown"] is None or not (d["powerConsumptionTotal"] or 0) > 0:
            continue
        m, total = d["powerConsumptionBreakdown"], d["powerConsumptionTotal"]
        ren = sum(m.get(s) or 0 for s in ("geothermal", "biomass", "solar", "wind", "hydro"))
        cr, cf = (100 * ren) // total, (100 * (ren + (m.get("nuclear") or 0))) // total
        sr, sf = d["renewablePercentage"], d["fossilFreePercentage"]
        if (sr is not None and sr != cr) or (sf is not None and sf != cf):
            want[(r["partition"], r["offset"])] = (sr, cr, sf, cf)
    assert {k: (g["sent_renewable"], g["computed_renewable"], g["sent_fossil_free"], g["computed_fossil_free"])
            for k, g in got.items()} == want


def test_border_flow_reconciliation(spark, case):
    _, topic, recs = case
    got = {(r["from_zone"], r["to_zone"], r["datetime"]): (r["exported_mw"], r["imported_mw"])
           for r in flows.border_flow_reconciliation(topic).collect()}
    exp, imp = defaultdict(list), defaultdict(list)
    for _, d, _ in recs:
        if not d or d["zone"] is None or d["datetime"] is None:
            continue
        for k, v in (d["powerExportBreakdown"] or {}).items():
            if v is not None:
                exp[(d["zone"], k, d["datetime"])].append(v)
        for k, v in (d["powerImportBreakdown"] or {}).items():
            if v is not None:
                imp[(k, d["zone"], d["datetime"])].append(v)
    keys = set(exp) | set(imp)
    assert set(got) == keys
    for k in keys:
        e = sum(exp[k]) / len(exp[k]) if exp.get(k) else None
        i = sum(imp[k]) / len(imp[k]) if imp.get(k) else None
        assert _close(got[k][0], e) and _close(got[k][1], i), k


def test_coverage_calendar(spark, case):
    _, topic, recs = case
    got = {(r["zone"], _utc(r["hour_start"])): r["readings"] for r in topic_stats.zone_coverage_calendar(topic).collect()}
    counts = defaultdict(int)
    for _, d, _ in recs:
        if d and d["zone"] is not None:
            ft = fetch_time(d["GetDataDateTime"])
            if ft:
                counts[(d["zone"], ft.replace(minute=0, second=0))] += 1
    hours = [h for _, h in counts]
    first, last = min(hours), max(hours)
    zones = {z for z, _ in counts}
    n_hours = int((last - first).total_seconds() // 3600) + 1
    assert len(got) == len(zones) * n_hours
    for (z, h), c in got.items():
        assert c == counts.get((z, h), 0)


def test_validation_reasons(spark, case):
    d_dir, topic, recs = case
    manifest = spark.read.parquet(f"{d_dir}/zone_manifest.parquet")
    zones = {r["headers"]["zone"] for r in manifest.collect() if r["headers"] and r["headers"]["zone"] is not None}
    got = {(r["partition"], r["offset"]): r["reason"] for r in validated(topic, manifest).collect()}
    import json
    for r, d, raw in recs:
        want = None
        obj = None
        if raw is not None:
            try:
                obj = json.loads(raw.decode("utf-8"), object_pairs_hook=lambda p: dict(p))
            except (UnicodeDecodeError, ValueError):
                obj = None
        if not isinstance(obj, dict):
            want = "not_json"
        elif "error" in obj:
            want = "error_body"
        elif not (d["id"] and UUID.fullmatch(d["id"])):
            want = "bad_id"
        elif d["zone"] not in zones:
            want = "bad_zone"
        elif fetch_time(d["GetDataDateTime"]) is None:
            want = "bad_fetch_time"
        elif d["powerConsumptionBreakdown"] is None or d["powerProductionBreakdown"] is None:
            want = "bad_breakdown"
        elif any(obj.get(f) is not None and d[f] is None for f in
                 ("powerConsumptionTotal", "powerProductionTotal", "powerImportTotal", "powerExportTotal")):
            want = "bad_total"
        assert got[(r["partition"], r["offset"])] == want, (raw, got[(r["partition"], r["offset"])], want)


def test_fetch_failures_and_asof(spark, case):
    d_dir = case[0]
    answers = spark.read.parquet(f"{d_dir}/api_responses.parquet")
    manifest = spark.read.parquet(f"{d_dir}/zone_manifest.parquet")
    live = spark.read.parquet(f"{d_dir}/live_readings.parquet")
    m_rows = manifest.collect()
    known = {r["id"] for r in m_rows if r["headers"] and r["headers"]["zone"] is not None}
    zone_of = {}
    for r in m_rows:
        z = r["headers"]["zone"] if r["headers"] else None
        if z is not None:
            zone_of[r["id"]] = min(zone_of.get(r["id"], z), z)
    import json
    got = {r["response_id"]: r["reason"] for r in ingest.failure_report(answers, manifest).collect()}
    a_rows = answers.collect()
    for a in a_rows:
        if a["manifest_id"] not in known:
            want = "unknown_zone"
        elif a["status"] is None:
            want = "no_response"
        elif not 200 <= a["status"] <= 299:
            want = "http_status"
        else:
            try:
                want = None if isinstance(json.loads(a["body"]), dict) else "not_json_object"
            except (TypeError, ValueError):
                want = "not_json_object"
        assert got.get(a["response_id"]) == want, a
    readings = defaultdict(list)
    for r in live.where("zone IS NOT NULL AND getdatadatetime IS NOT NULL").collect():
        readings[r["zone"]].append((_utc(r["getdatadatetime"]), r["id"]))
    res = {r["response_id"]: r for r in asof.asof_upstream_status(answers, manifest, live).collect()}
    for a in a_rows:
        z = zone_of.get(a["manifest_id"])
        if z is None:
            assert a["response_id"] not in res
            continue
        t = _utc(a["requested_at"])
        cands = [x for x in readings.get(z, []) if x[0] <= t]
        best = max(cands) if cands else None
        g = res[a["response_id"]]
        assert g["zone"] == z
        assert g["reading_id"] == (best[1] if best else None)
        if best:
            assert g["staleness_seconds"] == math.floor((t - best[0]).total_seconds())


def test_archive_preview_order(spark, case):
    from wattflow.plans.archive import preview
    from wattflow import schemas as S

    _, topic, recs = case
    got = [tuple(r) for r in preview(archive_rows(topic)).collect()]

    def key(row):
        out = []
        for v in row:
            if v is None:
                out.append((1, b""))
            elif isinstance(v, str):
                out.append((0, v.encode("utf-8")))
            else:
                out.append((0, v))
        return out

    rows = [tuple(flat_row(raw)[c] for c in S.FLAT_COLUMNS) for _, _, raw in recs]
    assert got == sorted(rows, key=key)[:20]


def test_lag_percentiles_within_rank_error(spark, case):
    _, topic, recs = case
    got = {r["zone"]: r for r in topic_stats.lag_percentiles_approx(topic).collect()}
    lags = defaultdict(list)
    for r, d, _ in recs:
        if d and d["zone"] is not None:
            ft = fetch_time(d["GetDataDateTime"])
            if ft:
                lags[d["zone"]].append((_utc(r["timestamp"]) - ft).total_seconds())
    assert set(got) == set(lags)
    for z, vs in lags.items():
        vs.sort()
        n = len(vs)
        assert got[z]["messages"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if math.isclose(v, got[z][name], abs_tol=1e-6)]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (z, name)


def test_distinct_ids_within_stated_error(spark, case):
    _, topic, recs = case
    got = {(r["zone"], r["day"]): r for r in topic_stats.distinct_readings_approx(topic).collect()}
    ids, msgs = defaultdict(set), defaultdict(int)
    for _, d, _ in recs:
        if d and d["zone"] is not None and d["id"] and UUID.fullmatch(d["id"]):
            ft = fetch_time(d["GetDataDateTime"])
            if ft:
                ids[(d["zone"], ft.date())].add(d["id"].lower())
                msgs[(d["zone"], ft.date())] += 1
    assert set(got) == set(ids)
    within5 = 0
    for k, s in ids.items():
        est, exact = got[k]["distinct_ids_est"], len(s)
        assert got[k]["messages"] == msgs[k]
        assert abs(est - exact) <= 0.10 * exact
        within5 += abs(est - exact) <= 0.05 * exact
    assert within5 >= 0.95 * len(ids)
