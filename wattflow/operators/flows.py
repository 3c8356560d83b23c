"""Cross-border flows: border sums, export/import reconciliation, grids and import origins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.checks import fetch_time
from wattflow.functions.messages import parse_messages
from wattflow.session import ship_package, shared_dir, use_utc
from wattflow.sources.stores import read_topic_table

IMP, EXP = "powerImportBreakdown", "powerExportBreakdown"


def flow_entries(imports: Column, exports: Column) -> Column:
    """Both border maps as one array of (neighbour, imp, exp) entries, one per map entry.

    Exploding one combined array keeps a single pass over the decoded
    messages; a union of two explodes would decode every message twice.
    """
    def side(m, imp):
        return F.transform(F.coalesce(F.map_entries(m), F.array()), lambda e: F.struct(
            e["key"].alias("neighbour"),
            (e["value"] if imp else F.lit(None).cast("int")).alias("imp"),
            (F.lit(None).cast("int") if imp else e["value"]).alias("exp")))

    return F.concat(side(imports, True), side(exports, False))


def border_flows(topic: DataFrame) -> DataFrame:
    """Per zone and neighbour key: summed imports, exports and net import over all records."""
    m = parse_messages(topic, keep=(), fields=["zone", IMP, EXP]).where(F.col("zone").isNotNull())
    both = m.select("zone", F.inline(flow_entries(F.col(IMP), F.col(EXP))))
    agg = both.groupBy("zone", "neighbour").agg(
        F.coalesce(F.sum(F.col("imp").cast("bigint")), F.lit(0)).alias("import_mw"),
        F.coalesce(F.sum(F.col("exp").cast("bigint")), F.lit(0)).alias("export_mw"))
    return agg.withColumn("net_import_mw", F.col("import_mw") - F.col("export_mw"))


def border_flow_reconciliation(topic: DataFrame) -> DataFrame:
    """Per ordered zone pair and upstream hour: reported export against the neighbour's reported import."""
    m = parse_messages(topic, keep=(), fields=["zone", "datetime", IMP, EXP]).where(
        F.col("zone").isNotNull() & F.col("datetime").isNotNull())
    # One pass: each entry is keyed by the ordered pair it describes (an export of z to k and an
    # import of k from z are both flows z -> k), then one aggregation averages each side.
    e = m.select("zone", "datetime", F.inline(flow_entries(F.col(IMP), F.col(EXP))))
    from_zone = F.when(F.col("exp").isNotNull(), F.col("zone")).otherwise(F.col("neighbour"))
    to_zone = F.when(F.col("exp").isNotNull(), F.col("neighbour")).otherwise(F.col("zone"))
    e = e.where(F.col("imp").isNotNull() | F.col("exp").isNotNull())
    agg = e.groupBy(from_zone.alias("from_zone"), to_zone.alias("to_zone"), "datetime").agg(
        F.avg("exp").alias("exported_mw"), F.avg("imp").alias("imported_mw"))
    return agg.select("from_zone", "to_zone", "datetime", "exported_mw", "imported_mw",
                      (F.col("exported_mw") - F.col("imported_mw")).alias("mismatch_mw"))


def interconnection_components(topic: DataFrame) -> DataFrame:
    """Connected grids: each zone or neighbour key with the smallest zone reachable by positive flows.

    Hash-min label propagation: every node repeatedly takes the smallest label
    among itself and its neighbours, then its label's own label, which halves
    paths, until nothing changes. the labels are checkpointed to the shared checkpoint
    folder so lineage stays short.
    """
    spark = topic.sparkSession
    shared_dir(spark)
    m = parse_messages(topic, keep=(), fields=["zone", IMP, EXP]).where(F.col("zone").isNotNull())
    # inline_outer keeps zones without entries (neighbour NULL), so one decoded pass gives all nodes.
    entries = m.select("zone", F.inline_outer(flow_entries(F.col(IMP), F.col(EXP)))).select(
        "zone", F.col("neighbour").alias("k"), F.coalesce("imp", "exp").alias("v")).checkpoint()
    nodes = (entries.select(F.col("zone").alias("node"))
             .unionByName(entries.where(F.col("k").isNotNull()).select(F.col("k").alias("node"))).distinct())
    links = entries.where(F.col("v") > 0).select(F.col("zone").alias("a"), F.col("k").alias("b"))
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        F.col("a") != F.col("b")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = edges.join(labels, edges.b == labels.node).select(F.col("a").alias("node"), "label")
        best = offers.groupBy("node").agg(F.min("label").alias("offer"))
        lower = labels.join(best, "node", "left").select(
            "node", F.col("label").alias("before"), F.least("label", F.coalesce("offer", "label")).alias("label")).checkpoint()
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        nxt = lower.join(jump, "label", "left").select(
            "node", F.least("label", F.coalesce("next", "label")).alias("label"), "before").checkpoint()
        labels = nxt.select("node", "label")
        if nxt.where("label < before").isEmpty():
            return labels.select(F.col("node").alias("zone"), F.col("label").alias("component"))


def _origin_shares(key, pdf):
    """One upstream hour's rows in, its origin shares out: solve the import-mixing equations.

    Unknowns are the shares of the zones reporting this hour; for zone z with
    supply D = P + sum(I): D s(z) - sum_j I_zj s(j) = P e_z + sum_j I_zj e_j for
    neighbours j without a report.  One SVD gives the least-squares solution
    and the null space; a zone's shares are unique when the null space has no
    component on it.
    """
    import numpy as np
    import pandas as pd

    zones = pdf["zone"].tolist()
    n = len(zones)
    idx = {z: i for i, z in enumerate(zones)}
    keys = [list(k) for k in pdf["keys"]]
    vals = [np.asarray(v, dtype="float64") for v in pdf["vals"]]
    outside = sorted({k for ks in keys for k in ks if k not in idx})
    origins = zones + outside
    col = {k: i for i, k in enumerate(origins)}
    production = pdf["production"].to_numpy(dtype="float64")
    supply = production + np.array([v.sum() for v in vals])
    a = np.diag(supply)
    b = np.zeros((n, len(origins)))
    b[np.arange(n), np.arange(n)] = production
    for i, (ks, vs) in enumerate(zip(keys, vals)):
        for k, v in zip(ks, vs):
            if k in idx:
                a[i, idx[k]] -= v
            else:
                b[i, col[k]] += v
    u, sv, vt = np.linalg.svd(a)
    tol = max(a.shape) * np.finfo(float).eps * (sv[0] if sv.size and sv[0] > 0 else 1.0) * 1e3
    keep = sv > tol
    solution = vt[keep].T @ ((u[:, keep].T @ b) / sv[keep][:, None])
    null_rows = vt[~keep]
    unique = np.all(np.abs(null_rows) <= 1e-9, axis=0) if null_rows.size else np.ones(n, dtype=bool)
    rows_ok = unique & (supply != 0)
    zi, oj = np.nonzero((solution > 1e-9) & rows_ok[:, None])
    return pd.DataFrame({"zone": [zones[i] for i in zi], "datetime": key[0],
                         "origin_zone": [origins[j] for j in oj], "share": solution[zi, oj]},
                        columns=["zone", "datetime", "origin_zone", "share"])


def import_origin_tracing(topic: DataFrame) -> DataFrame:
    """Per zone and upstream hour, the share of its supply that comes from each zone's production.

    Supply is local production plus imports; an importing neighbour passes on
    its own mix, so the shares solve a small linear system per hour.  Each hour
    holds at most one record per zone, so the per-hour group stays bounded by
    the number of zones, and hours are solved one at a time inside each task.
    """
    ship_package(topic.sparkSession)
    m = parse_messages(topic, keep=(), fields=["zone", "datetime", "GetDataDateTime", "id",
                                               "powerProductionTotal", IMP])
    kept = m.select("*", fetch_time(F.col("GetDataDateTime")).alias("ft")).where(
        F.col("zone").isNotNull() & F.col("datetime").isNotNull() & F.col("ft").isNotNull())
    latest = kept.groupBy("zone", "datetime").agg(
        F.max_by(F.struct(F.coalesce(F.col("powerProductionTotal"), F.lit(0)).alias("production"),
                          F.map_filter(IMP, lambda k, v: v.isNotNull()).alias("imports")),
                 F.struct("ft", "id")).alias("r"))
    imports = F.coalesce(F.col("r.imports"), F.create_map().cast("map<string,int>"))
    rows = latest.select("zone", "datetime", F.col("r.production").cast("double").alias("production"),
                         F.map_keys(imports).alias("keys"),
                         F.transform(F.map_values(imports), lambda v: v.cast("double")).alias("vals"))
    schema = "zone string, datetime string, origin_zone string, share double"
    # Each task gets whole hours in hour order and solves them one after another, holding
    # back only the hour that continues into the next Arrow batch.
    ordered = rows.repartition("datetime").sortWithinPartitions("datetime")
    return ordered.mapInPandas(_solve_hours, schema)


def _solve_hours(batches):
    """mapInPandas body: rows sorted by hour in, origin shares of each complete hour out."""
    import pandas as pd

    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf["datetime"].iloc[-1]
        done, pending = pdf[pdf["datetime"] != last], pdf[pdf["datetime"] == last]
        for hour, group in done.groupby("datetime", sort=False):
            yield _origin_shares((hour,), group.reset_index(drop=True))
    if pending is not None and not pending.empty:
        yield _origin_shares((pending["datetime"].iloc[0],), pending.reset_index(drop=True))


def _job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(read_topic_table(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


border_flows_job = _job(border_flows)
border_flow_reconciliation_job = _job(border_flow_reconciliation)
interconnection_components_job = _job(interconnection_components)
import_origin_tracing_job = _job(import_origin_tracing)
