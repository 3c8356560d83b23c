"""The warehouse table: a full copy of the keyed table with 64-bit integers and text ids."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import schemas as S
from wattflow.functions.readings import to_warehouse_rows
from wattflow.plans.archive import write_counted


def ensure_warehouse_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the warehouse table with its fixed schema if it does not exist."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=S.WAREHOUSE_SCHEMA)


def reload_warehouse(spark: SparkSession, keyed: DataFrame, name: str, location: str) -> int:
    """Replace every warehouse row with the keyed table's rows; return the number loaded.

    Columns are conformed by name to the table schema, so the order of the
    keyed table never matters.  An empty keyed table empties the warehouse.
    """
    ensure_warehouse_table(spark, name, location)
    rows = to_warehouse_rows(keyed).to(spark.table(name).schema)
    return write_counted(rows, lambda d: d.write.insertInto(name, overwrite=True))


def merge_into_warehouse(spark: SparkSession, keyed: DataFrame, name: str) -> int:
    """Replace warehouse rows whose id the keyed table holds, add new ids, keep the rest.

    The merged table is written to a new location and the table is pointed at
    it, so a failure never leaves a half-written warehouse.  Returns the row count.
    """
    current = spark.table(name)
    fresh = to_warehouse_rows(keyed)
    # Rows without an id can never match; they bypass the join instead of all hashing to one task.
    no_id = current.where(F.col("id").isNull())
    kept = current.where(F.col("id").isNotNull()).join(fresh.select("id"), "id", "left_anti")
    names = S.WAREHOUSE_SCHEMA.names
    merged = kept.select(*names).unionByName(no_id.select(*names)).unionByName(fresh.select(*names))
    location = _table_location(spark, name)
    base = re.sub("/v-[0-9a-f]{32}$", "", location.rstrip("/"))
    new_location = f"{base}/v-{uuid.uuid4().hex}"
    n = write_counted(merged, lambda d: d.write.mode("overwrite").parquet(new_location))
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(name)
    return n


def _table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def keyed_warehouse_drift(keyed: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every id on which the keyed table and the warehouse disagree, with the status and differing columns."""
    value_cols = S.WAREHOUSE_SCHEMA.names[1:]
    k = keyed.select(F.col("id").cast("string").alias("id"),
                     *[F.col(c).cast(S.WAREHOUSE_SCHEMA[c].dataType).alias(c) for c in value_cols])
    w = warehouse.select(*S.WAREHOUSE_SCHEMA.names)
    w_by_id = w.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("w_rows"), F.first(F.struct(*value_cols)).alias("w"))
    kk = k.select("id", F.struct(*value_cols).alias("k"))
    j = kk.join(w_by_id, "id", "full")
    diffs = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col("k").getField(c).eqNullSafe(F.col("w").getField(c)), F.lit(c)) for c in value_cols])))
    status = (F.when(F.col("w_rows").isNull(), "missing_in_warehouse")
              .when(F.col("k").isNull(), "missing_in_keyed")
              .when(F.col("w_rows") >= 2, "duplicate_in_warehouse")
              .when(F.size(diffs) > 0, "different"))
    empty = F.array().cast("array<string>")
    out = j.select("id", status.alias("status"),
                   F.when(status == "different", diffs).otherwise(empty).alias("diff_columns")).where(
        F.col("status").isNotNull())
    null_ids = w.where(F.col("id").isNull()).groupBy().agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(
        F.lit(None).cast("string").alias("id"), F.lit("null_id_in_warehouse").alias("status"), empty.alias("diff_columns"))
    return out.unionByName(null_ids)


# Named queries over the warehouse, stored as subtables; ``warehouse`` is the source view.
DAILY_CONSUMPTION_SQL = (
    "SELECT zone, to_date(getdatadatetime) AS day, count(*) AS readings, "
    + ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in S.CONS_COLUMNS + ["consumption_total"])
    + " FROM warehouse WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL GROUP BY zone, to_date(getdatadatetime)"
)
DAILY_PRODUCTION_SQL = (
    "SELECT zone, to_date(getdatadatetime) AS day, count(*) AS readings, "
    + ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in S.PROD_COLUMNS + ["production_total"])
    + " FROM warehouse WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL GROUP BY zone, to_date(getdatadatetime)"
)
DEFAULT_SUBTABLES = {"zone_daily_consumption": DAILY_CONSUMPTION_SQL, "zone_daily_production": DAILY_PRODUCTION_SQL}


def write_subtables(spark: SparkSession, warehouse: DataFrame, location: str, queries: dict[str, str] | None = None,
                    prefix: str = "") -> dict[str, str]:
    """Store each named SQL query over the warehouse as a table, replacing earlier contents.

    Returns table name per query name.
    """
    queries = queries or DEFAULT_SUBTABLES
    warehouse.createOrReplaceTempView("warehouse")
    names = {}
    for qname, sql in queries.items():
        table = f"{prefix}{qname}"
        (spark.sql(sql).write.mode("overwrite").format("parquet")
         .option("path", f"{location}/{qname}").saveAsTable(table))
        names[qname] = table
    return names


def _cast_bigint(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("bigint").alias(c) if c not in ("zone", "day") else F.col(c) for c in df.columns])


# Jobs over a folder of tables -------------------------------------------------------------


def warehouse_reload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the given live table into a fresh warehouse table and return the table."""
    from wattflow.session import run_dir, use_utc
    from wattflow.sources.stores import read_live

    use_utc(spark)
    base = run_dir(spark, "warehouse")
    name = f"warehouse_{uuid.uuid4().hex[:12]}"
    reload_warehouse(spark, read_live(spark, tables_dir), name, f"{base}/table")
    return spark.table(name)


def warehouse_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a warehouse table as the given warehouse rows, merge the live table into it, return it."""
    from wattflow.session import run_dir, use_utc
    from wattflow.sources.stores import read_live, read_warehouse

    use_utc(spark)
    base = run_dir(spark, "warehouse-merge")
    name = f"warehouse_{uuid.uuid4().hex[:12]}"
    ensure_warehouse_table(spark, name, f"{base}/v-initial")
    read_warehouse(spark, tables_dir).to(spark.table(name).schema).write.insertInto(name, overwrite=True)
    merge_into_warehouse(spark, read_live(spark, tables_dir), name)
    return spark.table(name)


def keyed_warehouse_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattflow.session import use_utc
    from wattflow.sources.stores import read_live, read_warehouse

    use_utc(spark)
    return keyed_warehouse_drift(read_live(spark, tables_dir), read_warehouse(spark, tables_dir))


def warehouse_subtables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default daily subtables of the given warehouse table; return the consumption one."""
    from wattflow.session import run_dir, use_utc
    from wattflow.sources.stores import read_warehouse

    use_utc(spark)
    base = run_dir(spark, "subtables")
    prefix = f"t{uuid.uuid4().hex[:10]}_"
    names = write_subtables(spark, read_warehouse(spark, tables_dir), base, prefix=prefix)
    return _cast_bigint(spark.table(names["zone_daily_consumption"]))


# SQL oracle for a reload from the live table, for tests.
WAREHOUSE_RELOAD_SQL = (
    "SELECT lower(id) AS id, CAST(zoneid AS BIGINT) AS zoneid, zone, getdatadatetime, "
    + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in S.COUNT_COLUMNS) + " FROM live_readings"
)

WAREHOUSE_MERGE_SQL = (
    "WITH fresh AS (" + WAREHOUSE_RELOAD_SQL + ") "
    "SELECT * FROM fresh UNION ALL "
    "SELECT w.* FROM warehouse_readings w WHERE w.id IS NULL OR w.id NOT IN (SELECT id FROM fresh WHERE id IS NOT NULL)"
)

WAREHOUSE_SUBTABLES_SQL = (
    "SELECT zone, CAST(getdatadatetime AS DATE) AS day, count(*) AS readings, "
    + ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in S.CONS_COLUMNS + ["consumption_total"])
    + " FROM warehouse_readings WHERE zone IS NOT NULL AND getdatadatetime IS NOT NULL GROUP BY 1, 2"
)

_VALUE_COLUMNS = S.WAREHOUSE_SCHEMA.names[1:]
KEYED_WAREHOUSE_DRIFT_SQL = (
    "WITH k AS (SELECT id, CAST(zoneid AS BIGINT) AS zoneid, zone, getdatadatetime, "
    + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in S.COUNT_COLUMNS)
    + " FROM live_readings), "
    "w AS (SELECT id, count(*) AS w_rows, " + ", ".join(f"first({c}) AS {c}" for c in _VALUE_COLUMNS)
    + " FROM warehouse_readings WHERE id IS NOT NULL GROUP BY id), "
    "j AS (SELECT coalesce(k.id, w.id) AS id, k.id IS NOT NULL AS in_k, w.w_rows, "
    "list_sort(list_filter([" + ", ".join(f"CASE WHEN k.{c} IS DISTINCT FROM w.{c} THEN '{c}' END" for c in _VALUE_COLUMNS)
    + "], lambda x: x IS NOT NULL)) AS diffs FROM k FULL OUTER JOIN w ON k.id = w.id), "
    "s AS (SELECT id, CASE WHEN w_rows IS NULL THEN 'missing_in_warehouse' WHEN NOT in_k THEN 'missing_in_keyed' "
    "WHEN w_rows >= 2 THEN 'duplicate_in_warehouse' WHEN len(diffs) > 0 THEN 'different' END AS status, diffs FROM j) "
    "SELECT id, status, CASE WHEN status = 'different' THEN diffs ELSE []::VARCHAR[] END AS diff_columns "
    "FROM s WHERE status IS NOT NULL "
    "UNION ALL SELECT NULL, 'null_id_in_warehouse', []::VARCHAR[] FROM warehouse_readings WHERE id IS NULL "
    "HAVING count(*) > 0"
)
