"""Global order over a key without moving all rows through one task.

Rows are cut into key ranges of about equal row counts; a window per range and
one small row of totals per range then give positions, running sums and
neighbours over the whole table.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, functions as F

from wattflow.session import run_dir

#: Ranges per shuffle partition: enough that hashing ranges to tasks stays even.
RANGES_PER_PARTITION = 8


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, kept in the shared folder: cuts lineage and survives lost executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def order_key(column: str = "doc_id") -> Column:
    """The key as a number to sort by; rows without one come first."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(-(2**63)).cast("bigint"))


def with_ranges(df: DataFrame, key: str, name: str = "range", ranges: int = 0) -> DataFrame:
    """Add the number of the row's key range: ascending with the key, from 0.

    key: a column of numbers without nulls.  Equal keys share a range.
    """
    if not ranges:
        ranges = RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.approxQuantile(key, shares, 0.25 / ranges) if shares else []))
    cast = df.withColumn(f"{name}_key", F.col(key).cast("double"))
    splits = [-float("inf"), *cuts, float("inf")]
    if len(splits) < 3:
        return df.withColumn(name, F.lit(0))
    cut = Bucketizer(splits=splits, inputCol=f"{name}_key", outputCol=name).transform(cast)
    return cut.withColumn(name, F.col(name).cast("int")).drop(f"{name}_key")
